"""Tokenizers in tasks, with what they give for a word kept by each Python worker.

Encoding a word costs many times a lookup, and most words of a corpus were seen
before.  The kept results outlive a task, as Spark reuses its Python workers.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

#: New results after which a worker forgets those it has not used since the last time.
KEPT_WORDS = 1_000_000
#: Length of a word whose result is kept at most.  Text without spaces has words as long as a page.
KEPT_LENGTH = 64
#: New words that the library gets in one call.
ENCODED_TOGETHER = 1_000
#: Characters of a long text that are split into words at a time.
SLICE = 1 << 20

_tokenizers: dict[str, object] = {}
_kept: dict[tuple[str, str], "KeptResults"] = {}


def tokenizer_definition(path: str) -> str:
    """Contents of a tokenizer file, which tasks get from Spark instead of from their disk."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def broadcast_tokenizer(spark: SparkSession, path: str):
    return spark.sparkContext.broadcast(tokenizer_definition(path))


def tokenizer_of(definition: str):
    if definition not in _tokenizers:
        # Spark runs one task per core, so the library must not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _tokenizers[definition] = tokenizer
    return _tokenizers[definition]


def encode(definition: str, texts: list[str]) -> list[list[int]]:
    """Ids of each text as the library gives them, without added begin or end tokens."""
    tokenizer = tokenizer_of(definition)
    return [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class KeptResults:
    """What a worker knows of words: recent results, and older ones that may be dropped."""

    def __init__(self, result_of):
        """``result_of`` gives the results of a list of words."""
        self.result_of, self.recent, self.older = result_of, {}, {}

    def listed(self, words: list) -> list:
        """The results of ``words``, all different, in their order.  Those of very long words are not kept."""
        if len(self.recent) > KEPT_WORDS:
            self.recent, self.older = {}, self.recent
        found = list(map(self.recent.get, words))
        missing = [at for at, result in enumerate(found) if result is None]
        for at in missing if self.older else ():
            if (result := self.older.get(words[at])) is not None:
                found[at] = self.recent[words[at]] = result
        missing = [at for at in missing if found[at] is None]
        for first in range(0, len(missing), ENCODED_TOGETHER):
            places = missing[first : first + ENCODED_TOGETHER]
            for at, result in zip(places, self.result_of([words[at] for at in places])):
                found[at] = result
                if len(words[at]) <= KEPT_LENGTH:
                    self.recent[words[at]] = result
        return found

    def of(self, words: set) -> dict:
        """The results of ``words`` by word."""
        words = list(words)
        return dict(zip(words, self.listed(words)))


def kept_results(purpose: str, definition: str, result_of) -> KeptResults:
    """This worker's results for ``purpose`` with one tokenizer."""
    if (purpose, definition) not in _kept:
        _kept[purpose, definition] = KeptResults(result_of)
    return _kept[purpose, definition]


def slices(text, boundary: re.Pattern) -> Iterator:
    """``text`` in parts of about SLICE characters, cut where ``boundary`` matches."""
    at = 0
    while len(text) - at > 2 * SLICE:
        found = boundary.search(text, at + SLICE)
        if not found:
            break
        yield text[at : found.start()]
        at = found.start()
    yield text[at:] if at else text


def parts_together(texts: Iterable, boundary: re.Pattern, most: int = SLICE) -> Iterator[list[tuple]]:
    """``texts`` in groups of about ``most`` characters, as (number of the text, part of it) in order.

    A longer text gives several parts, cut where ``boundary`` matches.
    """
    group, size = [], 0
    for number, text in enumerate(texts):
        for part in slices(text, boundary):
            group.append((number, part))
            size += len(part)
            if size >= most:
                yield group
                group, size = [], 0
    if group:
        yield group


def looked_up(texts: Iterable, boundary: re.Pattern, split, results_of) -> Iterator[tuple[int, list]]:
    """The results of the words of ``texts``, as (number of the text, results) in order.

    Texts are taken together, so a word that they share is looked for once.  A long text
    gives several parts.  ``results_of`` gives a dict for a set of words.
    """
    for group in parts_together(texts, boundary):
        split_parts = [(number, split(part)) for number, part in group]
        known = results_of(set().union(*(words for _, words in split_parts)))
        for number, words in split_parts:
            yield number, list(map(known.__getitem__, words))
