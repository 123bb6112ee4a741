"""The corpus pipeline on awkward tables, the prior of host verdicts, and what token lookups keep.

All texts are made up for the tests.
"""

import os
import random
import tracemalloc
from array import array
from types import SimpleNamespace

import pyarrow as pa
import pytest

import corpus_pipeline
from salesmart.llm import packing, tokenizing
from salesmart.llm.quality_rules import prior_of_rates, rate_documents
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.tokenizing import encode, tokenizer_definition

CLASHING = "doc_id bigint, text string, source string, document_key string, several string, mix_turn string, n_words string"


def _text(seed, words=80):
    rng = random.Random(seed)
    return " ".join(rng.choice("abcdefghijklm") + str(rng.randrange(500)) for _ in range(words))


def _stages(spark, docs, until):
    for _, stage in corpus_pipeline.STAGES[:until]:
        docs = stage(spark, docs, "").cache()
    return docs


def _table(spark, rows):
    return spark.createDataFrame([(i, text, source, *"wxyz") for i, text, source in rows], CLASHING)


def test_no_text_is_lost_when_documents_share_an_id_or_have_none(spark):
    a, b, c, d = map(_text, range(4))
    near = a.split()
    near[40] = "changed"
    rows = [(1, a, "s"), (1, b, "s"), (9, a, "s"), (None, c, None), (None, c, None), (None, d, "t"), (5, " ".join(near), "s")]
    rows += [(None, "too short", "s"), (7, None, "s"), (1, b, "s")]
    docs = _table(spark, rows)
    kept = _stages(spark, docs, 3)
    assert kept.columns == docs.columns
    texts = sorted(r.text for r in kept.collect())
    assert texts in (sorted([a, b, c, d]), sorted([" ".join(near), b, c, d]))


def test_all_stages_run_on_clashing_columns_and_empty_tables(spark):
    docs = _table(spark, [(i % 15, _text(i % 25, 60 + i), "ab"[i % 2]) for i in range(40)])
    packed = _stages(spark, docs, 5)
    assert packed.count() > 0 and packed.where("length > 2048").isEmpty()
    assert _stages(spark, docs.limit(0), 5).isEmpty()


def _prior(hosts):
    n, k = [d for d, _ in hosts], [f for _, f in hosts]
    return prior_of_rates(
        len(hosts), float(sum(n)), float(sum(x * x for x in n)), sum(k), sum(f * f / d for d, f in hosts)
    )


def test_hosts_that_differ_by_chance_share_one_rate():
    rng = random.Random(1)
    alike = [(3, sum(rng.random() < 0.3 for _ in range(3))) for _ in range(20_000)]
    mean, weight = _prior(alike)
    assert mean == pytest.approx(0.3, abs=0.01) and weight > 50
    different = [(30, sum(rng.random() < rate for _ in range(30))) for rate in [0.05, 0.95] * 500]
    assert _prior(different)[1] < 3
    assert _prior([]) == (0, 1000) and _prior([(5, 5)]) == (1, 1000)


def test_verdicts_follow_from_the_shrunk_rates(spark):
    good, hosts = _text(5), {"bad": (200, 196), "good": (400, 8), "tiny": (1, 1), "mixed": (100, 60), None: (50, 0)}
    rows = [(i, "short" if i < failed else good, host) for host, (n, failed) in hosts.items() for i in range(n)]
    got = rate_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    mean, weight = _prior(list(hosts.values()))
    good_hosts = {(failed + mean * weight) / (n + weight) for n, failed in hosts.values()}
    assert {round(r.host_failure_rate, 9) for r in got} == {round(rate, 9) for rate in good_hosts}
    assert all(r.kept == (not r.base_failed and r.host_failure_rate <= 0.8) for r in got)
    assert {r.kept for r in got} == {True, False}


def test_long_words_are_counted_but_never_kept(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(2)
    texts = ["".join(rng.choice("天地玄黃宇宙洪荒") for _ in range(3000)) for _ in range(5)] + ["plain words here"] * 3
    got = count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), path).collect()
    assert [r.n_tokens for r in sorted(got)] == [len(ids) for ids in encode(tokenizer_definition(path), texts)]
    kept = tokenizing.KeptResults(lambda words: map(len, words))
    assert kept.of({"a" * 5000, "b"}) == {"a" * 5000: 5000, "b": 1}
    assert list(kept.recent) == ["b"]


def test_a_worker_keeps_token_ids_in_little_memory():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    run = packing._tokenized_pieces(SimpleNamespace(value=tokenizer_definition(path)), 2048)
    pack = lambda words: list(run(iter([pa.RecordBatch.from_pydict({"doc_id": [1], "text": [" ".join(words)]})])))
    pack(["warm", "up"])
    words = [f"made{i}up" for i in range(50_000)]
    arrow = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        pack(words)
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - arrow
    finally:
        tracemalloc.stop()
    assert held < 80 * len(words)


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(packing, "KEPT_WORDS", 100)
    monkeypatch.setattr(packing, "TOGETHER", 400)
    rng, kept, asked = random.Random(3), packing.KeptIds(), []
    texts = [" ".join(["often", "x" * 70, *(f"w{rng.randrange(400)}" for _ in range(90))]) for _ in range(50)]

    def results_of(words):
        asked.extend(words)
        return [word.encode() for word in words]

    found = [ids for _, ids in packing.ids_of_texts((text.encode() for text in texts), results_of, kept)]
    assert [bytes(ids) for ids in found] == [text.replace(" ", "").encode() for text in texts]
    assert len(kept.words) == len(kept.ids) == len(kept.used) <= 100
    assert asked.count("often") == 1 and asked.count("x" * 70) == len(texts) and len(asked) > 600


def test_a_worker_gives_back_the_memory_of_texts_it_packed():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    run = packing._tokenized_pieces(SimpleNamespace(value=tokenizer_definition(path)), 2048)
    texts = [_text(seed, 5000) for seed in range(50)] * 12
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})

    def resident():
        with open("/proc/self/statm") as file:
            return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    pa.default_memory_pool().release_unused()
    assert sum(pieces.num_rows for pieces in run(iter([batch]))) >= len(texts)
    before = resident()
    pa.default_memory_pool().release_unused()
    assert before - resident() < 10_000_000


def test_words_met_often_outlast_many_new_ones(monkeypatch):
    monkeypatch.setattr(packing, "KEPT_WORDS", 100)
    kept, asked = packing.KeptIds(), []

    def results_of(words):
        asked.extend(words)
        return [word.encode() for word in words]

    for turn in range(12):
        words = [f"new{turn}x{number}" for number in range(80)] + ["often"] * (turn not in (5, 6, 8))
        list(packing.ids_of_texts([" ".join(words).encode()], results_of, kept))
    assert asked.count("often") == 1 and len(asked) == 12 * 80 + 1


def test_new_words_are_encoded_together_as_each_by_itself(monkeypatch):
    definition = tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["", "it's", "'tis", "x<|endoftext|>y", "été", "́a", "İIı", "a b", "‍", "각각", "\U0001f600!?"]
    words, calls = [*odd, *(f"made{number}up," for number in range(989))], []

    def counted(*args):
        calls.append(args)
        return tokenizing.tokenizer_of(*args)

    monkeypatch.setattr(packing, "tokenizer_of", counted)
    found = packing.KeptIds().of(pa.array(words, pa.large_string()), lambda new: packing.ids_of_words(definition, new))
    alone = [array("I", ids).tobytes() for ids in encode(definition, words)]
    assert found.to_pylist() == alone and len(calls) == len(words) / packing.ENCODED_TOGETHER
