"""Personal data in texts: patterns propose spans, checks confirm them, context scores them.

Addresses, network addresses, card and phone numbers are reported wherever pattern and
check agree.  Bank accounts must pass the mod-97 check.  Numbers that prove nothing by
themselves, such as tax numbers and keys, start with a low score and are reported if words
near them say what they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match begins where a run of digits does: what fails there fails inside the run too.
NETWORK = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Characters before and after a span in which context words count.
CONTEXT = 40
REPORTED_SCORE = 0.5


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check of international bank account numbers."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def email_spans(text: str) -> Iterator[Span]:
    """Leftmost matches of local part, ``@`` and domain, found from each ``@``."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _matches(pattern: re.Pattern, check: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if check(m[0]))


BASE_KINDS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": email_spans,
    "ip": _matches(NETWORK, lambda x: all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in x.split("."))),
    "card": _matches(CARD, lambda x: 13 <= len(d := digits_of(x)) <= 19 and passes_luhn(d)),
    "phone": _matches(PHONE, lambda x: 9 <= len(digits_of(x)) <= 15),
}


@dataclass(frozen=True)
class ScoredKind:
    """A pattern whose matches count from ``score`` on, raised by ``words`` nearby."""

    name: str
    pattern: re.Pattern
    score: float
    words: re.Pattern
    check: Callable[[str], bool] = lambda text: True


SCORED_KINDS = (
    ScoredKind(
        "iban",
        re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
        0.9,
        re.compile(r"iban|account|konto|compte|cuenta"),
        passes_mod97,
    ),
    ScoredKind(
        "tax_number",
        re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        0.3,
        re.compile(r"\bssn\b|social security|tax"),
    ),
    ScoredKind(
        "secret",
        re.compile(r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}(?![A-Za-z0-9_-])"),
        0.2,
        re.compile(r"token|secret|passw|api.?key|bearer"),
        lambda text: any(c.isdigit() for c in text) and any(c.isalpha() for c in text),
    ),
)


def scored_spans(text: str, kind: ScoredKind) -> Iterator[Span]:
    """Matches that pass the check and score enough.

    A match may have taken in words that follow the number, so where the check fails, the
    match is tried without its last groups.
    """
    at = 0
    while match := kind.pattern.search(text, at):
        start, end = match.span()
        while end > start and not kind.check(text[start:end]):
            end = text.rfind(" ", start, end)
        if end <= start:
            at = start + 1  # a number may begin inside the match
            continue
        at = end
        near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        if kind.score + 0.4 * bool(kind.words.search(near.lower())) >= REPORTED_SCORE:
            yield start, end


def find_personal_data(text: str) -> dict[str, list[Span]]:
    """Spans by kind, in code points with the end excluded; scored kinds follow the others."""
    spans = {kind: list(find(text)) for kind, find in BASE_KINDS.items()}
    return spans | {kind.name: list(scored_spans(text, kind)) for kind in SCORED_KINDS}


def joined(spans: dict[str, list[Span]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, found in spans.items() for start, end in found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_personal_data(text.as_py()) for text in batch.column("text")]
        base = [joined({kind: spans[kind] for kind in BASE_KINDS}) for spans in found]
        yield pa.RecordBatch.from_pydict(
            {"doc_id": batch.column("doc_id")}
            | {f"n_{kind}": pa.array([len(x[kind]) for x in found], pa.int64()) for kind in BASE_KINDS}
            | {
                "base_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base], pa.string()),
                "spans": pa.array(map(joined, found), pa.string()),
            }
        )


def scan_personal_data(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Personal data in every text, one row per input row, without a shuffle.

    Columns: ``doc_id``, the number of spans of each base kind (``n_email, n_ip, n_card,
    n_phone``), ``base_sha256`` (digest of these spans) and ``spans``, all spans as
    ``kind:start:end`` joined by commas.  A null text counts as empty and has no spans;
    repeated rows give repeated results; an empty table gives an empty result.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    counts = ", ".join(f"n_{kind} long" for kind in BASE_KINDS)
    return texts.mapInArrow(_scan, f"doc_id long, {counts}, base_sha256 string, spans string")
