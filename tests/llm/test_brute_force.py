"""Source targets, personal data, site boilerplate and page archives against plain Python.

All texts, addresses and numbers here are made up for the tests.
"""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from salesmart.llm.personal_data import scan_personal_data
from salesmart.llm.site_boilerplate import remove_boilerplate
from salesmart.llm.source_mixing import mix_sources
from salesmart.llm.warc_archive import archive_pages, read_archived_pages


def _targets(sizes):
    """Words wanted of each source: shares by weight, none above three times its size."""
    order = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(order)}
    targets, free, left = {}, {s for s in order if sizes[s]}, float(sum(sizes.values()))
    while free:
        unit = left / sum(weights[s] for s in free)
        full = {s for s in free if weights[s] * unit > 3 * sizes[s]}
        targets |= {s: 3.0 * sizes[s] for s in full} if full else {s: weights[s] * unit for s in free}
        left -= sum(3.0 * sizes[s] for s in full)
        free = free - full if full else set()
    return {s: targets.get(s, 0.0) for s in order}


@pytest.mark.parametrize("words", [{"a": 40, "B": 900, "é": 700, None: 2000}, {"a": 10, "b": 10, "c": 3000}, {"x": 500, "y": 0}])
def test_targets_share_all_words_by_weight(spark, words):
    rng = random.Random(8)
    docs, sizes = [], Counter()
    for source, total in words.items():
        sizes[source] += 0
        for _ in range(20):
            size = rng.randrange(2 * total // 20 + 1)
            docs.append((len(docs), "w\t" * size, source))
            sizes[source] += size
    targets = _targets(sizes)
    taken = Counter()
    for r in mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect():
        _, text, source = docs[r.doc_id]
        assert (r.size, r.source_size) == (text.count("w"), sizes[source])
        assert r.target == pytest.approx(targets[source]) and r.taken <= 3 * r.size
        taken[source] += r.taken
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02, abs=3)


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d // 10 + d % 10 for d in doubled) % 10 == 0


def _digits(text):
    return re.sub("[^0-9]", "", text)


#: Each kind's whole pattern and what its matches must fulfil.
KINDS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) < 256 for part in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
}


def test_personal_data_is_what_the_plain_patterns_find(spark):
    rng = random.Random(9)
    pieces = ["a", "b.c", "@", "@", ".", "..", "-", " ", " ", "+", "+4", "(0)", "é", "\n", "%", "10.0.0.1", "256.1.1.1", "1.2.3."]
    pieces += ["4111 1111 1111 1111", "4111-1111-1111-1112", "555", "0017", "x@y.example", "+1 (017) 555-7713", "٣"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(4000)]
    found = scan_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    seen = Counter()
    for r in found:
        spans = {kind: [m.span() for m in re.finditer(p, texts[r.doc_id]) if good(m[0])] for kind, (p, good) in KINDS.items()}
        base = ",".join(f"{kind}:{a}:{b}" for kind, own in spans.items() for a, b in own)
        assert {kind: r[f"n_{kind}"] for kind in KINDS} == {kind: len(own) for kind, own in spans.items()}, texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest() and r.spans.startswith(base)
        seen.update({kind: len(own) for kind, own in spans.items()})
    assert min(seen[kind] for kind in KINDS) > 100


def test_boilerplate_is_what_counting_pages_finds(spark):
    rng = random.Random(10)
    lines = [f"line {i}" for i in range(60)] + ["", " ", "\t", " line 1 ", "é"]
    sites = ["big"] * 300 + ["small"] * 30 + ["tiny"] * 3 + [None] * 40
    docs = [
        (i, "\n".join(lines[min(rng.randrange(65), rng.randrange(65))] for _ in range(rng.randrange(6))), site)
        for i, site in enumerate(sites)
    ]
    docs += [(1000, None, "big"), docs[0]]
    holders, totals = defaultdict(Counter), Counter(site for *_, site in docs)
    for _, text, site in docs:
        holders[site].update({line.strip(" ") for line in (text or "").split("\n") if line.strip()})
    dropped = {
        site: {line for line, n in counts.items() if n >= 5 and n > 0.05 * totals[site]} for site, counts in holders.items()
    }
    expected = Counter()
    for doc_id, text, site in docs:
        kept = None if text is None else "\n".join(x for x in text.split("\n") if x.strip(" ") not in dropped[site])
        expected[doc_id, kept] += 1
    cleaned = remove_boilerplate(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert Counter((r.doc_id, r.text) for r in cleaned) == expected
    assert 0 < sum(r.n_dropped for r in cleaned) < sum(r.n_lines for r in cleaned)


def test_archives_hold_repeated_pages_and_pages_without_an_id(spark, scratch):
    rng = random.Random(11)
    payloads = [None, "", "<p>é</p>", "line\r\n\r\nWARC/1.0\r\n", *("z" * rng.randrange(3000) for _ in range(20))]
    pages = [(i, f"http://a.example/{i}", rng.choice(payloads), "own") for i in range(100)]
    pages += [pages[7], pages[7], (None, None, "no id", "own"), (200, None, "single", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string, digest string")
    folder = f"file:{scratch}/archive"
    last = {}
    for page_id, _, html, _ in pages:
        last[html or ""] = max(last.get(html or "", -1), -1 if page_id is None else page_id)
    expected = Counter()
    for page_id, _, html, _ in pages:
        payload, first = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        refers = first if page_id is not None and page_id != first else None
        expected[page_id, len(payload), digest, "response" if refers is None else "revisit", refers] += 1
    read = read_archived_pages(archive_pages(table, folder), folder)
    found = read.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert Counter(map(tuple, found)) == expected
