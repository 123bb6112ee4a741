"""Text operators against plain Python on small rows, odd ones included.

All texts, addresses and numbers here are made up for the tests.
"""

import hashlib
import os
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from salesmart.llm import near_duplicates as near
from salesmart.llm.components import connected_components
from salesmart.llm.exact_duplicates import combine, exact_duplicates, fingerprint
from salesmart.llm.license_scan import scan_licenses
from salesmart.llm.license_texts import known_texts
from salesmart.llm.packing import ids_of_texts, pack_documents, plan_sequences
from salesmart.llm.personal_data import find_personal_data, scan_personal_data
from salesmart.llm.quality_rules import rate_documents
from salesmart.llm.queries import tokenizer_path
from salesmart.llm.site_boilerplate import remove_boilerplate
from salesmart.llm.source_mixing import mix_sources
from salesmart.llm.token_counts import count_tokens
from salesmart.llm.warc_archive import archive_pages, read_archived_pages, store_uri

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BYTE_BPE, WORD_BPE = "byte_bpe_50k.json", "word_bpe_49k.json"

#: Columns that operators use inside; a table may have them already.
CLASHING = "size bigint, target double, kept boolean, bucket string, part int, cell int, host string, rank int, words string"
SCHEMA = f"doc_id bigint, text string, source string, {CLASHING}"
EXTRA = (1, 2.0, True, "b", 3, 4, "h", 5, "w")


def _texts():
    rng = random.Random(4)
    base = [rng.choice("abcdefgh") + str(rng.randrange(60)) for _ in range(300)]
    texts = [None, "", " \t\n", "one", "One", "a b c d", "a b c d e", "é ü x　y.", "x" * 3000]
    texts += ["footer line\n" + " ".join(rng.sample(base, 60)) + f"\nunique {i}" for i in range(12)]
    for edits in (0, 0, 1, 2, 5, 9, 12, 30):
        words = list(base)
        for _ in range(edits):
            words[rng.randrange(300)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(words))
    texts += ["again and again and " * 40, "long text of words " * 4000]
    return texts


@pytest.fixture(scope="module")
def rows():
    rows = [(i, text, (None, "a", "b", "c")[i % 4]) for i, text in enumerate(_texts())]
    return rows + [rows[0], rows[-1], (1000, "One", "a")]  # two repeated rows and a copy


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*row, *EXTRA) for row in rows], SCHEMA)


OPERATORS = {
    "mix": mix_sources,
    "tokens": lambda docs: count_tokens(docs, tokenizer_path(BYTE_BPE)),
    "near": near.near_duplicates,
    "exact": exact_duplicates,
    "quality": rate_documents,
    "licenses": scan_licenses,
    "packing": lambda docs: pack_documents(docs, tokenizer_path(WORD_BPE)),
    "personal": scan_personal_data,
    "boilerplate": remove_boilerplate,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result_and_an_empty_table_has_none(spark, documents, rows, name):
    ids = Counter(r.doc_id for r in OPERATORS[name](documents).collect())
    expected = Counter(row[0] for row in rows)
    assert (set(ids) == set(expected)) if name == "packing" else (ids == expected)
    assert OPERATORS[name](documents.where("false")).count() == 0


@pytest.mark.parametrize("name", OPERATORS)
def test_rows_without_an_id_have_results(spark, name):
    text = " ".join(f"w{i}" for i in range(80))
    docs = spark.createDataFrame([(None, text, "a"), (2, text + " end", "a"), (3, "short", None)], SCHEMA.split(", size")[0])
    assert {r.doc_id for r in OPERATORS[name](docs).collect()} == {None, 2, 3}


def test_the_pipeline_keeps_documents_without_an_id(spark):
    texts = [" ".join(f"{a}{i}" for i in range(80)) for a in "uvw"]
    docs = spark.createDataFrame([(None, texts[0], "a"), (2, texts[0] + " end", "a"), (3, texts[1], "a")], "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "")
    assert {r.doc_id for r in docs.collect()} == {None, 3}


def _shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(texts, percent):
    """Smallest id connected with each id, from all pairs."""
    sets = {i: _shingles(text) for i, text in texts.items()}
    least = {i: i for i in sets}
    links = [
        (i, j)
        for i in sets
        for j in sets
        if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])
    ]
    for _ in sets:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    return least, {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [85, 80, 60])
def test_near_duplicates_match_all_pairs(documents, rows, percent):
    least, sizes = _components({row[0]: row[1] for row in rows}, percent)
    for r in near.near_duplicates(documents, min_percent=percent).collect():
        assert (r.component_id, r.n_shingles, r.kept) == (least[r.doc_id], sizes[r.doc_id], least[r.doc_id] == r.doc_id)


def test_a_large_family_of_near_copies_is_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near, "CELL_TEXTS", 30)
    rng = random.Random(2)
    texts = {}
    for i in range(120):
        words = [f"w{k}" for k in range(200)]
        for _ in range(rng.choice([1, 2, 3, 5, 6])):
            words[rng.randrange(200)] = f"x{rng.randrange(10**6)}"
        texts[i] = " ".join(words)
    least, _ = _components(texts, 85)
    found = near.near_duplicates(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"), min_percent=85
    )
    assert {r.doc_id: r.component_id for r in found.collect()} == least


def test_texts_that_share_four_fifths_of_their_shingles_are_near_duplicates(spark):
    words = [f"w{k}" for k in range(104)]
    revised = [*words[:-10], *(f"x{k}" for k in range(10))]  # shares 90 of 110 shingles
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(revised))], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near.near_duplicates(docs).collect()} == {1: 1, 2: 1}
    stage = dict(corpus_pipeline.STAGES)["near duplicates"]
    assert [r.doc_id for r in stage(spark, docs, "").collect()] == [1]
    assert near.bands_needed(85) < near.bands_needed(80)


def test_a_chain_of_revisions_is_one_component_in_any_order():
    revisions = [np.arange(8 * i, 8 * i + 100, dtype=np.uint64) for i in range(12)]  # only neighbours are linked
    rng = random.Random(5)
    for _ in range(200):
        rng.shuffle(revisions)
        assert near.confirmed_stars(list(range(12)), revisions, 85) == [(i, 0) for i in range(1, 12)]


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (3, 2)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
    assert {r.node: r.component for r in found.collect()} == expected


def test_exact_groups_match_grouping_by_text(documents, rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[text or ""].append(doc_id)
    texts = {row[0]: row[1] or "" for row in rows}
    for r in exact_duplicates(documents).collect():
        own = groups[texts[r.doc_id]]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_fingerprints_of_pieces_combine():
    data = np.random.default_rng(1).integers(0, 256, 300_001, np.uint8)
    for cut in (2, 65_536, 200_002):
        right = data[cut:]
        assert combine(fingerprint(data[:cut]), fingerprint(right), (len(right) + 1) // 2) == fingerprint(data)


def test_quality_statistics_match_plain_counts(documents, rows):
    texts = {row[0]: row[1] or "" for row in rows}
    for r in rate_documents(documents).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_documents_of_a_bad_host_are_rejected(spark):
    good = " ".join(f"w{i}" for i in range(60))
    docs = [(i, good if i % 100 == 0 else "short", "bad") for i in range(300)]
    docs += [(1000 + i, good, f"host{i % 5}") for i in range(300)]
    rated = rate_documents(spark.createDataFrame(docs, "doc_id long, text string, source string"))
    assert {r.doc_id for r in rated.where("kept").collect()} == set(range(1000, 1300))


def test_the_mix_meets_its_targets(spark):
    rng = random.Random(3)
    docs = [(i, "w " * rng.randrange(400), "abcd"[min(3, rng.randrange(8))]) for i in range(400)]
    docs.append((999, "w " * 30, None))
    mix = mix_sources(spark.createDataFrame(docs, "doc_id long, text string, source string")).toPandas()
    by_source = mix.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source.taken - by_source.target) <= 0.02 * by_source.target + 3).all()
    assert (mix.taken <= 3 * mix["size"]).all() and abs(by_source.target.sum() / mix["size"].sum() - 1) < 1e-9


def test_token_counts_and_packed_ids_are_those_of_the_library(documents, rows):
    from tokenizers import Tokenizer

    texts = {row[0]: row[1] or "" for row in rows}
    counter = Tokenizer.from_file(tokenizer_path(BYTE_BPE))
    for r in count_tokens(documents, tokenizer_path(BYTE_BPE)).collect():
        assert r.n_tokens == len(counter.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert r.n_bytes == len(texts[r.doc_id].encode())
    packer, sequences = Tokenizer.from_file(tokenizer_path(WORD_BPE)), defaultdict(list)
    for r in pack_documents(documents, tokenizer_path(WORD_BPE)).collect():
        ids = packer.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]
        piece = np.array(ids[r.start : r.start + r.length], "<u4")
        assert r.start == 2048 * r.piece and r.ids_crc32 == zlib.crc32(piece.tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [offset + length for offset, length in sorted(parts)]
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_plans_use_every_piece_once_and_fill_sequences():
    rng = random.Random(1)
    counts = Counter(rng.randrange(1, 101) for _ in range(5000))
    plan = plan_sequences(counts, 100)
    used = Counter()
    for times, combination in plan:
        assert sum(n * c for n, c in combination.items()) <= 100
        used.update({n: times * c for n, c in combination.items()})
    assert used == counts
    assert sum(times for times, _ in plan) <= 1.02 * sum(n * c for n, c in counts.items()) / 100 + 1


def test_personal_data_needs_its_checks(spark):
    text = "mail a.b@c.example.com or +1 (017) 555-7713, card 4111 1111 1111 1111 not 4111 1111 1111 1112, 10.0.0.1 999.1.1.1"
    more = "account GB82 WEST 1234 5698 7654 32, GB83 WEST 1234 5698 7654 32; tax 123-45-6789"
    docs = spark.createDataFrame([(1, text), (2, more), (3, "order 123-45-6789")], "doc_id long, text string")
    found = {r.doc_id: r for r in scan_personal_data(docs).collect()}
    assert [found[1][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [1, 1, 1, 1]
    spans = [s.split(":") for s in found[2].spans.split(",")]
    assert [(k, more[int(a) : int(b)]) for k, a, b in spans if k in ("iban", "tax_number")] == [
        ("iban", "GB82 WEST 1234 5698 7654 32"),
        ("tax_number", "123-45-6789"),
    ]
    assert found[3].spans == ""


def test_account_numbers_end_before_the_words_after_them():
    numbers = ["BE68 5390 0754 7034", "BE68539007547034", "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"]
    for number in numbers:
        for after in ("", " BIC", " SWIFT", " 12", " ACCOUNT 1234 OF", " and", "."):
            text = f"REF AB12 CODE {number}{after}"
            assert [text[a:b] for a, b in find_personal_data(text)["iban"]] == [number], text
    text = " ".join(numbers)
    assert [text[a:b] for a, b in find_personal_data(text)["iban"]] == numbers


def test_secrets_of_any_length_are_found():
    for length in (20, 128, 129, 5000):
        secret = ("a1B2" * length)[:length]  # made up for the test
        assert find_personal_data(f"token {secret} end")["secret"] == [(6, 6 + length)]


def test_licences_are_found_in_any_spelling(spark):
    body = dict(reversed(known_texts()))["MIT"]
    docs = [(1, "Copyright (c) 2020 Someone\n" + body.upper().replace(",", " ")), (2, "text\nlicensed under the apache licence, version 2.0"), (3, "MIT is a place")]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.license, r.notices) for r in found} == {1: ("MIT", []), 2: (None, ["Apache-2.0"]), 3: (None, [])}


def _wrapped(text, width):
    """``text`` with its paragraphs filled anew; copyright statements stay lines of their own."""
    parts = re.split(r"(?im)^(\W*copyright (?:\(c\)|\[).*)$|\n\s*\n", text)
    return "\n\n".join(p.strip() if re.match(r"(?i)\W*copyright (\(c\)|\[)", p) else textwrap.fill(p, width, break_long_words=False) for p in parts if p)


def test_licences_are_found_at_any_line_width(spark):
    bodies = {key: text for key, text in known_texts() if len(text) > 500}
    docs = [(f"{key} {width}", "Copyright The Authors\n" + _wrapped(text, width)) for key, text in bodies.items() for width in range(30, 130, 3)]
    found = scan_licenses(spark.createDataFrame(docs, "doc_id string, text string")).collect()
    assert [r.doc_id for r in found if r.license != r.doc_id.split()[0]] == []


def test_long_licences_and_those_of_the_caller_are_found(spark):
    long = {key: text for key, text in known_texts() if len(text) > 5000}
    assert set(long) >= {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0", "CC-BY-SA-4.0"}
    docs = [*long.items(), ("own", "Use it\nas you like."), ("none", ""), ("other", "Use it.")]
    more = spark.createDataFrame([("own", "Use it as you like"), ("blank", " "), ("null", None)], "license string, text string")
    found = scan_licenses(spark.createDataFrame(docs, "doc_id string, text string"), more_texts=more).collect()
    assert {r.doc_id: r.license for r in found} == {key: key for key in long} | {"own": "own", "none": None, "other": None}


def test_only_lines_common_on_their_own_site_are_dropped(spark):
    docs = [(i, f"menu\nown text {i}\n\nend", "site") for i in range(20)] + [(99, "menu\nend", None)]
    cleaned = remove_boilerplate(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in cleaned} == {i: f"own text {i}\n" for i in range(20)} | {99: "menu\nend"}


def test_archived_pages_are_read_back(spark, scratch):
    pages = [(1, "http://a.example/ü x", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 70_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = f"file:{scratch}/archive"
    found = {r.page_id: r for r in read_archived_pages(archive_pages(table, folder), folder).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in found.items()} == {
        1: (11, "revisit", 2),
        2: (11, "response", None),
        3: (0, "revisit", 4),
        4: (0, "response", None),
        5: (140_000, "response", None),
    }
    assert os.listdir(f"{scratch}/archive")
    assert read_archived_pages(archive_pages(table.where("false"), folder), folder).count() == 0


def test_archives_go_to_the_stores_that_spark_names():
    named = {"s3a://bucket/a": "s3://bucket/a", "file:/tmp/a": "file:///tmp/a", "hdfs://host/a": "hdfs://host/a"}
    assert {path: store_uri(path) for path in named} == named


def test_words_of_many_texts_are_encoded_once():
    """Texts of several megabytes ask for each of their words once, whatever white space lies between."""
    words = [f"w{i}" for i in range(200)] + ["a\x1cb", "\xa0", "\u6587"]
    rng, asked = random.Random(5), []
    texts = ["", " \n"] + ["".join(w + rng.choice(" \t\x0b\r\n") for w in rng.choices(words, k=1000)) for _ in range(700)]

    def results_of(different):
        asked.extend(filter(None, different))
        return [word.encode() for word in different]

    found = dict.fromkeys(range(len(texts)), b"")
    for number, ids in ids_of_texts((text.encode() for text in texts), results_of):
        found[number] += ids
    assert sum(map(len, texts)) > 2 << 20
    assert list(found.values()) == [b"".join(re.split(rb"[\x20\x09-\x0D]+", text.encode())) for text in texts]
    assert sorted(asked) == sorted(words)
