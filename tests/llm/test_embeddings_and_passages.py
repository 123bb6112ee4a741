"""Whitening, clustering and repeated passages against plain Python, odd rows included.

All vectors and texts are made up for the tests.
"""

import hashlib
import random

import numpy as np
import pytest

from salesmart.llm import repeated_passages
from salesmart.llm.clustering import cluster_vectors
from salesmart.llm.repeated_passages import remove_repeated_passages
from salesmart.llm.suffix_index import NO_OWNER, PassageIndex
from salesmart.llm.whitening import whiten

#: Columns that the operators use inside; a table may have them already.
VECTORS = "vec_id bigint, embedding array<float>, cluster string, distance string, x string, vector string, n string"
TEXTS = "doc_id bigint, text string, start string, anchor string, text_hash string, repeated string, passage string"
EXTRA = ("a", "b", "c", "d", "e")


def _vectors(width, count=60):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(0, 1 + np.arange(width) / width).astype(np.float32).tolist()) for i in range(count)]
    rows += [rows[3], (900, rows[5][1]), (None, rows[6][1])]  # a repeated row, a tie and a row without id
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] + [0.0] * (width - 1), [1.0] * (width + 1)]
    return rows, rows + [(1000 + i, vector) for i, vector in enumerate(odd)]


def test_whitening_matches_floating_point(spark):
    usable, rows = _vectors(5)
    got = whiten(spark.createDataFrame([(*r, *EXTRA) for r in rows], VECTORS), components=3).collect()
    x = np.floor(1024 * np.array([v for _, v in usable], np.float64)).astype(int)
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 3 * n
    assert sorted(r.deviation for r in got if r.component == 1) == sorted(
        sum(d * d for d in row) for row in (n * x - sums).tolist()
    )
    for k in range(3):
        expected = centred @ axes[:, k] / np.sqrt(values[k])
        own = sorted(r.whitened for r in got if r.component == k + 1)
        assert np.allclose(own, sorted(expected)) or np.allclose(own, sorted(-expected))
    assert [r.explained for r in got[:3]] == pytest.approx((values / values.sum())[:3].tolist())
    assert 0 <= got[0].identity_error < 1e-9


def test_whitening_without_variance_or_rows_is_empty(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "vec_id bigint, embedding array<float>")
    assert whiten(same).isEmpty()
    assert whiten(same.limit(0)).isEmpty()


def _clusters(usable, clusters, rounds):
    x = [[int(np.floor(256 * np.float64(np.float32(c)))) for c in v] for _, v in usable]
    drawn = [(hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for (i, _), v in zip(usable, x) if i is not None]
    centroids = [v for _, v in sorted(drawn)[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids))

    for _ in range(rounds):
        assigned = [nearest(v)[1] for v in x]
        for j in range(len(centroids)):
            if own := [v for v, k in zip(x, assigned) if k == j]:
                centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    found = [nearest(v) for v in x]
    total = sum(d for d, _ in found)
    return sorted(
        (
            -1 if i is None else i,
            j,
            distance,
            sum(d for d, k in found if k == j),
            total,
            hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest(),
        )
        for (i, _), (distance, j) in zip(usable, found)
    )


@pytest.mark.parametrize("clusters", [7, 500])
def test_clusters_match_plain_k_means(spark, clusters):
    usable, rows = _vectors(6)
    table = spark.createDataFrame([(*r, *EXTRA) for r in rows], VECTORS)
    got = cluster_vectors(table, dimensions=6, clusters=clusters, rounds=3).collect()
    assert sorted((-1 if r.vec_id is None else r.vec_id, *r[1:]) for r in got) == _clusters(usable, clusters, 3)


def test_clusters_of_an_empty_table_are_empty(spark):
    assert cluster_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).isEmpty()


def test_oversized_entries_are_an_error_not_a_wrong_sum(spark):
    table = spark.createDataFrame([(1, [1e9, 0.0]), (2, [0.0, 1.0])], "vec_id bigint, embedding array<double>")
    with pytest.raises(Exception, match="not supported"):
        whiten(table)


def _passages(rng, count):
    base = [rng.randint(1, 3) for _ in range(200)]
    words, owners, ends = [], [], []
    for _ in range(count):
        start = rng.randint(0, 80)
        own = base[start : start + rng.randint(0, 120)]
        if own:
            own[rng.randrange(len(own))] = rng.randint(1, 4)
        words += [*own, 0]
        owners += [rng.randint(0, 50)] * (len(own) + 1)
        ends.append(len(words) - 1)
    return np.array(words, np.uint64), np.array(owners, np.int64), np.array(ends)


@pytest.mark.parametrize("window", [2, 3, 8, 9, 50])
def test_index_finds_the_first_owner_of_each_window(window):
    rng = random.Random(window)
    for _ in range(20):
        words, owners, ends = _passages(rng, 8)
        index, first = PassageIndex(words, owners, window), {}
        for i in range(len(words) - window + 1):
            own = tuple(words[i : i + window])
            if 0 not in own:
                first[own] = min(first.get(own, NO_OWNER), owners[i])
        other, _, other_ends = _passages(rng, 5)  # texts that the index does not hold
        for searched, at in ((words, ends), (other, other_ends)):
            expected = [first.get(tuple(searched[i : i + window]), NO_OWNER) for i in range(len(searched))]
            assert index.earliest_owners(searched, at).tolist() == expected


def _texts():
    rng = random.Random(5)
    word = lambda: rng.choice("abcdefghijklmnop") + rng.choice("xyzXYZ")
    shared = [word() for _ in range(90)]
    texts = [None, "", " \t\n", "one", " ".join(shared[:49]), " ".join(shared[:50]), "same " * 200, "same " * 120]
    for i in range(40):
        before, after = ([word() for _ in range(rng.randint(0, 60))] for _ in range(2))
        own = list(shared)
        if i % 3 == 0:
            own[rng.randrange(90)] = "é　x"
        texts.append("\n".join([" ".join(before), " ".join(own), "\t".join(after)]))
    rows = [(100 - i, text) for i, text in enumerate(texts)]
    return rows + [rows[-1], (None, texts[-1]), (70, texts[9]), (70, "another text with the same id")]


def _without_repeats(rows, window):
    words = [(i, (text or "").encode().split()) for i, text in rows]
    first = {}
    for i, own in words:
        for at in range(len(own) - window + 1 if i is not None else 0):
            key = tuple(own[at : at + window])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, own in words:
        keep = [True] * len(own)
        for at in range(len(own) - window + 1 if i is not None else 0):
            if first[tuple(own[at : at + window])] < i:
                keep[at : at + window] = [False] * window
        kept = b" ".join(w for w, k in zip(own, keep) if k).decode()
        out.append((-1 if i is None else i, len(own), len(own) - sum(keep), kept))
    return sorted(out)


@pytest.mark.parametrize("passages, window", [(10_000, 50), (2, 50), (10_000, 5)])
def test_repeated_passages_match_all_windows(spark, monkeypatch, passages, window):
    """With two passages in a shard at most, most windows are compared one by one."""
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", passages)
    rows = _texts()
    got = remove_repeated_passages(spark.createDataFrame([(*r, *EXTRA) for r in rows], TEXTS), window=window)
    assert sorted((-1 if r[0] is None else r[0], *r[1:]) for r in got.collect()) == _without_repeats(rows, window)


def test_repeated_passages_of_an_empty_table(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).isEmpty()
