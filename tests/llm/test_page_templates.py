"""Near-duplicates among many texts that share a template and little else.

All texts are made up for the tests.
"""

import random

import numpy as np
import pytest

from salesmart.llm import near_duplicates as near


def _pages(count, seed=6):
    """Pages of 240 words, of which 150 are the same; every tenth is a near copy of the one before."""
    rng = random.Random(seed)
    template = [f"menu{i}" for i in range(150)]
    own, pages = [], []
    for i in range(count):
        if i % 10 != 9:
            own = [f"w{rng.randrange(10**9)}" for _ in range(90)]
        else:
            own = [*own[:-3], "changed", "at", "last"]
        pages.append(" ".join(template + own))
    order = list(range(count))
    rng.shuffle(order)
    return {order[i]: page for i, page in enumerate(pages)}, [order[i - 1 : i + 1] for i in range(9, count, 10)]


@pytest.mark.parametrize("count", [200, 800])
def test_pages_of_one_template_are_compared_a_few_times_each(spark, monkeypatch, count):
    monkeypatch.setattr(near, "CELL_TEXTS", 20)
    confirmed, copies = near._confirmed_links, []

    def counted(texts, members, percent):
        copies.append(members.count())
        return confirmed(texts, members, percent)

    monkeypatch.setattr(near, "_confirmed_links", counted)
    pages, pairs = _pages(count)
    found = near.near_duplicates(spark.createDataFrame(list(pages.items()), "doc_id long, text string"))
    least = {i: i for i in pages} | {i: min(pair) for pair in pairs for i in pair}
    assert {r.doc_id: r.component_id for r in found.collect()} == least
    assert len(copies) == 2 and sum(copies) < 4 * count


def test_similar_sets_share_one_of_their_rarest_members():
    rng = np.random.default_rng(3)
    common = np.arange(0, 400, 3)
    seen = rng.integers(1, 5, len(common))
    for _ in range(2000):
        base = np.unique(rng.integers(0, 400, rng.integers(1, 40)))
        other = np.unique(np.append(base[rng.random(len(base)) < 0.9], rng.integers(0, 400, rng.integers(0, 4))))
        shared = len(np.intersect1d(base, other))
        if 100 * shared >= 80 * (len(base) + len(other) - shared):
            assert np.intersect1d(*(near.rarest(s, common, seen, 80) for s in (base, other))).size
    assert set(near.rarest(np.arange(10), np.arange(5), np.ones(5), 80)) == {5, 6, 7}
