"""Groups of near-duplicate texts: MinHash, banding, and confirmation on whole shingle sets.

1. Each text gets minima of universal hashes over its shingles, cut into bands of four.
   Texts with equal shingle sets go on as one.
2. Texts that agree in a band and whose signatures are similar are linked loosely.
   Each bucket keeps only representatives to compare with, so neither memory nor
   output grows with the square of a bucket.  This runs on each stored partition
   first, so a hot bucket sends only its representatives over the network.
3. The loose links' components hold all true links.  Inside them the full shingle sets
   are compared, and the confirmed links give the final components.

There are as many bands as the least similarity asked for needs: a pair just at it shares
no band with a probability of at most 1 in 100,000, and much less above.

Components larger than a task should hold are split into cells; texts that do not join
the main part of their component are then compared with every cell.  Where these are
many, as among pages that share a template and little else, the component is first taken
apart: similar texts also share one of their rarest shingles, and unrelated pages do not.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.exact_duplicates import text_slices
from salesmart.llm.shingles import mixed, shingle_groups, shingle_sets
from salesmart.sources.store import cut_lineage

BAND_ROWS = 4
#: Probability with which a pair just at the least similarity may share no band.
MISSED = 1e-5
#: Minima that signatures keep for comparisons; there are at least so many.
COMPARED = 64
_BAND_FACTORS = np.random.default_rng(3).integers(1, 1 << 63, (BAND_ROWS, 1), np.uint64) | np.uint64(1)

#: Equal minima from which texts count as alike for a bucket, and by how many fewer than
#: expected at the least similarity they are loosely linked: the error of 64 minima.
ALIKE, SLACK = 59, 19
#: Texts and shingles of a component that one task compares at most.
CELL_TEXTS, CELL_SHINGLES = 1000, 2_000_000
#: Expected number of texts of a split component that all its cells share.
HUBS = 16

#: Texts of a crowded component from which common shingles are learnt, and the share of
#: them that holds a common shingle.  They only decide how finely components come apart.
LEARNT_FROM, COMMON = 1000, 0.05

#: Stands for a null id, which thus is the smallest: texts without an id are always kept.
NO_ID = -(1 << 63)

SIGNATURES = "doc_id long, n_shingles long, set_hash long, set_hash2 long, bands array<long>, signature binary"


def bands_needed(percent: int) -> int:
    """Bands of which a pair of ``percent`` percent similarity shares one almost surely."""
    shared = (percent / 100) ** BAND_ROWS
    needed = math.ceil(math.log(MISSED) / math.log1p(-shared)) if shared < 1 else 1
    return max(COMPARED // BAND_ROWS, needed)


def minima(shingles: np.ndarray, starts: np.ndarray, hashes: int) -> np.ndarray:
    """Minima of universal hashes over the shingles of each text: (texts, hashes)."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = np.random.default_rng(4).integers(0, 1 << 32, (hashes, 2), np.uint32)
    columns = [np.minimum.reduceat(values * (a | np.uint32(1)) + b, starts) for a, b in factors]
    return np.stack(columns, axis=1)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band of each signature."""
    bands = signatures.astype(np.uint64).reshape(len(signatures), -1, BAND_ROWS)
    return mixed((bands @ _BAND_FACTORS)[:, :, 0] + np.arange(bands.shape[1], dtype=np.uint64)).view(np.int64)


def _signatures(batches: Iterator[pa.RecordBatch], hashes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_slices(batch.column("text"))
        ids, done = batch.column("doc_id"), 0
        for shingles, sizes in shingle_groups(data, np.array(offsets)):
            own, done = ids.slice(done, len(sizes)), done + len(sizes)
            ends = np.cumsum(sizes)
            sets = [np.unique(shingles[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())]
            some = np.flatnonzero(sizes)
            bands, signatures = [None] * len(sizes), [None] * len(sizes)
            if len(some):
                found = minima(shingles, (ends - sizes)[some], hashes)
                small = found[:, :COMPARED]
                small = ((small ^ (small >> np.uint32(16))) & np.uint32(255)).astype(np.uint8)
                for i, keys, row in zip(some.tolist(), band_keys(found), small):
                    bands[i], signatures[i] = keys, row.tobytes()
            sums = [s.sum(dtype=np.uint64) for s in sets]
            sums2 = [mixed(s).sum(dtype=np.uint64) for s in sets]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": own,
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_hash": pa.array(np.array(sums, np.uint64).view(np.int64)),
                    "set_hash2": pa.array(np.array(sums2, np.uint64).view(np.int64)),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                    "signature": pa.array(signatures, pa.binary()),
                }
            )


class _Bucket:
    """Representatives of the texts seen in one bucket, and the loose groups they form."""

    def __init__(self, key: int, linked: int):
        self.key, self.linked, self.ids, self.group = key, linked, [], []
        self.rows = np.empty((4, COMPARED), np.uint8)

    def add(self, doc_id: int, row: np.ndarray) -> tuple[list[int], bool]:
        """Representatives to link ``doc_id`` with, and whether it becomes one itself.

        A text much like a representative does not.  Any other is linked with one
        representative of each group that it is near to.
        """
        count = len(self.ids)
        equal = np.count_nonzero(self.rows[:count] == row, axis=1) if count else np.empty(0, int)
        if count and equal[best := int(equal.argmax())] >= ALIKE:
            return [self.ids[best]], False
        near = {self.group[i]: self.ids[i] for i in np.flatnonzero(equal >= self.linked)[::-1].tolist()}
        if near:
            self.group = [doc_id if g in near else g for g in self.group]
        if count == len(self.rows):
            self.rows = np.concatenate([self.rows, np.empty_like(self.rows)])
        self.rows[count] = row
        self.ids.append(doc_id)
        self.group.append(doc_id)
        return list(near.values()), True


def _link_buckets(batches: Iterator[pa.RecordBatch], linked: int) -> Iterator[pa.RecordBatch]:
    """Loose links of at least ``linked`` equal minima within buckets, from rows sorted by bucket and id.

    Texts are thus linked with small ids, mostly the same ones in all buckets, and the
    search for components starts from few links that are almost stars.

    Rows that already are links pass through.  Representatives are passed on as well, so
    that the same function joins what several partitions know of a bucket.
    """
    bucket = None
    for batch in batches:
        keys = batch.column("bucket").to_numpy()
        ids = batch.column("doc_id").to_numpy()
        is_row = np.asarray(batch.column("linked").is_null())
        again = np.zeros(len(keys), bool)
        again[1:] = keys[1:] == keys[:-1]
        alone = ~again
        alone[:-1] &= ~again[1:]
        if len(keys):
            alone[-1] = False  # its bucket may go on in the next batch
            alone[0] &= bucket is None or keys[0] != bucket.key
        keep = np.ones(len(keys), bool)
        links: list[tuple[int, int]] = []
        signatures = batch.column("signature")
        for i in np.flatnonzero(~alone & is_row).tolist():
            if bucket is None or bucket.key != keys[i]:
                bucket = _Bucket(int(keys[i]), linked)
            near, keep[i] = bucket.add(int(ids[i]), np.frombuffer(signatures[i].as_buffer(), np.uint8))
            links += [(int(ids[i]), other) for other in near]
        yield batch.filter(pa.array(keep))
        if links:
            a, b = np.array(links, np.int64).T
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": pa.array(mixed(a.view(np.uint64)).view(np.int64)),
                    "doc_id": pa.array(a),
                    "signature": pa.nulls(len(a), pa.binary()),
                    "linked": pa.array(b),
                }
            )


def _loose_links(signatures: DataFrame, percent: int) -> DataFrame:
    link = partial(_link_buckets, linked=COMPARED * percent // 100 - SLACK)
    rows = signatures.select(
        F.explode("bands").alias("bucket"), "doc_id", "signature", F.lit(None).cast("long").alias("linked")
    )
    schema = rows.schema
    local = rows.sortWithinPartitions("bucket", "doc_id").mapInArrow(link, schema)
    return (
        local.repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id")
        .mapInArrow(link, schema)
        .where("linked IS NOT NULL AND doc_id != linked")
        .select(F.col("doc_id").alias("a"), F.col("linked").alias("b"))
        .distinct()
    )


def confirmed_stars(ids: list[int], sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links of each text with the smallest id it is connected with, over confirmed links.

    A text is compared with all others at once through the texts that hold its shingles.
    Texts already connected with a common one need no comparison with each other; the
    others are compared with everything, so no link between parts is missed.  The common
    text is the first one until the largest part shows; texts skipped for the first one
    that lie outside that part are then compared after all.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    parent = list(range(count))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    _, number = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), sizes)[np.argsort(number, kind="stable")]
    after = np.cumsum(np.bincount(number))
    own = np.split(number, np.cumsum(sizes)[:-1])

    def compare(i: int) -> None:
        ends = after[own[i]]
        starts = np.where(own[i] > 0, after[own[i] - 1], 0)
        held = ends - starts
        places = np.arange(held.sum()) + np.repeat(starts - np.cumsum(held) + held, held)
        shared = np.bincount(owner[places], minlength=count)
        for j in np.flatnonzero(100 * shared >= percent * (sizes + sizes[i] - shared)).tolist():
            low, high = sorted((root(i), root(j)))
            parent[high] = low

    common, skipped = 0, []
    for i in range(count):
        if i == 8:  # the largest part so far
            roots = [root(j) for j in range(count)]
            common = max(set(roots), key=roots.count)
            for j in skipped:
                if root(j) != root(common):
                    compare(j)
        if i and root(i) == root(common):
            skipped.append(i)
        else:
            compare(i)
    least: dict[int, int] = {}
    for i, doc_id in enumerate(ids):
        least[root(i)] = min(doc_id, least.get(root(i), doc_id))
    return [(doc_id, low) for i, doc_id in enumerate(ids) if (low := least[root(i)]) != doc_id]


def _confirm(percent: int):
    """Task function: confirmed links from the texts of cells, which arrive sorted by cell."""

    def links(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        found = confirmed_stars(ids, sets, percent) if len(ids) > 1 else []
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, ids, sets = None, [], []
        for batch in batches:
            data, offsets = text_slices(batch.column("text"))
            keys = zip(*(batch.column(c).to_pylist() for c in ("part", "cell", "chunk")))
            for key, doc_id, own in zip(
                keys, batch.column("doc_id").to_pylist(), shingle_sets(data, np.array(offsets))
            ):
                if key != cell:
                    if len(ids) > 1:
                        yield links(ids, sets)
                    cell, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(own)
        yield links(ids, sets)

    return run


def _confirmed_links(texts: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Confirmed links within the cells of ``members (doc_id, part, cell, chunk)``."""
    return cut_lineage(
        texts.join(members, "doc_id")
        .repartition("part", "cell", "chunk")
        .sortWithinPartitions("part", "cell", "chunk")
        .mapInArrow(_confirm(percent), "a long, b long")
    )


def _with_cells(sized: DataFrame) -> DataFrame:
    """Deal the texts of each ``part`` to as many ``cells`` as its size needs; ``own`` is a text's cell."""
    parts = sized.groupBy("part").agg(
        F.count("*").alias("texts"),
        F.ceil(
            F.greatest(F.count("*") / F.lit(CELL_TEXTS), F.sum("n_shingles") / F.lit(CELL_SHINGLES))
        ).alias("cells"),
    )
    return cut_lineage(
        sized.join(parts, "part").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("cells")))
    )


def rarest(shingles: np.ndarray, common: np.ndarray, seen: np.ndarray, percent: int) -> np.ndarray:
    """The rarest of a set's shingles, so many that each set similar by ``percent`` shares one of its own.

    ``common`` is sorted and ``seen`` says how often each of them was seen; all others are
    rarer.  Any such order will do, as long as all sets use the same.
    """
    count = np.zeros(len(shingles), np.int64)
    if len(common):
        at = np.minimum(np.searchsorted(common, shingles), len(common) - 1)
        count = np.where(common[at] == shingles, seen[at], 0)
    needed = len(shingles) + (-percent * len(shingles)) // 100 + 1
    return shingles[np.lexsort((shingles, count))[:needed]]


def _rarest_shingles(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each text; rows without an id bring the common ones of their part."""
    none = np.empty(0, np.int64)
    part, common, seen = None, none, none
    for batch in batches:
        data, offsets = text_slices(batch.column("text"))
        parts, ids = batch.column("part").to_pylist(), batch.column("doc_id").to_pylist()
        found = [none]
        for i, own in enumerate(shingle_sets(data, np.array(offsets))):
            if parts[i] != part:
                part, common, seen = parts[i], none, none
            if ids[i] is None:
                common, seen = (batch.column(c)[i].values.to_numpy() for c in ("common", "seen"))
                order = np.argsort(common)
                common, seen = common[order], seen[order]
            found.append(rarest(own.view(np.int64), common, seen, percent))
        sizes = [len(x) for x in found[1:]]
        places = pa.array(np.repeat(np.arange(len(ids)), sizes))
        yield pa.RecordBatch.from_pydict(
            {
                "part": batch.column("part").take(places),
                "doc_id": batch.column("doc_id").take(places),
                "shingle": pa.array(np.concatenate(found)),
            }
        )


def _finer_parts(texts: DataFrame, crowded: DataFrame, percent: int) -> DataFrame:
    """``node, component``: the parts of ``crowded`` taken apart, without separating similar texts.

    Texts that share one of their rarest shingles stay together.  Each is linked with the
    first text that has the shingle, so links grow with the texts, not with their pairs.
    """
    rows = "part long, doc_id long, shingle long"
    members = texts.join(crowded.select("doc_id", "part", "own", "texts"), "doc_id")
    no_list = F.lit(None).cast("array<long>")
    plain = members.select("part", "own", "doc_id", "text", no_list.alias("common"), no_list.alias("seen"))
    learnt = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("texts")) < LEARNT_FROM
    common = (
        members.where(learnt)
        .select(*plain.columns[:4])
        .mapInArrow(partial(_rarest_shingles, percent=0), rows)
        .groupBy("part", "shingle")
        .count()
        .where(F.col("count") >= COMMON * LEARNT_FROM)
        .groupBy("part")
        .agg(F.collect_list(F.struct("shingle", "count")).alias("known"))
    )
    lists = crowded.select("part", "own").distinct().join(common, "part")
    lists = lists.select(
        "part", "own", F.lit(None).cast("long"), F.lit(""), F.col("known.shingle"), F.col("known.count")
    )
    shared = cut_lineage(
        plain.union(lists)
        .repartition("part", "own")
        .sortWithinPartitions("part", "own", F.col("doc_id").asc_nulls_first())
        .mapInArrow(partial(_rarest_shingles, percent=percent), rows)
    )
    first = shared.groupBy("part", "shingle").agg(F.min("doc_id").alias("b"), F.count("*").alias("texts"))
    links = shared.join(first.where("texts > 1"), ["part", "shingle"]).select(F.col("doc_id").alias("a"), "b")
    return connected_components(links.distinct())


def _with_stragglers(split: DataFrame) -> DataFrame:
    """Mark the texts outside the largest confirmed part of their component as stragglers.

    ``chunks`` says into how many groups they are dealt; components without any are left out.
    """
    sizes = split.groupBy("part", "joined").count()
    main = sizes.groupBy("part").agg(F.max(F.struct("count", "joined")).alias("main"))
    main = main.select("part", F.col("main.joined").alias("main"))
    marked = split.join(main, "part").withColumn("straggler", F.col("joined") != F.col("main"))
    chunks = marked.where("straggler").groupBy("part").agg(F.ceil(F.count("*") / CELL_TEXTS).alias("chunks"))
    return marked.join(chunks, "part")


def _links_across_cells(texts: DataFrame, members: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between cells of split components.

    Each straggler is compared with all cells; the cells are copied once per chunk of
    stragglers.  Components with several chunks are taken apart before.
    """
    parts = connected_components(links)
    split = members.where("cells > 1").join(parts, F.col("doc_id") == F.col("node"), "left")
    columns = ["doc_id", "n_shingles", "part", "texts", "own", "cells", "joined"]
    split = cut_lineage(split.withColumn("joined", F.coalesce("component", "doc_id")).select(*columns))
    dealt = _with_stragglers(split)
    crowded = cut_lineage(dealt.where("chunks > 1").select(*columns))
    if not crowded.isEmpty():
        finer = crowded.join(_finer_parts(texts, crowded, percent), F.col("doc_id") == F.col("node"))
        finer = _with_cells(finer.select("doc_id", "n_shingles", F.col("component").alias("part"), "joined"))
        dealt = dealt.where("chunks = 1").unionByName(_with_stragglers(finer))
    every = dealt.select(
        "doc_id", "part", F.col("own").alias("cell"), F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk")
    )
    stragglers = dealt.where("straggler").select(
        "doc_id",
        "part",
        F.explode(F.expr("sequence(0, cells - 1)")).alias("cell"),
        F.pmod(F.xxhash64("doc_id"), F.col("chunks")).alias("chunk"),
    )
    return _confirmed_links(texts, every.union(stragglers).distinct(), percent)


def near_duplicates(
    documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_percent: int = 80
) -> DataFrame:
    """The near-duplicate component of every document, one row per input row.

    Columns: ``doc_id, n_shingles, component_id, kept``.  Two texts are linked if they
    share at least ``min_percent`` percent of the union of their sets of five-word
    shingles (A-Z lower-cased).  ``component_id`` is the smallest id that links lead to,
    and that document is ``kept``.

    Texts without words, and null texts, have no shingles and are linked with nothing;
    a text of fewer than five words is one shingle.  Rows that share an id are one node
    of the graph, also those whose id is null, the smallest id.  Other columns are ignored; an empty table gives an empty result.
    """
    texts = documents.select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    signatures = cut_lineage(
        texts.mapInArrow(partial(_signatures, hashes=BAND_ROWS * bands_needed(min_percent)), SIGNATURES)
    )
    same_set = ["n_shingles", "set_hash", "set_hash2"]
    copies = signatures.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("first_id"))
    copies = cut_lineage(copies)
    firsts = copies.select(F.col("first_id").alias("doc_id"), "n_shingles")
    distinct = signatures.join(firsts, ["doc_id", "n_shingles"], "left_semi")

    loose = connected_components(_loose_links(distinct.select("doc_id", "bands", "signature"), min_percent))
    sized = firsts.join(loose, F.col("doc_id") == F.col("node")).select(
        "doc_id", "n_shingles", F.col("component").alias("part")
    )
    members = _with_cells(sized)
    is_hub = (F.col("cells") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("texts")) < HUBS)
    cells = F.when(is_hub, F.expr("sequence(0, cells - 1)")).otherwise(F.array("own"))
    first_round = members.select("doc_id", "part", F.explode(cells).alias("cell"), F.lit(0).alias("chunk"))
    links = _confirmed_links(texts, first_round, min_percent)
    if not members.where("cells > 1").isEmpty():
        links = links.union(_links_across_cells(texts, members, links, min_percent))

    found = connected_components(links)
    components = copies.join(found, F.col("first_id") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "doc_id")
    return signatures.join(components, same_set, "left").select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"),
        "n_shingles",
        F.nullif(component, F.lit(NO_ID)).alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )
