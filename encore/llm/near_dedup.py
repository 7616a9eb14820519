"""Near-duplicate texts by an exact n-gram Jaccard join over parity sketches.

A text is the set of its distinct word shingles.  The hash of each shingle is
XORed into one 64-bit block of a sketch, so two sketches differ in at most as
many blocks as the sets differ in shingles.  Texts of similar size may differ
in ``d`` shingles at most and still be similar enough, so of ``d + 1 + x``
blocks at least ``x + 1`` hold the same shingles in both.  Ordered by content,
the highest of those is never among the ``x`` lowest blocks of either text.
Each text is therefore joined on its other ``d + 1`` blocks, within bands of
set size, and no similar pair is missed.  The order puts blocks low that are
empty or hold only widespread shingles, which would tie unrelated texts.

Sharing a block only makes texts candidates.  Groups of connected candidates
are then verified with exact set comparisons, starting from one text and
following its links, so large groups of copies need few comparisons.  A group
too large for one task is dealt over cells that all hold its best connected
text.  Only texts that are not linked with that one are then compared with the
whole group, again in cells, so each pair that matters meets in some task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import RangeHash, mix, sorted_groups, text_buffer, text_slices, words
from encore.llm.tables import read_table, saved
from encore.operators.graph import connected_components

BAND = 1.6
CELL_SHINGLES = 200_000
SAMPLE_TEXTS = 20_000
SAMPLE_REPEATS = 4
COMMON_SHINGLES = 200_000
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def shingle_sets(column: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: ``size`` words each, all words for a shorter text, A-Z in lower case."""
    data, ends = text_buffer(column)
    data = LOWER[data]
    start, end, text = words(data, ends)
    word = RangeHash(data)(start, end)
    firsts = np.searchsorted(text, np.arange(len(column) + 1))
    shingle = word.copy()
    for k in range(1, min(size, len(text))):
        # words of the next text are left out, so what is left of a short text is hashed as it is
        same = text[k:] == text[: len(text) - k]
        shingle[: len(same)][same] = mix(shingle[: len(same)][same] + np.uint64(k)) ^ word[k:][same]
    shingle = mix(shingle)
    return [np.unique(shingle[a : max(b - size + 1, a + 1)]) if b > a else shingle[:0] for a, b in zip(firsts, firsts[1:])]


def _band(size: int) -> tuple[int, int]:
    """Number and largest set size of the band that holds ``size``."""
    number, top = 0, 1
    while top < size:
        number, top = number + 1, max(top + 1, int(top * BAND))
    return number, top


def block_keys(shingles: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Join keys of a sorted shingle set: sets with at least ``percent`` % Jaccard similarity share one.

    The larger set of a pair uses its own band; so a set also takes part in
    the bands above it that a partner may lie in.  ``common`` (sorted) lists
    widespread shingles; any list gives right results.
    """
    keys, size = [], len(shingles)
    number, top = _band(size)
    rare = np.ones(size, np.int64)
    if len(common):
        rare -= common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] == shingles
    hashes, high = mix(shingles), shingles >> np.uint64(32)
    while True:
        needed = 2 * top * (100 - percent) // (100 + percent) + 1
        blocks = needed + needed // 2 + 2
        place = ((high * np.uint64(blocks)) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        key, weight = np.zeros(blocks, np.uint64), np.zeros(blocks, np.uint64)
        key[place[first]] = np.bitwise_xor.reduceat(hashes, first)
        weight[place[first]] = np.add.reduceat(rare, first)
        key = mix(key ^ mix(np.arange(blocks, dtype=np.uint64) + np.uint64(number << 32)))
        order = np.argsort((weight << np.uint64(40)) | (key >> np.uint64(24)))
        keys.append(key[order[-needed:]])
        if top * percent >= size * 100:
            return np.concatenate(keys)
        number, top = number + 1, max(top + 1, int(top * BAND))


def common_shingles(rows: DataFrame, size: int) -> np.ndarray:
    """Shingles found in several of about ``SAMPLE_TEXTS`` texts, the most frequent ``COMMON_SHINGLES`` at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch.column("text"), size)])
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["shingle"])

    parts = max(1, rows.count() // SAMPLE_TEXTS)
    sample = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(parts)) == 0)
    counts = sample.select("text").mapInArrow(run, "shingle bigint").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
    found = counts.filter(F.col("n") >= SAMPLE_REPEATS).orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES)
    return np.sort(found.select("shingle").toArrow().column(0).to_numpy().view(np.uint64))


def _marks(size: int):
    """Number and a 128-bit sum of the shingles of each text; equal for equal sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            marks = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(marks, pa.binary()), pa.array([len(s) for s in sets], pa.int64())],
                ["doc_id", "mark", "n_shingles"])

    return run


def _firsts(key: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows with the smallest node of each key, and for every row the smallest node of its key."""
    order = np.lexsort((node, key))
    first = np.ones(len(key), bool)
    first[1:] = key[order][1:] != key[order][:-1]
    smallest = np.empty_like(node)
    smallest[order] = node[order][first][np.cumsum(first) - 1]
    return order[first], smallest


def _edges(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    return np.unique(np.stack([u, v], 1)[u != v], axis=0) if len(u) else np.zeros((0, 2), np.int64)


def _block_rows(size: int, percent: int, common: np.ndarray):
    """One row for each join key of a batch of texts, and ties (with ``v``) between texts that share a key in the batch.

    So a key that very many texts share leaves a task as few rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            keys = [block_keys(s, percent, common) if len(s) else s for s in shingle_sets(batch.column("text"), size)]
            key = np.concatenate(keys).view(np.int64)
            node = np.repeat(batch.column("doc_id").to_numpy(), [len(k) for k in keys])
            rows, smallest = _firsts(key, node)
            ties = _edges(node, smallest)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([key[rows], ties[:, 0]])), pa.array(np.concatenate([node[rows], ties[:, 0]])),
                pa.array(np.concatenate([np.zeros(len(rows), np.int64), ties[:, 1]]), mask=np.arange(len(rows) + len(ties)) < len(rows)),
            ], ["key", "u", "v"])

    return run


def _tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """After the shuffle, sorted by key: ties to the first node of each key, which is carried over batches."""
    last_key = last_node = None
    for batch in batches:
        key, u = batch.column("key").to_numpy(), batch.column("u").to_numpy()
        given = batch.column("v").is_valid().to_numpy(zero_copy_only=False)
        ties = [_edges(u[given], batch.column("v").fill_null(0).to_numpy()[given])]
        key, u = key[~given], u[~given]
        if len(key):
            first = np.ones(len(key), bool)
            first[1:] = key[1:] != key[:-1]
            firsts = u[first]
            if key[0] == last_key:
                firsts[0] = last_node
            ties.append(_edges(u, firsts[np.cumsum(first) - 1]))
            last_key, last_node = key[-1], firsts[-1]
        found = np.concatenate(ties)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["u", "v"])


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each shingle set, where sets with at least ``percent`` % similarity are linked."""
    sizes = np.array([len(s) for s in sets])
    _, values = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    whole, present = values, np.zeros(int(values.max()) + 1, bool)
    group = np.full(len(sets), -1)
    for seed in range(len(sets)):
        if group[seed] >= 0:
            continue
        group[seed], queue = seed, [seed]
        while queue and (group < 0).any():
            i = queue.pop()
            own = whole[bounds[i] : bounds[i + 1]]
            present[own] = True
            shared = np.bincount(owner[present[values]], minlength=len(sets))
            present[own] = False
            found = np.flatnonzero((group < 0) & (100 * shared >= percent * (sizes + sizes[i] - shared)))
            if len(found):
                group[found] = seed
                queue.extend(found.tolist())
                left = group[owner] < 0
                owner, values = owner[left], values[left]
    return group


def _verify(size: int, percent: int):
    """Links within each cell: every text with the smallest node it reaches there, and whether it stays apart from the hub."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in sorted_groups(batches, "cell", 200):
            sets = [s for part in text_slices(table.to_batches(), "text") for s in shingle_sets(part.column("text"), size)]
            cell, node = table.column("cell").to_numpy(), table.column("node").to_numpy()
            hub = table.column("hub").to_numpy()
            smallest, apart = np.empty_like(node), np.empty(len(node), bool)
            cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            for a, b in zip(cuts, cuts[1:]):
                group = linked_groups(sets[a:b], percent)
                smallest[a:b] = node[a:b][group]
                apart[a:b] = ~np.isin(group, group[hub[a:b]])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(smallest), pa.array(apart)], ["node", "component", "apart"])

    return run


def _spread(part: str, parts: str) -> Column:
    """The one of ``parts`` parts that a node falls in."""
    return F.pmod(F.xxhash64("node", F.lit(part)), F.col(parts))


def _all(parts: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(parts) - 1)


def verified_links(rows: DataFrame, members: DataFrame, size: int, percent: int, cell: int = CELL_SHINGLES) -> DataFrame:
    """Edges (u, v) that connect exactly the similar texts of each candidate group.

    ``members``: candidates (the group), node, n_shingles, ties (how many
    candidates it was found with).  A cell holds about ``cell`` shingles, or
    twice that in the second step.
    """
    groups = saved(members.groupBy("candidates").agg(
        F.ceil(F.sum("n_shingles") / cell).alias("columns"), F.max_by("node", F.struct("ties", "node")).alias("best")), "groups")
    placed = members.join(groups, "candidates").withColumn("hub", F.col("node") == F.col("best"))

    def verify(cells: DataFrame, name: str) -> DataFrame:
        cells = saved(cells, f"{name}-cells")
        # few texts are in a cell; the others are left out before texts move
        wanted = saved(cells.select(F.col("node").alias("doc_id")).distinct(), f"{name}-texts")
        texts = cells.join(rows.join(wanted, "doc_id", "left_semi"), F.col("doc_id") == F.col("node")).select(
            "cell", "node", "hub", "text")
        return saved(texts.repartition("cell").sortWithinPartitions("cell", "node").mapInArrow(
            _verify(size, percent), "node bigint, component bigint, apart boolean"), name)

    column = F.explode(F.when(F.col("hub"), _all("columns")).otherwise(F.array(_spread("column", "columns"))))
    first = verify(placed.select("candidates", "node", "hub", column.alias("column")).select(
        F.xxhash64("candidates", "column").alias("cell"), "node", "hub"), "links")

    split = placed.filter("columns > 1")
    apart = first.filter("apart").select("node").distinct().withColumn("apart", F.lit(True))
    split = saved(split.join(apart, "node", "left").select(
        "candidates", "node", "hub", "n_shingles", "columns", F.coalesce("apart", F.lit(False)).alias("apart")), "split-groups")
    blocks = saved(split.filter("apart").groupBy("candidates").agg(
        F.ceil(F.sum("n_shingles") / cell).alias("blocks")), "split-blocks")
    split = split.join(blocks, "candidates")
    down = split.select("candidates", "node", "hub", _spread("column", "columns").alias("column"), F.explode(_all("blocks")).alias("block"))
    across = split.filter("apart").select(
        "candidates", "node", "hub", F.explode(_all("columns")).alias("column"), _spread("block", "blocks").alias("block"))
    second = verify(down.unionByName(across).select(
        F.xxhash64("candidates", "column", "block").alias("cell"), "node", "hub").distinct(), "links-across")
    return first.unionByName(second).select(F.col("node").alias("u"), F.col("component").alias("v"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, cell: int = CELL_SHINGLES) -> DataFrame:
    """Groups of texts linked by Jaccard similarity of at least ``percent`` % of their ``size``-word shingles.

    Returns doc_id, n_shingles and component_id for each row of ``docs``
    (doc_id, text): the smallest doc_id reachable by links.  A text without
    words, or null, has no shingles and no links: its component is itself.
    Rows that share an id are one document.  A row without id has no component.
    Groups with more than ``cell`` shingles are verified in several tasks.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    marks = saved(rows.mapInArrow(_marks(size), "doc_id bigint, mark binary, n_shingles bigint"), "shingle-marks")
    # texts with the same set are one node: the smallest doc_id
    nodes = saved(marks.filter("n_shingles > 0 and doc_id is not null").groupBy("mark", "n_shingles").agg(
        F.min("doc_id").alias("node")), "nodes")
    keyed = rows.filter("doc_id is not null").mapInArrow(
        _block_rows(size, percent, common_shingles(rows, size)), "key bigint, u bigint, v bigint")
    ties = keyed.repartition("key").sortWithinPartitions("key", "u").mapInArrow(_tie, "u bigint, v bigint").distinct()
    copies = marks.join(nodes, ["mark", "n_shingles"]).filter("doc_id != node").groupBy("doc_id").agg(F.min("node").alias("node"))
    for end in ("u", "v"):
        ties = ties.join(copies.select(F.col("doc_id").alias(end), F.col("node").alias(f"{end}_node")), end, "left")
    ties = ties.select(F.coalesce("u_node", "u").alias("u"), F.coalesce("v_node", "v").alias("v"))
    ties = saved(ties.filter("u != v"), "ties")
    found = ties.groupBy(F.col("v").alias("node")).agg(F.count(F.lit(1)).alias("ties"))
    members = saved(connected_components(ties).select("node", F.col("component").alias("candidates")).join(
        nodes.groupBy("node").agg(F.max("n_shingles").alias("n_shingles")), "node").join(found, "node", "left").select(
        "candidates", "node", "n_shingles", F.coalesce("ties", F.lit(0)).alias("ties")), "candidates")
    links = connected_components(verified_links(rows, members, size, percent, cell))
    linked = nodes.select("mark", "n_shingles", "node").join(links, "node", "left").select(
        "mark", "n_shingles", F.coalesce("component", "node").alias("component"))
    placed = marks.join(linked, ["mark", "n_shingles"], "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return placed.select("doc_id", "n_shingles", own.alias("component_id"))


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group of near-duplicates: the one with the smallest doc_id.

    The dropped ids are written first: Spark then knows their size, and sends
    them to the texts instead of moving every text.
    """
    dropped = saved(near_duplicates(docs, size, percent).filter("component_id < doc_id").select("doc_id").distinct(), "dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Texts of the whole ``documents`` table linked by 90 % similarity of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), 3, 90)
