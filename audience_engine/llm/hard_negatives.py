"""Hard negatives for contrastive training, mined with exact scores from table lookups.

The method of the Four Russians: for every eight dimensions of an anchor a
table holds the sums of all 256 subsets of its components. Candidates lie in
bit planes: one bit of the component in eight dimensions makes a byte, which
picks the anchor's subset sum for that bit. Shifted by the bit's worth and
added up over planes and groups, the sums are the whole inner product, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from audience_engine.llm.batches import stored

GROUP = 8
CELL_ROWS = 4096
ANCHOR_ROWS = 64
#: One call scores at most so many anchors, more or less, against so many cells; fewer cells, if there would be too few calls to share.
PART_ROWS = 4096
SPAN_CELLS = 8
LEAST_CALLS = 64
BLOCK = "cell int, ids array<long>, labels array<long>, width int, norm double, planes array<binary>"


def bit_planes(values: np.ndarray) -> list[np.ndarray]:
    """Whole numbers (rows x dimensions) as planes of packed bytes (groups x rows), lowest bit first; the last plane holds the signs."""
    low, high = (int(values.min()), int(values.max())) if values.size else (0, 0)
    count = max(high.bit_length(), (-low - 1).bit_length() if low < 0 else 0) + 1
    return [np.packbits((values >> b & 1).astype(np.uint8), axis=1, bitorder="little").T for b in range(count)]


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For anchors (rows x dimensions), the sum of each subset of every eight dimensions: groups x 256 x rows."""
    groups = -(-anchors.shape[1] // GROUP)
    padded = np.zeros((len(anchors), groups * GROUP), anchors.dtype)
    padded[:, : anchors.shape[1]] = anchors
    parts = padded.reshape(len(anchors), groups, GROUP).transpose(1, 2, 0)
    sums = np.zeros((groups, 1 << GROUP, len(anchors)), anchors.dtype)
    for bit in range(GROUP):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit : bit + 1]
    return sums


def inner_products(sums: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """The inner product of each candidate (row) with each anchor (column)."""
    total = np.zeros((planes[0].shape[1], sums.shape[2]), sums.dtype)
    picked = np.empty_like(total)
    for bit, plane in enumerate(planes):
        worth = np.zeros_like(total)
        for table, picks in zip(sums, plane):
            worth += np.take(table, picks, axis=0, out=picked, mode="clip")
        total += -(worth << bit) if bit == len(planes) - 1 else worth << bit
    return total


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    place = np.arange(len(scores))
    if len(scores) > k:
        place = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    return place[np.lexsort((ids[place], -scores[place]))[:k]]


def candidate_blocks(vectors: DataFrame, cells: int) -> DataFrame:
    """Deal vectors to cells and store each cell's as bit planes."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = TaskContext.get().partitionId()
        for batch in batches:
            widths = batch.column("vector").value_lengths().to_numpy()
            flat, ends = batch.column("vector").flatten().to_numpy(), np.cumsum(widths)
            for width in np.unique(widths):
                mine = np.flatnonzero(widths == width)
                values = flat[(ends[mine] - width)[:, None] + np.arange(width)]
                norm = float(np.sqrt((values.astype(np.float64) ** 2).sum(1).max()))
                columns = [[cell], [batch.column("id").to_numpy()[mine]], [batch.column("label").to_numpy()[mine]], [int(width)], [norm], [[p.tobytes() for p in bit_planes(values)]]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.float64(), pa.list_(pa.binary())))], ["cell", "ids", "labels", "width", "norm", "planes"])

    return vectors.select("id", "label", "vector").repartition(cells).mapInArrow(pack, BLOCK)


def scored(blocks: DataFrame, anchors: DataFrame, cells: int, pick: Callable[[dict, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple]], schema: str) -> DataFrame:
    """Score all anchors against every block of candidates; ``pick`` chooses each anchor's rows from its scores.

    Anchors are dealt to parts and blocks to spans of cells. One call scores one
    part against one span, so what it holds is bounded whatever the tables' sizes.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    parts = max(1, -(-anchors.count() // PART_ROWS))
    width = min(SPAN_CELLS, max(1, cells * parts // LEAST_CALLS))
    spans = -(-cells // width)

    def score(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        widths = pc.list_value_length(wanted["vector"]).to_numpy()
        for size in np.unique(widths) if len(candidates) else []:
            near = candidates.filter(pc.equal(candidates["width"], int(size)))
            if not len(near):
                continue
            ids, labels = (pc.list_flatten(near[c]).to_numpy() for c in ("ids", "labels"))
            planes = [[np.frombuffer(p.as_buffer(), np.uint8).reshape(-1, len(i)) for p in row] for row, i in zip(near["planes"], near["ids"])]
            own = wanted.filter(pa.array(widths == size))
            vectors, about = pc.list_flatten(own["vector"]).to_numpy().reshape(len(own), size), own.drop_columns("vector").to_pylist()
            largest = pc.max(near["norm"]).as_py() * np.sqrt((vectors.astype(np.float64) ** 2).sum(1).max())
            if largest >= 2.0**63:
                raise ValueError("inner products of these vectors pass 64 bits")
            whole = vectors.astype(np.int32 if largest < 2.0**30 else np.int64)  # sums may wrap around on the way, the products are exact
            for begin in range(0, len(own), ANCHOR_ROWS):
                sums = subset_sums(whole[begin : begin + ANCHOR_ROWS])
                products = np.concatenate([inner_products(sums, p).T for p in planes], axis=1)
                found += [x for a, s in zip(about[begin : begin + ANCHOR_ROWS], products) for x in pick(a, s, ids, labels)]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names=names)

    def dealt(df: DataFrame) -> GroupedData:
        return df.repartition(spans * parts, "span", "part").groupBy("span", "part")

    left = blocks.select("*", F.floor(F.col("cell") / width).cast("int").alias("span"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = anchors.select("*", F.pmod(F.hash("id"), F.lit(parts)).alias("part"), F.explode(F.sequence(F.lit(0), F.lit(spans - 1))).alias("span"))
    return dealt(left).cogroup(dealt(right)).applyInArrow(score, schema)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, job: str = "hard_negatives") -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are clearly less alike.

    Both tables have ``id`` long, ``label`` long and ``vector`` array<long>,
    without nulls. Similar means a high inner product, ties go to the smaller
    id. An anchor's positives are its ``positives`` best other rows of the same
    label. A negative scores from ``least`` to ``most`` percent of the
    positive's score; the ``negatives`` best are returned with rank from 1. An
    anchor without positives, or a positive without negatives, gives no row.
    Only vectors of equal width meet. Rows with a repeated id count each as
    candidates; of anchors with one id, one is taken. Scores that could pass 64
    bits raise an error.

    Candidates are dealt to cells of ``CELL_ROWS`` rows, so there are more cells
    the more there are; the anchors visit every cell twice. What one task holds
    does not grow with the tables, the number of products does with their square.
    """
    cells = max(1, -(-vectors.count() // CELL_ROWS))
    blocks = stored(candidate_blocks(vectors, cells), job)
    asked = stored(anchors.select("id", "label", "vector").dropDuplicates(["id"]), job)

    def same_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["id"]))
        for i in own[best(scores[own], ids[own], positives)]:
            yield anchor["id"], ids[i], scores[i]

    def other_label(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple]:
        other = np.flatnonzero(labels != anchor["label"])
        for positive in anchor["near"]:
            low, high = -(-least * positive["score"] // 100), most * positive["score"] // 100
            fit = other[(scores[other] >= low) & (scores[other] <= high)]
            for i in fit[best(scores[fit], ids[fit], negatives)]:
                yield anchor["id"], positive["id"], positive["score"], ids[i], scores[i]

    def first(df: DataFrame, key: list[str], score: str, item: str, k: int) -> DataFrame:
        order = Window.partitionBy(*key).orderBy(F.desc(score), item)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = first(scored(blocks, asked, cells, same_label, "anchor_id long, id long, score long"), ["anchor_id"], "score", "id", positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("near"))  # at most ``positives`` each
    found = scored(blocks, stored(asked.join(near, "id"), job), cells, other_label, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
