"""Exact top-k search by inner product: columnar branch and bound.

Vectors lie in blocks, dimension after dimension. For each query the inner
products grow by a group of dimensions at a time. After each group, a
candidate whose product so far plus the most that the remaining dimensions
can add (the product of both remaining lengths, by Cauchy and Schwarz) is
below the query's k-th best score is dropped, and the survivors are compacted.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.llm.batches import utf8

GROUP = 16
QUERY_ROWS = 256
CANDIDATE_ROWS = 4096
EXACT = 2.0**53
MOST = 2.0**63


def block_table(vectors: DataFrame, rows: int, name: str) -> DataFrame:
    """Rows (``id`` long, ``vector`` array<double>) packed into blocks of at most ``rows``: ids, and values dimension by dimension."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def out(width: int, items: list) -> pa.RecordBatch:
            ids = np.concatenate([i for i, _ in items]).astype(np.int64)
            values = np.concatenate([v for _, v in items]).astype(np.float64).T
            return pa.RecordBatch.from_pydict({f"{name}_width": [width], f"{name}_ids": [ids.tobytes()], f"{name}_values": [np.ascontiguousarray(values).tobytes()]})

        for batch in batches:
            ids, column = batch.column("id").to_numpy(), batch.column("vector")
            widths = column.value_lengths().to_numpy()
            flat = column.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(widths)
            for width in np.unique(widths):
                mine = np.flatnonzero(widths == width)
                values = flat[(ends[mine] - width)[:, None] + np.arange(width)]
                for a in range(0, len(mine), rows):
                    held.setdefault(int(width), []).append((ids[mine[a : a + rows]], values[a : a + rows]))
                    if sum(len(i) for i, _ in held[int(width)]) >= rows:
                        yield out(int(width), held.pop(int(width)))
        for width, items in held.items():
            yield out(width, items)

    return vectors.select("id", "vector").mapInArrow(pack, f"{name}_width long, {name}_ids binary, {name}_values binary")


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, values: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of a block for each query: query ids, candidate ids, scores. Both value arrays have a row per dimension.

    Where products can pass 2^53, their rounding widens the bounds, and the
    survivors' products are taken anew in whole numbers.
    """
    width = len(values)
    largest = np.sqrt((values**2).sum(0).max(initial=0)) * np.sqrt((queries**2).sum(0).max(initial=0))
    if largest >= MOST:
        raise ValueError("inner products of these vectors pass 64 bits")
    slack = 0.5 if largest < EXACT else 4 * width * largest / EXACT
    whole = None if largest < EXACT else (queries.astype(np.int64), values.astype(np.int64))
    cuts = [*range(0, width, GROUP), width] if width else [0, 0]

    def rest(v: np.ndarray) -> np.ndarray:
        mass = np.array([np.sqrt((v[c:] ** 2).sum(0)) for c in cuts[1:]])
        return mass * (1 + 1e-9)

    query_rest, rest_of = rest(queries), rest(values)
    products = queries[: cuts[1]].T @ values[: cuts[1]]
    found = []
    for q in range(len(query_ids)):
        alive = np.flatnonzero(ids != query_ids[q])
        score = products[q, alive]
        if len(alive) > k:  # a first bound: the whole scores of the candidates that lead so far
            lead = alive[np.argpartition(-score, k - 1)[:k]]
            least = (queries[:, q] @ values[:, lead]).min()
        else:
            least = -np.inf
        for step in range(1, len(cuts)):
            keep = score + query_rest[step - 1, q] * rest_of[step - 1, alive] >= least - slack
            alive, score = alive[keep], score[keep]
            if step + 1 < len(cuts):
                part = slice(cuts[step], cuts[step + 1])
                score = score + queries[part, q] @ values[part][:, alive]
        if whole is not None:
            score = whole[0][:, q] @ whole[1][:, alive]
        best = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(best), query_ids[q]), ids[alive[best]], score[best].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``id`` long and ``vector`` array<double> of whole numbers.
    Returns query_id, rank from 1, id and score; a query's own id is no
    candidate, ties go to the smaller id. Only vectors of equal width meet.
    Products that could pass 64 bits raise an error. Every block of queries meets
    every block of candidates: candidate blocks are dealt to cells, of which
    there are more the more candidates there are, and query blocks are copied
    to each cell.
    """
    cells = max(1, -(-vectors.count() // CANDIDATE_ROWS))
    candidates = block_table(vectors, CANDIDATE_ROWS, "c").withColumn("cell", F.pmod(F.xxhash64("c_ids"), F.lit(cells)))
    asked = block_table(queries, QUERY_ROWS, "q").withColumn("cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))))
    pairs = candidates.join(asked, (candidates.cell == asked.cell) & (candidates.c_width == asked.q_width)).select("c_width", "c_ids", "c_values", "q_ids", "q_values")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                one = batch.slice(i, 1)
                c_ids, q_ids = (np.frombuffer(utf8(one.column(c))[0].tobytes(), np.int64) for c in ("c_ids", "q_ids"))
                values, asked_values = (np.frombuffer(utf8(one.column(c))[0].tobytes(), np.float64).reshape(-1, len(n)) for c, n in (("c_values", c_ids), ("q_values", q_ids)))
                found = best_of_block(asked_values, q_ids, values, c_ids, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

    best = pairs.mapInArrow(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", F.col("rank").cast("int").alias("rank"), "id", "score")
