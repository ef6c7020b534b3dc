"""Packing token pieces into sequences of fixed length by best-two-fit.

Only the length of a piece matters for packing, so the plan is made from the
number of pieces of each length: a table of at most ``limit`` counts, whatever
the corpus size. A bin is filled greedily with the longest pieces that fit.
Then its smallest piece gives way to two unpacked pieces whose joint length
fills the widened gap more tightly, as long as that gains. The same bin is
used as often as the counts allow, so there are few different bins.
"""

from __future__ import annotations

import bisect
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.batches import stored
from audience_engine.llm.numbering import earlier_rows, numbered, ranked


def token_pieces(df: DataFrame, ids: str, limit: int, end_id: int = 0) -> DataFrame:
    """Close each document with ``end_id`` and cut it into pieces of at most ``limit`` ids.

    ``ids`` is a binary column of unsigned 32-bit integers (null: none). All
    pieces but the first have exactly ``limit`` ids. Adds ``piece`` (from 0),
    ``start`` and ``length`` and replaces ``ids`` by the piece's own ids.
    """
    whole = F.concat(F.coalesce(F.col(ids), F.lit(b"")), F.lit(end_id.to_bytes(4, "little")))
    df = df.drop("piece", "start", "length").withColumn(ids, whole)
    total = (F.octet_length(ids) / 4).cast("long")
    last = F.floor((total - 1) / limit)
    df = df.select("*", total.alias("_total"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("_piece"))
    first = F.col("_total") - F.floor((F.col("_total") - 1) / limit) * limit
    start = F.when(F.col("_piece") == 0, 0).otherwise(first + (F.col("_piece") - 1) * limit)
    length = F.when(F.col("_piece") == 0, first).otherwise(limit)
    cut = F.substring(F.col(ids), (start * 4 + 1).cast("int"), (length * 4).cast("int"))
    return df.select(*[c for c in df.columns if c != ids], F.col("_piece").cast("int").alias("piece"), start.cast("long").alias("start"), length.cast("long").alias("length"), cut.alias(ids))


def _closest_pair(lengths: list[int], counts: np.ndarray, room: int) -> tuple[int, int] | None:
    """Two unpacked pieces with the largest joint length up to ``room``."""
    best, pair = 0, None
    low, high = 0, bisect.bisect_right(lengths, room - 1) - 1
    while low <= high:
        a, b = lengths[low], lengths[high]
        if a + b > room or (low == high and counts[a] < 2):
            high -= 1
            continue
        if a + b > best:
            best, pair = a + b, (a, b)
            if best == room:
                break
        low += 1
    return pair


def best_two_fit(counts: np.ndarray, limit: int) -> list[tuple[int, list[int]]]:
    """Bins as (how often, lengths) that hold ``counts[l]`` pieces of each length ``l`` up to ``limit``."""
    counts = counts.copy()
    lengths = np.flatnonzero(counts).tolist()
    bins = []
    while lengths:
        chosen: list[int] = []
        room = limit

        def take(length: int) -> None:
            counts[length] -= 1
            if not counts[length]:
                lengths.pop(bisect.bisect_left(lengths, length))

        while (at := bisect.bisect_right(lengths, room)) and room:
            chosen.append(lengths[at - 1])
            room -= chosen[-1]
            take(chosen[-1])
        while room and len(chosen) > 1:
            smallest = chosen[-1]
            pair = _closest_pair(lengths, counts, smallest + room)
            if not pair or sum(pair) <= smallest:
                break
            for length in pair:
                take(length)
            if not counts[smallest]:
                bisect.insort(lengths, smallest)
            counts[smallest] += 1
            chosen = sorted([*chosen[:-1], *pair], reverse=True)
            room += smallest - sum(pair)
        own = Counter(chosen)
        more = min(int(counts[length]) // n for length, n in own.items())
        for length, n in own.items():
            if more:
                counts[length] -= more * n
                if not counts[length]:
                    lengths.pop(bisect.bisect_left(lengths, length))
        bins.append((1 + more, chosen))
    return bins


def with_places(rows: DataFrame, counts: np.ndarray, limit: int, number: Column) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` and a ``number`` from 0 within it; ``counts`` has the pieces of each length."""
    first_place = np.cumsum(counts) - counts
    used = first_place.copy()
    runs, sequence = [], 0
    for times, lengths in best_two_fit(counts, limit):
        offset = 0
        for length in lengths:
            runs.append((used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    runs.sort()
    plan = rows.sparkSession.sparkContext.broadcast((first_place, *(np.array([r[i] for r in runs], np.int64) for i in range(3))))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        before, begin, sequence_id, offset = plan.value
        at = before[length.to_numpy()] + number.to_numpy()
        run = np.searchsorted(begin, at, "right") - 1
        return pd.DataFrame({"sequence_id": sequence_id[run] + at - begin[run], "offset": offset[run]})

    own = [c for c in rows.columns if c not in ("sequence_id", "offset")]
    return rows.select(*own, place("length", number).alias("_place")).select(*own, "_place.sequence_id", "_place.offset")


def length_counts(pieces: DataFrame, limit: int) -> np.ndarray:
    """How many pieces have each length from 0 to ``limit``."""
    counts = np.zeros(limit + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``limit`` rows
        counts[row["length"]] = row["count"]
    return counts


def pack(pieces: DataFrame, limit: int, job: str = "packing") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to a narrow table with a ``length`` from 1 to ``limit``.

    The pieces of a sequence follow each other without gaps from offset 0.
    An empty table stays empty.
    """
    rows = numbered(pieces, "length", "_number", job)
    return with_places(rows, length_counts(rows, limit), limit, F.col("_number")).drop("_number")


def joined_pieces(placed: DataFrame, own: list[str], ids: str = "token_ids") -> DataFrame:
    """The token ids of every sequence from placed pieces; ``pieces`` lists the columns ``own`` of each, by offset."""
    parts = F.array_sort(F.collect_list(F.struct("offset", *own, ids)))  # at most ``limit`` ids in all
    listed = F.transform("parts", lambda x: F.struct(*[x[c].alias(c) for c in ("offset", *own)]))
    whole = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x[ids]))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", whole.alias(ids), listed.alias("pieces"))


def training_sequences(df: DataFrame, document: str, ids: str, limit: int, job: str = "packing") -> DataFrame:
    """Cut the token ids of all documents into pieces and join these to sequences of at most ``limit`` ids.

    The pieces are stored once with their ids, and numbered there within each
    length. The numbers of all tasks come from a small table of counts, so a
    piece's place is known where it lies and its ids pass one shuffle, to its
    sequence. A piece of ``limit`` ids is a sequence by itself and stays in place.
    """
    own = [document, "piece", "start", "length"]
    pieces = stored(ranked(token_pieces(df.select(document, ids), ids, limit), "length"), job)
    before, counts = stored(earlier_rows(pieces, "length"), job), length_counts(pieces, limit)
    pieces = pieces.join(before, ["_part", "length"]).withColumn("_number", F.col("_before") + F.col("_rank"))
    full, rest = pieces.where(F.col("length") == limit), pieces.where(F.col("length") < limit)
    itself = F.array(F.struct(F.lit(0).cast("long").alias("offset"), *own))
    alone = full.select(F.col("_number").alias("sequence_id"), ids, itself.alias("pieces"))
    alone_count, counts[limit] = int(counts[limit]), 0
    shared = joined_pieces(with_places(rest.select(*own, ids, "_number"), counts, limit, F.col("_number")), own, ids)
    return alone.unionByName(shared.withColumn("sequence_id", F.col("sequence_id") + alone_count))
