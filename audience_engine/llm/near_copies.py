"""Near copies by an exact Jaccard join over word shingles, with several global token orders.

Two sets whose Jaccard similarity reaches the threshold share a token among
the first few of each in any order of all tokens (the prefix filter). The
first order puts frequent tokens last, so passages that many documents quote
rarely lead to candidates; its prefixes are joined, and the number of shared
prefix tokens must reach what the sizes demand. What is left must also share a
prefix token under further, independent orders before the whole sets are
compared.

Documents with equal sets count as one. A family of near copies is not
compared pair by pair: first every set meets a few leading members of each of
its token groups, the most central ones among them, the links found are followed to components, and then only
pairs between different components are left to compare.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from audience_engine.llm.batches import binary_column, ragged, stored, text_blocks, utf8
from audience_engine.llm.components import components
from audience_engine.llm.words import LOWER, fingerprints, mixed, windows, word_spans

CELL_BITS = 22
#: The token counts of a task travel in so many rows of a few KB each, a few at a time.
SEGMENTS = 1024
SEGMENTS_AT_ONCE = 64
NAME_BITS = 24
VIEWS = ["tokens", "second", "third"]
#: Salts of the second and third global token order.
ORDERS = [np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)]
#: All sets of a token group first meet some of its members. Each of these masks
#: makes another member the smallest; the first few choose among the most central.
LEADS = [int(x) for x in mixed(np.arange(1, 13, dtype=np.uint64)).view(np.int64)]
CENTRAL = 4
SAFETY = 1e-9


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word shingles of each text: row and fingerprint, by row and then fingerprint.

    Letters A to Z count as lower case. A text of fewer words is one shingle.
    """
    data, at = utf8(column)
    data = LOWER[data]
    begins, ends, row = word_spans(data, at)
    words = fingerprints(data, begins, ends)
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    whole = np.flatnonzero(row[: n - size + 1] == row[size - 1 :]) if n >= size else np.zeros(0, np.int64)
    rows, prints = row[whole], windows(words, size)[whole] if n >= size else np.zeros(0, np.uint64)
    counts = np.bincount(row, minlength=len(column))
    first = np.cumsum(counts) - counts
    if ((counts > 0) & (counts < size)).any():
        for few in range(1, size):
            short = np.flatnonzero(counts == few)
            own = np.zeros(len(short), np.uint64)
            for i in range(few):
                own = mixed(own * np.uint64(31) + words[first[short] + i] + np.uint64(few))
            rows, prints = np.concatenate([rows, short]), np.concatenate([prints, own])
        order = np.argsort(rows, kind="stable")
        rows, prints = rows[order], prints[order]
    sort_rows(prints, np.bincount(rows, minlength=len(column)))
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (prints[1:] != prints[:-1])
    return rows[new], prints[new]


def sort_rows(values: np.ndarray, lengths: np.ndarray) -> None:
    """Sort the values of each row in place; rows lie one after the other."""
    end = 0
    for length in lengths.tolist():
        if length > 1:
            values[end : end + length].sort()
        end += length


def set_names(rows: np.ndarray, prints: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and a 64-bit name of each set; equal sets have equal names."""
    sizes = np.bincount(rows, minlength=count)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(prints ^ ORDERS[0]), dtype=np.uint64)))
    ends = np.cumsum(sizes)
    return sizes, mixed(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def prefix_lengths(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """How many leading tokens of a set must include one of every similar set."""
    return sizes - np.ceil(threshold * sizes - SAFETY).astype(np.int64) + 1


def survey(df: DataFrame, document: str, text: str, size: int) -> DataFrame:
    """One pass over the texts: a row with size and set name per document, and each task's token counts by hash cell."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(1 << CELL_BITS, np.uint32)
        names = ["document", "n_shingles", "set_id", "segment", "cells"]
        for part in text_blocks(batches, text):
            rows, prints = shingle_sets(part.column(text), size)
            np.add.at(cells, (prints >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
            sizes, sets = set_names(rows, prints, len(part))
            nothing = [pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.binary())]
            yield pa.RecordBatch.from_arrays([part.column(document).cast(pa.int64()), pa.array(sizes.astype(np.int64)), pa.array(sets), *nothing], names)
        if cells.any():
            nothing = [pa.nulls(SEGMENTS_AT_ONCE, pa.int64())] * 3
            parts = np.split(cells, SEGMENTS)
            for i in range(0, SEGMENTS, SEGMENTS_AT_ONCE):
                packed = [x.astype(np.min_scalar_type(x.max())).tobytes() for x in parts[i : i + SEGMENTS_AT_ONCE]]  # most counts of a task fit a byte
                yield pa.RecordBatch.from_arrays([*nothing, pa.array(np.arange(i, i + SEGMENTS_AT_ONCE, dtype=np.int32)), pa.array(packed, pa.binary())], names)

    return df.select(document, text).mapInArrow(read, "document long, n_shingles long, set_id long, segment int, cells binary")


def frequent_cells(surveyed: DataFrame) -> np.ndarray:
    """A class for each hash cell: 0 for ordinary counts, higher the more its count stands out in its segment.

    The counts are judged where they are summed; one byte a cell comes back.
    The classes order tokens and drop none, so a cell that mixes tokens costs
    time at most.
    """

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, cells in zip(batch.column("segment").to_pylist(), batch.column("cells")):
                data = cells.as_buffer()
                counts = np.frombuffer(data, f"<u{data.size * SEGMENTS >> CELL_BITS}")
                held[segment] = held[segment] + counts if segment in held else counts.astype(np.uint64)
        for segment, counts in held.items():
            usual = float(np.median(counts))
            most = usual + 5 * math.sqrt(usual) + 4
            high = np.flatnonzero(counts > most)
            classes = np.zeros(len(counts), np.uint8)
            classes[high] = 1 + np.log2(np.maximum(counts[high] - most, 1))
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([classes.tobytes()], pa.binary())], ["segment", "classes"])

    classes = np.zeros((SEGMENTS, (1 << CELL_BITS) // SEGMENTS), np.uint8)
    judged = surveyed.where("segment is not null").select("segment", "cells").repartition("segment").mapInArrow(judge, "segment int, classes binary")
    for row in judged.collect():  # SEGMENTS rows of fixed size
        classes[row["segment"]] = np.frombuffer(row["classes"], np.uint8)
    return classes.reshape(-1)


def prefixes(df: DataFrame, text: str, size: int, threshold: float, classes: np.ndarray) -> DataFrame:
    """The prefix tokens of every set in the order of rising frequency: token, set_id, n and the token's place in the set."""
    shared = df.sparkSession.sparkContext.broadcast(classes)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, text):
            rows, prints = shingle_sets(part.column(text), size)
            sizes, sets = set_names(rows, prints, len(part))
            seen = np.zeros(len(part), bool)
            seen[np.unique(sets, return_index=True)[1]] = True
            rank = shared.value[(prints >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64)
            # the token's place in the global order: its class, then its fingerprint
            keys = np.where(rank > 0, np.uint64(1 << 63) | rank << np.uint64(57) | prints >> np.uint64(7), prints >> np.uint64(1))
            sort_rows(keys, sizes)
            place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
            keep = (place < prefix_lengths(sizes, threshold)[rows]) & seen[rows]
            rows = rows[keep]
            yield pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), pa.array(sets[rows]), pa.array(sizes[rows].astype(np.int32)), pa.array(place[keep].astype(np.int32))], ["token", "set_id", "n", "place"])

    return df.select(text).mapInArrow(read, "token long, set_id long, n int, place int")


def least_overlap(n_a: Column, n_b: Column, threshold: float) -> Column:
    """How many tokens similar sets of these sizes have in common at least."""
    return F.ceil((n_a + n_b) * (threshold / (1 + threshold)) - SAFETY)


def may_link(n_a: Column, n_b: Column, shared: Column, threshold: float) -> Column:
    """Whether sizes and shared prefix tokens leave room for the threshold."""
    small, large = F.least(n_a, n_b), F.greatest(n_a, n_b)
    overlap = least_overlap(n_a, n_b, threshold)
    return (small >= large * threshold - SAFETY) & (shared >= overlap - F.ceil(large * threshold - SAFETY) + 1)


def overlaps(x: pa.Array, y: pa.Array) -> np.ndarray:
    """How many 64-bit values each row of two binary columns has in common; a row's own values differ."""
    (left, at), (right, to) = utf8(x), utf8(y)
    sizes = np.diff(at) // 8, np.diff(to) // 8
    total = sizes[0] + sizes[1]
    begin = np.cumsum(total) - total
    values = np.empty(int(total.sum()), np.uint64)
    values[ragged(begin, sizes[0])] = np.frombuffer(left.tobytes(), np.uint64)
    values[ragged(begin + sizes[0], sizes[1])] = np.frombuffer(right.tobytes(), np.uint64)
    sort_rows(values, total)
    row = np.repeat(np.arange(len(total)), total)
    same = (values[1:] == values[:-1]) & (row[1:] == row[:-1])
    return np.bincount(row[1:][same], minlength=len(total))


def name_table(sets: DataFrame) -> np.ndarray:
    """A table of ``2 ** NAME_BITS`` bits, whatever the number of sets, with one set for each ``set_id``.

    It keeps most texts that no pair asks for out of the shuffle; the join after it is exact.
    """
    place = F.shiftrightunsigned("set_id", 64 - NAME_BITS)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    found = sets.select(place.alias("place")).select(F.shiftright("place", 6).alias("slot"), bit.alias("bit")).groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (NAME_BITS - 6), np.int64)
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy()
    return table.view(np.uint64)


def linked(df: DataFrame, text: str, pairs: DataFrame, size: int, threshold: float, job: str) -> DataFrame:
    """The pairs (``a``, ``b`` of set names) whose sets reach the threshold, after the filters of the further orders."""
    pairs = stored(pairs, job)
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), job)
    likely = df.sparkSession.sparkContext.broadcast(name_table(wanted))

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, text):
            rows, prints = shingle_sets(part.column(text), size)
            _, sets = set_names(rows, prints, len(part))
            sets, first = np.unique(sets, return_index=True)
            place = sets.view(np.uint64) >> np.uint64(64 - NAME_BITS)
            in_pairs = (likely.value[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
            yield pa.RecordBatch.from_arrays([pa.array(sets[in_pairs]), part.column(text).take(pa.array(first[in_pairs]))], ["set_id", "text"])

    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text"):
            rows, prints = shingle_sets(part.column("text"), size)
            sizes = np.bincount(rows, minlength=len(part))
            columns = [part.column("set_id"), binary_column(prints.view(np.uint8), np.concatenate(([0], np.cumsum(sizes))) * 8)]
            place = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
            first = place < prefix_lengths(sizes, threshold)[rows]
            for order in ORDERS:
                keys = mixed(prints ^ order)
                sort_rows(keys, sizes)
                columns.append(binary_column(keys[first].view(np.uint8), np.concatenate(([0], np.cumsum(np.bincount(rows[first], minlength=len(part))))) * 8))
            yield pa.RecordBatch.from_arrays(columns, ["set_id", *VIEWS])

    texts = df.select(text).mapInArrow(name, "set_id long, text string").join(wanted, "set_id", "left_semi")
    sets = stored(texts.groupBy("set_id").agg(F.first("text").alias("text")).mapInArrow(tokens, f"set_id long, {', '.join(f'{v} binary' for v in VIEWS)}"), job)
    sides = [sets.select(F.col("set_id").alias(x), *[F.col(v).alias(f"{v}_{x}") for v in VIEWS]) for x in "ab"]
    both = pairs.join(sides[0], "a").join(sides[1], "b")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "tokens_a"):
            for view in VIEWS[1:]:
                part = part.filter(pa.array(overlaps(part.column(f"{view}_a"), part.column(f"{view}_b")) > 0))
            a, b = part.column("tokens_a"), part.column("tokens_b")
            common = overlaps(a, b)
            total = (np.diff(utf8(a)[1]) + np.diff(utf8(b)[1])) // 8 - common
            yield part.select(["a", "b"]).filter(pa.array(common >= threshold * total - SAFETY))

    return stored(both.mapInArrow(compare, "a long, b long"), job)


def near_copy_groups(df: DataFrame, document: str, text: str, size: int = 5, threshold: float = 0.8, job: str = "near_copies") -> DataFrame:
    """Every document with ``n_shingles`` and ``component_id``, the smallest document that links lead to.

    Documents link when their shingle sets reach the Jaccard ``threshold``;
    equal sets always do. ``document`` is a unique integer. A null text or one
    without words has no shingles and links with nothing.
    """
    surveyed = stored(survey(df, document, text, size), job)
    documents = surveyed.where("document is not null").select("document", "n_shingles", "set_id")
    classes = frequent_cells(surveyed)
    tokens = prefixes(df, text, size, threshold, classes)
    held = tokens.groupBy("token").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last").select("token")
    shared = stored(tokens.join(held, "token").distinct(), job)
    # a set with few tokens of its own lies in the middle of its family and links to most of it
    own = shared.groupBy("set_id").agg((F.first("n") - F.ceil(F.first("n") * threshold - SAFETY) + 1 - F.count("*")).alias("own"))
    orders = [F.struct("own", F.col("set_id").bitwiseXOR(F.lit(mask)).alias("key")) for mask in LEADS[:CENTRAL]] + [F.struct(F.lit(0).cast("long").alias("own"), F.col("set_id").bitwiseXOR(F.lit(mask)).alias("key")) for mask in LEADS[CENTRAL:]]
    leads = shared.join(own, "set_id").groupBy("token").agg(*[F.min(order).alias(f"lead_{i}") for i, order in enumerate(orders)])
    leads = leads.select("token", F.array_distinct(F.array(*[F.col(f"lead_{i}.key").bitwiseXOR(F.lit(mask)) for i, mask in enumerate(LEADS)])).alias("leads"))
    found = shared.join(leads, "token")
    met = found.select("set_id", "n", F.explode("leads").alias("lead")).where("set_id != lead").groupBy("set_id", "lead").agg(F.count("*").alias("shared"), F.first("n").alias("n"))
    sizes = documents.select(F.col("set_id").alias("lead"), F.col("n_shingles").alias("n_lead")).distinct()
    met = met.join(sizes, "lead").where(may_link(F.col("n"), F.col("n_lead"), F.col("shared"), threshold))
    met = met.select(F.least("set_id", "lead").alias("a"), F.greatest("set_id", "lead").alias("b")).distinct()
    links = linked(df, text, met, size, threshold, job)
    groups = components(links, job)
    rest = shared.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("token", "set_id", "n", "place", F.coalesce("component", "set_id").alias("component"))
    # two sets of different components are never both of the token's main one, so that one stands on one side only
    main = rest.groupBy("token", "component").agg(F.count("*").alias("members")).groupBy("token").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("parts"))
    rest = stored(rest.join(main.where("parts > 1").drop("parts"), "token"), job)
    a, b = (rest.select("token", "main", F.col("set_id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("n", "place", "component")]) for x in "ab")
    a = a.where("component_a != main").drop("main")
    overlap = least_overlap(F.col("n_a"), F.col("n_b"), threshold)
    early = (F.col("place_a") <= F.col("n_a") - overlap) & (F.col("place_b") <= F.col("n_b") - overlap)  # some common token must lie this early in both
    others = a.join(b, "token").where((F.col("component_a") != F.col("component_b")) & early).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    lists = shared.groupBy("set_id").agg(F.collect_list("token").alias("tokens"), F.first("n").alias("n"))  # at most the prefix of a set
    for x in "ab":
        others = others.join(lists.select(F.col("set_id").alias(x), F.col("tokens").alias(f"tokens_{x}"), F.col("n").alias(f"n_{x}")), x)
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    others = others.where(may_link(F.col("n_a"), F.col("n_b"), common, threshold)).select("a", "b")
    links = links.union(linked(df, text, others, size, threshold, job))
    groups = components(links, job)
    # components are named set by set; the tables are stored so that Spark can split the joins with hot sets and components
    named = documents.where("n_shingles > 0")
    firsts = named.groupBy("set_id").agg(F.min("document").alias("first"))
    firsts = stored(firsts.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select("set_id", "first", F.coalesce("component", "set_id").alias("component")), job)
    smallest = stored(firsts.groupBy("component").agg(F.min("first").alias("component_id")), job)
    names = stored(firsts.join(smallest, "component").select("set_id", "component_id"), job)
    found = named.join(names, "set_id").select("document", "n_shingles", "component_id")
    return found.union(documents.where("n_shingles = 0").select("document", "n_shingles", F.col("document").alias("component_id"))).withColumnRenamed("document", document)
