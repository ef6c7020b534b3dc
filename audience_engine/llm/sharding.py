"""Shards of nearly equal size by k-d tree partitioning.

A node of the tree is split along its widest dimension at the weighted
median, found from distributed histograms that narrow down on it, until every
leaf has the target size. Rows that agree in every dimension, such as copies
of a text, stay in one shard unless together they would unbalance it; then
their ids part them. The tree goes to the tasks as data, so that every pass
runs the same small plan, however many cuts there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1024
ROWS_AT_ONCE = 50_000


@dataclass
class Node:
    """A node of the tree. Rows whose values of the cut's columns come before those of the cut lie in the first node below."""

    leaves: int
    first: int
    cut: list[tuple[str, int]] = field(default_factory=list)
    below: list["Node"] = field(default_factory=list)

    def numbers(self, values: dict[str, np.ndarray]) -> np.ndarray:
        """The first leaf of the node that each row lies in."""
        found = np.full(len(next(iter(values.values()))), self.first, np.int32)
        nodes = [(self, np.arange(len(found)))]
        while nodes:
            node, rows = nodes.pop()
            found[rows] = node.first
            if node.below:
                left = np.zeros(len(rows), bool)
                for name, at in reversed(node.cut):
                    value = values[name][rows]
                    left = (value < at) | ((value == at) & left)
                nodes += [(node.below[0], rows[left]), (node.below[1], rows[~left])]
        return found


@dataclass
class Search:
    """Where to cut one node: rows below the cut go left."""

    node: Node
    columns: list[str]
    low: int
    high: int
    goal: float
    slack: float
    equal: list[tuple[str, int]] = field(default_factory=list)

    @property
    def step(self) -> int:
        return (self.high - self.low) // BUCKETS + 1

    def buckets(self, values: dict[str, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those of the node's rows among which the search still looks, and their histogram buckets."""
        for name, at in self.equal:
            rows = rows[values[name][rows] == at]
        value = values[self.columns[0]][rows]
        inside = (value >= self.low) & (value <= self.high)
        return rows[inside], (value[inside] - self.low).view(np.uint64) // np.uint64(self.step)

    def cut(self, at: int) -> None:
        left = self.node.leaves // 2
        self.node.cut = [*self.equal, (self.columns[0], at)]
        self.node.below = [Node(left, self.node.first), Node(self.node.leaves - left, self.node.first + left)]

    def narrow(self, weights: dict[int, int], bounds: dict[str, tuple[int, int]]) -> bool:
        """Cut, if the bucket around the goal is light enough, or look into it; whether it is done."""
        before = 0
        for bucket in sorted(weights):
            if before + weights[bucket] >= self.goal:
                break
            before += weights[bucket]
        begin, weight = self.low + bucket * self.step, weights[bucket]
        single = self.step == 1
        if weight <= self.slack or (single and len(self.columns) == 1):
            self.cut(begin + self.step if self.goal - before > weight / 2 else begin)
            return True
        self.goal -= before
        if single:
            self.equal.append((self.columns[0], begin))
            self.columns = self.columns[1:]
            self.low, self.high = bounds[self.columns[0]]
        else:
            self.low, self.high = begin, begin + self.step - 1
        return False


def integers(batch: pa.RecordBatch, names: list[str]) -> dict[str, np.ndarray]:
    """Columns as 64-bit integers; null comes after all others."""
    return {name: pc.fill_null(batch.column(name).cast(pa.int64()), np.iinfo(np.int64).max).to_numpy(zero_copy_only=False) for name in names}


def larger(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a narrow table in fewer batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            yield from pa.Table.from_batches(held).combine_chunks().to_batches()
            held = []
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def located(df: DataFrame, root: Node, names: list[str], number: str) -> DataFrame:
    """Add the first leaf of the node that each row lies in."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(number, pa.array(root.numbers(integers(batch, names))))

    return df.mapInArrow(add, T.StructType([*df.schema.fields, T.StructField(number, T.IntegerType())]))


def histograms(df: DataFrame, root: Node, looking: list[Search], names: list[str], weight: str) -> DataFrame:
    """The weight in each bucket of the searches, by ``node`` and ``bucket``: at most ``BUCKETS`` rows a search."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in larger(batches):
            values = integers(batch, names)
            numbers, weights = root.numbers(values), integers(batch, [weight])[weight]
            for search in looking:
                rows, buckets = search.buckets(values, np.flatnonzero(numbers == search.node.first))
                sums = np.zeros(BUCKETS, np.int64)
                np.add.at(sums, buckets.astype(np.int64), weights[rows])
                found = np.unique(buckets).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), search.node.first, np.int32)), pa.array(found), pa.array(sums[found])], ["node", "bucket", "weight"])

    return df.mapInArrow(count, "node int, bucket int, weight long").groupBy("node", "bucket").agg(F.sum("weight").alias("weight"))


def kd_shards(df: DataFrame, dimensions: list[str], weight: str, tie: str, shards: int, slack: float = 0.02) -> DataFrame:
    """Add ``shard`` from 0 to ``shards`` - 1, of nearly equal total ``weight``.

    ``dimensions``, ``weight`` and ``tie`` are integer columns without nulls
    of a table that is cheap to read again, for it is read a few times per
    level of the tree. ``slack`` is the share of a shard that a cut may miss
    to keep equal rows together. With fewer rows than shards some stay empty.
    """
    df = df.drop("shard")
    names = [*dimensions, tie]
    narrow = df.select(*dict.fromkeys([*names, weight]))
    bounds_of = [f(c).alias(f"{f.__name__}_{c}") for c in names for f in (F.min, F.max)]
    root = Node(shards, 0)
    open_nodes, spread, target = [root], None, 0.0
    while open_nodes := [n for n in open_nodes if n.leaves > 1]:
        rows = {r["_node"]: r for r in located(narrow, root, names, "_node").groupBy("_node").agg(F.sum(weight).alias("weight"), *bounds_of).collect()}
        searches, bounds = [], {}
        for node in open_nodes:
            if not (row := rows.get(node.first)):
                continue
            bounds[node.first] = {c: (row[f"min_{c}"], row[f"max_{c}"]) for c in names}
            width = {c: b - a for c, (a, b) in bounds[node.first].items()}
            if spread is None:
                spread, target = {c: max(1, w) for c, w in width.items()}, row["weight"] / shards
            order = sorted(dimensions, key=lambda c: -width[c] / spread[c])
            goal = row["weight"] * (node.leaves // 2) / node.leaves
            searches.append(Search(node, [*order, tie], *bounds[node.first][order[0]], goal, slack * target))
        looking = list(searches)
        while looking:
            found: dict[int, dict[int, int]] = {s.node.first: {} for s in looking}
            for r in histograms(narrow, root, looking, names, weight).collect():
                found[r["node"]][r["bucket"]] = r["weight"]
            looking = [s for s in looking if not s.narrow(found[s.node.first], bounds[s.node.first])]
        open_nodes = [child for s in searches for child in s.node.below]
    return located(df, root, names, "shard")
