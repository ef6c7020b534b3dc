"""Removal of passages that an earlier document already has.

Every window of ``size`` words is looked up by its fingerprint and leads to
the first document that has it. An index block holds all windows whose seed
(the five-word group with the smallest hash in the window) falls to it, so
most neighbours travel together. Windows with a very common seed are dealt by
their own fingerprint instead: equal ones still meet, and a phrase that many
documents have spreads over all blocks. Windows that follow each other both
in the document and in the same earlier document are joined to one span.

A task first compares the documents of its own batch with each other and
sends on only the first document of each window. A passage that a third of
all documents share so costs its block one entry a batch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.llm.batches import binary_column, ragged, text_blocks, utf8
from audience_engine.llm.words import fingerprints, mixed, windows, word_spans

SEED_WORDS = 5
BATCH_BYTES = 2 << 20
BLOCK_TEXT_BYTES = 4 << 20
COMMON_WINDOWS = 1 << 16
SAMPLED = 64
ENTRY = np.dtype([("document", "<i8"), ("start", "<i4"), ("count", "<i4")])
HASH_BYTES = 7
FACTORS = "document long, start int, windows int, source long, source_start int"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _factors(document: np.ndarray, start: np.ndarray, source: np.ndarray, source_start: np.ndarray) -> pa.RecordBatch:
    """Join windows, ordered by document and start, that continue each other in both documents."""
    new = np.ones(len(document), bool)
    new[1:] = (np.diff(document) != 0) | (np.diff(start) != 1) | (np.diff(source) != 0) | (np.diff(source_start) != 1)
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(document)))
    columns = [document[at].astype(np.int64), start[at].astype(np.int32), length.astype(np.int32), source[at].astype(np.int64), source_start[at].astype(np.int32)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["document", "start", "windows", "source", "source_start"])


def _parsed(block: pa.RecordBatch, size: int) -> tuple[np.ndarray, ...]:
    """All windows of a batch's documents: document, start word, fingerprint, seed."""
    data, at = utf8(block.column("text"))
    begins, ends, row = word_spans(data, at)
    words = fingerprints(data, begins, ends)
    if len(words) < size:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    whole = np.flatnonzero(row[: len(row) - size + 1] == row[size - 1 :])
    seed_words = min(SEED_WORDS, size)
    seed = _smallest(windows(words, seed_words), size - seed_words + 1)[whole]
    first_word = np.searchsorted(row, np.arange(len(block)))
    document = block.column("document").to_numpy()[row[whole]]
    return document, whole - first_word[row[whole]], windows(words, size)[whole], seed


def _common_seeds(df: DataFrame, size: int) -> np.ndarray:
    """Seeds of about ``COMMON_WINDOWS`` windows or more, in order, judged by one in ``SAMPLED`` documents.

    They only decide where windows meet, so a wrong guess changes no result.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text", BATCH_BYTES):
            seeds, n = np.unique(_parsed(part, size)[3], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(seeds.view(np.int64)), pa.array(n)], ["seed", "n"])

    sample = df.where(F.xxhash64("document") % SAMPLED == 0).mapInArrow(count, "seed long, n long")
    found = sample.groupBy("seed").agg(F.sum("n").alias("n")).where(F.col("n") * SAMPLED >= COMMON_WINDOWS).select("seed").toArrow()
    return np.sort(found.column("seed").to_numpy().view(np.uint64))


def _blocks_of(prints: np.ndarray, seed: np.ndarray, common: np.ndarray, blocks: int) -> np.ndarray:
    """The index block of each window."""
    if len(common):
        spread = common[np.minimum(np.searchsorted(common, seed), len(common) - 1)] == seed
        seed = np.where(spread, prints, seed)
    return (mixed(seed) % np.uint64(blocks)).astype(np.int64)


def _earliest(prints: np.ndarray, document: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window the index of its first occurrence (smallest document, then start), and whether that is another document."""
    order = np.lexsort((start, document, prints)) if (np.diff(document) < 0).any() else np.argsort(prints, kind="stable")
    new = np.ones(len(prints), bool)
    new[1:] = prints[order][1:] != prints[order][:-1]
    first = np.empty(len(prints), np.int64)
    first[order] = order[np.flatnonzero(new)][np.cumsum(new) - 1]
    return first, document[first] != document


def repeated_factors(df: DataFrame, document: str, text: str, size: int = 13) -> DataFrame:
    """Spans of documents that also start in a document with a smaller id.

    Returns document, start (word from 0), windows (the span has ``size`` - 1
    words more), source and source_start. ``document`` is a unique integer
    without nulls; a null text has no words.
    """
    df = df.select(F.col(document).cast("long").alias("document"), F.col(text).alias("text"))
    total = df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_TEXT_BYTES))
    common = df.sparkSession.sparkContext.broadcast(_common_seeds(df, size) if blocks > 1 else np.zeros(0, np.uint64))
    schema = T.StructType([T.StructField("block", T.LongType()), T.StructField("entries", T.BinaryType()), T.StructField("prints", T.BinaryType()), T.StructField("found", T.BinaryType())])

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text", BATCH_BYTES):
            ids, start, prints, seed = _parsed(part, size)
            if not len(ids):
                continue
            block = _blocks_of(prints, seed, common.value, blocks)
            first, repeated = _earliest(prints, ids, start)
            own = np.flatnonzero(repeated)
            found = b""
            if len(own):
                sink = pa.BufferOutputStream()
                batch = _factors(ids[own], start[own], ids[first[own]], start[first[own]])
                with pa.ipc.new_stream(sink, batch.schema) as out:
                    out.write_batch(batch)
                found = sink.getvalue().to_pybytes()
            open_ = np.flatnonzero(~repeated)
            open_ = open_[np.argsort(block[open_], kind="stable")]
            to, ids, start = block[open_], ids[open_], start[open_]
            new = np.ones(len(to), bool)
            new[1:] = (np.diff(to) != 0) | (np.diff(ids) != 0) | (np.diff(start) != 1)
            run = np.flatnonzero(new)
            entries = np.empty(len(run), ENTRY)
            entries["document"], entries["start"], entries["count"] = ids[run], start[run], np.diff(np.append(run, len(to)))
            short = np.ascontiguousarray(prints[open_].view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
            different, begin = np.unique(to, return_index=True)
            ends = np.append(begin, len(to))
            runs = np.append(np.searchsorted(run, begin), len(run))
            n = len(different)
            answers = np.zeros(n + 1, np.int64)
            answers[1:] = len(found)  # rides with the first row
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(different),
                    binary_column(entries.view(np.uint8), runs * ENTRY.itemsize),
                    binary_column(short.reshape(-1), ends * HASH_BYTES),
                    binary_column(np.frombuffer(found, np.uint8), answers),
                ],
                schema.names,
            )

    def look_up(table: pa.Table) -> pa.Table:
        out = []
        for answer in table.column("found").to_pylist():
            if answer:
                out += pa.ipc.open_stream(answer).read_all().to_batches()
        entries = np.frombuffer(b"".join(table.column("entries").to_pylist()), ENTRY)
        short = np.frombuffer(b"".join(table.column("prints").to_pylist()), np.uint8).reshape(-1, HASH_BYTES)
        prints = np.zeros((len(short), 8), np.uint8)
        prints[:, :HASH_BYTES] = short
        prints = prints.view("<u8").reshape(-1)
        ids = np.repeat(entries["document"], entries["count"])
        start = ragged(entries["start"].astype(np.int64), entries["count"].astype(np.int64))
        if len(ids):
            first, repeated = _earliest(prints, ids, start)
            own = np.flatnonzero(repeated)
            out.append(_factors(ids[own], start[own], ids[first[own]], start[first[own]]))
        return pa.Table.from_batches(out)

    return df.mapInArrow(parse, schema).groupBy("block").applyInArrow(look_up, FACTORS)


def _joined(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """The given words of each text, joined by single spaces."""
    lengths = ends - begins + 1
    out = np.append(data, np.uint8(32))[ragged(begins, lengths)]
    stop = np.cumsum(lengths)
    out[stop - 1] = 32
    keep = np.ones(len(out), bool)
    keep[stop[np.flatnonzero(np.diff(row, append=rows))] - 1] = False  # no space after a text's last word
    size_of = np.bincount(row, lengths, rows).astype(np.int64)
    return binary_column(out[keep], np.concatenate(([0], np.cumsum(size_of - (size_of > 0)))), pa.string())


def _cut(data: np.ndarray, at: np.ndarray, begins: np.ndarray, ends: np.ndarray, row: np.ndarray, gone: np.ndarray) -> pa.Array:
    """The texts without the bytes from the first to the last word of each run of words that are ``gone``."""
    edge = np.ones(len(row) + 1, bool)
    edge[1:-1] = (np.diff(row) != 0) | (gone[1:] != gone[:-1])
    run = np.flatnonzero(edge)
    first, last = run[:-1][gone[run[:-1]]], run[1:][gone[run[:-1]]] - 1
    keep = np.ones(len(data), bool)
    keep[ragged(begins[first], ends[last] - begins[first])] = False
    return binary_column(data[keep], np.concatenate(([0], np.cumsum(keep)))[at], pa.string())


def without_repeats(df: DataFrame, document: str, text: str, size: int = 13, joined: bool = False) -> DataFrame:
    """Cut all repeated spans out of ``text``, each from its first to its last word.

    Adds ``n_words`` and ``n_removed``. The first document that has a passage
    keeps it. Everything outside the spans stays as it is, white space too,
    and so does a text without repeats. With ``joined``, the text becomes the
    words that are left, joined by single spaces (none for a null text).
    Other columns stay as they are.
    """
    df = df.drop("n_words", "n_removed", "_spans")
    spans = repeated_factors(df, document, text, size).groupBy("document").agg(F.collect_list(F.struct("start", "windows")).alias("_spans"))
    found = df.join(spans.withColumnRenamed("document", "_document"), F.col(document) == F.col("_document"), "left").drop("_document")
    own = [f for f in df.schema.fields if f.name != text]
    schema = T.StructType([*own, T.StructField(text, T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, text):
            data, at = utf8(part.column(text))
            begins, ends, row = word_spans(data, at)
            first = np.searchsorted(row, np.arange(len(part) + 1))
            spans = part.column("_spans")
            inner = spans.flatten()
            of = np.repeat(np.arange(len(part)), spans.value_lengths().fill_null(0).to_numpy())
            cover = np.zeros(len(begins) + 1, np.int64)
            if len(of):
                start = first[of] + inner.field("start").to_numpy()
                np.add.at(cover, start, 1)
                np.add.at(cover, start + inner.field("windows").to_numpy() + size - 1, -1)
            gone = np.cumsum(cover)[:-1] > 0
            if joined:
                left = _joined(data, begins[~gone], ends[~gone], row[~gone], len(part))
            else:
                left = part.column(text)
                if gone.any():
                    left = pc.if_else(left.is_valid(), _cut(data, at, begins, ends, row, gone), None)
            columns = [part.column(f.name) for f in own] + [left, pa.array(np.diff(first)), pa.array(np.bincount(row[gone], minlength=len(part)))]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    return found.mapInArrow(strip, schema).select(*df.columns, "n_words", "n_removed")
