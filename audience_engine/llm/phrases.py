"""Phrase collocations: word sequences that occur far more often together than their parts.

The corpus is counted through a prefix-free parse. Each text is cut wherever
the hash of a few words says so, so that equal passages give equal chunks in
whatever text they stand. A chunk reaches over the words that triggered the
next cut: neighbours overlap by as many words as the longest phrase has less
one, and every phrase lies whole in the chunk in which it begins. The distinct
chunks with their frequencies are the dictionary; phrases are counted in it
once a chunk, weighted, and the overlap is left to the next chunk.

Most phrases are rare. Fingerprints are counted first, and a bit table of fixed
size marks the frequent ones; only these are then counted by their words. Equal
fingerprints can let a rare phrase through, whose exact count then rules it out,
but never lose a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from audience_engine.llm.batches import BLOCK_BYTES, binary_column, ragged, stored, text_blocks, utf8
from audience_engine.llm.words import FACTOR, LOWER, fingerprints, mixed, word_spans

BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = BREAK.copy()
BETWEEN[[0x20, 0x09]] = True
SPACE, PIECE_END = 0x20, 0x0A
TRIGGER_WORDS = 32
TABLE_BITS = 27
HELD_PHRASES = 1 << 20
BUCKET_PHRASES = 1 << 22


def text_parts(data: np.ndarray, at: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, offsets and text numbers of parts of about ``limit`` bytes; a longer text is cut where a piece ends, which no phrase crosses."""
    if len(data) <= 2 * limit:
        yield data, at, np.arange(len(at) - 1)
        return
    for text in range(len(at) - 1):
        begin = at[text]
        while begin < at[text + 1]:
            end = min(begin + limit, at[text + 1])
            while end < at[text + 1] and not BREAK[data[end - 1]]:
                ahead = np.flatnonzero(BREAK[data[end : end + limit]])
                end = end + ahead[0] + 1 if len(ahead) else min(end + limit, at[text + 1])
            yield data[begin:end], np.array([0, end - begin]), np.array([text])
            begin = end


def chunks(data: np.ndarray, at: np.ndarray, overlap: int, trigger_words: int = TRIGGER_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The prefix-free parse of texts: each chunk's text number and own words, and all chunk bytes with their offsets.

    A word is followed by a space, or by a line feed where its piece ends.
    After its last word a text has ``overlap`` empty ones, so every chunk
    ends with ``overlap`` words that aren't its own.
    """
    data = LOWER[data]
    begins, ends, text = word_spans(data, at, BETWEEN)
    count = np.bincount(text, minlength=len(at) - 1)
    place = np.arange(len(begins)) + text * overlap
    length = np.zeros(len(begins) + overlap * (len(at) - 1), np.int64)
    length[place] = ends - begins
    start = np.concatenate(([0], np.cumsum(length + 1)))
    written = np.full(start[-1], PIECE_END, np.uint8)
    written[ragged(start[place], ends - begins)] = data[~BETWEEN[data]]
    piece = np.cumsum(BREAK[data])[begins] if len(begins) else begins
    joined = np.flatnonzero((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]))
    written[start[place[joined] + 1] - 1] = SPACE

    first = np.cumsum(count + overlap) - count - overlap
    inside = np.arange(len(begins)) - (np.cumsum(count) - count)[text]
    able = place[(inside > 0) & (inside + overlap <= count[text])]
    cut = able[fingerprints(written, start[able], start[able + overlap]) % np.uint64(trigger_words) == 0]
    some = np.flatnonzero(count)
    opens = np.sort(np.concatenate([first[some], cut]))
    owner = np.searchsorted(first, opens, "right") - 1
    closes = np.append(opens[1:], 0)
    last = np.append(owner[1:] != owner[:-1], True)[: len(opens)]
    closes = np.where(last, first[owner] + count[owner], closes[: len(opens)])
    sizes = start[closes + overlap] - start[opens]
    return owner, closes - opens, written[ragged(start[opens], sizes)], np.concatenate(([0], np.cumsum(sizes)))


def chunk_dictionary(df: DataFrame, group: str, text: str, overlap: int, trigger_words: int = TRIGGER_WORDS) -> DataFrame:
    """Distinct chunks of each group's texts (``group``, ``chunk``) with their own ``words`` and how often they occur (``copies``)."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, "text", BLOCK_BYTES):
            for data, at, number in text_parts(*utf8(part.column("text"))):
                owner, words, found, offsets = chunks(data, at, overlap, trigger_words)
                yield pa.RecordBatch.from_arrays([part.column("group").take(pa.array(number[owner])), pa.array(words), binary_column(found, offsets)], ["group", "words", "chunk"])

    texts = df.select(F.col(group).alias("group"), F.col(text).alias("text"))
    return texts.mapInArrow(parse, "group string, words long, chunk binary").groupBy("group", "words", "chunk").agg(F.count(F.lit(1)).alias("copies"))


def phrases_of(data: np.ndarray, at: np.ndarray, sizes: list[int], overlap: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of ``sizes``, the phrases of so many words that begin in chunks: fingerprint, first and last byte, and chunk."""
    ends = np.flatnonzero((data == SPACE) | (data == PIECE_END))
    begins = np.append(0, ends + 1)[: len(ends)]
    words = np.searchsorted(ends, at)
    own = np.diff(words) - overlap
    first, row = ragged(words[:-1], own), np.repeat(np.arange(len(own)), own)
    closes = data[ends] == PIECE_END
    single = fingerprints(data, begins, ends)
    prints = single[first]
    for size in range(1, max(sizes) + 1):
        if size > 1:
            on = ~closes[first + size - 2]
            first, row = first[on], row[on]
            prints = mixed(prints[on] * FACTOR + single[first + size - 1])
        if size in sizes:
            yield prints, begins[first], ends[first + size - 1], row


def summed(prints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct fingerprint, in order, with the sum of its counts."""
    order = np.argsort(prints)
    prints = prints[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[: len(prints)])
    return prints[first], np.add.reduceat(counts[order], first) if len(first) else counts


def frequent_table(dictionary: DataFrame, sizes: list[int], overlap: int, least: int, bits: int = TABLE_BITS) -> np.ndarray:
    """A table of ``2 ** bits`` bits, whatever the corpus size, with one set for each phrase that occurs ``least`` times or more.

    Tasks count fingerprints and deal them to buckets by their first bits, then
    send the next 32 bits of each as the step from the one before. The number of
    buckets grows with the corpus, so that each stays small.
    """
    words = dictionary.agg(F.sum("words")).first()[0] or 0
    split = max(4, (words * len(sizes) // BUCKET_PHRASES).bit_length())

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def dealt() -> pa.RecordBatch:
            prints, counts = summed(*(np.concatenate(x) for x in zip(*held)))
            held.clear()
            own, first = np.unique((prints >> np.uint64(64 - split)).astype(np.int64), return_index=True)
            cuts = np.append(first, len(prints))
            rest = (prints >> np.uint64(32 - split)).astype("<u4")
            steps = np.diff(rest, prepend=rest[:1])
            steps[first] = rest[first]
            columns = [binary_column(x.view(np.uint8), cuts * x.itemsize) for x in (steps, np.minimum(counts, least).astype("<u4"))]
            return pa.RecordBatch.from_arrays([pa.array(own), *columns], ["bucket", "steps", "counts"])

        for part in text_blocks(batches, "chunk", BLOCK_BYTES // 2):
            copies = part.column("copies").to_numpy()
            for prints, _, _, row in phrases_of(*utf8(part.column("chunk")), sizes, overlap):
                held.append(summed(prints, copies[row]))
            if sum(len(prints) for prints, _ in held) > HELD_PHRASES:
                yield dealt()
        if held:
            yield dealt()

    def places(bucket: pa.Table) -> pa.Table:
        read = lambda name: [np.frombuffer(x.as_py(), "<u4") for x in bucket.column(name)]
        rest, counts = summed(np.concatenate([np.cumsum(x, dtype=np.uint32) for x in read("steps")]), np.concatenate(read("counts")).astype(np.int64))
        first = np.uint64(bucket.column("bucket")[0].as_py() << 32)
        place = (first | rest[counts >= least]) >> np.uint64(32 + split - bits)
        slot = (place >> np.uint64(6)).astype(np.int64)
        own, first = np.unique(slot, return_index=True)
        set_bits = np.bitwise_or.reduceat(np.uint64(1) << (place & np.uint64(63)), first) if len(own) else place
        return pa.table({"slot": own, "set_bits": set_bits.view(np.int64)})

    dealt = dictionary.select("chunk", "copies").mapInArrow(count, "bucket long, steps binary, counts binary")
    found = dealt.groupBy("bucket").applyInArrow(places, "slot long, set_bits long").toArrow()  # at most 2 ** (bits - 6) short rows, or one more a bucket
    table = np.zeros(1 << (bits - 6), np.int64)
    np.bitwise_or.at(table, found.column("slot").to_numpy(), found.column("set_bits").to_numpy())
    return table.view(np.uint64)


def phrase_counts(dictionary: DataFrame, sizes: list[int], overlap: int, frequent: np.ndarray) -> DataFrame:
    """Occurrences of the phrases in a table of ``frequent`` ones, as ``group``, ``size`` (words), ``phrase`` and ``a``."""
    allowed = dictionary.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = allowed.value
        shift = np.uint64(64 - (len(table).bit_length() + 5))
        held: list[pa.Table] = []

        def joined() -> pa.Table:
            found = pa.concat_tables(held).group_by(["group", "size", "phrase"], use_threads=False).aggregate([("a", "sum")])
            held.clear()
            return found.rename_columns(["group", "size", "phrase", "a"])

        for part in text_blocks(batches, "chunk", BLOCK_BYTES // 2):
            data, at = utf8(part.column("chunk"))
            copies = part.column("copies").to_numpy()
            for size, (prints, begins, ends, row) in zip(sizes, phrases_of(data, at, sizes, overlap)):
                place = prints >> shift
                likely = (table[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
                begins, lengths, row = begins[likely], (ends - begins)[likely], row[likely]
                phrase = binary_column(data[ragged(begins, lengths)], np.concatenate(([0], np.cumsum(lengths))), pa.string())
                held.append(pa.table({"group": part.column("group").take(pa.array(row)), "size": np.full(len(row), size, np.int32), "phrase": phrase, "a": copies[row]}))
            if sum(map(len, held)) > HELD_PHRASES:
                held.append(joined())
                if len(held[0]) > HELD_PHRASES // 2:
                    yield from joined().to_batches(max_chunksize=1 << 16)
        if held:
            yield from joined().to_batches(max_chunksize=1 << 16)

    found = dictionary.select("group", "chunk", "copies").mapInArrow(count, "group string, size int, phrase string, a long")
    return found.groupBy("group", "size", "phrase").agg(F.sum("a").alias("a"))


def collocations(df: DataFrame, group: str, text: str, longest: int = 3, least: int = 10, inside: int = 50, top: int = 2000, job: str = "phrases") -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each group, by how firmly their words belong together.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line
    breaks, and those into words at blanks. A phrase that occurs ``a`` times,
    ``least`` or more, scores ``a * a / (l * r)`` in millionths, rounded down,
    where ``l`` and ``r`` count its parts at the cut that gives the lowest score
    (the first of equal ones). One that stands inside a longer frequent phrase
    in ``inside`` percent of its occurrences or more is left out.

    Returns ``group``, rank from 1, phrase, a, l, r, n (all words of the group)
    and score; equal scores go to the more frequent phrase, then by phrase.
    Rows without a group form the group ``und``, texts that are null have no
    words, and repeated rows count each.
    """
    overlap = longest - 1
    texts = df.select(F.coalesce(F.col(group), F.lit("und")).alias("group"), F.col(text).alias("text")).where("text != ''")
    dictionary = stored(chunk_dictionary(texts, "group", "text", overlap), job)
    totals = dictionary.groupBy("group").agg(F.sum(F.col("words") * F.col("copies")).alias("n"))
    sizes = list(range(1, longest + 1))
    likely = frequent_table(dictionary, sizes, overlap, least)
    frequent = stored(phrase_counts(dictionary, sizes, overlap, likely).where(F.col("a") >= least), job)

    found = frequent.where("size > 1")
    cuts = found.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn("rest", F.expr("substring(phrase, char_length(first) + 2)"))
    part = lambda name, count: frequent.select("group", F.col("phrase").alias(name), F.col("a").alias(count))
    score = F.expr("cast(a as decimal(19, 0)) * a * 1000000bd div (cast(l as decimal(19, 0)) * r)")
    scored = cuts.join(part("first", "l"), ["group", "first"]).join(part("rest", "r"), ["group", "rest"]).withColumn("score", score)
    weakest = scored.groupBy("group", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))

    words = F.split("phrase", " ")
    shorter = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = found.where("size > 2").withColumn("words", words).select("group", F.explode(shorter).alias("phrase"), F.col("a").alias("longer"))
    longer = longer.groupBy("group", "phrase").agg(F.max("longer").alias("longer"))
    kept = weakest.join(longer, ["group", "phrase"], "left").where(f"longer is null or 100 * longer < {inside} * a")
    order = Window.partitionBy("group").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "group").select(F.col("group").alias(group), "rank", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
