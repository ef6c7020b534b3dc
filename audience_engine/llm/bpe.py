"""Byte-level BPE encoding and decoding of whole texts by tree concatenation.

The pre-tokenizer splits a text into pieces (words with their leading blank,
digit runs, punctuation runs, white space). Equal pieces have equal ids, so a
task encodes each different piece once. A piece that stays long unsplit (a
run of letters or signs without a boundary) would make plain BPE slow: it is
cut into halves down to short leaves, the leaves of all long pieces are
encoded in one parallel call, and neighbours are joined again. At a join, a
growing window of ids on both sides is encoded anew until its outermost ids
equal the old ones; BPE ids are valid exactly if every neighbouring pair is,
so the joined ids are those of the whole piece.

Ids travel as binary columns of little-endian unsigned 32-bit integers, so
Spark's own functions can take their length, checksum or digest.
"""

from __future__ import annotations

import functools
import json
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from audience_engine.llm.batches import binary_column, ragged, text_blocks, utf8
from audience_engine.llm.words import fingerprints

LEAF_CHARS = 32
#: Most pieces beyond the frequent ones never come again, so a worker that keeps more gains little.
KNOWN_PIECES = 1 << 18
OTHER, LETTER, NUMBER, SPACE, UNSURE = range(5)
#: Characters with the Unicode property White_Space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]


@functools.cache
def character_classes() -> np.ndarray:
    """Letter, number, white space or other for every code point.

    Code points that Unicode assigned or moved after version 3.2 are UNSURE,
    because libraries with other Unicode tables may class them differently.
    """
    kinds = {"L": LETTER, "N": NUMBER, "C": UNSURE}
    old = unicodedata.ucd_3_2_0.category

    def kind(c: str) -> int:
        now = unicodedata.category(c)
        return UNSURE if old(c)[0] != now[0] or now == "Cn" else OTHER if now in ("Cc", "Cf", "Co") else kinds.get(now[0], OTHER)

    table = np.full(sys.maxunicode + 1, UNSURE, np.uint8)
    table[: 0x30000] = [kind(chr(i)) for i in range(0x30000)]
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(points: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Where the pre-tokenizer's pieces begin in texts that lie one after the other.

    ``texts`` has the start of each non-empty text. A piece is a run of
    letters, of digits or of other signs with one blank before it, a
    contraction such as 's, or white space; white space before a word leaves
    its last character out.
    """
    n = len(points)
    kinds = character_classes()[points]
    begins = np.zeros(n + 1, bool)
    begins[texts] = begins[n] = True
    runs = begins.copy()
    runs[1:n] |= kinds[1:] != kinds[:-1]
    at = np.flatnonzero(runs[:n])
    end = np.append(at[1:], n)
    kind, first = kinds[at], begins[at]
    starts = np.zeros(n, bool)
    starts[at] = True
    blank = np.zeros(len(at), bool)
    blank[1:] = (kind[1:] != SPACE) & ~first[1:] & (kind[:-1] == SPACE) & (points[at[1:] - 1] == 0x20)
    starts[at[blank]] = False
    starts[at[blank] - 1] = True
    inner = (kind == SPACE) & ~begins[end]
    starts[end[inner] - 1] = True
    quote = np.flatnonzero((points[at] == 0x27) & (end - at == 1) & ~blank & ~begins[end])
    quote = quote[kind[np.minimum(quote + 1, len(at) - 1)] == LETTER] if len(quote) else quote
    for tail in CONTRACTIONS:
        long_enough = quote[end[quote + 1] - at[quote + 1] >= len(tail)] if len(quote) else quote
        hit = long_enough[np.all([points[at[long_enough] + 1 + i] == ord(c) for i, c in enumerate(tail)], axis=0)] if len(long_enough) else long_enough
        starts[at[hit] + 1] = False
        rest = at[hit] + 1 + len(tail)
        starts[rest[rest < end[hit + 1]]] = True
    return np.flatnonzero(starts)


@functools.cache
def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable Latin-1 for itself, the others from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class Codec:
    """Encodes and decodes texts with one byte-level BPE vocabulary; keeps what it has encoded for the next texts."""

    def __init__(self, definition: str):
        import tiktoken

        self.definition = definition
        setup = json.loads(definition)
        split = setup.get("pre_tokenizer") or {}
        if setup.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError("only plain byte-level BPE definitions are supported")
        added = {t["id"]: t["content"] for t in setup.get("added_tokens", [])}
        self.added = list(added.values())
        vocabulary = {i: w for w, i in setup["model"]["vocab"].items() if i not in added}
        byte = byte_of_character()
        pieces = [added[i].encode() if i in added else bytes(byte[c] for c in vocabulary.get(i, "")) for i in range(max([*vocabulary, *added]) + 1)]
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.piece_length = np.array([len(p) for p in pieces], np.int64)
        self.piece_at = np.cumsum(self.piece_length) - self.piece_length
        if [m for i, m in enumerate(setup["model"]["merges"]) if vocabulary.get(256 + i) != "".join(m.split(" ") if isinstance(m, str) else m)]:
            raise ValueError("the vocabulary must list its merges in order, after the 256 bytes")
        self.ranks = ranks = {pieces[i]: i for i in vocabulary}
        self.lines = tiktoken.Encoding("lines", pat_str=r"[^\n]+|\n", mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[b"\n"]
        self._forget()

    @functools.cached_property
    def whole(self):
        """Encodes a text as one piece; made when the first long piece comes."""
        import tiktoken

        return tiktoken.Encoding("whole", pat_str=r"[\s\S]+", mergeable_ranks=self.ranks, special_tokens={})

    @functools.cached_property
    def tokenizer(self):
        """The library's own tokenizer, for texts that it must split itself."""
        from tokenizers import Tokenizer

        found = Tokenizer.from_str(self.definition)
        found.no_truncation()
        found.no_padding()
        return found

    def _forget(self) -> None:
        self.known, self.known_at, self.known_length = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _bytes(self, ids: list[int]) -> bytes:
        return b"".join(self.piece_bytes[self.piece_at[i] : self.piece_at[i] + self.piece_length[i]].tobytes() for i in ids)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def joined(self, left: list[int], right: list[int]) -> list[int]:
        """Ids of a text from those of its two parts: encode a growing window around the join until both sides agree."""
        size = 2
        while True:
            a, b = left[-size:], right[:size]
            whole_left, whole_right = len(a) == len(left), len(b) == len(right)
            try:
                window = self.whole.encode_ordinary(self._bytes(a + b).decode())
            except UnicodeDecodeError:  # the window cuts a character
                size += 1
                continue
            if (whole_left or window[0] == a[0]) and (whole_right or window[-1] == b[-1]):
                return left[: len(left) - len(a)] + window + right[len(b) :]
            size *= 2

    def concatenated(self, pieces: list[str]) -> list[list[int]]:
        """Ids of unsplit pieces by tree concatenation; a piece of one leaf is encoded as it is."""
        leaves: list[str] = []
        trees = []
        for piece in pieces:
            count = 1
            while len(piece) > count * LEAF_CHARS:
                count *= 2
            cut = [len(piece) * i // count for i in range(count + 1)]
            trees.append((len(leaves), count))
            leaves += [piece[a:b] for a, b in zip(cut, cut[1:])]
        encoded = self.whole.encode_ordinary_batch(leaves, num_threads=2) if leaves else []
        out = []
        for first, count in trees:
            level = encoded[first : first + count]
            while len(level) > 1:
                level = [self.joined(a, b) for a, b in zip(level[::2], level[1::2])]
            out.append(level[0])
        return out

    def _learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces and keep their ids; returns where each begins in ``self.ids`` and its length.

        Short pieces go through one call, as lines of a text whose line breaks then part the ids.
        """
        plain = np.array([len(p) <= LEAF_CHARS and "\n" not in p for p in pieces])
        lines = self.lines.encode_to_numpy("".join(f"{p}\n" for p, own in zip(pieces, plain) if own))
        cut = np.flatnonzero(lines == self.line_break)
        others = self.concatenated([p for p, own in zip(pieces, plain) if not own])
        begin, length = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        begin[plain] = np.append(-1, cut[:-1])[: len(cut)] + 1
        length[plain] = cut - begin[plain]
        length[~plain] = [len(x) for x in others]
        begin[~plain] = len(lines) + np.cumsum(length[~plain]) - length[~plain]
        begin += len(self.ids)
        self.ids = np.concatenate([self.ids, lines, np.array([i for x in others for i in x], np.uint32)])
        return begin, length

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column, one after the other, and where each text's ids begin."""
        data, at = utf8(column)
        text = data.tobytes().decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[at]
        unsure = np.concatenate(([0], np.cumsum(character_classes()[points] == UNSURE)))
        odd = np.diff(unsure[chars]) > 0
        if any(word in text for word in self.added):
            odd |= np.array([any(word in text[a:b] for word in self.added) for a, b in zip(chars, chars[1:])], bool)
        filled = chars[:-1][np.diff(chars) > 0]
        if not len(filled):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        starts = piece_starts(points, filled)
        ends = np.append(starts[1:], len(points))
        prints = fingerprints(points, starts, ends)
        if len(self.known) > KNOWN_PIECES:
            self._forget()
        different, where, inverse = np.unique(prints, return_index=True, return_inverse=True)
        place = np.searchsorted(self.known, different)
        new = np.ones(len(different), bool) if not len(self.known) else self.known[np.minimum(place, len(self.known) - 1)] != different
        if new.any():
            begin, length = self._learn([text[starts[i] : ends[i]] for i in where[new]])
            self.known_at, self.known_length = np.insert(self.known_at, place[new], begin), np.insert(self.known_length, place[new], length)
            self.known = np.insert(self.known, place[new], different[new])
            place = np.searchsorted(self.known, different)
        place = place[inverse]
        lengths = self.known_length[place]
        ids = self.ids[ragged(self.known_at[place], lengths)]
        offsets = np.concatenate(([0], np.cumsum(lengths)))[np.searchsorted(starts, chars)]
        if odd.any():  # texts with special tokens or recent characters: the library splits them itself
            rows = [ids[a:b] for a, b in zip(offsets, offsets[1:])]
            which = np.flatnonzero(odd)
            for i, x in zip(which, self._plain([text[chars[i] : chars[i + 1]] for i in which])):
                rows[i] = np.array(x, np.uint32)
            return np.concatenate(rows), np.concatenate(([0], np.cumsum([len(x) for x in rows])))
        return ids, offsets

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """The text of each row of ids; bytes that are no UTF-8 become replacement characters."""
        lengths = self.piece_length[ids]
        data = self.piece_bytes[ragged(self.piece_at[ids], lengths)]
        at = np.concatenate(([0], np.cumsum(lengths)))[offsets]
        try:
            data.tobytes().decode()
            return binary_column(data, at, pa.string())
        except UnicodeDecodeError:
            return pa.array([data[a:b].tobytes().decode(errors="replace") for a, b in zip(at, at[1:])], pa.string())


_codecs: dict[int, Codec] = {}


def codec(definition: str) -> Codec:
    """The codec of this Python process for a definition; a reused worker keeps it from task to task."""
    key = hash(definition)
    if key not in _codecs:
        _codecs[key] = Codec(definition)
    return _codecs[key]


def tokenizer_definition(path: str) -> str:
    """Read a tokenizer file on the driver; it travels to the tasks with their code (1 to 2 MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encode_texts(df: DataFrame, text: str, definition: str, ids: str = "token_ids") -> DataFrame:
    """Add the token ids of a text column as a binary column of unsigned 32-bit little-endian integers.

    A null or empty text has no ids (an empty value). A text may be of any
    length that fits a task. An existing column named like ``ids`` is replaced.
    """
    df = df.drop(ids)
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for block in text_blocks(batches, text):
            found, offsets = own.encode(block.column(text))
            yield block.append_column(ids, binary_column(found.astype("<u4").view(np.uint8), offsets * 4))

    return df.mapInArrow(encode, T.StructType([*df.schema.fields, T.StructField(ids, T.BinaryType())]))


def decode_tokens(df: DataFrame, ids: str, definition: str, text: str = "decoded") -> DataFrame:
    """Add the text of a column of token ids, as ``encode_texts`` makes it; null ids are an empty text."""
    df = df.drop(text)
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for block in text_blocks(batches, ids):
            data, at = utf8(block.column(ids))
            yield block.append_column(text, own.decode(np.frombuffer(data.tobytes(), "<u4"), at // 4))

    return df.mapInArrow(decode, T.StructType([*df.schema.fields, T.StructField(text, T.StringType())]))
