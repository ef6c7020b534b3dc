"""Licence texts found by templates, each compiled to an automaton over words.

A template is a licence's wording with optional and replaceable regions. Its
automaton steps through a text word by word and accepts only if all mandatory
words follow each other exactly. Where a template may begin is found for whole
blocks of text at once: at its first mandatory words.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from audience_engine.llm.batches import text_blocks, utf8
from audience_engine.llm.license_templates import TEMPLATES
from audience_engine.llm.words import LOWER, word_spans

#: Names by which a text refers to a licence.
NAMES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")]
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
MARKUP = re.compile(r"\[\[|\]\]|\{\{\d+\}\}|[0-9a-z\x80-\U0010FFFF]+")
OPENING = 2


@dataclass
class Automaton:
    """States are numbered from 0 and kept as bits of one number.

    State s goes to s + 1 on its word (``on_word``) or on any word
    (``on_any``), and without a word to the later states in ``skips``. The
    last state accepts.
    """

    label: str
    opening: list[str] = field(default_factory=list)
    states: int = 0
    on_word: dict[str, int] = field(default_factory=dict)
    on_any: int = 0
    skips: dict[int, int] = field(default_factory=dict)
    skipping: int = 0

    def close(self) -> None:
        """Let ``skips`` give all states that can be reached without a word, not just the next."""
        for state in sorted(self.skips, reverse=True):  # skips lead onwards
            for later in list(self.skips):
                if self.skips[state] >> later & 1:
                    self.skips[state] |= self.skips[later]
        self.skipping = sum(1 << state for state in self.skips)

    def reached(self, states: int) -> int:
        """The states and all that can be reached from them without a word."""
        begins = states & self.skipping
        while begins:
            lowest = begins & -begins
            states |= self.skips[lowest.bit_length() - 1]
            begins ^= lowest
        return states

    def length(self, words: Iterator[str]) -> int | None:
        """How many words the template covers if it matches from the first on; the longest way to match."""
        states, count, found = self.reached(1), 0, None
        for word in words:
            states = self.reached((states & (self.on_word.get(word, 0) | self.on_any)) << 1)
            count += 1
            if states >> self.states & 1:
                found = count
            if not states:
                break
        return found


def compiled(label: str, template: str) -> Automaton:
    """The automaton of a template; it must open with ``OPENING`` mandatory words."""
    found, opened = Automaton(label), []
    for token in MARKUP.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), template)):
        if token == "[[":
            opened.append(found.states)
        elif token == "]]":
            begin = opened.pop()
            found.skips[begin] = found.skips.get(begin, 0) | 1 << found.states
        elif token[0] == "{":
            more = int(token[2:-2])
            for state in range(found.states, found.states + more):
                found.on_any |= 1 << state
                found.skips[state] = found.skips.get(state, 0) | 1 << (found.states + more)
            found.states += more
        else:
            if found.states == len(found.opening) < OPENING and not opened:
                found.opening.append(token)
            found.on_word[token] = found.on_word.get(token, 0) | 1 << found.states
            found.states += 1
    if opened or len(found.opening) < OPENING:
        raise ValueError(f"the template of {label} leaves a region open or doesn't begin with {OPENING} mandatory words")
    found.close()
    return found


def _places(words: np.ndarray, row: np.ndarray, phrase: list[int]) -> np.ndarray:
    """Where the words of a phrase stand one after the other in one text."""
    last = len(words) - len(phrase) + 1
    if last < 1:
        return np.zeros(0, np.int64)
    fits = row[:last] == row[len(phrase) - 1 :]
    for i, word in enumerate(phrase):
        fits &= words[i : last + i] == word
    return np.flatnonzero(fits)


def license_spans(df: DataFrame, text: str, names: list[tuple[str, str]] = NAMES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Add the licences that each text names or contains.

    Words are runs of digits, letters and characters beyond ASCII; A-Z count as
    a-z. ``n_words`` counts them. ``named`` and ``licensed`` list spans (``label``,
    ``start``, ``words``; words from 0): places where a licence's name stands, and
    texts that a template accepts, by start. ``license_share`` is the share of
    the text's words that lie in any of them. Columns of these names are
    replaced; a null or empty text has no words, no spans and a share of 0.
    """
    automata = [compiled(*t) for t in templates]
    phrases = [(label, phrase.split()) for phrase, label in names]
    vocabulary = pa.array(sorted({w for _, p in phrases for w in p} | {w for a in automata for w in a.opening}), pa.string())
    number = {w: i for i, w in enumerate(vocabulary.to_pylist())}
    spans = "array<struct<label:string,start:bigint,words:bigint>>"
    added = T._parse_datatype_string(f"n_words long, named {spans}, licensed {spans}, license_share double")
    df = df.drop(*added.names)
    schema = T.StructType([*df.schema.fields, *added.fields])
    span_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_blocks(batches, text):
            data, at = utf8(part.column(text))
            data = LOWER[data]
            begins, ends, row = word_spans(data, at, BETWEEN)
            edges = np.zeros(2 * len(begins) + 1, np.int32)  # words and the gaps between them, as one string column over the same bytes
            edges[:-1:2], edges[1::2] = begins, ends
            edges[-1] = ends[-1] if len(ends) else 0
            column = pa.Array.from_buffers(pa.string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(data)])
            words = pc.fill_null(pc.index_in(column, vocabulary), -1).to_numpy()[::2]
            count = np.bincount(row, minlength=len(part))
            before = np.cumsum(count) - count
            lists: list[list[list[dict]]] = [[[] for _ in range(len(part))] for _ in range(2)]
            covered = np.zeros(len(words) + 1, np.int64)

            def add(which: int, label: str, place: int, length: int) -> None:
                lists[which][row[place]].append({"label": label, "start": int(place - before[row[place]]), "words": length})
                covered[place] += 1
                covered[place + length] -= 1

            for label, phrase in phrases:
                for place in _places(words, row, [number[w] for w in phrase]):
                    add(0, label, place, len(phrase))
            for automaton in automata:
                for place in _places(words, row, [number[w] for w in automaton.opening]):
                    last = before[row[place]] + count[row[place]]
                    length = automaton.length(data[begins[i] : ends[i]].tobytes().decode() for i in range(place, last))
                    if length:
                        add(1, automaton.label, place, length)
            inside = np.bincount(row[np.cumsum(covered)[:-1] > 0], minlength=len(part))
            ordered = [pa.array([sorted(x, key=lambda s: (s["start"], s["label"], s["words"])) for x in found], span_type) for found in lists]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(count), *ordered, pa.array(inside / np.maximum(count, 1))], schema.names)

    return df.mapInArrow(scan, schema)


def labels(*spans: str) -> Column:
    """The distinct labels of span columns, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(s, lambda x: x["label"]) for s in spans]))), ",")
