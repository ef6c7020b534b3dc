"""Phrase mining, licence scans and hard negatives against brute force. All texts and vectors here are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from audience_engine.llm import hard_negatives, licenses, phrases
from audience_engine.llm.batches import prepared


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def counted_phrases(rows, longest, least, inside, top):
    """All collocations by direct counting of every phrase."""
    count, words = defaultdict(Counter), Counter()
    for group, text in rows:
        group = group or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[group] += len(found)
            for size in range(1, longest + 1):
                count[group].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = set()
    for group, own in count.items():
        frequent = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        longer = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        rows = []
        for phrase, a in frequent.items():
            if phrase in longer and 100 * longer[phrase] >= inside * a:
                continue
            score, cut = min((10**6 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k) for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), own[phrase[:cut]], own[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            result.add((group, rank, phrase.decode(), -a, left, right, words[group], -score))
    return result


@pytest.fixture(scope="module")
def texts(spark):
    """Prose of few words with copies, and odd rows: null, empty, blank, only punctuation, one word over and over, control characters."""
    prepared(spark)
    draw = random.Random(3)
    words = ["Zoë", "the", "of", "New", "york", " ", "x\x00y", *(f"w{i}" for i in range(30))]
    prose = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", ".\n", "\x0b"]) for _ in range(draw.randint(1, 120)))
    rows = [None, "", " \t", "?!.", "a " * 500, "a b\x0ca b\x0da b"] + [prose() for _ in range(60)]
    rows += [rows[-1]] * 30
    data = [(draw.choice(["en", "de", None]), t, "x", i) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "lang string, text string, phrase string, a long").repartition(3).cache()


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_direct_counts(texts, longest, monkeypatch):
    monkeypatch.setattr(phrases, "TRIGGER_WORDS", 4)
    found = phrases.collocations(texts, "lang", "text", longest, least=5, top=40)
    assert {tuple(r) for r in found.collect()} == counted_phrases([(r.lang, r.text) for r in texts.collect()], longest, 5, 50, 40)
    assert phrases.collocations(texts.limit(0), "lang", "text", longest).count() == 0


def test_long_texts_are_cut_between_pieces():
    draw = random.Random(4)
    text = "".join(draw.choice("ab ,") for _ in range(5000)).encode() + b"a" * 300 + b"."
    data, at = np.frombuffer(b"one, two" + text, np.uint8), np.array([0, 8, 8 + len(text)])
    parts = [(part.tobytes(), number.tolist()) for part, _, number in phrases.text_parts(data, at, 100)]
    assert b"".join(p for p, _ in parts) == data.tobytes() and len(parts) > 20
    assert all(p[-1:] in b",." for p, n in parts if n == [1]) and parts[0][1] == [0]


def test_equal_passages_give_equal_chunks():
    draw = random.Random(6)
    passage = " ".join(f"w{draw.randrange(1000)}" for _ in range(400))
    found = []
    for before in ("", "some words before it "):
        text = np.frombuffer((before + passage).encode(), np.uint8)
        _, words, data, at = phrases.chunks(text, np.array([0, len(text)]), 2, 16)
        assert words.sum() == len((before + passage).split())
        found.append({data[a:b].tobytes() for a, b in zip(at, at[1:])})
    assert len(found[0] & found[1]) >= len(found[0]) - 1 > 10


MIT = re.sub(r"\{\{12\}\}", "THE AUTHORS OR COPYRIGHT HOLDERS", licenses.TEMPLATES[0][1])
NOTICES = [
    ("MIT", MIT.replace("[[(including the next paragraph)]] ", ""), {"mit"}),
    ("MIT with the optional words", MIT.replace("[[", "").replace("]]", ""), {"mit"}),
    ("a mandatory word differs", MIT.replace("[[(including the next paragraph)]] ", "").replace("sublicense", "lease"), set()),
    ("a mandatory word is missing", MIT.replace("[[(including the next paragraph)]] ", "").replace("sublicense,", ""), set()),
    ("more words than the region takes", MIT.replace("[[(including the next paragraph)]] ", "").replace("AUTHORS", "x " * 12), set()),
    ("a grant", "Released UNDER the terms of the GNU General Public License, version 3 or later", {"gpl-3.0", "gpl"}),
    ("only a name", "the Apache-License", {"apache"}),
    ("not a name", "apachelicense apache licenses", set()),
]


def test_licences_match_their_mandatory_wording(spark):
    rows = [(i, text, name) for i, (name, text, _) in enumerate(NOTICES)]
    found = licenses.license_spans(prepared(spark).createDataFrame(rows, "doc_id long, text string, n_words string"), "text")
    got = {r.doc_id: set(filter(None, r.labels.split(","))) for r in found.select("doc_id", licenses.labels("named", "licensed").alias("labels")).collect()}
    assert got == {i: labels for i, (_, _, labels) in enumerate(NOTICES)}
    shares = {r.doc_id: r.license_share for r in found.collect()}
    assert shares[0] == shares[1] == 1 and shares[2] == 0 and shares[5] == 11 / 14


def test_licence_names_equal_direct_search(spark):
    draw = random.Random(9)
    words = ["GNU", "general", "public", "License", "apache", "cc", "by", "mit", "é", "0"]
    rows = [None, "", "--", "cc-by", "cc by cc by", "mit license " * 2000] + ["".join(draw.choice(words) + draw.choice([" ", "-", ".\n", ""]) for _ in range(200)) for _ in range(80)]
    table = prepared(spark).createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = licenses.license_spans(table, "text")
    for row in found.collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(row.text))
        want = sorted((i, label, len(p.split())) for p, label in licenses.NAMES for i in range(len(own)) if own[i : i + len(p.split())] == p.split())
        assert row.n_words == len(own) and [(s.start, s.label, s.words) for s in row.named] == want and 0 <= row.license_share <= 1
    assert licenses.license_spans(table.limit(0), "text").count() == 0


@pytest.mark.parametrize("template", ["one [[two", "[[one]] two three", "{{3}} two three", "one"])
def test_templates_need_closed_regions_and_an_opening(template):
    with pytest.raises(ValueError):
        licenses.compiled("x", template)


def mined(rows, anchors):
    """Hard negatives by comparing all pairs."""
    result = set()
    for a, label, v in rows:
        if a not in anchors:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for p, positive, _ in [s for s in scores if s[2] == label][:5]:
            fit = [s for s in scores if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            result |= {(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fit, 1)}
    return result


@pytest.mark.parametrize("top", [3, 200, 2**29])
def test_hard_negatives_equal_all_pairs(spark, top, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CELL_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 7)
    monkeypatch.setattr(hard_negatives, "PART_ROWS", 30)
    monkeypatch.setattr(hard_negatives, "LEAST_CALLS", 5)
    draw = random.Random(top)
    vectors = [[draw.randint(-top, top) + top // 2 for _ in range(11)] for _ in range(300)]
    rows = [(i, draw.randrange(4), vectors[i % 250]) for i in range(300)] + [(900, 1, []), (901, 2, [5]), (902, 2, [5]), (903, 1, [5]), (904, 1, [3])]
    table = prepared(spark).createDataFrame(rows, "id long, label long, vector array<long>").repartition(4)
    anchors = {i for i, _, _ in rows if i % 5 == 0 or i > 899}
    want = mined(rows, anchors)
    asked = table.where(table.id.isin(*anchors))
    assert len(want) > 100
    assert {tuple(r) for r in hard_negatives.hard_negatives(table, asked.union(asked)).collect()} == want
    assert hard_negatives.hard_negatives(table.limit(0), table.limit(0)).count() == 0


def test_a_scoring_call_holds_few_anchors_and_cells(spark, monkeypatch):
    for name, value in {"CELL_ROWS": 100, "PART_ROWS": 50, "SPAN_CELLS": 2, "LEAST_CALLS": 1}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    table = prepared(spark).range(2000).selectExpr("id", "id % 3 as label", "array(id % 7, id % 11) as vector")
    blocks = hard_negatives.candidate_blocks(table, 20)

    def met(anchor, scores, ids, labels):
        yield anchor["id"], len(scores)

    seen = hard_negatives.scored(blocks, table.where("id < 400"), 20, met, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"), F.max("n").alias("most")).collect()
    assert len(seen) == 400 and {r.n for r in seen} == {2000} and max(r.most for r in seen) <= 250


def test_scores_beyond_64_bits_are_an_error(spark):
    table = prepared(spark).createDataFrame([(1, 1, [2**40]), (2, 1, [2**40])], "id long, label long, vector array<long>")
    with pytest.raises(Exception, match="pass 64 bits"):
        hard_negatives.hard_negatives(table, table).collect()
