"""Text operators against brute force, round trips and held-out rows. All texts, tokens and secrets here are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import struct
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard

import corpus_pipeline
from audience_engine.llm import bpe, grades, jobs, line_rules, near_copies, packing, repeats, secrets, sharding, vector_search, warc
from audience_engine.llm.batches import prepared
from audience_engine.llm.numbering import numbered

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark):
    """Odd rows (null, empty, blank, repeated) beside prose with copies, near copies and shared passages; with clashing column names."""
    prepared(spark)
    draw = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    prose = lambda n: [draw.choice(words) for _ in range(n)]
    passage = prose(40)
    rows = [None, "", " \t\n", "one two", "One TWO", "same", "same", "a " * 3000]
    for _ in range(25):
        base = prose(draw.randint(20, 300))
        near = list(base)
        near[draw.randrange(len(near))] = "changed"
        rows += [" ".join(base), " ".join(near), " ".join(base[:50] + passage + base[50:]), "\n".join(base)]
    data = [(i, t, i % 3, "x", t) for i, t in enumerate(rows)]
    return spark.createDataFrame(data, "doc_id long, text string, length long, token string, _text string").repartition(3).cache()


def rows_of(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("doc_id", *columns).collect()}


def test_passages_of_earlier_documents_go(texts):
    source = {r.doc_id: WORD.findall(r.text or "") for r in texts.collect()}
    first: dict[tuple, int] = {}
    for doc in sorted(source):
        for i in range(len(source[doc]) - 12):
            first.setdefault(tuple(source[doc][i : i + 13]), doc)
    want = {}
    for doc, words in source.items():
        gone = set()
        for i in range(len(words) - 12):
            if first[tuple(words[i : i + 13])] < doc:
                gone.update(range(i, i + 13))
        want[doc] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    assert rows_of(repeats.without_repeats(texts, "doc_id", "text", joined=True), "text", "n_words", "n_removed") == want
    cut = rows_of(repeats.without_repeats(texts, "doc_id", "text"), "text", "n_words", "n_removed")
    assert {d: (" ".join(WORD.findall(t or "")), *n) for d, (t, *n) in cut.items()} == want
    assert all(cut[r.doc_id][0] == r.text for r in texts.collect() if not want[r.doc_id][2])
    assert repeats.without_repeats(texts.limit(0), "doc_id", "text").count() == 0


def test_a_common_phrase_spreads_over_the_index(spark, texts, monkeypatch):
    draw = random.Random(8)
    word = lambda: f"v{draw.randrange(10**6)}"
    phrases = pa.array([" ".join(word() for _ in range(5)) for _ in range(500)])
    seeds = repeats._parsed(pa.RecordBatch.from_arrays([pa.array(range(500)), phrases], ["document", "text"]), 5)[3]
    phrase = phrases[int(seeds.argmin())].as_py()
    rows = [(i, " ".join([*(word() for _ in range(12)), phrase, *(word() for _ in range(12))])) for i in range(400)]
    table = prepared(spark).createDataFrame(rows, "document long, text string")
    monkeypatch.setattr(repeats, "SAMPLED", 2)
    monkeypatch.setattr(repeats, "COMMON_WINDOWS", 1000)
    common = repeats._common_seeds(table, 13)
    assert common.tolist() == [seeds.min()]
    _, _, prints, seed = repeats._parsed(table.toArrow().combine_chunks().to_batches()[0], 13)
    largest = lambda common: np.bincount(repeats._blocks_of(prints, seed, common, 20)).max() / len(prints)
    assert largest(common[:0]) > 0.4 and largest(common) < 0.1
    whole = rows_of(repeats.without_repeats(texts, "doc_id", "text"), "text", "n_removed")
    monkeypatch.setattr(repeats, "BLOCK_TEXT_BYTES", 10_000)
    monkeypatch.setattr(repeats, "COMMON_WINDOWS", 20)
    assert rows_of(repeats.without_repeats(texts, "doc_id", "text"), "text", "n_removed") == whole


def test_text_around_repeats_keeps_its_layout(spark):
    passage = "\n".join(f"shared{i}" for i in range(14))
    rows = [(0, f"Title\n\n  {passage}\n"), (1, f"é first\n\n\t{passage}\n\n  the\tend \n"), (2, " a\n\n b\r\n"), (3, None), (4, passage)]
    documents = prepared(spark).createDataFrame(rows, "doc_id long, text string").coalesce(1)
    want = dict(rows) | {1: "é first\n\n\t\n\n  the\tend \n", 4: ""}
    assert rows_of(repeats.without_repeats(documents, "doc_id", "text"), "text") == {d: (t,) for d, t in want.items()}
    full = documents.selectExpr("doc_id", "text", "length(text) n_chars")
    assert rows_of(corpus_pipeline.fresh_passages(spark, full, ""), "text") == {d: (want[d],) for d in (0, 1, 2)}


def test_near_copies_are_grouped_as_by_all_pairs(texts):
    sets = {}
    for r in texts.collect():
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group = {d: d for d in sets}
    for _ in range(6):
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    want = {d: (len(s), group[d]) for d, s in sets.items()}
    assert rows_of(near_copies.near_copy_groups(texts, "doc_id", "text"), "n_shingles", "component_id") == want
    assert near_copies.near_copy_groups(texts.limit(0), "doc_id", "text").count() == 0


def test_text_counts_and_line_rules(texts):
    got = rows_of(line_rules.text_counts(texts, "text"), "n_words", "word_chars", "n_repeat_words")
    for r in texts.collect():
        words = WORD.findall(r.text or "")
        at: dict[tuple, list[int]] = {}
        for i in range(len(words) - 4):
            at.setdefault(tuple(words[i : i + 5]), []).append(i)
        again = {i + k for places in at.values() if len(places) > 1 for i in places for k in range(5)}
        assert got[r.doc_id] == (len(words), sum(map(len, words)), len(again))
    page = texts.sparkSession.createDataFrame([(0, "Home | News | About\nThis is a sentence.\nAll rights reserved."), (1, None)], "doc_id long, text string")
    assert rows_of(line_rules.clean_lines(page, "text"), "clean_text", "passed") == {0: ("This is a sentence.", False), 1: ("", True)}


def test_secrets_by_pattern_and_by_model(spark):
    prepared(spark)
    draw = random.Random(3)
    strange = lambda: "".join(draw.choice("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz0123456789") for _ in range(28))
    plain = lambda: "_".join(draw.choice(["customer", "order", "value", "total", "network", "address"]) for _ in range(4))
    samples = spark.createDataFrame([(strange(), True) for _ in range(300)] + [(plain(), False) for _ in range(300)], "value string, random boolean")
    ratios = secrets.likelihood_ratios(samples)
    hidden, name = strange(), plain()
    rows = [(0, f"é Token: 'abcdef12' and password=abc"), (1, f"see {hidden} here"), (2, f"call {name} now"), (3, None), (4, "AKIA" + "Q" * 16 + " " + "a1" * 12)]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string"), "text", ratios)
    assert rows_of(found, secrets.listed("spans").alias("s")) == {0: ("assign:2:18",), 1: (f"random:4:{4 + len(hidden)}",), 2: ("",), 3: ("",), 4: ("access:0:20,hex:21:45",)}
    assert rows_of(found, secrets.redacted("text", "spans").alias("t"))[1] == ("see [secret] here",)
    assert set(secrets.likelihood_ratios(samples.limit(0))) == {0.0}


def test_tokens_equal_the_librarys_and_decode_back(spark):
    from tokenizers import Tokenizer

    definition = bpe.tokenizer_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library, own, draw = Tokenizer.from_str(definition), bpe.Codec(definition), random.Random(1)
    bits = ["a", "the", "'s", "'", "'ll", " ", "  ", "\n", "\t", "22", "!", "é", "中", " ", "😀", "<|endoftext|>", "x" * 50, "-" * 70, "\r\n", "\x1c", "ab" * 40]
    rows = ["".join(draw.choice(bits) for _ in range(draw.randint(0, 40))) for _ in range(1500)]
    rows += ["".join(draw.choice("abcdefgéü中") for _ in range(draw.randint(30, 900))) for _ in range(200)]
    ids, at = own.encode(pa.array(rows))
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [e.ids for e in library.encode_batch(rows, add_special_tokens=False)]
    assert own.decode(ids, at).to_pylist() == rows
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "some text")], "doc_id long, text string")
    decoded = bpe.decode_tokens(bpe.encode_texts(odd, "text", definition), "token_ids", definition)
    assert rows_of(decoded, "decoded") == {0: ("",), 1: ("",), 2: ("some text",)}


def test_packing_holds_every_piece_once(spark):
    prepared(spark)
    draw = random.Random(2)
    sizes = [draw.randint(0, 50) for _ in range(700)] + [7] * 300
    documents = spark.createDataFrame([(i, bytes(4 * n), "x") for i, n in enumerate(sizes)] + [(-1, None, "x")], "doc_id long, token_ids binary, offset string")
    pieces = packing.token_pieces(documents, "token_ids", 32).select("doc_id", "piece", "start", "length")
    placed = packing.pack(pieces, 32).toPandas()
    assert placed.groupby("doc_id").length.sum().to_dict() == {-1: 1} | {i: n + 1 for i, n in enumerate(sizes)}
    placed = placed.sort_values(["sequence_id", "offset"])
    total = placed.groupby("sequence_id").length
    assert (total.cumsum() - placed.length == placed.offset).all() and total.sum().max() <= 32
    assert placed.sequence_id.nunique() <= -(-placed.length.sum() // 32) + 1
    assert packing.pack(pieces.limit(0), 32).count() == 0
    counts = np.array([0, 0, 0, 2, 1, 0, 0, 1])
    assert packing.best_two_fit(counts, 10) == [(1, [7, 3]), (1, [4, 3])]


def test_sequences_hold_the_token_ids_of_every_document(spark, tmp_path):
    spark.createDataFrame([(i, f"text {i} " * (i % 90)) for i in range(300)] + [(300, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    documents = jobs.table(spark, str(tmp_path), "documents")
    encoded = bpe.encode_texts(documents, "text", bpe.tokenizer_definition(jobs.tokenizer_file()))
    want = {r.doc_id: bytes(r.token_ids or b"") + bytes(4) for r in encoded.collect()}
    sequences = packing.training_sequences(encoded, "doc_id", "token_ids", 64).collect()
    assert sorted(s.sequence_id for s in sequences) == list(range(len(sequences)))
    got: dict[int, dict[int, bytes]] = {}
    for s in sequences:
        assert len(s.token_ids) == 4 * sum(p.length for p in s.pieces) <= 4 * 64
        for p in s.pieces:
            got.setdefault(p.doc_id, {})[p.start] = bytes(s.token_ids[4 * p.offset : 4 * (p.offset + p.length)])
    assert {d: b"".join(parts[k] for k in sorted(parts)) for d, parts in got.items()} == want
    rows = jobs.packed_documents(spark, str(tmp_path), limit=64).collect()
    assert {(r.doc_id, r.start): r.ids_crc32 for r in rows} == {(d, k): zlib.crc32(x) for d, parts in got.items() for k, x in parts.items()}
    assert {"token_ids", "pieces"} < set(corpus_pipeline.packed(spark, documents, str(tmp_path)).columns)
    assert packing.training_sequences(encoded.limit(0), "doc_id", "token_ids", 64).count() == 0


def test_shards_are_even_and_numbered_without_gaps(spark):
    prepared(spark)
    draw = random.Random(4)
    rows = [(i, draw.randint(1, 900), draw.randint(0, 10**9)) for i in range(4000)] + [(i, 500, 77) for i in range(4000, 6000)]
    table = spark.createDataFrame(rows, "id long, size long, place long").repartition(5)
    dealt = numbered(sharding.kd_shards(table, ["size", "place"], "size", "id", 7), "shard", "slot", "test").toPandas()
    sums = dealt.groupby("shard")["size"].sum()
    assert len(dealt) == 6000 and len(sums) == 7 and sums.max() <= 1.05 * sums.mean()
    assert all(sorted(s.slot) == list(range(len(s))) for _, s in dealt.groupby("shard"))
    assert sharding.kd_shards(table.limit(0), ["size", "place"], "size", "id", 7).count() == 0


def test_plans_of_shards_do_not_grow_with_the_cuts(spark):
    prepared(spark)
    table = spark.createDataFrame([(i, 500 + i % 2, 77) for i in range(600)], "id long, size long, place long")
    plans = [sharding.kd_shards(table, ["size", "place"], "size", "id", shards)._jdf.queryExecution().optimizedPlan().toString() for shards in (2, 50)]
    assert len(plans[1]) < 1.1 * len(plans[0])


def test_counts_of_hash_cells_are_judged_before_they_leave_the_tasks(spark):
    prepared(spark)
    width = (1 << near_copies.CELL_BITS) // near_copies.SEGMENTS
    cells = np.full(width, 9, np.uint32)
    cells[[3, 5]] = 24, 5000
    surveyed = spark.createDataFrame([(None, None), (7, bytearray(cells.tobytes())), (7, bytearray(cells.tobytes()))], "segment int, cells binary")
    classes = near_copies.frequent_cells(surveyed)
    assert {int(i) - 7 * width: int(classes[i]) for i in np.flatnonzero(classes)} == {3: 1 + int(np.log2(48 - 22 - 5 * 18**0.5)), 5: 1 + int(np.log2(10000 - 22 - 5 * 18**0.5))}


def test_token_counts_travel_in_small_rows(spark):
    prepared(spark)
    table = spark.createDataFrame([(i, "all of these words are in every text " * 300 + str(i)) for i in range(40)], "id long, text string").coalesce(1)
    rows = near_copies.survey(table, "id", "text", 5).where("segment is not null").selectExpr("count(*) as n", "max(octet_length(cells)) as most", "sum(octet_length(cells)) as total").first()
    assert rows["n"] == near_copies.SEGMENTS
    assert rows["most"] <= 1 << 14 and rows["total"] < 5 << 20


@pytest.mark.parametrize("top", [50, 2**28])
def test_search_equals_the_full_product(spark, top, monkeypatch):
    prepared(spark)
    monkeypatch.setattr(vector_search, "CANDIDATE_ROWS", 90)
    values = np.random.default_rng(0).integers(-top, top, (600, 40))
    values[100:140] = values[7]
    vectors = spark.createDataFrame([(i, v.astype(float).tolist()) for i, v in enumerate(values)], "id long, vector array<double>").repartition(3)
    got = vector_search.top_k(vectors, vectors.where("id % 50 = 0"), 10).toPandas()
    for query in range(0, 600, 50):
        score = values @ values[query]
        want = [i for i in np.lexsort((np.arange(600), -score)) if i != query][:10]
        mine = got[got.query_id == query].sort_values("rank")
        assert mine.id.tolist() == want and mine.score.tolist() == score[want].tolist()


def test_archives_give_back_every_page(spark, tmp_path):
    prepared(spark)
    rows = [(0, "http://a", "<p>é</p>"), (1, None, None), (2, "http://b", ""), (3, "http://c", "<p>é</p>"), (4, "http://d", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    warc.write_archives(pages, str(tmp_path / "a"))
    got = {r.page_id: r for r in warc.read_pages(spark, str(tmp_path / "a")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {0: ("revisit", 3), 1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None)}
    assert bytes(got[3].payload).decode() == "<p>é</p>" and got[1].payload_bytes == 0 and got[4].payload_bytes == 300_000
    whole = warc.record(1, "u", b"abc", "1970-01-01T00:00:00Z", None)
    for broken in (whole[:-1], whole.replace(b"abc", b"abd"), whole.replace(b"WARC-Type", b"WARC-Typ")):
        with pytest.raises(ValueError):
            warc.parsed(broken)


STANDARD = [  # as other writers make them
    ("warcinfo", "WARC/1.0", "application/warc-fields", b"software: x\r\nformat: WARC\r\n", {}),
    ("request", "WARC/1.1", "application/http; msgtype=request", b"GET / HTTP/1.1\r\nHost: a.example\r\n\r\n", {}),
    ("response", "WARC/1.0", "application/http;msgtype=response", b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n<p>a\r\n\r\nb</p>", {"warc-target-uri": "http://a.example/"}),
    ("revisit", "WARC/1.1", "application/http", b"HTTP/1.1 304 Not Modified\r\n\r\n", {"WARC-Refers-To": "<urn:uuid:2>", "WARC-Payload-Digest": "sha1:ABC"}),
    ("metadata", "WARC/1.1", None, b"", {}),
]


@pytest.mark.parametrize("shared", [None, "plain", "packed"])
def test_archives_of_other_writers(spark, tmp_path, shared):
    content = b"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\n" * 20
    packed = content if shared == "plain" else zstandard.ZstdCompressor().compress(content)
    options = {"dict_data": zstandard.ZstdCompressionDict(content)} if shared else {}
    archive = struct.pack("<II", 0x184D2A5D, len(packed)) + packed if shared else b""
    for i, (kind, version, content_type, block, more) in enumerate(STANDARD):
        fields = {"Warc-Type": kind, "WARC-Record-ID": f"<urn:uuid:{i}>", "WARC-Date": "2026-01-01T00:00:00Z", "Content-Length": len(block), "Content-Type": content_type} | more
        head = "".join(f"{k}:{v}\r\n" for k, v in fields.items() if v is not None)
        archive += zstandard.ZstdCompressor(**options).compress(f"{version}\r\n{head}\r\n".encode() + block + b"\r\n\r\n")
    (tmp_path / "a.warc.zst").write_bytes(archive)
    rows = {r.record_id: r for r in warc.read_archives(prepared(spark), str(tmp_path)).collect()}
    assert [rows[f"urn:uuid:{i}"].record_type for i in range(5)] == [x[0] for x in STANDARD]
    page, again = rows["urn:uuid:2"], rows["urn:uuid:3"]
    assert (bytes(page.payload), page.payload_bytes, page.url) == (b"<p>a\r\n\r\nb</p>", 13, "http://a.example/")
    assert page.payload_digest == base64.b32encode(hashlib.sha1(b"<p>a\r\n\r\nb</p>").digest()).decode()
    assert (again.refers_to, again.payload, again.payload_bytes, again.payload_digest) == ("urn:uuid:2", None, None, "ABC")
    assert warc.read_pages(spark, str(tmp_path)).count() == 0
    (tmp_path / "a.warc.zst").write_bytes(archive[:-3])
    with pytest.raises(Exception, match="ends within a frame"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_grades_hold_on_rows_not_learned_from(spark):
    prepared(spark)
    draw = random.Random(6)
    words = [f"word{i}" for i in range(300)]

    def text(grade):
        own = [draw.choice(words) for _ in range(draw.randint(20, 200))]
        return " ".join([w + "###" for w in own] if grade == 1 else own + ["awful", "horrid"] if grade == 0 else own)

    rows = [(i, text(i % 3), i % 3) for i in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, grade long")
    model = grades.train(table.where("doc_id < 900"), "text", "grade")
    odd = spark.createDataFrame([(-1, None, 2), (-2, "", 2)], table.schema)
    found = grades.graded(table.where("doc_id >= 900").union(odd), "text", model, 2).toPandas().set_index("doc_id")
    assert not found.selected[[-1, -2]].any()
    right = found.selected[found.index >= 0] == (found.grade[found.index >= 0] == 2)
    assert right.mean() > 0.95


def test_copies_of_one_text_do_not_fill_the_sample(spark):
    prepared(spark)
    first = spark.range(20_000).selectExpr("concat('copy ', id) AS text", "xxhash64(concat('copy ', id)) AS hash").orderBy("hash").first().text
    rows = [(i, first, 0) for i in range(300)] + [(i, f"text {i}", 1 + i % 2) for i in range(300, 600)]
    model = grades.train(spark.createDataFrame(rows, "doc_id long, text string, grade long"), "text", "grade", 100)
    assert len(model.thresholds) == 2


def test_empty_tables_and_missing_labels_have_a_result(spark, tmp_path):
    prepared(spark)
    documents = spark.createDataFrame([(0, "some text", "en", "web", 9), (1, None, None, None, None)], "doc_id long, text string, lang string, source string, n_chars long")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for name, rows in (("empty", documents.limit(0)), ("unlabelled", documents)):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
    assert jobs.document_grades(spark, str(tmp_path / "empty")).count() == 0
    assert rows_of(jobs.document_grades(spark, str(tmp_path / "unlabelled")), "expected_grade", "reach_probability", "selected") == {0: (0.0, 0.0, False), 1: (0.0, 0.0, False)}
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
