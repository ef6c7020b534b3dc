"""Secret scans against a direct search, and their models on strings not learned from. All secrets here are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import string
import time

from audience_engine.llm import jobs, secrets
from audience_engine.llm.batches import prepared

KINDS = [
    ("assign", re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), lambda m: len(m[1]) >= 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24),
]
PROSE = "the customer asked for an order and the total value of her network address was wrong again so we called back later".split()


def test_pattern_spans_equal_a_direct_search(spark, tmp_path):
    draw = random.Random(13)
    bits = ["password", "API_KEY", "apikey", "secret", "Token", " ", "=", ":", '"', "'", "é", "\n", "AKIA", "AKIA" + "Q7" * 8, "0a" * 12, "abcdef", "x.y-z", "12", "ſecret=abcdefgh", "\U0001F511"]
    texts = [None, "", "token=abcde", "token: abcdef"] + ["".join(draw.choice(bits) for _ in range(draw.randint(1, 60))) for _ in range(300)]
    prepared(spark).createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, _all string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in jobs.document_secrets(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        found = sorted((m.start(), order, m.end(), kind) for order, (kind, pattern, long_enough) in enumerate(KINDS) for m in pattern.finditer(text or "") if long_enough(m))
        listed = [f"{kind}:{start}:{end}" for start, _, end, kind in found]
        row = rows[i]
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(x[3] == kind for x in found) for kind, _, _ in KINDS], text
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest(), text
        assert set(listed) <= set(row.spans.split(","))


def test_models_tell_random_strings_from_identifiers(spark):
    draw = random.Random(4)
    texts = prepared(spark).createDataFrame([(" ".join(draw.choice(PROSE) for _ in range(60)),) for _ in range(300)], "text string")
    ratios = secrets.likelihood_ratios(secrets.labelled_tokens(texts, "text"))
    alphabets = [string.ascii_letters + string.digits, string.ascii_lowercase + string.digits, string.ascii_letters + string.digits + "+/", "0123456789ABCDEF"]
    strange = [("".join(draw.choice(a) for _ in range(size)), True) for a in alphabets for size in (20, 24, 40) for _ in range(50)]
    plain = [(join.join(w.capitalize() if join == "" else w for w in (draw.choice(PROSE) for _ in range(5))), False) for join in ("_", "/", "") for _ in range(200)]
    rows = [(f"see {value} here", secret) for value, secret in strange + plain]
    found = secrets.secret_spans(spark.createDataFrame(rows, "text string, secret boolean"), "text", ratios).collect()
    caught = [bool(r.spans) for r in found if r.secret]
    alarms = [bool(r.spans) for r in found if not r.secret]
    assert sum(caught) >= 0.98 * len(caught) and sum(alarms) <= 0.02 * len(alarms)


def test_a_token_of_a_million_characters_is_scanned_at_once(spark):
    table = prepared(spark).createDataFrame([("Zq7x" * 250_000, "kept")], "text string, _all string")
    began = time.monotonic()
    row = secrets.secret_spans(table, "text", secrets.likelihood_ratios(table.selectExpr("text as value", "true as random"))).first()
    assert (row._all, [(s.start, s.end) for s in row.spans]) == ("kept", [(0, 1_000_000)]) and time.monotonic() - began < 60
