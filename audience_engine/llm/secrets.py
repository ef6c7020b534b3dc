"""Secret scans with built-in Spark functions: fixed patterns and character Markov models.

The patterns find assigned passwords and tokens, access keys and long hex
strings. Beyond them, two first-order Markov models over characters, one of
random strings and one of ordinary identifiers, are learned from labelled
samples; a long token whose log-likelihood ratio favours the random model is
a secret as well. Positions count code points, with the end exclusive.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and the least length of its value, in the order that breaks ties.
PATTERNS = [("assign", ASSIGN, 6), ("access", r"AKIA[A-Z0-9]{16,}", 20), ("hex", r"[0-9a-f]{24,}", 24)]
MODEL = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SPAN = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"


def _spans(text: Column, pattern: str, order: int, kind: str) -> Column:
    """All leftmost matches of a pattern with their positions, from the matches and the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    step = lambda a, x: F.struct(
        (a["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("at"),
        F.concat(a["spans"], F.array(F.struct((a["at"] + F.length(x["gap"])).alias("start"), F.lit(order).alias("order"), (a["at"] + F.length(x["gap"]) + F.length(x["match"])).alias("end"), F.lit(kind).alias("kind"), x["match"].alias("value")))).alias("spans"),
    )
    pairs = F.arrays_zip(found.alias("match"), F.slice(between, 1, F.size(found)).alias("gap"))
    pairs = F.transform(pairs, lambda x: F.struct(x["match"].alias("match"), x["gap"].alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda a: a["spans"])).otherwise(F.array().cast(SPAN))


def pattern_spans(df: DataFrame, text: str) -> DataFrame:
    """Add ``pattern_spans``: every match of the fixed patterns, by start and then kind; a null text has none."""
    whole = F.coalesce(text, F.lit(""))
    kinds = []
    for order, (kind, pattern, least) in enumerate(PATTERNS):
        spans = _spans(whole, pattern, order, kind)
        if kind == "assign":
            spans = F.transform(spans, lambda s: s.withField("value", F.regexp_extract(s["value"], ASSIGN, 2)))
            spans = F.filter(spans, lambda s: F.length(s["value"]) >= least)
        kinds.append(spans)
    return df.drop("pattern_spans").withColumn("pattern_spans", F.sort_array(F.concat(*kinds)))


def candidate_spans(df: DataFrame, text: str) -> DataFrame:
    """Add ``candidates``: long tokens outside the spans that the patterns found."""
    apart = lambda c, s: (c["end"] <= s["start"]) | (c["start"] >= s["end"])
    tokens = _spans(F.coalesce(text, F.lit("")), CANDIDATE, len(PATTERNS), MODEL)
    return df.drop("candidates").withColumn("candidates", F.filter(tokens, lambda c: F.forall(F.col("pattern_spans"), lambda s: apart(c, s))))


def random_strings(spark: SparkSession, count: int) -> DataFrame:
    """``count`` random strings (``value``) of 16 to 63 characters in the alphabets that keys and tokens are written in, the same on every run."""
    digest = F.sha2(F.col("id").cast("string"), 512)
    encoded = F.base64(F.unhex(digest))
    alphabets = [encoded, F.translate(encoded, "+/", "-_"), F.regexp_replace(encoded, "[+/=]", ""), F.lower(F.regexp_replace(encoded, "[+/=]", "")), digest, F.upper(digest)]
    return spark.range(count).select(F.substring(F.element_at(F.array(*alphabets), (F.col("id") % len(alphabets) + 1).cast("int")), F.lit(1), (16 + F.shiftright("id", 3) % 48).cast("int")).alias("value"))


def ordinary_identifiers(df: DataFrame, text: str) -> DataFrame:
    """Identifiers (``value``) made of three words of a text each, written as people write them.

    That is in snake, kebab or camel case, in capitals, as a path, or as a number such as a
    time or an article has.
    """
    words = F.regexp_extract_all(text, F.lit("[A-Za-z]{2,}"), F.lit(0))
    three = df.where(F.col(text).isNotNull()).select(words.alias("words")).select(F.posexplode(F.transform(F.sequence(F.lit(0), F.floor(F.size("words") / 3)), lambda i: F.slice("words", (3 * i + 1).cast("int"), 3))).alias("at", "words"))
    styles = [F.lower(F.array_join("words", "_")), F.upper(F.array_join("words", "_")), F.lower(F.array_join("words", "-")), F.replace(F.initcap(F.array_join("words", " ")), F.lit(" "), F.lit("")), F.array_join("words", "/")]
    digits = F.concat(*[F.crc32(F.concat(F.array_join("words", ""), F.lit(x))).cast("string") for x in "ab"])
    styles.append(F.when(F.size("words") == 3, F.regexp_replace(digits, "^(....)(..)(..)", "$1-$2-$3")).otherwise(digits))
    return three.select(F.element_at(F.array(*styles), (F.col("at") % len(styles) + 1).cast("int")).alias("value"))


def labelled_tokens(df: DataFrame, text: str, texts: int = 2000) -> DataFrame:
    """Labelled samples for the models: ``value``, and ``random`` for whether it is a random string.

    Random are made-up strings of all usual alphabets; ordinary are identifiers
    made of the corpus's own words, and so follow its languages. The words come
    from about ``texts`` texts, chosen by their hash.
    """
    share = max(1, df.count() // texts)
    chosen = df.select(text).where(F.pmod(F.xxhash64(text), F.lit(share)) == 0)
    return random_strings(df.sparkSession, 6 * texts).withColumn("random", F.lit(True)).unionByName(ordinary_identifiers(chosen, text).withColumn("random", F.lit(False)))


def _pairs(value: Column) -> Column:
    """The number of each pair of neighbouring characters, null where one isn't in the alphabet; one more null ends the list."""
    size = len(ALPHABET)
    codes = F.transform(F.split(value, ""), lambda c: F.when(c != "", F.instr(F.lit(ALPHABET), c) - 1))
    known = lambda c: F.when(c >= 0, c)
    return F.zip_with(codes, F.slice(codes, F.lit(2), F.size(codes)), lambda a, b: known(a) * size + known(b))


def likelihood_ratios(samples: DataFrame) -> list[float]:
    """The log ratio of both models' probabilities for each pair of characters.

    ``samples`` has ``value`` and ``random``. Only the counts per pair of
    characters, at most two for each of the alphabet's pairs, reach the
    driver. Without samples all ratios are 0.
    """
    size = len(ALPHABET)
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(_pairs(F.col("value"))).alias("pair"))
    counts = {True: [1.0] * size * size, False: [1.0] * size * size}
    for row in pairs.where("pair is not null and random is not null").groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] += row["count"]
    total = {k: [sum(v[a * size : (a + 1) * size]) for a in range(size)] for k, v in counts.items()}
    return [math.log(counts[True][i] / total[True][i // size]) - math.log(counts[False][i] / total[False][i // size]) for i in range(size * size)]


def secret_spans(df: DataFrame, text: str, ratios: list[float], least: float = 10.0) -> DataFrame:
    """Add ``pattern_spans`` and ``spans`` (those and the tokens that the models call random), each by start and then kind.

    ``least`` is the log-likelihood ratio from which a token counts as random.
    """
    table = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    ratio = lambda value: F.aggregate(_pairs(value), F.lit(0.0), lambda a, pair: a + F.coalesce(F.get(table, pair), F.lit(0.0)))
    df = candidate_spans(pattern_spans(df, text), text)
    return df.drop("spans").withColumn("spans", F.sort_array(F.concat("pattern_spans", F.filter("candidates", lambda c: ratio(c["value"]) >= least)))).drop("candidates")


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by a mark; ``spans`` is ordered by start."""
    whole = F.coalesce(F.col(text), F.lit(""))
    step = lambda a, s: F.struct(
        F.when(s["start"] < a["at"], a["out"]).otherwise(F.concat(a["out"], F.substring(whole, a["at"] + 1, s["start"] - a["at"]), F.lit(mark))).alias("out"),
        F.greatest(a["at"], s["end"]).alias("at"),
    )
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    end = lambda a: F.concat(a["out"], F.substring(whole, a["at"] + 1, F.length(whole)))
    return F.when(F.size(spans) == 0, F.col(text)).otherwise(F.aggregate(spans, start, step, end))
