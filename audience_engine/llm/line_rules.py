"""Line-first cleaning of documents with built-in Spark functions.

Every line is judged by itself: it must end like a sentence, must not look
like a navigation bar and must not be boilerplate. Lines that fail go; a
document that loses too much of its text that way is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
SENTENCE_END = r"""[.!?:;,…。！？؟।]["'”’»)\]]*[ \x09-\x0D]*$"""
#: Signs between the entries of a menu, and how many of them make a line one.
SEPARATORS, MENU = "|»›•·", 2
BOILERPLATE = (
    r"(?i)all rights reserved|terms of (use|service)|privacy policy|cookie (policy|settings)|accept (all )?cookies|"
    r"enable javascript|click here|sign up|log ?in to|subscribe to our|share (this|on)|copyright ©|licen[cs]ed under"
)


def _chars(text: Column, without: str) -> Column:
    return F.length(F.translate(text, without, ""))


def line_passes(line: Column) -> Column:
    """Whether a line is text: it ends like a sentence and is neither navigation nor boilerplate."""
    return line.rlike(SENTENCE_END) & (F.length(line) - _chars(line, SEPARATORS) < MENU) & ~line.rlike(BOILERPLATE)


def clean_lines(df: DataFrame, text: str, most_lost: float = 0.5) -> DataFrame:
    """Add ``clean_text``, ``lost_share`` (of the characters in words) and ``passed``.

    A null text is empty. A text without words loses nothing and passes.
    Columns of these names are replaced.
    """
    df = df.drop("clean_text", "lost_share", "passed")
    clean = F.array_join(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), line_passes), "\n")
    df = df.withColumn("clean_text", clean)
    had = _chars(F.coalesce(text, F.lit("")), WHITE)
    return df.withColumn("lost_share", F.when(had > 0, 1 - _chars(F.col("clean_text"), WHITE) / had).otherwise(0.0)).withColumn("passed", F.col("lost_share") <= most_lost)


def text_counts(df: DataFrame, text: str) -> DataFrame:
    """Add counts of each whole text: n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    ``n_repeat_words`` counts the words in five-word windows that occur twice
    or more in the text. Windows are compared by a 64-bit hash of their words'
    hashes. A null text is empty; columns of these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    df = df.drop(*names)
    own = df.columns
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, r"[ \x09-\x0D]+"), "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \x09-\x0D]"))
    df = df.select(*own, F.transform(words, lambda w: F.xxhash64(w)).alias("_words"), lines.alias("_lines"))
    windows = F.transform("_words", lambda w, i: F.xxhash64(w, *[F.get(F.col("_words"), i + k) for k in range(1, WINDOW)]))
    df = df.select("*", F.when(F.size("_words") >= WINDOW, F.slice(windows, 1, F.size("_words") - (WINDOW - 1))).otherwise(F.array().cast("array<bigint>")).alias("_windows"))
    placed = F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    df = df.select("*", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed).alias("_placed"))
    near = lambda i: F.get(F.col("_placed"), i)["w"]
    again = F.filter("_placed", lambda x, i: F.coalesce(near(i - 1) == x["w"], F.lit(False)) | F.coalesce(near(i + 1) == x["w"], F.lit(False)))
    df = df.select("*", F.sort_array(F.transform(again, lambda x: x["i"])).alias("_at"))
    covered = F.transform("_at", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(F.col("_at"), i + 1) - at, F.lit(WINDOW))))
    return df.select(
        *own,
        F.size("_words").cast("long").alias("n_words"),
        _chars(whole, WHITE).cast("long").alias("word_chars"),
        (F.length(whole) - _chars(whole, SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long").alias("n_repeat_words"),
    )
