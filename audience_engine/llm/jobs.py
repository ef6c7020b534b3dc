"""Runs of the text operators over a folder of tables, each returning one row per item with its result and digests."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm import bpe, grades, hard_negatives, licenses, line_rules, near_copies as copies, packing, phrases, repeats, secrets, sharding, vector_search, warc
from audience_engine.llm.batches import prepared, stored
from audience_engine.llm.numbering import numbered
from audience_engine.session import new_run_folder
from audience_engine.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return prepared(spark).read.parquet(table_path(tables_dir, name))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_roundtrip(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and digest both."""
    definition = bpe.tokenizer_definition(tokenizer or tokenizer_file())
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), "text", definition)
    narrow = encoded.select("doc_id", "token_ids")
    decoded = bpe.decode_tokens(narrow, "token_ids", definition)
    return decoded.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, limit: int = 2048) -> DataFrame:
    """Pack all documents into training sequences of at most ``limit`` tokens and store these; one row per piece, read from its sequence."""
    definition = bpe.tokenizer_definition(tokenizer or tokenizer_file())
    encoded = bpe.encode_texts(table(spark, tables_dir, "documents").select("doc_id", "text"), "text", definition)
    sequences = stored(packing.training_sequences(encoded, "doc_id", "token_ids", limit), "packed_documents")
    own_ids = lambda p: F.substring("token_ids", (p["offset"] * 4 + 1).cast("int"), (p["length"] * 4).cast("int"))
    row = lambda p: F.struct(*[p[c].alias(c) for c in ("doc_id", "piece", "start", "length")], F.crc32(own_ids(p)).alias("ids_crc32"), "sequence_id", p["offset"].alias("offset"))
    return sequences.select(F.inline(F.transform("pieces", row)))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Deal all documents to shards of nearly equal bytes, with a gapless place in each."""
    text = F.coalesce("text", F.lit(""))
    documents = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.crc32(F.coalesce("lang", F.lit(""))).alias("language")
    )
    dealt = sharding.kd_shards(stored(documents, "document_shards"), ["size", "text_crc32", "language"], "size", "doc_id", shards)
    placed = numbered(dealt.drop("language"), "shard", "slot", "document_shards")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, tables_dir: str, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products for every vector whose id is divisible by ``every``, against all vectors."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & finite).select(F.col("vec_id").alias("id"), scaled.alias("vector"))
    found = vector_search.top_k(vectors, vectors.where(F.col("id") % every == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def repeated_passages(spark: SparkSession, tables_dir: str, size: int = 13) -> DataFrame:
    """Remove passages of ``size`` words or more that an earlier document has; counts and a digest of the words that are kept, joined by single spaces."""
    kept = repeats.without_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id", "text", size, joined=True)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def labelled_documents(documents: DataFrame, labels: DataFrame, rows: int = 6000) -> DataFrame:
    """At most ``rows`` documents with a grade: 0 harmful, 1 poor, 2 good; those with the smallest hash of id and grade.

    They are chosen by ids alone, so only texts that are learned from leave their place.
    """
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    graded = labels.select("doc_id", grade.alias("grade")).where("grade is not null")
    chosen = documents.select("doc_id").join(graded, "doc_id").orderBy(F.xxhash64("doc_id", "grade")).limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_grades(spark: SparkSession, tables_dir: str, rows: int = 6000) -> DataFrame:
    """Grade every document by a model learned from the labelled ones, and say which to keep."""
    documents = table(spark, tables_dir, "documents")
    model = grades.train(labelled_documents(documents, table(spark, tables_dir, "labels"), rows), "text", "grade", rows)
    return grades.graded(documents.select("doc_id", "text"), "text", model, 2).drop("text")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, clean it line by line and say whether it is kept."""
    cleaned = line_rules.clean_lines(table(spark, tables_dir, "documents").select("doc_id", "text"), "text").drop("clean_text")
    counted = line_rules.text_counts(cleaned, "text").drop("text")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"), "lost_share")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in every document, by fixed patterns and by models learned from what these found."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = secrets.likelihood_ratios(secrets.labelled_tokens(documents, "text"))
    found = secrets.secret_spans(documents, "text", ratios)
    count = lambda kind: F.size(F.filter("pattern_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, _, _ in secrets.PATTERNS], F.sha2(secrets.listed("pattern_spans"), 256).alias("base_sha256"), secrets.listed("spans").alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, storing equal pages once, and read the archives back."""
    path = f"{new_run_folder(spark, 'archived_pages')}/archives"
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    return warc.read_pages(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all documents whose five-word shingles overlap by 80% or more."""
    return copies.near_copy_groups(table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id", "text")


def collocated_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two or three words in each language of all documents."""
    found = phrases.collocations(table(spark, tables_dir, "documents").select("lang", "text"), "lang", "text")
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which licences each document names or contains."""
    found = licenses.license_spans(table(spark, tables_dir, "documents").select("doc_id", "text"), "text")
    starts = F.transform("named", lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        licenses.labels("named").alias("base_labels"), licenses.labels("named", "licensed").alias("labels"), F.col("license_share").alias("score"), "licensed",
    )


def mined_negatives(spark: SparkSession, tables_dir: str, every: int = 50) -> DataFrame:
    """Hard negatives for every vector whose id is divisible by ``every``. Each seventh row takes the next label, as a set of mislabelled rows."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("long")
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = table(spark, tables_dir, "embeddings").where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    vectors = vectors.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector"))
    return hard_negatives.hard_negatives(vectors, vectors.where(F.col("id") % every == 0))
