"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables. All but the last return documents with their columns;
``run`` writes every stage's result to the shared run folder and reads it for
the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from audience_engine.llm import bpe, grades, near_copies, packing, repeats, secrets
from audience_engine.llm.batches import prepared, stored
from audience_engine.llm.jobs import labelled_documents, table, tokenizer_file

SEQUENCE_TOKENS = 2048


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier expects to be good; it learns from the labelled ones."""
    prepared(spark)
    model = grades.train(labelled_documents(docs, table(spark, sf_dir, "labels")), "text", "grade")
    return grades.graded(docs, "text", model, 2).where("selected").select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near copies."""
    prepared(spark)
    firsts = near_copies.near_copy_groups(docs, "doc_id", "text").where("doc_id = component_id").select("doc_id")
    return docs.join(firsts, "doc_id", "left_semi").select(*docs.columns)


def fresh_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    prepared(spark)
    kept = repeats.without_repeats(docs, "doc_id", "text").where("n_words > n_removed")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark."""
    prepared(spark)
    ratios = secrets.likelihood_ratios(secrets.labelled_tokens(docs.select("text"), "text"))
    found = secrets.secret_spans(docs, "text", ratios).withColumn("text", secrets.redacted("text", "spans"))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and build the training sequences: the token ids of each, and the pieces of documents in it."""
    prepared(spark)
    encoded = bpe.encode_texts(docs.select("doc_id", "text"), "text", bpe.tokenizer_definition(tokenizer_file()))
    return packing.training_sequences(encoded, "doc_id", "token_ids", SEQUENCE_TOKENS)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each),
    ("substring dedup", fresh_passages),
    ("secret scans", without_secrets),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
