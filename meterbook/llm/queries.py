"""The operators applied to the tables of a data folder, each table as ``NAME.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterbook.llm import decontaminate, html, minhash, mixing, scoring, search, secrets, tokens, toxicity, vectors


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return minhash.near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that ten-word windows of benchmark items cover, and a digest of those items."""
    found = decontaminate.benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from each document."""
    return mixing.mix(table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens.

    ``tokenizers`` is the folder of byte_bpe_50k.json, by default that in TOKENIZER_DIR.
    """
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokens.token_counts(table(spark, folder, "documents"), file).withColumn("over_limit", F.col("n_tokens") > 512)


def learning_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of the four fifths of the documents that classifiers may learn from."""
    return table(spark, folder, "labels").where(~held_out())


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels that aren't held out."""
    scores = toxicity.toxicity(table(spark, folder, "documents"), learning_labels(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page and its length in characters."""
    return html.page_texts(table(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """How well word pairs of the whole corpus predict each document."""
    return scoring.backoff_scores(table(spark, folder, "documents"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.ranked_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets every document shows openly, a digest of them, and where it has any, encoded ones included."""
    found = secrets.secrets(table(spark, folder, "documents"))
    plain = F.filter("secrets", lambda s: s["plain"])
    spans = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, secrets.KINDS), F.sha2(spans(plain), 256).alias("base_sha256"), spans("secrets").alias("spans"))
