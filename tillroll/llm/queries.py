"""The operators of this package applied to whole tables, with the settings used in production.

Every query takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (byte_bpe, collocations, near_duplicates, order_minhash, quality, secrets, sharding, source_divergence,
                          string_tiling, token_counts, token_files, toxicity, url_filter)
from tillroll.llm.vocabulary import tokenizer_file
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table

SHARDS = 16
ALLOWED_URLS = ("org/", "com/fr/")
BLOCKED_URLS = ("example.org/es/", "example.org/en/1", "com/de/")


def _held_out() -> Column:
    """A fifth of all documents, whose labels no model learns from."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 5 == 0


def leaks_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents that contain benchmark items, with the items."""
    return string_tiling.find_leaks(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def verdicts_on_pages(spark: SparkSession, base: str) -> DataFrame:
    """Whether each page's URL may be crawled, by the rules above or else by the trained model."""
    model = url_filter.train_url_model(url_filter.labelled_urls(spark))
    return url_filter.judge_urls(read_table(spark, base, "pages"), model, ALLOWED_URLS, BLOCKED_URLS)


def duplicate_groups_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs, and the one kept of each."""
    return near_duplicates.group_near_duplicates(read_table(spark, base, "documents"), words=2)


def toxicity_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document. A fifth of the labels is held out of the learning."""
    docs = read_table(spark, base, "documents")
    held_out = _held_out()
    known = read_table(spark, base, "labels").filter(~held_out)
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, known))
    scored = toxicity.score_toxicity(docs, lexicon)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_counts_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"))


def secrets_in_documents(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    return secrets.scan_secrets(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def fingerprints_under_edits(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document, and how far it follows an edit of a third of the text."""
    return order_minhash.compare_with_edit(read_table(spark, base, "documents"))


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return byte_bpe.round_trip_digests(read_table(spark, base, "documents"),
                                       tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def shards_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in 16 equal shards, and its shard if there were 17."""
    placed = sharding.assign_shards(read_table(spark, base, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_file_contents(spark: SparkSession, base: str) -> DataFrame:
    """Write every document's token ids to binary files and list what the files hold."""
    folder = token_files.write_token_files(read_table(spark, base, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                           checkpoint_dir(spark))
    return token_files.read_token_files(spark, folder)


def quality_of_documents(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document. A fifth of the labels is held out of the learning."""
    docs = read_table(spark, base, "documents")
    model = quality.train_quality_model(docs, read_table(spark, base, "labels").filter(~_held_out()))
    return quality.score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score",
                                                     (F.col("score") >= 0.3).cast("int").alias("predicted"))


def wording_of_sources(spark: SparkSession, base: str) -> DataFrame:
    """How much the sources of each language differ, and the terms that set each apart."""
    return source_divergence.compare_sources(read_table(spark, base, "documents"))


def phrases_of_languages(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words stand together most notably."""
    return collocations.mine_collocations(read_table(spark, base, "documents"))
