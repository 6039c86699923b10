"""Preparing documents for training a language model, from raw texts to token ids.

Each stage takes the session, the documents that the one before kept, and the folder of the
tables; it returns documents with the same columns, the last one token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import byte_bpe, near_duplicates, secrets, string_tiling, toxicity
from tillroll.llm.id_lists import drop_listed
from tillroll.llm.vocabulary import tokenizer_file
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    lexicon = toxicity.learn_lexicon(toxicity.labelled_sample(docs, read_table(spark, base, "labels")))
    return toxicity.drop_toxic(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    gone = near_duplicates.group_near_duplicates(docs).filter("not kept").select("doc_id")
    return drop_listed(docs, gone, "doc_id")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return string_tiling.drop_leaks(docs, read_table(spark, base, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents stay; secrets in them are replaced by a mark."""
    clean = secrets.mask_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_documents(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents in ``base``. Each result is stored in the shared folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
