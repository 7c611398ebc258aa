"""Prepare a text corpus for training: from raw documents to token ids.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; `run` applies all of
them to the table `documents`. Stages but the last return the columns of that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.byte_bpe import encode_and_decode, read_ranks
from txnflow.llm.language_id import identify_language, train_language_model
from txnflow.llm.near_dedup import drop_near_duplicates
from txnflow.llm.queries import vocabulary_path
from txnflow.llm.source_mix import mix_sources
from txnflow.llm.substring_dedup import remove_repeated_passages
from txnflow.session import checkpoint_root, job_folder, table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
#: Share of a text's letters that must be in a language for it to overrule `lang`.
CLEAR = 0.9


def language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter; set `lang` where it is null or the text is clearly in another language.

    Null and empty texts have no letter. Repeated rows all stay. If no document names its language,
    there is nothing to learn from, and `lang` stays as it is.
    """
    checkpoint_root(spark)
    found = docs.select(COLUMNS).withColumn("found", identify_language(F.col("text"), train_language_model(docs)))
    clear = F.when(F.col("found.score") >= CLEAR, F.col("found.language"))
    kept = found.where("not found.language <=> 'und'")
    return kept.withColumn("lang", F.coalesce(clear, "lang", "found.language")).select(COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the least id.

    Documents without a word are no duplicates of others; of repeated rows one stays.
    """
    checkpoint_root(spark)
    return drop_near_duplicates(docs).select(COLUMNS)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occurred earlier; drop documents of which nothing is left.

    Null and empty texts go. Repeated rows are cut alike. Null ids count as the greatest.
    """
    checkpoint_root(spark)
    left = remove_repeated_passages(docs, keep=["lang", "source"]).where("n_removed < n_words")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks for: never, once or twice.

    A null source is a source of its own. Texts without a word are never taken.
    """
    checkpoint_root(spark)
    mixed = mix_sources(docs).where("taken > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.expr("taken div size")))).select(COLUMNS)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to. A null text has no ids and decodes to an empty one."""
    encoded = docs.select("doc_id", "lang", "source", encode_and_decode(F.col("text"), read_ranks(vocabulary_path())).alias("tokens"))
    return encoded.select("doc_id", "lang", "source", F.col("tokens.ids").alias("token_ids"), F.col("tokens.decoded").cast("string").alias("text"))


STAGES = [
    ("language", language),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("mix", mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, each written to the shared checkpoint folder and read again by the next."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        folder = job_folder(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
