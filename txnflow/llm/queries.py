"""Corpus jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnflow.llm.byte_bpe import encode_and_decode, read_ranks
from txnflow.llm.crf import held_out
from txnflow.llm.filter_audit import filter_overlap, update_audit
from txnflow.llm.language_id import identify_language, train_language_model
from txnflow.llm.line_quality import quality_score, train_quality_model
from txnflow.llm.near_dedup import near_duplicates
from txnflow.llm.quality_rules import apply_quality_rules
from txnflow.llm.source_mix import mix_sources
from txnflow.llm.substring_dedup import remove_repeated_passages
from txnflow.llm.suffix_dedup import remove_repeated_bytes
from txnflow.llm.topk_search import integer_vector, top_k
from txnflow.llm.url_filter import filter_urls
from txnflow.llm.warc import read_warc, write_warc
from txnflow.session import checkpoint_root, job_folder, table_path

URL_RULES = """
    SELECT * FROM VALUES
        ('net', '/', 'block'),
        ('example.net', '/en/', 'allow'),
        ('example.com', '/de/', 'block'),
        ('org', '/fr/', 'allow')
    AS rules(host, path, verdict)
"""


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    checkpoint_root(spark)  # the operators cut long plans with checkpoints
    return spark.read.parquet(table_path(tables_dir, name))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule that covers each page's URL, and whether it allows or blocks the page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, spark.sql(URL_RULES)).select("page_id", "host", "path", "rule", "verdict")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that meets the sources' target weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target", "taken")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's counts, and whether it passes the limits of its language and source."""
    return apply_quality_rules(_table(spark, tables_dir, "documents"))


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in a tokenizer folder, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    vocabulary = read_ranks(vocabulary_path())
    docs = _table(spark, tables_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), vocabulary).alias("tokens"))
    return docs.select("doc_id", "tokens.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document by a model fitted to the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    score = quality_score(F.col("text"), train_quality_model(docs, labels))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of each document by a model fitted to the documents whose language is known."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = identify_language(F.col("text"), train_language_model(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.coalesce("found.language", F.lit("und")).alias("lang_pred"), F.col("found.score").alias("score")
    )


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its least doc_id."""
    return near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "class_id")


def passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages of 20 words that occurred earlier."""
    left = remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches by inner product for every twentieth vector, among all others."""
    vectors = _table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), integer_vector(F.col("embedding"), 64).alias("vector"))
    found = top_k(vectors.where(F.col("id") % 20 == 0), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the strings of 50 bytes that an earlier document has."""
    left = remove_repeated_bytes(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes from each language, in every order of applying them."""
    labels = _table(spark, tables_dir, "labels")
    return filter_overlap(update_audit(spark, table_path(tables_dir, "documents"), labels, job_folder(spark, "filter_audit")))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files and list the records that the files hold."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = job_folder(spark, "page_archive")
    write_warc(pages, folder)
    return read_warc(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
