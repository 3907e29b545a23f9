"""Jobs that run the operators on the Parquet tables in a data directory.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and ``pages``
(page_id, url), each stored as ``<name>.parquet``.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    when,
)

from barflow.llm import bpe
from barflow.llm.line_dedup import drop_repeated_runs
from barflow.llm.minhash import MinHash
from barflow.llm.mixing import MixtureConfig, mix
from barflow.llm.near_dedup import near_duplicate_groups
from barflow.llm.quality import classify_quality
from barflow.llm.quality_model import QualityModel, fit_quality_model
from barflow.llm.sharding import assign_shards
from barflow.llm.text import word_count
from barflow.llm.token_counts import token_count
from barflow.llm.url_filter import COMMON_PATTERNS, Rule, classify_urls
from barflow.llm.vocabulary import load_vocabulary
from barflow.sources.scratch import checkpoint_to_parquet

CONTEXT_TOKENS = 512
N_SHARDS = 8
MIXTURE_CONFIG = MixtureConfig(weights=(5, 2, 1), scale=1.5, max_copies=2)
SITE_RULES = (
    Rule.site("allow", "org", "/"),
    Rule.site("block", "example.org", "/es/"),
    Rule.site("block", "example.org", "/en/1"),
    Rule.site("allow", "com", "/fr/"),
    Rule.site("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality model on the labelled documents in the data directory."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_quality_model(docs, labels)


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning checksums for auditing a tokenized corpus."""
    vocabulary = load_vocabulary(tokenizer)
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", bpe.encode("text", vocabulary).alias("ids")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        _ids_digest("ids").alias("ids_sha256"),
        sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the context length."""
    counts = read_table(spark, data_dir, "documents").select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        token_count("text", load_vocabulary(tokenizer)).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on the labelled documents and classify every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return classify_quality(docs, train_quality_model(spark, data_dir)).drop("text")


def documents_without_repeated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, keeping the first occurrence of each."""
    return drop_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% four-word shingle similarity and flag one per cluster to keep."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes when sources are resampled to target weights."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpoint_to_parquet(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return mix(doc_sizes, MIXTURE_CONFIG, col("size")).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, co-locating identical texts."""
    text = coalesce("text", lit(""))
    checksum = crc32(text.cast("binary")).alias("text_crc32")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", checksum)
    # Shards are balanced by bytes, so assignments are not guaranteed stable if a shard is added.
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, N_SHARDS, group=text).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its site ``rule``, falling back to a common ``pattern``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_site = col("rule_kind") == "site"
    rule = col("rule")
    site_rule = when(is_site, rule)
    pattern_rule = when(~is_site, rule)
    return classify_urls(pages, SITE_RULES + COMMON_PATTERNS).select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        pattern_rule.alias("pattern"),
    )


JOBS = (
    encoded_documents,
    document_token_counts,
    document_quality,
    documents_without_repeated_runs,
    near_duplicate_documents,
    source_mix,
    document_shards,
    page_verdicts,
)


def _ids_digest(ids_col: str) -> Column:
    """Return the SHA-256 of token ids serialized as in a training file: little-endian uint32."""

    @arrow_udf("string")
    def digest(id_lists: pa.Array) -> pa.Array:
        packed = (row.values.to_numpy().astype("<u4") for row in id_lists)
        return pa.array(
            [hashlib.sha256(row).hexdigest() for row in packed], pa.string()
        )

    return digest(ids_col)
