"""Build a tokenized training mix from raw documents: filter, deduplicate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last
preserve the input schema and pass extra columns through unchanged. Handling of nulls, duplicate
rows and empty tables follows each stage's underlying operator.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from barflow.llm import bpe
from barflow.llm.line_dedup import drop_repeated_runs
from barflow.llm.mixing import expand_copies, mix
from barflow.llm.near_dedup import drop_near_duplicates
from barflow.llm.quality import classify_quality
from barflow.llm.queries import MIXTURE_CONFIG, read_table, train_quality_model
from barflow.llm.text import WORD_PATTERN
from barflow.llm.vocabulary import load_vocabulary
from barflow.sources.scratch import keeps_only_result


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including null and empty texts."""
    model = train_quality_model(spark, sf_dir)
    return _run_with_isolated_columns(
        docs, lambda df: classify_quality(df, model).filter("kept")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that have no words left as a result."""
    should_keep = (col("n_removed_lines") == 0) | col("text").rlike(WORD_PATTERN)
    deduped = _run_with_isolated_columns(
        docs, lambda df: drop_repeated_runs(df).filter(should_keep)
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mixture, emitting zero, one or two copies of each."""
    return _run_with_isolated_columns(
        docs, lambda df: expand_copies(mix(df, MIXTURE_CONFIG))
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode to its text. Null text is treated as empty."""
    encoded = bpe.encode_and_verify("text", load_vocabulary()).alias("encoded")
    return docs.select("doc_id", "source", encoded).select(
        "doc_id",
        "source",
        col("encoded.ids").alias("token_ids"),
        size("encoded.ids").cast("bigint").alias("n_tokens"),
        "encoded.decodes_to_text",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each as Parquet on shared storage."""

    @keeps_only_result
    def run_stage(docs: DataFrame, stage: Callable) -> DataFrame:
        return stage(spark, docs, sf_dir)

    @keeps_only_result
    def run_all_stages(docs: DataFrame) -> DataFrame:
        *upstream_stages, final_stage = (stage for _, stage in STAGES)
        for stage in upstream_stages:
            docs = run_stage(docs, stage)
        return final_stage(spark, docs, sf_dir)

    return run_all_stages(read_table(spark, sf_dir, "documents"))


def _run_with_isolated_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform with passthrough columns aliased to avoid collisions, then drop those it adds."""
    input_cols = ("doc_id", "text", "source")
    aliases = [
        name if name in input_cols else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)
