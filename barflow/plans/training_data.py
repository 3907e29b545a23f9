"""Prepare daily training data: train/test splits, feature selection, scaling and sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, log

from barflow.columns import DAILY_VALUES, LINEAR_INPUTS, SEQUENCE_INPUTS
from barflow.functions.series import DAILY_SERIES
from barflow.models.linear import input_totals
from barflow.models.network import NetworkSpec
from barflow.operators import scaling, splits
from barflow.operators.features import daily_features
from barflow.operators.groups import estimate_num_partitions
from barflow.operators.sequences import SCALED_COLUMNS, sequence_rows, written_out
from barflow.plans.inputs import read_daily_features, read_daily_series
from barflow.session import with_default_setting
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint
from barflow.sources.tables import DAILY_BARS

# Each task writes the sequences for about this many daily rows, roughly 400 MB uncompressed.
DAYS_PER_WRITE_PARTITION = 50_000

# A partition holds at most about 820 series longer than 60 days, whose scalers are aggregated in
# memory. By default Spark falls back to sort-based aggregation at 128 symbols, using buffers far
# larger than the scalers themselves.
PACKED_SYMBOLS = 1024
_SORT_FALLBACK_CONF_KEY = "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"


def log_price_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete bars, compute log prices and split each series 80/20 chronologically."""
    complete_bars = read_daily_series(spark, data_dir).dropna(subset=list(DAILY_VALUES))
    split_bars = splits.with_time_split(
        complete_bars.filter(col("close") > 0), DAILY_SERIES
    )
    log_price = log("close").alias("log_price")
    return split_bars.select(
        *DAILY_SERIES.row_key, "row_no", "close", log_price, "split_name"
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the daily bars to a reproducible random 80/20 train/test split."""
    split_name = splits.random_split(DAILY_SERIES).alias("split_name")
    return read_daily_series(spark, data_dir).select(
        *DAILY_SERIES.row_key, "close", split_name
    )


def nonzero_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify, per symbol, the features excluded from the linear model because they sum to 0."""
    return input_totals(read_daily_features(spark, data_dir), ["symbol"], LINEAR_INPUTS)


def scaler_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save each symbol's mean and scale for the recurrent model's features and target."""
    scalers = scaling.fit_scalers(read_daily_features(spark, data_dir), SCALED_COLUMNS)
    return Output.at(spark, output_dir).save("scalers", scalers)


def _get_features_to_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the features so they are computed once for both fitting and applying scalers."""
    return checkpoint(
        read_daily_features(spark, data_dir).select(
            *DAILY_SERIES.row_key, *SCALED_COLUMNS
        )
    )


def standardize_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save scalers, apply the saved scalers and inverse-transform the scaled close."""
    features = _get_features_to_scale(spark, data_dir)
    output = Output.at(spark, output_dir)
    scalers = output.save("scalers", scaling.fit_scalers(features, SCALED_COLUMNS))
    close_z = scaling.z_score("close")
    return scaling.with_scalers(features, scalers, SCALED_COLUMNS).select(
        *DAILY_SERIES.row_key,
        *(scaling.z_score(name).alias(name) for name in SEQUENCE_INPUTS),
        close_z.alias("close_z"),
        scaling.unscaled(close_z, "close").alias("restored_close"),
    )


def lookback_sequences(
    spark: SparkSession, data_dir: str, lookback: int = NetworkSpec.lookback
) -> DataFrame:
    """Build 60-day sliding windows of each symbol's scaled features, with the next close as target.

    Consecutive sequences overlap in all but one day. Zstandard compresses this redundancy and
    Snappy does not, so the result is bound to a copy of the SparkSession that writes Zstandard,
    unless a Parquet codec is already configured. Preserve the row order when writing.
    """
    spark = with_default_setting(spark, "spark.sql.parquet.compression.codec", "zstd")
    spark = with_default_setting(spark, _SORT_FALLBACK_CONF_KEY, str(PACKED_SYMBOLS))
    num_partitions = estimate_num_partitions(
        spark, DAILY_BARS.read(spark, data_dir).count(), DAYS_PER_WRITE_PARTITION
    )
    bars = read_daily_series(spark, data_dir).repartition(
        num_partitions, *DAILY_SERIES.keys
    )
    # The features are five times the size of the bars, so avoid persisting or shuffling them:
    # compute them once to fit the scalers and again for the join with the scalers.
    features = daily_features(bars).select(*DAILY_SERIES.row_key, *SCALED_COLUMNS)
    scalers = scaling.fit_scalers(features, SCALED_COLUMNS)
    # Co-partition the scalers with the bars so they are aggregated and joined locally. Otherwise
    # Spark shuffles the features whenever the shuffle partition count exceeds num_partitions.
    required_scalers = scalers.filter(col("n") > lookback).repartition(
        num_partitions, *DAILY_SERIES.keys
    )
    return written_out(
        sequence_rows(features, required_scalers.hint("shuffle_hash"), lookback),
        lookback,
    )
