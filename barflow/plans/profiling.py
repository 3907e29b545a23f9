"""Data quality reports on the raw tables, including duplicate daily rows and null dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.columns import DAILY_FIELDS, DAILY_VALUES
from barflow.operators import distributions, duplicates, outliers, profile, quantiles
from barflow.operators.groups import Groups
from barflow.sources.tables import DAILY_BARS, TRADES

TRADE_VALUES = ("price", "shares")


def _read_with_group_sizes(
    spark: SparkSession, data_dir: str, keys: list[str]
) -> tuple[DataFrame, Groups]:
    df = DAILY_BARS.read(spark, data_dir).select("row_id", *keys, *DAILY_FIELDS)
    return df, Groups.measure(df, keys)


def _read_with_iqr_fences(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Groups, DataFrame]:
    df, symbol_groups = _read_with_group_sizes(spark, data_dir, ["symbol"])
    quartiles = quantiles.exact_quartiles(df, symbol_groups, DAILY_VALUES)
    return df, symbol_groups, outliers.with_fences(quartiles)


def daily_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily table's row count, column count and column types."""
    return profile.table_shape(DAILY_BARS.read(spark, data_dir))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in every column of every symbol's daily history."""
    return profile.missing_values(
        DAILY_BARS.read(spark, data_dir), ["symbol"], DAILY_FIELDS
    )


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate daily records per symbol, matching on date, prices and volume."""
    return duplicates.count_duplicates(
        DAILY_BARS.read(spark, data_dir), ["symbol"], DAILY_FIELDS
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate daily records after the first occurrence, with that occurrence's ID."""
    df = DAILY_BARS.read(spark, data_dir)
    return duplicates.later_copies(df, "row_id", ["symbol", *DAILY_FIELDS])


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation, min and max of each symbol's prices and volume."""
    return profile.wide_statistics(
        DAILY_BARS.read(spark, data_dir), ["symbol"], DAILY_VALUES
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each price and volume column across all symbols, with exact quartiles."""
    df, global_group = _read_with_group_sizes(spark, data_dir, [])
    return profile.describe(df, global_group, DAILY_VALUES)


def correlation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the price and volume columns per symbol."""
    return profile.correlations(
        DAILY_BARS.read(spark, data_dir), ["symbol"], DAILY_VALUES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the whole daily table, for a heatmap."""
    return profile.correlation_square(
        DAILY_BARS.read(spark, data_dir), [], DAILY_VALUES
    )


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute equal-width histograms of each symbol's prices and volume, for distribution plots."""
    df, symbol_groups = _read_with_group_sizes(spark, data_dir, ["symbol"])
    return distributions.histogram(df, symbol_groups, DAILY_VALUES)


def column_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves of each symbol's prices and volume, for distribution plots."""
    df, symbol_groups = _read_with_group_sizes(spark, data_dir, ["symbol"])
    return distributions.density_curve(df, symbol_groups, DAILY_VALUES)


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles and whiskers of each symbol's prices and volume, for box plots."""
    df, symbol_groups, fences = _read_with_iqr_fences(spark, data_dir)
    box_plot_cols = ("whisker_low", *quantiles.QUARTILES, "whisker_high")
    report = outliers.fence_report(df, symbol_groups, DAILY_VALUES, fences).filter(
        col("n") > 0
    )
    return report.select(
        "symbol", "column_name", "n", *box_plot_cols, "n_below", "n_above"
    )


def iqr_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the IQR fences and outlier percentage per symbol and column."""
    df, symbol_groups, fences = _read_with_iqr_fences(spark, data_dir)
    return outliers.fence_report(df, symbol_groups, DAILY_VALUES, fences).select(
        "symbol",
        "column_name",
        "n_rows",
        "lower_bound",
        "upper_bound",
        "n_outliers",
        "outlier_pct",
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every daily value outside its symbol's IQR fences, numbered by date with nulls last."""
    df, symbol_groups, fences = _read_with_iqr_fences(spark, data_dir)
    sort_keys = [col("trade_date").isNull(), col("trade_date"), col("row_id")]
    return outliers.outlier_values(
        df, symbol_groups, DAILY_VALUES, fences, sort_keys
    ).select(
        "row_id",
        "column_name",
        "symbol",
        "trade_date",
        "outlier_value",
        "side",
        "example_no",
    )


def trade_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trade price and size outliers, using approximate IQR fences and exact counts."""
    raw_trades = TRADES.read(spark, data_dir).select(
        "trade_id", "symbol", *TRADE_VALUES
    )
    trades = raw_trades.distinct()
    symbol_groups = Groups.measure(raw_trades, ["symbol"])
    fences = outliers.with_fences(
        quantiles.approximate_quartiles(trades, symbol_groups, TRADE_VALUES)
    )
    report = outliers.fence_report(
        trades, symbol_groups, TRADE_VALUES, fences, slack=0.0
    )
    metric_cols = (
        "q1",
        "q3",
        "lower_bound",
        "upper_bound",
        "n_outliers",
        "outlier_pct",
    )
    return report.select("symbol", "column_name", "n_rows", "n", *metric_cols)
