"""Evaluate predictions and multi-step forecasts from external models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barflow.functions.errors import absolute_errors
from barflow.operators import evaluation
from barflow.operators.distributions import histogram_with_density
from barflow.operators.groups import Groups
from barflow.plans.inputs import read_daily_series
from barflow.sources.output import Output
from barflow.sources.scratch import checkpoint
from barflow.sources.tables import DESK_FORECASTS, DESK_PREDICTIONS

MODEL_AND_SYMBOL = ("model_name", "symbol")


def _read_prediction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    predictions = DESK_PREDICTIONS.read(spark, data_dir)
    return evaluation.pair_predictions(predictions, read_daily_series(spark, data_dir))


def aligned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join predicted closes to actual closes and compute each day's error."""
    return _read_prediction_pairs(spark, data_dir).withColumns(
        absolute_errors(col("actual"), col("predicted"))
    )


def aligned_forecast_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each forecast step to its trading date and actual close, and flag interval coverage."""
    forecasts = DESK_FORECASTS.read(spark, data_dir)
    steps = evaluation.pair_forecast_steps(
        forecasts, read_daily_series(spark, data_dir)
    )
    above_lower = col("actual") >= col("lower_bound")
    below_upper = col("actual") <= col("upper_bound")
    in_interval = when(
        above_lower.isNotNull() & below_upper.isNotNull(), above_lower & below_upper
    )
    return steps.withColumn("is_inside", in_interval)


def forecast_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per multi-step forecast, with ``n`` = 0 if no step can be scored."""
    steps = aligned_forecast_steps(spark, data_dir)
    metric_names = ["n", "mae", "mse", "rmse", "mape"]
    errors = evaluation.measure_errors(
        steps, ["forecast_id"], metric_names, predicted="forecast"
    )
    forecasts = (
        DESK_FORECASTS.read(spark, data_dir).select("forecast_id", "symbol").distinct()
    )
    return forecasts.join(errors, "forecast_id", "left").fillna(0, ["n"])


def split_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and R squared per model, symbol and train/test split."""
    pairs = _read_prediction_pairs(spark, data_dir).fillna("unknown", ["split_name"])
    return evaluation.measure_errors(
        pairs, [*MODEL_AND_SYMBOL, "split_name"], ["n", "rmse", "r2"]
    )


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each model's prediction moves in the same direction as the price."""
    return evaluation.direction_hits(
        _read_prediction_pairs(spark, data_dir), MODEL_AND_SYMBOL
    )


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram and density estimate of the residuals per model and symbol."""
    # Round so that residuals differing only by floating-point error compare equal.
    residual = F.round("residual", 8).alias("residual")
    residuals = checkpoint(
        _read_prediction_pairs(spark, data_dir).select(*MODEL_AND_SYMBOL, residual)
    )
    bins = histogram_with_density(residuals, Groups(MODEL_AND_SYMBOL), ["residual"])
    return bins.drop("column_name")


def residual_stats_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model's residuals across all symbols, with approximate quartiles."""
    return evaluation.sketch_residuals(
        _read_prediction_pairs(spark, data_dir), ["model_name"]
    )


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_stamp: str | None = None,
) -> DataFrame:
    """Evaluate every model on every symbol and add the report to the ``evaluations`` archive."""
    metrics = evaluation.report_figures(
        _read_prediction_pairs(spark, data_dir), MODEL_AND_SYMBOL
    )
    return Output.at(spark, output_dir).archive("evaluations", metrics, run_stamp)


def model_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each symbol's models by their error on the same test days."""
    return evaluation.rank_models(
        _read_prediction_pairs(spark, data_dir).filter(col("split_name") == "test")
    )
