"""Validate and apply linear models stored as rows of features, coefficients and an intercept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrays_zip,
    coalesce,
    col,
    forall,
    isnan,
    lit,
    transform,
    when,
)

from barflow.columns import LINEAR_INPUTS
from barflow.functions.errors import absolute_errors

# Feature columns that a stored model may reference.
SUPPORTED_FEATURES = ("close", *LINEAR_INPUTS)

# Columns added by ``score``.
SCORE_COLUMNS = ("predicted_price", "prediction_error", "prediction_error_pct")


def _validation_status() -> Column:
    is_complete = (
        col("intercept").isNotNull()
        & (array_size("features") == array_size("coefficients"))
        & forall("features", lambda name: name.isNotNull())
        & forall("coefficients", lambda weight: weight.isNotNull() & ~isnan(weight))
    )
    is_supported = forall("features", lambda name: name.isin(*SUPPORTED_FEATURES))
    status = when(is_complete, when(is_supported, "ok").otherwise("unknown_feature"))
    return status.otherwise("incomplete")


def filter_valid_models(models: DataFrame) -> DataFrame:
    """Keep models with one coefficient per feature, no missing values and no unknown features."""
    return models.filter(_validation_status() == "ok")


def model_status(models: DataFrame, bars: DataFrame) -> DataFrame:
    """Label each symbol in either input as ok, missing, incomplete or unknown_feature."""
    statuses = models.select("symbol", _validation_status().alias("status"))
    symbols = bars.select("symbol").distinct()
    return statuses.join(symbols, "symbol", "full").fillna("missing", ["status"])


def find_unscorable_symbols(models: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the symbols that have bars but no valid model, with the reason in ``status``."""
    statuses = models.select("symbol", _validation_status().alias("status"))
    symbols = bars.select("symbol").distinct().join(statuses, "symbol", "left")
    return symbols.fillna("missing", ["status"]).filter(col("status") != "ok")


def _aligned_weights() -> Column:
    """Return a model's weights in ``SUPPORTED_FEATURES`` order, with null for unused features."""
    terms = arrays_zip("features", "coefficients")

    def get_weight(name: Column) -> Column:
        matching_terms = F.filter(terms, lambda term: term["features"] == name)
        return aggregate(
            matching_terms,
            lit(None).cast("double"),
            lambda acc, term: coalesce(acc, lit(0.0)) + term["coefficients"],
        )

    return transform(lit(list(SUPPORTED_FEATURES)), get_weight)


def predict(
    features: DataFrame, models: DataFrame, output_col: str = "predicted_price"
) -> DataFrame:
    """Add a prediction from each symbol's valid model; null if any feature it uses is null.

    Feature names are resolved once per model, so each row costs one multiplication per feature.
    The model table grows with the number of symbols, so Spark decides whether to broadcast it.
    """
    model_weights = filter_valid_models(models).select(
        "symbol", "intercept", _aligned_weights().alias("weights")
    )
    prediction = col("intercept")
    for index, name in enumerate(SUPPORTED_FEATURES):
        weight = col("weights")[index]
        prediction += when(weight.isNull(), 0.0).otherwise(weight * col(name))
    return features.join(model_weights, "symbol").select(
        *features.columns, prediction.alias(output_col)
    )


def score(features: DataFrame, models: DataFrame) -> DataFrame:
    """Add predictions and their errors against the close, dropping symbols with no valid model."""
    errors = absolute_errors(col("close"), col("predicted_price"))
    return predict(features, models).withColumns(errors)
