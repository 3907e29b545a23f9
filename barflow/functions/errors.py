"""Error metrics for price predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, signum, sqrt, try_divide, var_pop, when

from barflow.functions.numbers import percent_of, is_non_constant
from barflow.functions.series import Series


def absolute_errors(actual: Column, predicted: Column) -> dict[str, Column]:
    """Return the per-row absolute error, in price units and as a percentage of the actual price."""
    error = F.abs(actual - predicted)
    return {
        "prediction_error": error,
        "prediction_error_pct": percent_of(error, actual),
    }


def error_metrics(actual: Column, predicted: Column) -> dict[str, Column]:
    """Aggregate ``n``, MAE, MSE, RMSE, MAPE and R squared over rows where both values are non-null.

    MAPE skips actual prices of 0. R squared is null when the actual price is constant.
    """
    error = actual - predicted
    paired_actual = when(predicted.isNotNull(), actual)
    mse = avg(error * error)
    return {
        "n": count(error),
        "mae": avg(F.abs(error)),
        "mse": mse,
        "rmse": sqrt(mse),
        "mape": 100 * avg(F.abs(try_divide(error, actual))),
        "r2": when(
            is_non_constant(paired_actual), 1 - try_divide(mse, var_pop(paired_actual))
        ),
    }


def is_same_direction(series: Series, actual: Column, predicted: Column) -> Column:
    """Check if both values moved in the same direction from the prior row; null on the first."""
    actual_direction = signum(actual - series.previous(actual))
    return actual_direction == signum(predicted - series.previous(predicted))
