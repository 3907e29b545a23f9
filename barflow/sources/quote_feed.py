"""Parse the quote service's CSV responses, whose headers vary in case, order and extra columns."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    forall,
    posexplode_outer,
    size,
    split,
    substring_index,
    transform,
    trim,
    when,
)

from barflow.columns import MINUTE_VALUES
from barflow.functions import parsing

# Accepted names for the timestamp column, in order of preference.
TIME_HEADERS = ("datetime", "date")

_POLL_COLUMNS = ("poll_id", "symbol", "fetched_at")


def _split_response_lines(polls: DataFrame) -> DataFrame:
    """Deduplicate polls and explode each response into one row of ``fields`` per line.

    The header is parsed once per response into ``width`` (field count) and ``layout`` (field
    indexes of the timestamp and numeric columns). The layout is null if any of those columns is
    missing. A null response yields one row with null fields.
    """
    header = parsing.split_fields(
        parsing.ascii_lower(substring_index("response", "\n", 1))
    )
    index_of = partial(parsing.index_of, col("header"))
    indexes = array(
        coalesce(*map(index_of, TIME_HEADERS)), *map(index_of, MINUTE_VALUES)
    )
    responses = polls.distinct().withColumn(
        "header", transform(header, lambda name: trim(name))
    )
    responses_with_layout = responses.select(
        *_POLL_COLUMNS,
        size("header").alias("width"),
        when(forall(indexes, lambda index: index.isNotNull()), indexes).alias("layout"),
        "response",
    )
    lines = transform(split("response", "\n", -1), parsing.split_fields)
    exploded = posexplode_outer(lines).alias("index", "fields")
    return responses_with_layout.select(*_POLL_COLUMNS, "width", "layout", exploded)


def _get_field(layout_index: int) -> Column:
    return parsing.field_at(col("fields"), col("layout")[layout_index])


def _parse_bar_time() -> Column:
    """Parse the bar timestamp; null if it is invalid or the field count differs from the header."""
    return when(size("fields") == col("width"), parsing.parse_instant(_get_field(0)))


def parse_polls(polls: DataFrame) -> DataFrame:
    """Parse each line of the deduplicated polls into typed columns. The header is ``line_no`` 1.

    Both bars and poll status are derived from the result, so responses are parsed only once.
    """
    has_text = (size("fields") > 1) | (parsing.field_at(col("fields"), 0) != "")
    return _split_response_lines(polls).select(
        *_POLL_COLUMNS,
        (col("index") + 1).alias("line_no"),
        has_text.alias("has_text"),
        col("layout").isNotNull().alias("has_layout"),
        _parse_bar_time().alias("bar_time"),
        *(
            parsing.parse_number(_get_field(i)).alias(name)
            for i, name in enumerate(MINUTE_VALUES, 1)
        ),
    )


def get_poll_bars(parsed_lines: DataFrame) -> DataFrame:
    """Return the parsed lines that have a valid bar timestamp."""
    bars = parsed_lines.dropna(subset="bar_time")
    return bars.select("poll_id", "line_no", "symbol", "bar_time", *MINUTE_VALUES)


def get_poll_status(parsed_lines: DataFrame) -> DataFrame:
    """Aggregate parsed lines into each poll's status, bar and reject counts, and last bar time."""
    n_bars = count("bar_time")
    status = (
        when(count_if("has_text") == 0, "failed")
        .when(count_if("has_layout") == 0, "bad_header")
        .when(n_bars == 0, "empty")
        .otherwise("ok")
    )
    return parsed_lines.groupBy(*_POLL_COLUMNS).agg(
        status.alias("status"),
        n_bars.alias("n_bars"),
        (count_if(col("has_text") & (col("line_no") > 1)) - n_bars).alias("n_rejected"),
        F.max("bar_time").alias("last_bar_time"),
    )


def get_unusable_polls(parsed_lines: DataFrame) -> DataFrame:
    """Return the polls that produced no bars, with the reason in ``status``."""
    return get_poll_status(parsed_lines).filter(col("status") != "ok")
