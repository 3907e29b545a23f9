"""Time series partitioning and ordering, and the window specs derived from them."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lag, lit, row_number, when

from barflow.functions.numbers import nan_to_null


@dataclass(frozen=True)
class Series:
    """A time series partitioned by ``keys`` and sorted by ``order``, which must be unique per key.

    A window processes an entire series in one task. That is safe where the calendar bounds its
    length, as for daily bars and sessions. Other series go through ``operators.long_series`` first.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return (*self.keys, *self.order)

    def split_by(self, *columns: str) -> "Series":
        """Return a series with the same ordering and ``columns`` added to its partition keys."""
        return Series((*self.keys, *columns), self.order)

    def ordered(self) -> WindowSpec:
        """Return an ordered window with no explicit frame, for ranks, lags and leads."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def whole(self) -> WindowSpec:
        """Return an unbounded window, ordered only to share a pass with the other frames."""
        return self.ordered().rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    def so_far(self) -> WindowSpec:
        """Return a cumulative window over the current row and all preceding rows."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def before(self) -> WindowSpec:
        """Return a window over all preceding rows, excluding the current row."""
        return self.ordered().rowsBetween(Window.unboundedPreceding, -1)

    def last(self, n: int) -> WindowSpec:
        """Return a trailing window over the current row and up to ``n - 1`` preceding rows."""
        return self.ordered().rowsBetween(1 - n, Window.currentRow)

    def row_no(self) -> Column:
        """Return the 1-based row number within the series."""
        return row_number().over(self.ordered()).cast("bigint")

    def length(self) -> Column:
        """Return the number of rows in the series."""
        return count("*").over(self.whole())

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        """Return the value lagged by ``offset`` rows, or null if there is no such row."""
        return lag(value, offset).over(self.ordered())

    def last_known(self, value: Column | str) -> Column:
        """Forward-fill nulls with the most recent non-null value."""
        return F.last(value, ignorenulls=True).over(self.so_far())

    def rolling(
        self, agg_func: Callable[[Column], Column], value: Column, n: int
    ) -> Column:
        """Aggregate the last ``n`` rows, returning null unless all ``n`` values are present.

        Spark scans the whole frame for every row and aggregate. To avoid also counting non-null
        values, nulls are replaced with NaN, which propagates through sum, stddev and max.
        """
        result = agg_func(coalesce(value, lit(math.nan))).over(self.last(n))
        return when(self.previous(value, n - 1).isNotNull(), nan_to_null(result))


# A symbol's daily history: at most one row per calendar day.
DAILY_SERIES = Series(("symbol",), ("trade_date",))
# A symbol's one-minute bars for one trading day: at most one row per minute.
SESSION_SERIES = Series(("symbol", "session_date"), ("bar_time",))
# A symbol's trades: the row count is unbounded.
TRADE_SERIES = Series(("symbol",), ("traded_at", "trade_id"))
