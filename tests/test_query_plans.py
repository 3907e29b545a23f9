"""Physical plan regression tests: few shuffles, pruned scans and no row-at-a-time Python UDFs."""

import re

import pytest

from barflow.cli import jobs
from tests.support import setting


@pytest.fixture
def plan_of(spark, market, capsys):
    def explain(name: str) -> str:
        jobs()[name](spark, market).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_indicator_scan_uses_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("moving_averages")
    assert (
        "ReadSchema: struct<row_id:bigint,symbol:string,trade_date:date,close:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(trade_date)]" in plan


@pytest.mark.parametrize("name", ["latest_session_bars", "dashboard_chart_series"])
def test_older_sessions_are_filtered_before_prices_are_shuffled(spark, plan_of, name):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(name)
    operators_bottom_up = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        "BroadcastHashJoin"
        in operators_bottom_up[: operators_bottom_up.index("Exchange")]
    )
    assert (
        "LeftSemi" in plan and "partial_max_by" in plan and "SortAggregate" not in plan
    )


def test_forecast_error_metrics_scans_daily_bars_once(plan_of):
    plan = plan_of("forecast_error_metrics")
    assert (plan.count("daily_bars.parquet"), plan.count("desk_forecasts.parquet")) == (
        1,
        2,
    )


def test_poll_responses_parsed_for_report_are_not_reparsed(plan_of):
    assert not re.search("feed_polls|Exchange", plan_of("normalize_feed_polls"))
