"""Tests for model accuracy on holdout data and for leakage of that data into training."""

from __future__ import annotations

from statistics import fmean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ackline import jobs
from ackline.jobs.shared_sql import DELIVERIES_WITH_DEADLINES
from ackline.jobs.totals import HOURLY_COUNTS_SQL
from ackline.operators.models import (
    forecast_traffic,
    predict_missed_acks,
    build_risk_examples,
)
from ackline.session import materialize
from ackline.sources.tables import load_tables
from tests.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
    collect_sorted_values,
)

HELD_OUT_OUTCOMES_SQL = f"""
    SELECT ack_id, coalesce(acked_at > deadline, true) AS missed FROM {DELIVERIES_WITH_DEADLINES}
    WHERE received_at > (SELECT max(received_at) FROM deliveries) - INTERVAL 96 HOURS"""


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    n_missed = predictions.missed.sum()
    n_met = (~predictions.missed).sum()
    rank_sum = predictions.risk.rank()[predictions.missed].sum()
    return (rank_sum - n_missed * (n_missed + 1) / 2) / (n_missed * n_met)


def create_hourly_counts_df(spark, counts):
    rows = [(3600 * hour, count) for hour, count in enumerate(counts)]
    return spark.createDataFrame(rows, "window_start bigint, n_messages bigint")


def test_risk_model_meets_minimum_roc_auc(spark, large_dir):
    predictions = jobs.missed_ack_risk_model(spark, large_dir).toArrow()
    assert_matches_sql(
        predictions.drop_columns("risk"), large_dir, HELD_OUT_OUTCOMES_SQL
    )
    assert compute_roc_auc(predictions.to_pandas()) >= 0.7


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_risk_model_returns_probability_for_every_holdout_delivery(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    predictions = jobs.missed_ack_risk_model(spark, data_dir).toArrow()
    assert_matches_sql(
        predictions.drop_columns("risk"), data_dir, HELD_OUT_OUTCOMES_SQL
    )
    assert all(0 <= risk <= 1 for risk in collect_sorted_values(predictions, "risk"))


def test_holdout_labels_do_not_leak_into_risk_scores(spark, sample_dir):
    table_names = (
        "deliveries",
        "ack_requests",
        "subscriptions",
        "pulls",
        "consumer_runs",
    )
    examples = materialize(
        build_risk_examples(*load_tables(spark, sample_dir, *table_names))
    )
    flipped_df = examples.withColumn("missed", F.col("missed") != F.col("is_test"))
    risks = [
        dict(collect_sorted_rows(predict_missed_acks(df), "ack_id", "risk"))
        for df in (examples, flipped_df)
    ]
    assert risks[1] == pytest.approx(risks[0], abs=1e-6)


def test_forecast_outperforms_mean_baseline(spark, large_dir):
    counts_by_hour = dict(fetch_sql_rows(large_dir, HOURLY_COUNTS_SQL))
    series = [
        (hour, counts_by_hour.get(hour, 0))
        for hour in range(min(counts_by_hour), max(counts_by_hour) + 1, 3600)
    ]
    train_mean = fmean(count for _, count in series[:-48])
    forecasts = collect_sorted_rows(jobs.traffic_forecast(spark, large_dir))
    assert [row[:2] for row in forecasts] == series[-48:]
    total_abs_error = sum(abs(count - forecast) for _, count, forecast in forecasts)
    assert total_abs_error <= 0.8 * sum(
        abs(count - train_mean) for _, count, _ in forecasts
    )


def test_holdout_counts_do_not_leak_into_forecast(spark):
    history = [hour % 24 for hour in range(240)]
    idle_df, busy_df = (
        forecast_traffic(create_hourly_counts_df(spark, history + [count] * 48))
        for count in (0, 10**6)
    )
    forecasts = collect_sorted_rows(idle_df, "window_start", "forecast")
    assert forecasts == collect_sorted_rows(busy_df, "window_start", "forecast")
    assert [forecast for _, forecast in forecasts] == history[:48]


def test_forecast_uses_mean_for_short_history_and_is_empty_without_history(
    spark, empty_dir
):
    assert (
        collect_sorted_values(
            forecast_traffic(create_hourly_counts_df(spark, [6] + [1] * 48)), "forecast"
        )
        == [6] * 48
    )
    assert forecast_traffic(create_hourly_counts_df(spark, [1] * 48)).isEmpty()
    assert jobs.traffic_forecast(spark, empty_dir).isEmpty()
