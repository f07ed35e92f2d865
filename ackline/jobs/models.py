"""Jobs that fit models on the logs to help size and tune consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ackline.jobs.shared_sql import PULLS_WITH_SIZES
from ackline.operators import models
from ackline.sources.tables import load_table, load_tables


def batch_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of batch duration on batch size for each subscription.

    If ``full_batch_ms``, the predicted duration for 1000 messages, approaches the ack deadline,
    ``maxMessages`` is too high. No model is fitted when all batches have the same size.
    """
    log_tables = load_tables(spark, data_dir, "offset_log", "pulls", "deliveries")
    return models.fit_batch_times(*log_tables)


BATCH_DURATION_REGRESSION_SQL = f"""
    SELECT subscription_name, count(*) AS n_batches,
           if(min(size) < max(size), regr_intercept(time_ms, size), NULL) AS base_ms,
           if(min(size) < max(size), regr_slope(time_ms, size), NULL) AS per_message_ms,
           base_ms + 1000 * per_message_ms AS full_batch_ms
    FROM (SELECT run_id, batch_no, subscription_name, sum(size) AS size,
                 (epoch_us(committed_at) - epoch_us(planned_at)) / 1000 AS time_ms
          FROM offset_log JOIN {PULLS_WITH_SIZES} USING (run_id, batch_no)
          WHERE committed_at IS NOT NULL GROUP BY ALL)
    GROUP BY subscription_name"""


def missed_ack_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, as of receipt, which deliveries in the last four days will miss their ack deadline.

    The model is trained only on earlier deliveries. Each ``risk`` is returned with the actual
    outcome so that the model can be evaluated.
    """
    table_names = (
        "deliveries",
        "ack_requests",
        "subscriptions",
        "pulls",
        "consumer_runs",
    )
    return models.predict_missed_acks(
        models.build_risk_examples(*load_tables(spark, data_dir, *table_names))
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the inbox's last 48 hourly message counts from the preceding hours.

    Useful for sizing consumers two days ahead. Each forecast is returned with the actual count.
    """
    return models.forecast_traffic(
        models.compute_hourly_traffic(load_table(spark, data_dir, "inbox"))
    )
