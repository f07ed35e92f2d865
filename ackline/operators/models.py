"""Models for sizing consumers: batch duration, missed ack deadlines and traffic forecasts."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ackline.functions.clock import (
    DAY_S,
    HOUR_S,
    SECOND_US,
    hour_start,
    micros_between,
    utc_date,
)
from ackline.operators.outcomes import (
    BATCH_KEY,
    MESSAGE_KEY,
    get_delivery_outcomes,
    overrun_us,
    compute_pull_sizes,
    with_deadlines,
)
from ackline.plans.joins import join_aggregate
from ackline.plans.running import (
    running_count,
    is_evenly_distributed,
    with_running_aggregates,
)
from ackline.session import materialize
from ackline.sources.options import DEFAULT_MAX_MESSAGES

RISK_FEATURES = [
    "attempt",
    "trigger_pressure",
    "batch_pressure",
    "pull_bound",
    "run_stage",
]


def fit_batch_times(
    offset_log: DataFrame, pulls: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Fit a linear regression of committed batch duration on batch size for each subscription."""
    size = F.col("size")
    duration_ms = micros_between("planned_at", "committed_at") / 1000
    batch_sizes = (
        pulls.join(compute_pull_sizes(deliveries), "pull_id", "left")
        .groupBy(*BATCH_KEY, "subscription_name")
        .agg(F.coalesce(F.sum("pull_size"), F.lit(0)).alias("size"))
    )
    sizes_differ = F.min(size) < F.max(size)
    full_batch_ms = F.col("base_ms") + F.col("per_message_ms") * DEFAULT_MAX_MESSAGES
    return (
        batch_sizes.join(
            offset_log.filter(F.col("committed_at").isNotNull()), BATCH_KEY
        )
        .groupBy("subscription_name")
        .agg(
            F.count("*").alias("n_batches"),
            F.when(sizes_differ, F.regr_intercept(duration_ms, size)).alias("base_ms"),
            F.when(sizes_differ, F.regr_slope(duration_ms, size)).alias(
                "per_message_ms"
            ),
        )
        .withColumn("full_batch_ms", full_batch_ms)
    )


def build_risk_examples(
    deliveries: DataFrame,
    ack_requests: DataFrame,
    subscriptions: DataFrame,
    pulls: DataFrame,
    consumer_runs: DataFrame,
    test_hours: int = 96,
) -> DataFrame:
    """Build one example per delivery: features known on receipt and a ``missed`` deadline label.

    ``is_test`` marks the deliveries from the last ``test_hours`` as the test set.
    """
    columns = (*MESSAGE_KEY, "pull_id", "received_at")
    outcomes = with_deadlines(
        get_delivery_outcomes(deliveries, ack_requests, *columns), subscriptions
    )
    missed = F.coalesce(overrun_us() > 0, F.lit(True))
    attempts = with_running_aggregates(
        outcomes.select("ack_id", *columns, "ack_deadline_s", missed.alias("missed")),
        MESSAGE_KEY,
        ["received_at", "ack_id"],
        is_evenly_distributed(deliveries, MESSAGE_KEY),
        n_earlier=running_count(),
    )
    pull_details = (
        compute_pull_sizes(deliveries)
        .join(pulls.select("pull_id", "run_id", "max_messages"), "pull_id", "left")
        .join(
            consumer_runs.select("run_id", "trigger_ms", "started_at"), "run_id", "left"
        )
    )
    max_received_at = deliveries.agg(F.max("received_at")).scalar()
    is_test = (
        micros_between("received_at", max_received_at) < test_hours * HOUR_S * SECOND_US
    )
    return join_aggregate(attempts, pull_details, ["pull_id"], "left").select(
        "ack_id", "missed", is_test.alias("is_test"), *_build_risk_features()
    )


def _build_risk_features() -> list[Column]:
    """Build bucketed features. Nulls, such as a one-off pull's trigger, get their own category."""
    deadline_s = F.col("ack_deadline_s")
    is_full = F.col("pull_size") >= F.col("max_messages")
    run_age_s = micros_between("started_at", "received_at") / SECOND_US
    features = {
        "attempt": F.least("n_earlier", F.lit(4)),
        "trigger_pressure": _log_bucket(
            F.try_divide(F.col("trigger_ms") / 1000, deadline_s), 2
        ),
        "batch_pressure": _log_bucket(F.try_divide("pull_size", deadline_s), 4),
        "pull_bound": F.concat_ws(":", _log_bucket(F.col("max_messages"), 3), is_full),
        "run_stage": _log_bucket(F.when(run_age_s < 1, 1).otherwise(run_age_s), 16),
    }
    return [
        F.coalesce(features[name].cast("string"), F.lit("unknown")).alias(name)
        for name in RISK_FEATURES
    ]


def _log_bucket(value: Column, base: int) -> Column:
    return F.floor(F.log(float(base), value))


def predict_missed_acks(examples: DataFrame) -> DataFrame:
    """Fit on the training split of ``build_risk_examples``; predict ``risk`` for the test split."""
    examples = materialize(examples)
    risk = fit_risk_model(examples.filter(~F.col("is_test")))
    return examples.filter("is_test").select("ack_id", "missed", risk.alias("risk"))


def fit_risk_model(examples: DataFrame) -> Column:
    """Fit a logistic regression to ``build_risk_examples`` output; return a scoring expression.

    Deliveries with the same features and label are aggregated into one weighted row, so the size
    of the training table does not depend on the number of deliveries. Log-scale bucketing keeps
    it to a few hundred rows at most. The expression also works on streaming DataFrames.
    """
    label = F.col("missed").cast("double").alias("label")
    training = materialize(examples.groupBy(*RISK_FEATURES, label).count())
    distinct_aggs = [
        F.sort_array(F.collect_set(name)).alias(name)
        for name in ("label", *RISK_FEATURES)
    ]
    distinct_values = training.agg(*distinct_aggs).first()
    if len(distinct_values.label) < 2:
        return F.lit(distinct_values.label[0] if distinct_values.label else 0.5)
    categories = [
        (name, value) for name in RISK_FEATURES for value in distinct_values[name]
    ]
    one_hot = F.array(
        *[(F.col(name) == value).cast("double") for name, value in categories]
    )
    regression = LogisticRegression(
        weightCol="count", regParam=1e-4, standardization=False, maxIter=30, tol=1e-4
    )
    model = regression.fit(training.withColumn("features", array_to_vector(one_hot)))
    weights = dict(zip(categories, model.coefficients.toArray().tolist(), strict=True))
    log_odds = F.lit(model.intercept)
    for name in RISK_FEATURES:
        pairs = [
            F.lit(part)
            for value in distinct_values[name]
            for part in (value, weights[name, value])
        ]
        log_odds += F.coalesce(
            F.try_element_at(F.create_map(*pairs), F.col(name)), F.lit(0.0)
        )
    return 1 / (1 + F.exp(-log_odds))


def compute_hourly_traffic(stored_messages: DataFrame) -> DataFrame:
    """Count messages per UTC hour from the first message to the last, filling gaps with zero."""
    counts = stored_messages.groupBy(
        hour_start("publish_time").alias("window_start")
    ).agg(F.count("*").alias("n_messages"))
    hour_sequence = F.sequence(
        F.min("window_start"), F.max("window_start"), F.lit(HOUR_S)
    )
    hours = counts.agg(hour_sequence.alias("hours")).select(
        F.explode("hours").alias("window_start")
    )
    return hours.join(counts, "window_start", "left").fillna(0)


def forecast_traffic(hourly_counts: DataFrame, horizon_hours: int = 48) -> DataFrame:
    """Forecast the last ``horizon_hours`` of ``compute_hourly_traffic`` output from earlier hours.

    The forecast is the mean count for that hour of day, scaled by a weekday or weekend factor.
    Counts are first capped at twice their hour's upper quartile plus one to limit the effect of
    spikes. The window functions process one row per hour, regardless of message volume.
    """
    start = F.col("window_start")
    is_past = start <= hourly_counts.agg(F.max(start)).scalar() - horizon_hours * HOUR_S
    with_history = hourly_counts.withColumn(
        "past", F.when(is_past, F.col("n_messages"))
    )
    overall_mean = with_history.agg(F.avg("past")).scalar()
    hour_of_day_window = Window.partitionBy(F.pmod(start, F.lit(DAY_S)))
    day_type_window = Window.partitionBy(F.weekday(utc_date(start)) >= 5)
    cap = 2 * F.percentile("past", 0.75).over(hour_of_day_window) + 1
    is_observed = F.col("past").isNotNull()
    expected_total = F.sum(F.when(is_observed, F.col("usual"))).over(day_type_window)
    day_factor = F.coalesce(
        F.try_divide(F.sum("past").over(day_type_window), expected_total), F.lit(1)
    )
    return (
        with_history.withColumn("past", F.when(is_observed, F.least("past", cap)))
        .withColumn("usual", F.avg("past").over(hour_of_day_window))
        .withColumn("forecast", F.col("usual") * day_factor)
        .filter(~is_observed)
        .select(
            start, "n_messages", F.coalesce("forecast", overall_mean).alias("forecast")
        )
        .dropna(subset="forecast")
    )
