"""Serving alerts that follow the logs batch by batch.

What alert rules look at is kept per evaluation step: latency buckets, errors, drift values and correct predictions, in tables
by day. A batch works out anew only the days that its rows fall on, however late they are; alerts then come from the steps,
of which there are as many as the time holds, whatever the traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.timegrid import step_ceil, step_floor, utc_day
from churnlens.operators import clean, serving
from churnlens.plans import serving as plans
from churnlens.sources.store import Store
from churnlens.streaming.matching import new_rows

REQUESTS = "request_id long, ts timestamp, handler string, status long, latency_s double, error_type string, day date"
EVENTS = "event_id long, request_id long, ts timestamp, prediction long, tenure double, MonthlyCharges double, TotalCharges double, day date"
FEEDBACK = "feedback_id long, event_id long, received_at timestamp, label string, day date"

LATENCY = "s long, " + "".join(f"c{i} long, " for i in range(len(serving.LATENCY_BOUNDS))) + "n long, day date"
ERRORS = "s long, errors long, successes long, total long, day date"
DRIFT = "feature string, k long, set_max double, last struct<ts: timestamp, request_id: long, d_stat: double>, day date"
ACCURACY = "k long, labelled long, correct long, last_k long, day date"
ALERTS = "rule string, series string, severity string, pending_at timestamp, firing_at timestamp, ended_at timestamp"


def _days(rows: DataFrame) -> list[dt.date]:
    return [r.day for r in rows.select("day").distinct().collect()]


def _around(days: list[dt.date], before: int, after: int) -> list[dt.date]:
    return sorted({day + dt.timedelta(n) for day in days for n in range(-before, after + 1)})


def _newest(store: Store, name: str, schema: str) -> DataFrame:
    """The steps of each day as of the last batch that touched it."""
    steps = store.read_batches(name, schema)
    last = steps.groupBy("day").agg(F.max("batch_id").alias("batch_id"))
    return steps.join(F.broadcast(last), ["day", "batch_id"]).drop("day", "batch_id")


def _with_ids(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` whose event is among ``wanted``. Event ids grow with time, so their range leaves out most files."""
    low, high = wanted.agg(F.min("event_id"), F.max("event_id")).first()
    return rows.where(F.col("event_id").between(low, high)).join(wanted.select("event_id").distinct(), "event_id", "left_semi")


def follow_batch(store: Store, requests: DataFrame, events: DataFrame, feedback: DataFrame, baseline: DataFrame, batch_id: int) -> None:
    """Bring steps and alerts up to date with the new rows of the three logs."""
    known = range(batch_id + 1)
    requests = new_rows(store, "health_requests", REQUESTS, serving.scoring_requests(requests), "request_id", "ts", batch_id)
    events = new_rows(store, "health_events", EVENTS, events, "event_id", "ts", batch_id)
    feedback = new_rows(store, "health_feedback", FEEDBACK, feedback, "feedback_id", "received_at", batch_id)
    all_events = store.read_batches("health_events", EVENTS, known)

    if days := _days(requests):
        rows = store.read_batches("health_requests", REQUESTS, known).where(F.col("day").isin(days))
        store.write_batch("latency_steps", serving.latency_steps(rows, "day"), batch_id, by="day")
        store.write_batch("error_steps", serving.error_steps(rows, "day"), batch_id, by="day")
    touched = _days(events)
    if touched:
        # a request's records can cross midnight; it counts on the day of its first
        days = _around(touched, 1, 0)
        rows = all_events.where(F.col("day").isin(_around(touched, 2, 1)))
        drift = plans.request_drift(rows, baseline).withColumn("day", utc_day("ts")).where(F.col("day").isin(days))
        store.write_batch("drift_steps", plans.drift_steps(drift, "day"), batch_id, by="day")
    if not feedback.isEmpty():
        touched = sorted({*touched, *_days(_with_ids(all_events, feedback))})
    if touched:
        rows = all_events.where(F.col("day").isin(touched))
        labels = clean.effective_labels(_with_ids(store.read_batches("health_feedback", FEEDBACK, known), rows))
        right = F.col("prediction") == F.col("label")
        store.write_batch("accuracy_steps", rows.join(labels, "event_id", "left").groupBy("day", step_ceil("ts", plans.STEP).alias("k")).agg(
            F.count("label").alias("labelled"), F.count_if(right).alias("correct"),
            F.max(step_floor("ts", plans.STEP)).alias("last_k")), batch_id, by="day")
    store.write_batch("serving_alerts", current_alerts(store), batch_id)


def current_alerts(store: Store) -> DataFrame:
    """Alert episodes from the steps as they are."""
    drift = _newest(store, "drift_steps", DRIFT).groupBy("feature", "k").agg(F.max("set_max").alias("set_max"), F.max("last").alias("last"))
    accuracy = _newest(store, "accuracy_steps", ACCURACY)
    labelled = accuracy.where("labelled > 0").groupBy("k").agg(F.sum("labelled").alias("labelled"), F.sum("correct").alias("correct"))
    return plans.sustained_from_truth(plans.alert_truth(
        serving.p95_of_steps(_newest(store, "latency_steps", LATENCY)), serving.rate_of_steps(_newest(store, "error_steps", ERRORS)),
        plans.rolling_max_of_steps(drift), plans.accuracy_of_steps(labelled, accuracy.agg(F.max("last_k")).first()[0])))
