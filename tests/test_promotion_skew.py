"""The A/B read-out, scoring with registered versions, and served against derived features, worked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from churnlens.plans import skew
from churnlens.sources.tables import SCHEMAS

DAY = dt.datetime(2026, 1, 1)


def at(hours: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=hours)


def write(spark, folder, name, rows):
    """Made-up rows of a table; columns that they leave out are null."""
    fields = SCHEMAS[name].fieldNames()
    spark.createDataFrame([tuple(r.get(f) for f in fields) for r in rows], SCHEMAS[name]).write.parquet(
        f"{folder}/{name}.parquet")


def ab_test(spark, folder, stages, events):
    """``events``: (hour, version, prediction, label or None) on the route that is split."""
    write(spark, folder, "model_registry", [dict(version=v, stage=s) for v, s in stages.items()])
    write(spark, folder, "prediction_log", [
        dict(event_id=i, ts=at(h), route="/survey/submit", model_version=v, prediction=p)
        for i, (h, v, p, _) in enumerate(events)] + [
        dict(event_id=900, ts=at(2), route="/predict", model_version=1, prediction=0)])
    write(spark, folder, "label_feedback", [
        dict(feedback_id=i, event_id=i, label=str(y), received_at=at(100))
        for i, (_, _, _, y) in enumerate(events) if y is not None] + [
        dict(feedback_id=900, event_id=900, label="1", received_at=at(100))])


def test_events_meet_the_record_of_their_time(spark, tmp_path):
    folder = str(tmp_path)
    old = dict(customerID="a", updated_at=at(1), tenure=1, InternetService="No", OnlineBackup="No internet service",
               Contract="Two year", PaymentMethod="Mailed check", PaperlessBilling="Yes", MonthlyCharges=20.0,
               TotalCharges=" ")
    write(spark, folder, "subscriber_records", [
        old, old, {**old, "updated_at": at(3), "tenure": 5, "InternetService": "Fiber optic", "OnlineBackup": "No"}])
    served = dict(customer_id="a", tenure=1.0, InternetService_Fiber_optic=False, Contract_Two_year=True,
                  PaymentMethod_Electronic_check=False, No_internet_service=1, TotalCharges=20.0,
                  MonthlyCharges=float("nan"), PaperlessBilling=1)
    write(spark, folder, "prediction_log", [
        {**served, "event_id": 1, "ts": at(0.5)},  # no record yet
        {**served, "event_id": 2, "ts": at(1)}, {**served, "event_id": 2, "ts": at(1)},
        {**served, "event_id": 3, "ts": at(4)},
        {**served, "event_id": 4, "ts": at(4), "customer_id": "A"}])
    rows = {r.feature: tuple(r)[1:] for r in skew.training_serving_skew(spark, folder).collect()}
    assert rows == {
        "tenure": (2, 2, 1, 1.0, 3.0),
        "InternetService_Fiber_optic": (2, 2, 1, 0.0, 0.5),
        "Contract_Two_year": (2, 2, 0, 1.0, 1.0),
        "PaymentMethod_Electronic_check": (2, 2, 0, 0.0, 0.0),
        "No_internet_service": (2, 2, 1, 1.0, 0.5),
        "TotalCharges": (2, 2, 0, 20.0, 20.0),
        "MonthlyCharges": (2, 0, 0, None, None),
        "PaperlessBilling": (2, 2, 0, 1.0, 1.0),
    }
