"""Jobs over a handful of made-up subscribers and events, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from churnlens.functions.ranking import exact_quantiles
from churnlens.operators import quality
from churnlens.plans import cleaning, drift, training
from churnlens.sources.store import Store

from conftest import write_rows

ADD_ONS = ["OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Subscribers a to e; a has an older record, and e no label."""
    folder = str(tmp_path_factory.mktemp("worked"))
    march, april = (lambda day, month=m: dt.datetime(2026, month, day) for m in (3, 4))
    base = dict(gender="Male", SeniorCitizen=0, Partner="Yes", Dependents="No", PhoneService="Yes", MultipleLines="No",
                InternetService="DSL", Contract="One year", PaperlessBilling="Yes", PaymentMethod="Mailed check", MonthlyCharges=50.0,
                TotalCharges="500", tenure=10, Churn="No", updated_at=march(1), **dict.fromkeys(ADD_ONS, "No"))
    write_rows(spark, folder, "subscriber_records", [base | row for row in [
        dict(customerID="a"), dict(customerID="a", updated_at=march(1) - dt.timedelta(1), Contract="Month-to-month"),
        dict(customerID="b", gender=" Male", Contract="Two year", tenure=2, Churn="Yes"),
        dict(customerID="c", InternetService="No", tenure=4, Churn="Yes", **dict.fromkeys(ADD_ONS, "No internet service")),
        dict(customerID="d", Contract=None, Partner=None, MultipleLines="No phone service", tenure=8),
        dict(customerID="e", Churn=None, TotalCharges="n/a")]])
    event = dict(route="/predict", model_version=1, stage="Production", tenure=3.0, InternetService_Fiber_optic=False,
                 Contract_Two_year=True, PaymentMethod_Electronic_check=False, No_internet_service=1, PaperlessBilling=0)
    write_rows(spark, folder, "prediction_log", [event | row for row in [
        dict(event_id=1, ts=march(5), prediction=1), dict(event_id=1, ts=march(5), prediction=1),
        dict(event_id=2, ts=march(6), prediction=1, route="/survey/submit"),
        dict(event_id=3, ts=april(5), prediction=0, tenure=math.nan), dict(event_id=4, ts=april(6), prediction=1)]])
    write_rows(spark, folder, "label_feedback", [
        dict(feedback_id=i, event_id=i, label="Yes", received_at=april(20), source="manual") for i in (1, 3, 4)])
    return folder


def values(df) -> set[tuple]:
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_one_hot(spark, folder):
    rows = values(training.one_hot_encode(spark, folder))
    names = {"Contract_Two year", "InternetService_No", "MultipleLines_No phone service", *(f"{c}_No internet service" for c in ADD_ONS)}
    assert {(c, n) for c, n, _ in rows} == {(c, n) for c in "abcde" for n in names}
    assert {(c, n) for c, n, true in rows if true} == {
        ("b", "Contract_Two year"), ("c", "InternetService_No"), ("d", "MultipleLines_No phone service"),
        *(("c", f"{c}_No internet service") for c in ADD_ONS)}


def test_label_codes_and_service_flags(spark, folder):
    codes = {(c, column): code for c, column, code in values(training.label_encode(spark, folder))}
    assert [codes[c, "gender"] for c in "abcde"] == [1, 0, 1, 1, 1]
    assert [codes[c, "Partner"] for c in "abcde"] == [0, 0, 0, 1, 0]  # null reads 'nan', which sorts after 'Yes'
    flags = {r[0]: r[2:] for r in values(training.merge_service_indicators(spark, folder))}
    assert flags == {"a": (0, 0, 8), "b": (0, 0, 8), "c": (1, 0, 8), "d": (0, 1, 8), "e": (0, 0, 8)}


def test_correlations_and_feature_table(spark, folder):
    ranked = {r.feature: r for r in training.target_correlation(spark, folder).collect()}
    # tenure 10, 2, 4, 8 against churn 0, 1, 1, 0: covariance -1.5, deviations sqrt(10) and 0.5
    assert ranked["tenure"].abs_r == pytest.approx(3 / math.sqrt(10)) and ranked["tenure"]["rank"] == 1
    third = ["Contract_Two_year", "No_internet_service", "No_phone_service"]  # one of four: all alike, so by name
    assert [ranked[f]["rank"] for f in third] == [2, 3, 4] and ranked[third[0]].abs_r == pytest.approx(1 / math.sqrt(3))
    assert ranked["gender"].abs_r is None and ranked["gender"].n_pairs == 3
    table = {(c, f): v for c, f, v in values(training.build_feature_table(spark, folder))}
    assert {f for _, f in table} == {"tenure", *third, "Churn"} and {c for c, _ in table} == set("abcd")
    assert [table["b", f] for f in ("tenure", *third, "Churn")] == [2, 1, 0, 0, 1]


def test_union_has_the_common_columns(spark, folder):
    rows = {(s, i, f): v for s, i, f, v in values(training.align_union_query(spark, folder))}
    common = {"tenure": 3, "Contract_Two_year": 1, "No_internet_service": 1, "Churn": 1}
    assert {k[2] for k in rows} == set(common) and {k[1] for k in rows} == {*"abcd", "1", "3", "4"}
    assert {f: rows["production", "1", f] for f in common} == common and rows["features", "a", "tenure"] == 10


def test_columns_and_types(spark, folder):
    roles = {r.column: r for r in cleaning.column_roles(spark, folder).collect()}
    assert [roles[c].role for c in ("customerID", "Churn", "updated_at", "tenure", "gender")] == [
        "id", "label", "time", "numeric", "categorical"]
    assert roles["customerID"].position == 1 and cleaning.normalize_name(" a b ") == "a_b"
    types = {r.column: tuple(r)[1:] for r in cleaning.type_consistency(spark, folder).collect()}
    assert types["gender"] == (6, 1, [" Male"]) and types["TotalCharges"] == (6, 1, ["n/a"]) and types["Churn"] == (5, 0, [])


def test_search_reads_names_and_values(spark, folder):
    assert sorted(r.event_id for r in cleaning.row_search(spark, folder, "/SURVEY").collect()) == [2]
    assert cleaning.row_search(spark, folder, "fiber").count() == 5  # the column's name
    assert cleaning.row_search(spark, folder, "%").count() == 0


def test_missing_cells(spark, folder):
    df = spark.createDataFrame([(1.0, ""), (math.nan, "x"), (math.inf, None), (None, "y")], "a double, b string")
    assert values(quality.missing_values(df)) == {("a", 3, 0.75, 4, 2), ("b", 2, 0.5, 4, 2), (None, 5, 0.625, 4, 2)}
    tenure = drift.missing_values(spark, folder).where("column = 'tenure'").first()
    assert (tenure.missing, tenure.n_rows) == (1, 4)
    report = spark.read.json(f"{Store.for_dataset(spark, folder).root}/reports/quality_prediction_log/*")
    assert report.where("column = 'tenure' AND missing = 1").count() == 1


def test_target_drift(spark, folder):
    # churn of a to d: half; predicted: three of four
    kl = lambda p, q: sum(a * math.log2(a / b) for a, b in zip(p, q))
    distance = math.sqrt((kl((.5, .5), (.375, .625)) + kl((.25, .75), (.375, .625))) / 2)
    rows = sorted(tuple(r) for r in drift.target_drift(spark, folder).collect())
    assert rows == [(0, 0.5, 0.25, pytest.approx(distance)), (1, 0.5, 0.75, pytest.approx(distance))]


def test_alerts():
    summary = dict(status="completed", dataset_drift=True, drift_share=0.75)
    [(severity, kind, message)] = drift.alerts_from(summary)
    assert (severity, kind) == ("warning", "drift") and "75.0%" in message
    assert drift.alerts_from(summary | {"dataset_drift": False}) == []
    [(severity, kind, message)] = drift.alerts_from(dict(status="skipped"))
    assert (severity, kind) == ("info", "data_availability") and "skipped" in message


def test_snapshot_keeps_every_column(spark, folder):
    rows = {r.customerID: r for r in cleaning.latest_subscriber_snapshot(spark, folder).collect()}
    assert (rows["a"].n_rows, rows["a"].Contract, rows["b"].n_rows) == (2, "One year", 1)
    stored = Store.for_dataset(spark, folder).read_latest("subscriber_snapshot")
    assert stored.where("customerID = 'c' AND StreamingTV = 'No internet service' AND SeniorCitizen = 0").count() == 1


def test_exact_quantiles_are_those_of_all_values(spark):
    draw = np.random.default_rng(2)
    samples = {"many": draw.normal(size=999), "few": draw.integers(0, 4, 50).astype(float), "one": np.array([2.5]), "two": np.array([1.0, 4.0])}
    counts = [(name, float(v), int(n)) for name, sample in samples.items() for v, n in zip(*np.unique(sample, return_counts=True))]
    at = [0, 0.1, 0.25, 0.5, 0.9, 1]
    df = spark.createDataFrame(counts, "feature string, value double, n long")
    for r in exact_quantiles(df, "feature", "value", "n", at).collect():
        assert r.quantiles == pytest.approx(np.quantile(samples.pop(r.feature), at).tolist())
    assert not samples
