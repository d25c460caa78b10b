"""Cleaning and browsing jobs against plain SQL and hand-made edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlens.operators import clean
from churnlens.plans import cleaning as c

from conftest import assert_matches_oracle

ORACLE_CASES = [
    (c.coerce_total_charges, c.COERCE_TOTAL_CHARGES_SQL),
    (c.binary_map_subscribers, c.BINARY_MAP_SUBSCRIBERS_SQL),
    (c.labeled_rows, c.LABELED_ROWS_SQL),
    (c.latest_subscriber_snapshot, c.LATEST_SUBSCRIBER_SNAPSHOT_SQL),
    (c.ingest_subscriber_export, c.INGEST_SUBSCRIBER_EXPORT_SQL),
    (c.validate_survey_answers, c.VALIDATE_SURVEY_ANSWERS_SQL),
    (c.survey_to_features, c.SURVEY_TO_FEATURES_SQL),
    (c.dedupe_prediction_log, c.DEDUPE_PREDICTION_LOG_SQL),
    (c.label_filter, c.LABEL_FILTER_SQL),
    (c.latest_first, c.LATEST_FIRST_SQL),
    (c.merge_label_feedback, c.MERGE_LABEL_FEEDBACK_SQL),
    (c.duplicate_rows, c.DUPLICATE_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", ORACLE_CASES, ids=[q.__name__ for q, _ in ORACLE_CASES])
def test_matches_plain_sql(spark, sf001, query, sql):
    assert_matches_oracle(query(spark, sf001), sql, sf001)


def test_coerce_known_answers(spark):
    # Made-up dirty charge values for the test.
    df = spark.createDataFrame(
        [("a", " ", 52.55), ("b", "1,234.50", 10.0), ("c", " 42.5 ", 1.0), ("d", "NaN", None), ("e", "-", 3.0),
         ("f", "1e3", 2.0), ("g", "n/a", 4.0)],
        "customerID string, TotalCharges string, MonthlyCharges double",
    ).withColumn("updated_at", F.current_timestamp())
    got = {r.customerID: (r.parsed, r.total_charges, r.filled) for r in clean.coerce_total_charges(df).collect()}
    assert got["a"] == (None, 52.55, True)
    assert got["b"] == (None, 10.0, True)
    assert got["c"] == (42.5, 42.5, False)
    assert got["d"] == (None, None, True)
    assert got["e"] == (None, 3.0, True)
    assert got["f"] == (1000.0, 1000.0, False)
    assert got["g"] == (None, 4.0, True)


def test_binary_map_is_case_and_space_sensitive(spark):
    # Made-up subscriber answers for the test.
    df = spark.createDataFrame(
        [("a", "Male", "Yes", "No", " Yes", "yes", "No"), ("b", "F", None, "Y", "No", "Yes", None)],
        "customerID string, gender string, Partner string, Dependents string, PhoneService string, "
        "PaperlessBilling string, Churn string",
    ).withColumn("updated_at", F.current_timestamp())
    rows = {r.customerID: r for r in clean.binary_map(df).collect()}
    assert (rows["a"].gender, rows["a"].Partner, rows["a"].Dependents, rows["a"].PhoneService) == (1, 1, 0, None)
    assert rows["a"].n_unmapped == 2
    assert rows["b"].gender is None and rows["b"].Partner is None and rows["b"].n_unmapped == 2


def test_survey_reasons(spark):
    # Made-up submissions for the test.
    df = spark.createDataFrame(
        [(1, "Ann", "ann@example.org", 1.0, 2.0, 3.0, True, False),
         (2, "  ", "ANN @example.org", float("nan"), -1.0, None, None, True),
         (3, "Bo", "bo@@example.org", 0.0, 0.0, 0.0, False, False),
         (4, "Cy", "cy@examplecom", 0.0, 0.0, 0.0, False, False)],
        "submission_id long, name string, email string, tenure double, monthlyCharges double, "
        "totalCharges double, paperlessBilling boolean, noInternetService boolean",
    )
    rows = {r.submission_id: r for r in clean.validate_survey(df).collect()}
    assert rows[1].valid and rows[1].reasons == []
    assert rows[2].reasons == ["email", "flags", "monthlyCharges", "name", "tenure", "totalCharges"]
    assert rows[3].reasons == ["email"]
    assert rows[4].reasons == ["email"]


def test_guarded_scan_reports_missing_and_empty(spark, sf001, tmp_path):
    empty = str(tmp_path / "survey_answers.parquet")
    spark.createDataFrame([], clean_schema("survey_answers")).write.parquet(empty)
    wrong = str(tmp_path / "request_log.parquet")
    spark.createDataFrame([(1,)], "request_id string").write.parquet(wrong)
    rows = {r.table: r for r in c.guarded_scan_status(
        spark, sf001, ["subscriber_records", str(tmp_path / "nope.parquet"), empty, wrong]).collect()}
    assert rows["subscriber_records"].status == "ok" and rows["subscriber_records"].n_rows > 0
    assert rows[str(tmp_path / "nope.parquet")].reason == "missing"
    assert rows[empty].reason == "empty"
    assert rows[wrong].reason == "unreadable"


def clean_schema(name):
    from churnlens.sources.tables import SCHEMAS
    return SCHEMAS[name]


def test_snapshot_is_idempotent(spark, sf001):
    first = sorted(map(tuple, c.latest_subscriber_snapshot(spark, sf001).collect()))
    second = sorted(map(tuple, c.latest_subscriber_snapshot(spark, sf001).collect()))
    assert first == second


def test_sort_by_column_ranks_are_dense_and_ordered(spark, sf001):
    rows = c.sort_by_column(spark, sf001, "tenure", ascending=False).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    vals = [float(r.value) for r in rows if r.value is not None]
    assert vals == sorted(vals, reverse=True)
    assert all(r.value is not None for r in rows[: len(vals)])
