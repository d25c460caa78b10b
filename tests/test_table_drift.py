"""Column drift: p-values against counting all paths, columns and tables without values, and any two tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.functions import stats
from churnlens.plans import drift, table_drift
from churnlens.sources.store import Store


def all_paths(d: float, m: int, n: int) -> float:
    """The share of lattice paths that leave the band, over the whole grid."""
    inside = np.zeros(n + 1)
    inside[0] = 1.0
    log_scale, y = 0.0, np.arange(n + 1)
    for x in range(m + 1):
        stays = np.abs(x / m - y / n) < d - 1e-12
        # a cell outside cuts the paths that come up from below it, but the band is one run of cells
        inside = np.where(stays, np.cumsum(np.where(stays, inside, 0.0)), 0.0)
        log_scale += math.log(inside.max())
        inside /= inside.max()
    return 1 - math.exp(math.log(inside[n]) + log_scale - math.lgamma(m + n + 1) + math.lgamma(m + 1) + math.lgamma(n + 1))


@pytest.mark.parametrize(("d", "m", "n"), [(0.09, 200, 20_000), (0.05, 200, 20_000), (0.2, 35, 50), (0.04, 900, 1000)])
def test_ks_p_value_counts_all_paths(d, m, n):
    d = round(d * math.lcm(m, n)) / math.lcm(m, n)
    assert stats.ks_2samp_pvalue(d, m, n) == stats.ks_2samp_pvalue(d, n, m) == pytest.approx(all_paths(d, m, n), abs=1e-6)


def test_column_without_values_is_reported(spark):
    base = spark.range(50).select(F.col("id").cast("double").alias("tenure"), F.lit(None).cast("double").alias("TotalCharges"))
    cur = spark.range(50).select(F.col("id").cast("double").alias("tenure"), F.lit(1.0).alias("TotalCharges"))
    for a, b in ((base, cur), (cur, base)):
        rows = drift.column_drift(a, b, ["tenure", "TotalCharges"], 50)
        assert rows == [("tenure", "ks", 1.0, False), ("TotalCharges", None, None, None)]
    assert drift.column_drift(base, cur.where("false"), ["tenure"], 50) == [("tenure", None, None, None)]
    assert not drift.dataset_drift([None, None]) and drift.dataset_drift([True, False, None])


def test_any_two_tables(spark, tmp_path):
    make = lambda ids, shift: spark.range(ids).select(
        "id", (F.col("id") % 10 + shift).cast("double").alias("size"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("kind"),
        (F.col("id") % 4 == 0).alias("flag"), F.when(F.col("id") < 0, 1).alias("none"), F.array("id").alias("list"))
    small = {f[0]: f[1:] for f in table_drift.compare_tables(make(100, 0), make(200, 5).withColumn("kind", F.lit("a")), ["id"])}
    deviation = math.sqrt(8.25)
    assert small["size"][:2] == ("numeric", pytest.approx(5 / deviation)) and small["size"][3]
    assert small["flag"] == ("categorical", pytest.approx(0, abs=1e-6), pytest.approx(1), False)
    assert small["none"] == ("categorical", None, None, None)
    # half of the 100 baseline rows are 'b', which the 200 current ones lack: counts against those of equal shares
    cells = ((50, 250 / 3), (50, 50 / 3), (200, 500 / 3), (0, 100 / 3))
    statistic = sum((count - expected) ** 2 / expected for count, expected in cells)
    assert small["kind"][2] == pytest.approx(math.erfc(math.sqrt(statistic / 2)), abs=1e-9) and small["kind"][3]
    assert set(small) == {"size", "kind", "flag", "none"}
    large = {f[0]: f[1:] for f in table_drift.compare_tables(make(2000, 0), make(2000, 0.1), ["id", "none"])}
    assert large["size"] == ("numeric", pytest.approx(0.1 / deviation), None, False)


def test_missing_and_empty_tables_are_skipped(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert table_drift.report_drift(store, "gone", None, spark.range(3)) == []
    assert table_drift.report_drift(store, "none", spark.range(3), spark.range(0)) == []
    reports = {r["pair"]: r for r in (json.loads(json.loads(x.value)["report"]) for x in spark.read.text(f"{tmp_path}/reports/*/*").collect())}
    assert reports["gone"]["reason"] == "baseline is missing" and reports["none"]["reason"] == "current is empty"
    assert {r["status"] for r in reports.values()} == {"skipped"} and all(r["run_at"] for r in reports.values())


def test_export_and_log(spark, sf0001):
    rows = table_drift.drift_between_tables(spark, sf0001).collect()
    pairs = {p: {r.column for r in rows if r.pair == p} for p in ("export", "log")}
    assert "TotalCharges" in pairs["export"] and "Churn" not in pairs["export"] and "model_version" in pairs["log"]
    assert {r.kind for r in rows if r.column in ("tenure", "MonthlyCharges")} == {"numeric"}
