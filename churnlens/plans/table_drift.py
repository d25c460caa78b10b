"""Drift between any two tables, over all the columns that they share."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType

from churnlens.functions import stats
from churnlens.operators import clean, drift
from churnlens.plans.cleaning import scan_status
from churnlens.plans.drift import (
    CATEGORICAL_MAX_DISTINCT,
    DISTANCE_THRESHOLD,
    P_VALUE_THRESHOLD,
    SMALL_SAMPLE_ROWS,
    dataset_drift,
)
from churnlens.sources.store import Store
from churnlens.sources.tables import read_table

LEAST_DEVIATION = 0.001

#: Figures of a column: name, kind, distance, p-value, and whether it drifted.
Figures = tuple[str, str, float | None, float | None, bool | None]


def shared_columns(baseline: DataFrame, current: DataFrame, leave_out: list[str]) -> tuple[list[str], list[str]]:
    """Columns of both tables with numbers on both sides, and the others that hold single values."""
    theirs = {f.name: f.dataType for f in current.schema.fields}
    both = [(f.name, f.dataType, theirs[f.name]) for f in baseline.schema.fields if f.name in theirs and f.name not in leave_out]
    numbers = [name for name, *kinds in both if all(isinstance(k, NumericType) for k in kinds)]
    return numbers, [name for name, *kinds in both if name not in numbers and all(isinstance(k, AtomicType) for k in kinds)]


def _values(df: DataFrame, columns: list[str], kind: str) -> DataFrame:
    """(feature, value) of all cells of ``columns`` that hold a value; NaN and infinite numbers are none."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast(kind).alias("value")) for c in columns]))
    long = df.select(cells.alias("cell")).select("cell.*").where("value IS NOT NULL")
    return long.where(F.abs("value") < math.inf) if kind == "double" else long


def compare_tables(baseline: DataFrame, current: DataFrame, leave_out: list[str] | None = None) -> list[Figures]:
    """How far each shared column of ``current`` is from ``baseline``.

    Numbers with more than five distinct baseline values are compared by the Wasserstein distance in baseline deviations,
    all else by the Jensen-Shannon distance of the values' shares. A small baseline also gives a p-value, which then
    decides. Spark reduces each column to a row of statistics; only those reach the driver.
    """
    numbers, levels = shared_columns(baseline, current, leave_out or [])
    inputs = {}
    if numbers:
        inputs |= {r.feature: r for r in drift.column_drift_inputs(
            _values(baseline, numbers, "double"), _values(current, numbers, "double")).collect()}
    if levels:
        inputs |= {r.feature: r for r in drift.level_drift_inputs(
            _values(baseline, levels, "string"), _values(current, levels, "string")).collect()}
    few = baseline.count() <= SMALL_SAMPLE_ROWS
    counted = baseline.select([F.count_distinct(F.when(F.abs(F.col(f"`{c}`").cast("double")) < math.inf, F.col(f"`{c}`"))).alias(c)
                               for c in numbers if c not in inputs] or [F.lit(0)]).first().asDict()
    out = []
    for column in [c for c in baseline.columns if c in {*numbers, *levels}]:
        r = inputs.get(column)
        distinct = r.distinct_a if r else counted.get(column, 0)
        numeric = column in numbers and distinct > CATEGORICAL_MAX_DISTINCT
        kind = "numeric" if numeric else "categorical"
        if r is None:
            out.append((column, kind, None, None, None))
            continue
        distance = r.wasserstein / max(r.std_a, LEAST_DEVIATION) if numeric else r.js
        p_value = None
        if few:
            p_value = (stats.ks_2samp_pvalue(r.d_stat, r.n_a, r.n_b) if numeric
                       else stats.chi_square_tail(r.homogeneity, r.distinct_all - 1))
        out.append((column, kind, float(distance), p_value, p_value < P_VALUE_THRESHOLD if few else distance >= DISTANCE_THRESHOLD))
    return out


def report_drift(store: Store, name: str, baseline: DataFrame | None, current: DataFrame | None,
                 leave_out: list[str] | None = None, reason: str | None = None) -> list[Figures]:
    """``compare_tables``, written as a JSON report with the run's time.

    Without rows on a side the report says that it was skipped, and why; so it does for a ``reason`` given.
    """
    for side, table in (("baseline", baseline), ("current", current)):
        if reason is None and (table is None or table.isEmpty()):
            reason = f"{side} is {'missing' if table is None else 'empty'}"
    found = [] if reason else compare_tables(baseline, current, leave_out)
    report = {"pair": name, "run_at": dt.datetime.now(dt.timezone.utc).isoformat(), "status": "skipped" if reason else "completed",
              "reason": reason, "dataset_drifted": dataset_drift([f[4] for f in found]),
              "columns": [dict(zip(("column", "kind", "distance", "p_value", "drifted"), f, strict=True)) for f in found]}
    store.write_report(f"table_drift_{name}", store.spark.createDataFrame([(json.dumps(report),)], "report string"))
    return found


def drift_between_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift between the subscriber records before and since March 2, 2026, and between the log before and since April 1."""
    store = Store.for_dataset(spark, data_dir)
    pairs = {
        "export": ("subscriber_records", "updated_at", "2026-03-02", ["customerID", "updated_at", "Churn"]),
        "log": ("prediction_log", "ts", "2026-04-01", ["event_id", "request_id", "customer_id", "ts", "logged_at", "prediction"]),
    }
    rows = []
    for name, (table, time, day, leave_out) in pairs.items():
        _, status, reason, _ = scan_status(spark, data_dir, table)
        baseline = current = None
        if status == "ok":
            records = read_table(spark, data_dir, table)
            if table == "prediction_log":
                records = clean.dedupe_prediction_log(records)
            else:
                records = records.distinct().withColumn("TotalCharges", clean.total_charges())
            start = F.lit(dt.datetime.fromisoformat(f"{day}T00:00:00+00:00"))
            baseline, current = records.where(F.col(time) < start), records.where(F.col(time) >= start)
        found = report_drift(store, name, baseline, current, leave_out, f"{table} is {reason}" if reason else None)
        rows += [(name, *figures, dataset_drift([f[4] for f in found])) for figures in found]
    return spark.createDataFrame(rows, "pair string, column string, kind string, distance double, p_value double, "
                                       "drifted boolean, dataset_drifted boolean")
