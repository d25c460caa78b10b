"""Drift and data-quality jobs: production (the deduplicated prediction log)
against the baseline (the clean subscriber table).

The numeric features compared are tenure, MonthlyCharges and TotalCharges
(coerced); samples drop NULL and NaN values.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import stats
from churnlens.functions.timegrid import utc_day
from churnlens.operators import clean, drift, quality
from churnlens.plans.cleaning import EFFECTIVE_LABELS_CTE, LATEST_SUBSCRIBER_CTE, UTC_DAY_SQL
from churnlens.sources.store import Store
from churnlens.sources.tables import read_table

FEATURES = clean.DRIFT_FEATURES
PSI_THRESHOLD = 0.2


# -- samples -------------------------------------------------------------------

def baseline_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean subscriber table with the drift features under their log names."""
    return baseline_of(read_table(spark, data_dir, "subscriber_records"))


def baseline_of(records: DataFrame) -> DataFrame:
    """The same of the export's ``records``."""
    return clean.clean_subscribers(records).select(
        "customer_id",
        F.col("tenure").cast("double").alias("tenure"),
        F.col("monthly_charges").alias("MonthlyCharges"),
        F.col("total_charges").alias("TotalCharges"),
        clean.binary_code(F.col("PaperlessBilling")).cast("double").alias("PaperlessBilling"),
        F.col("churn"),
    )


def current_wide(spark: SparkSession, data_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Distinct events of ``log``, by default the service's own."""
    return clean.dedupe_prediction_log(read_table(spark, data_dir, "prediction_log") if log is None else log)


def baseline_long(spark: SparkSession, data_dir: str, features: list[str] = FEATURES) -> DataFrame:
    return drift.long_values(baseline_wide(spark, data_dir), features)


def current_long(spark: SparkSession, data_dir: str, features: list[str] = FEATURES,
                 ids: list[str] | None = None) -> DataFrame:
    return drift.long_values(current_wide(spark, data_dir), features, ids)


# SQL building blocks over the raw tables, for the tests.
BASE_WIDE_CTE = r"""
base_wide AS (
  SELECT CAST(tenure AS DOUBLE) AS tenure, MonthlyCharges,
         coalesce(CASE WHEN regexp_matches(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                           '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                       THEN CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END,
                  MonthlyCharges) AS TotalCharges
  FROM latest)"""
BASE_CTE = """
base AS (SELECT feature, value FROM (UNPIVOT base_wide ON tenure, MonthlyCharges, TotalCharges
                                     INTO NAME feature VALUE value) WHERE NOT isnan(value))"""
CUR_WIDE_CTE = """
cur_wide AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts) AS rn_
                            FROM prediction_log) WHERE rn_ = 1)"""
CUR_CTE = """
cur AS (SELECT feature, value FROM (UNPIVOT (SELECT tenure, MonthlyCharges, TotalCharges FROM cur_wide)
                                    ON tenure, MonthlyCharges, TotalCharges INTO NAME feature VALUE value)
        WHERE NOT isnan(value))"""
EDGES_CTE = """
edges AS (SELECT feature, list_sort(list_distinct(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7,
                                                                       0.8, 0.9, 1]))) AS edges,
                 count(*) AS n_baseline
          FROM base GROUP BY feature)"""
SAMPLES_CTE = "WITH " + ",".join([LATEST_SUBSCRIBER_CTE, BASE_WIDE_CTE, BASE_CTE, CUR_WIDE_CTE, CUR_CTE,
                                  EDGES_CTE]) + ",\n"

_BIN_SQL = ("CASE WHEN {v} < edges[1] OR {v} > edges[len(edges)] THEN -1 "
            "ELSE least(len(list_filter(edges, lambda e: e <= {v})) - 1, len(edges) - 2) END")

HIST_CTE = SAMPLES_CTE + f"""
bcount AS (SELECT b.feature, {_BIN_SQL.format(v='b.value')} AS bin, count(*) AS n
           FROM base b JOIN edges USING (feature) WHERE len(edges) >= 2 GROUP BY 1, 2),
ccount AS (SELECT c.feature, {_BIN_SQL.format(v='c.value')} AS bin, count(*) AS n
           FROM cur c JOIN edges USING (feature) WHERE len(edges) >= 2 GROUP BY 1, 2),
bins AS (SELECT feature, CAST(generate_subscripts(edges, 1) - 1 AS INTEGER) AS bin, edges FROM edges
         WHERE len(edges) >= 2),
hist AS (SELECT bins.feature, bins.bin, edges[bin + 1] AS lo, edges[bin + 2] AS hi,
                coalesce(b.n, 0) AS baseline_count, coalesce(c.n, 0) AS current_count
         FROM bins LEFT JOIN bcount b USING (feature, bin) LEFT JOIN ccount c USING (feature, bin)
         WHERE bins.bin <= len(edges) - 2)
"""


def quantile_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of both samples per baseline-decile bin and feature."""
    return drift.quantile_histogram(baseline_long(spark, data_dir), current_long(spark, data_dir))


QUANTILE_HISTOGRAM_SQL = HIST_CTE + """
SELECT feature, bin, lo, hi, CAST(baseline_count AS BIGINT) AS baseline_count,
       CAST(current_count AS BIGINT) AS current_count
FROM hist WHERE feature IN (SELECT feature FROM cur)
"""


def psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per numeric feature, with sample sizes and out-of-range production values."""
    return drift.psi(baseline_long(spark, data_dir), current_long(spark, data_dir), features=FEATURES)


PSI_SQL = HIST_CTE + """,
tot AS (SELECT feature, sum(baseline_count) AS tb, sum(current_count) AS tc FROM hist GROUP BY feature),
sh AS (SELECT h.feature,
              least(greatest(baseline_count / (tb + 1e-12), 1e-6), 1) AS bs,
              least(greatest(current_count / (tc + 1e-12), 1e-6), 1) AS cs
       FROM hist h JOIN tot USING (feature)),
p AS (SELECT feature, sum((cs - bs) * ln(cs / bs)) AS psi FROM sh GROUP BY feature),
names AS (SELECT unnest(['tenure', 'MonthlyCharges', 'TotalCharges']) AS feature),
nb AS (SELECT feature, count(*) AS n FROM base GROUP BY feature),
nc AS (SELECT feature, count(*) AS n FROM cur GROUP BY feature),
oor AS (SELECT c.feature, count(*) AS n FROM cur c JOIN edges USING (feature)
        WHERE len(edges) >= 2 AND (c.value < edges[1] OR c.value > edges[len(edges)]) GROUP BY 1)
SELECT names.feature,
       CASE WHEN coalesce(nb.n, 0) > 0 AND coalesce(nc.n, 0) > 0 THEN coalesce(p.psi, 0) ELSE 0 END AS psi,
       coalesce(nb.n, 0) AS n_baseline, coalesce(nc.n, 0) AS n_current, coalesce(oor.n, 0) AS n_out_of_range
FROM names LEFT JOIN p USING (feature) LEFT JOIN nb USING (feature) LEFT JOIN nc USING (feature)
     LEFT JOIN oor USING (feature)
"""


def approx_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI with edges from approximate baseline quantiles (bounded-memory sketch)."""
    return drift.psi(baseline_long(spark, data_dir), current_long(spark, data_dir), approx=True,
                     features=FEATURES).select("feature", "psi", "n_baseline", "n_current")


def psi_report(psi_rows: DataFrame, n_base_rows: int, n_cur_rows: int, threshold: float) -> dict:
    """Summarise per-feature PSI into the drift verdict (a small driver-side dict)."""
    if n_base_rows == 0 or n_cur_rows == 0:
        side = "baseline" if n_base_rows == 0 else "production"
        return {"status": "skipped", "reason": f"{side} data is empty", "numeric_columns": [],
                "per_column_psi": {}, "mean_psi": 0.0, "max_psi": 0.0, "is_drift": False,
                "psi_threshold": threshold}
    values = {r.feature: float(r.psi) for r in psi_rows.collect()}
    mean = sum(values.values()) / len(values) if values else 0.0
    mx = max(values.values()) if values else 0.0
    return {"status": "completed", "reason": None, "numeric_columns": sorted(values),
            "per_column_psi": values, "mean_psi": mean, "max_psi": mx, "is_drift": mx >= threshold,
            "psi_threshold": threshold}


PSI_REPORT_SCHEMA = ("status string, reason string, numeric_columns array<string>, "
                     "per_column_psi map<string,double>, mean_psi double, max_psi double, is_drift boolean, "
                     "psi_threshold double")


def psi_drift_report(spark: SparkSession, data_dir: str, threshold: float = PSI_THRESHOLD,
                     log: DataFrame | None = None) -> DataFrame:
    """One-row drift verdict from per-feature PSI; written as a JSON report with the run time."""
    with _persisted(baseline_wide(spark, data_dir), current_wide(spark, data_dir, log)
                    .select("event_id", *FEATURES)) as (base, cur):
        n_base, n_cur = base.count(), cur.count()
        rows = drift.psi(drift.long_values(base, FEATURES), drift.long_values(cur, FEATURES), features=FEATURES)
        report = psi_report(rows, n_base, n_cur, threshold)
    df = spark.createDataFrame([tuple(report[k] for k in ("status", "reason", "numeric_columns", "per_column_psi",
                                                           "mean_psi", "max_psi", "is_drift", "psi_threshold"))],
                               PSI_REPORT_SCHEMA)
    Store.for_dataset(spark, data_dir).write_report("psi_drift", df)
    return df


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample KS distance per feature, textbook and stepwise."""
    return drift.ks(baseline_long(spark, data_dir), current_long(spark, data_dir)).select(
        "feature", "d_stat", "d_stat_stepwise")


KS_STATISTIC_SQL = SAMPLES_CTE + """
ca AS (SELECT feature, value, count(*) AS na FROM base GROUP BY ALL),
cb AS (SELECT feature, value, count(*) AS nb FROM cur GROUP BY ALL),
u AS (SELECT feature, value, coalesce(na, 0) AS na, coalesce(nb, 0) AS nb
      FROM ca FULL JOIN cb USING (feature, value)),
e AS (SELECT feature, value, nb,
             sum(na) OVER (PARTITION BY feature ORDER BY value) / sum(na) OVER (PARTITION BY feature) AS fa,
             sum(nb) OVER (PARTITION BY feature ORDER BY value) / sum(nb) OVER (PARTITION BY feature) AS fb,
             (sum(nb) OVER (PARTITION BY feature ORDER BY value) - nb) / sum(nb) OVER (PARTITION BY feature) AS fbm,
             sum(na) OVER (PARTITION BY feature) AS ta, sum(nb) OVER (PARTITION BY feature) AS tb
      FROM u)
SELECT feature, max(abs(fa - fb)) AS d_stat, max(greatest(abs(fa - fb), abs(fa - fbm))) AS d_stat_stepwise
FROM e WHERE ta > 0 AND tb > 0 GROUP BY feature
"""


def batch_ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS distance of each scoring request's records against the baseline, per feature."""
    cur = current_wide(spark, data_dir)
    long = drift.long_values(cur, FEATURES, ["request_id"])
    ks = drift.grouped_ks(baseline_long(spark, data_dir), long, ["request_id"])
    first_ts = cur.groupBy("request_id").agg(F.min("ts").alias("ts"))
    return ks.join(first_ts, "request_id").select("request_id", "feature", "ts", "n", "d_stat", "d_stat_stepwise")


MEAN_FEATURES = ["tenure", "No_internet_service", "TotalCharges", "MonthlyCharges", "PaperlessBilling"]


def feature_means(spark: SparkSession, data_dir: str, log: DataFrame | None = None) -> DataFrame:
    """Mean and count of each numeric feature per scoring request, NaN ignored.

    One aggregate per request (map-side combined), unpivoted afterwards, so
    the shuffle carries one partial row per request and task.
    """
    cur = current_wide(spark, data_dir, log)
    aggs = []
    for f in MEAN_FEATURES:
        v = F.col(f).cast("double")
        ok = v.isNotNull() & ~F.isnan(v)
        aggs += [F.avg(F.when(ok, v)).alias(f"m_{f}"), F.count_if(ok).alias(f"n_{f}")]
    per_req = cur.groupBy("request_id").agg(*aggs)
    return per_req.select("request_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"m_{f}").alias("mean"), F.col(f"n_{f}").alias("n"))
        for f in MEAN_FEATURES])).alias("s")).select("request_id", "s.feature", "s.mean", F.col("s.n").cast("long").alias("n"))


FEATURE_MEANS_SQL = "WITH " + CUR_WIDE_CTE + """,
l AS (SELECT request_id, feature, value FROM (UNPIVOT (SELECT request_id, CAST(tenure AS DOUBLE) AS tenure,
        CAST(No_internet_service AS DOUBLE) AS No_internet_service, TotalCharges, MonthlyCharges,
        CAST(PaperlessBilling AS DOUBLE) AS PaperlessBilling FROM cur_wide)
      ON tenure, No_internet_service, TotalCharges, MonthlyCharges, PaperlessBilling
      INTO NAME feature VALUE value) WHERE NOT isnan(value)),
r AS (SELECT DISTINCT request_id FROM cur_wide),
f AS (SELECT unnest(['tenure', 'No_internet_service', 'TotalCharges', 'MonthlyCharges', 'PaperlessBilling'])
      AS feature),
g AS (SELECT request_id, feature, avg(value) AS mean, count(*) AS n FROM l GROUP BY ALL)
SELECT r.request_id, f.feature, g.mean, coalesce(g.n, 0) AS n
FROM r CROSS JOIN f LEFT JOIN g ON g.request_id = r.request_id AND g.feature = f.feature
"""


def daily_psi_trend(spark: SparkSession, data_dir: str, threshold: float = PSI_THRESHOLD) -> DataFrame:
    """PSI of each feature for each UTC day of production against the fixed baseline."""
    cur = current_wide(spark, data_dir).withColumn("day", utc_day("ts"))
    long = drift.long_values(cur, FEATURES, ["day"])
    scored = drift.psi(baseline_long(spark, data_dir), long, ["day"])
    days = cur.groupBy("day").agg(*[F.count_if(F.col(f).isNotNull() & ~F.isnan(f)).alias(f) for f in FEATURES])
    grid = days.select("day", F.explode(F.array(*[F.lit(f) for f in FEATURES])).alias("feature"))
    return (grid.join(scored, ["day", "feature"], "left")
            .select("day", "feature", F.coalesce("psi", F.lit(0.0)).alias("psi"),
                    F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
                    F.coalesce("n_out_of_range", F.lit(0)).cast("long").alias("n_out_of_range"),
                    (F.coalesce("psi", F.lit(0.0)) >= threshold).alias("is_drift")))


def correlation_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each feature pair in baseline and production, and its change."""
    base = baseline_wide(spark, data_dir)
    cur = current_wide(spark, data_dir)
    pairs = [(a, b) for i, a in enumerate(sorted(FEATURES)) for b in sorted(FEATURES)[i + 1:]]

    def rs(df: DataFrame) -> dict:
        aggs = []
        for a, b in pairs:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
            xm, ym = F.when(both, x), F.when(both, y)
            aggs.append(F.try_divide(F.covar_pop(xm, ym), F.stddev_pop(xm) * F.stddev_pop(ym)).alias(f"{a}|{b}"))
        row = df.agg(*aggs).first()
        return {k: row[k] for k in row.asDict()}

    rb, rc = rs(base), rs(cur)
    rows = []
    for a, b in pairs:
        x, y = rb[f"{a}|{b}"], rc[f"{a}|{b}"]
        rows.append((a, b, x, y, None if x is None or y is None else y - x))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, r_baseline double, r_current double, "
                                       "delta double")


def _corr_sql(side: str, a: str, b: str) -> str:
    return (f"(SELECT covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) FROM (SELECT "
            f"CAST({a} AS DOUBLE) AS x, CAST({b} AS DOUBLE) AS y FROM {side}) WHERE x IS NOT NULL AND y IS NOT NULL "
            f"AND NOT isnan(x) AND NOT isnan(y))")


CORRELATION_CHANGE_SQL = "WITH " + ",".join([LATEST_SUBSCRIBER_CTE, BASE_WIDE_CTE, CUR_WIDE_CTE]) + """
SELECT *, r_current - r_baseline AS delta FROM (""" + " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {_corr_sql('base_wide', a, b)} AS r_baseline, "
    f"{_corr_sql('cur_wide', a, b)} AS r_current"
    for i, a in enumerate(sorted(FEATURES)) for b in sorted(FEATURES)[i + 1:]) + ")"


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn share in the export against the predicted-churn share in production."""
    base = baseline_wide(spark, data_dir).where(F.col("churn").isNotNull())
    cur = current_wide(spark, data_dir)
    b = {r[0]: r[1] for r in base.groupBy("churn").count().collect()}
    c = {int(r[0]): r[1] for r in cur.where(F.col("prediction").isNotNull()).groupBy("prediction").count().collect()}
    nb, nc = sum(b.values()), sum(c.values())
    bs = [b.get(k, 0) / nb if nb else 0.0 for k in (0, 1)]
    cs = [c.get(k, 0) / nc if nc else 0.0 for k in (0, 1)]
    js = stats.js_distance(bs, cs)
    return spark.createDataFrame([(k, bs[k], cs[k], js) for k in (0, 1)],
                                 "label int, baseline_share double, current_share double, js_distance double")


def range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary and 1.5-IQR outlier counts per production feature."""
    return quality.range_outliers(current_long(spark, data_dir, FEATURES + ["probability"]))


RANGE_OUTLIERS_SQL = "WITH " + CUR_WIDE_CTE + """,
cur AS (SELECT feature, value FROM (UNPIVOT (SELECT tenure, MonthlyCharges, TotalCharges, probability FROM cur_wide)
        ON tenure, MonthlyCharges, TotalCharges, probability INTO NAME feature VALUE value) WHERE NOT isnan(value)),
s AS (SELECT feature, count(*) AS n, min(value) AS min, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
      FROM cur GROUP BY feature)
SELECT s.feature, n, min, q1, median, q3, max,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1)) AS n_low,
       count(*) FILTER (WHERE value > q3 + 1.5 * (q3 - q1)) AS n_high
FROM s JOIN cur USING (feature) GROUP BY ALL
"""


QUANTILE_FEATURES = FEATURES + ["probability"]


def approx_feature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 1000) -> DataFrame:
    """Approximate deciles per model version and feature (bounded-memory sketch), exact counts."""
    long = current_long(spark, data_dir, QUANTILE_FEATURES, ["model_version"])
    qs = [i / 10 for i in range(1, 10)]
    agg = long.groupBy("model_version", "feature").agg(
        F.percentile_approx("value", F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"),
        F.count(F.lit(1)).alias("n"))
    return agg.select("model_version", "feature", F.posexplode("v").alias("i", "value"), "n").select(
        "model_version", "feature", F.round((F.col("i") + 1) / 10, 1).alias("q"), "value", "n")


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01,
                              exact_below: int = 200) -> DataFrame:
    """Approximate distinct customers per UTC day and model version.

    HyperLogLog++ sketches per group; groups whose estimate is small are
    recounted exactly (cheap, since they are small), so small counts are exact.
    """
    log = read_table(spark, data_dir, "prediction_log").where(F.col("customer_id").isNotNull()) \
        .select(utc_day("ts").alias("day"), "model_version", "customer_id")
    est = log.groupBy("day", "model_version").agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    small = est.where(F.col("customers") < exact_below).select("day", "model_version")
    exact = (log.join(F.broadcast(small), ["day", "model_version"]).distinct()
             .groupBy("day", "model_version").agg(F.count(F.lit(1)).alias("exact")))
    return est.join(exact, ["day", "model_version"], "left").select(
        "day", "model_version", F.coalesce("exact", "customers").cast("long").alias("customers"))


def refresh_drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the baseline distributions used by online drift checks: counts
    of each distinct feature value in the clean subscriber table."""
    counts = baseline_long(spark, data_dir).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    store = Store.for_dataset(spark, data_dir)
    stored = store.replace("drift_baseline", counts)
    store.write_json_text("drift_baseline_features", {"features": sorted(FEATURES)})
    return stored


REFRESH_DRIFT_BASELINE_SQL = "WITH " + ",".join([LATEST_SUBSCRIBER_CTE, BASE_WIDE_CTE, BASE_CTE]) + """
SELECT feature, value, count(*) AS n FROM base GROUP BY ALL
"""


def missing_values(spark: SparkSession, data_dir: str, table: str = "prediction_log") -> DataFrame:
    """Missing cells per column and overall for a monitored table (default: the
    deduplicated prediction log); written as a JSON quality report."""
    df = read_table(spark, data_dir, table)
    if table == "prediction_log":
        df = clean.dedupe_prediction_log(df)
    out = quality.missing_values(df)
    Store.for_dataset(spark, data_dir).write_report(f"quality_{table}", out)
    return out


# -- column drift tests ----------------------------------------------------------

DRIFT_TEST_COLUMNS = ["tenure", "MonthlyCharges", "TotalCharges", "PaperlessBilling"]
SMALL_SAMPLE_ROWS = 1000
CATEGORICAL_MAX_DISTINCT = 5
P_VALUE_THRESHOLD = 0.05
DISTANCE_THRESHOLD = 0.1


def column_drift(base: DataFrame, cur: DataFrame, columns: list[str], n_base_rows: int) -> list[tuple]:
    """(column, test, statistic, drifted) per column; the last three are null if a side has no value.

    Spark reduces each column to a few numbers over all of its values (ECDF
    distances, the chi-square statistic); the test choice and p-values are then
    evaluated on the driver from those numbers.
    """
    bl, cl = drift.long_values(base, columns), drift.long_values(cur, columns)
    inputs = {r.feature: r for r in drift.column_drift_inputs(bl, cl).collect()}
    out = []
    for col in columns:
        r = inputs.get(col)
        if r is None:
            out.append((col, None, None, None))
            continue
        categorical = r.distinct_a <= CATEGORICAL_MAX_DISTINCT
        if n_base_rows <= SMALL_SAMPLE_ROWS:
            if not categorical:
                test, stat = "ks", stats.ks_2samp_pvalue(float(r.d_stat), int(r.n_a), int(r.n_b))
            else:
                if r.distinct_all <= 2:
                    test, stat = "z", 1.0
                    if r.distinct_all == 2:
                        stat = stats.two_proportion_z_pvalue(r.low_a / r.n_a, int(r.n_a), r.low_b / r.n_b, int(r.n_b))
                else:
                    test, stat = "chi_square", stats.chi_square_tail(r.chi_square, r.distinct_all - 1)
            out.append((col, test, float(stat), stat < P_VALUE_THRESHOLD))
        else:
            if not categorical:
                std = r.std_a or 0.0
                stat = float(r.wasserstein) / std if std > 0 else (0.0 if r.wasserstein == 0 else math.inf)
                test = "wasserstein"
            else:
                stat, test = float(r.js), "jensen_shannon"
            out.append((col, test, stat, stat >= DISTANCE_THRESHOLD))
    return out


def dataset_drift(drifted: list[bool | None]) -> bool:
    """Whether at least half of the columns that could be tested have drifted."""
    tested = [d for d in drifted if d is not None]
    return bool(tested) and sum(tested) >= 0.5 * len(tested)


def drifted_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift test per column (chosen by type and sample size) and the dataset verdict."""
    with _persisted(baseline_wide(spark, data_dir), current_wide(spark, data_dir)) as (base, cur):
        rows = column_drift(base, cur, DRIFT_TEST_COLUMNS, base.count())
    dataset = dataset_drift([r[3] for r in rows])
    return spark.createDataFrame([(*r, dataset) for r in rows],
                                 "column string, test string, statistic double, drifted boolean, "
                                 "dataset_drifted boolean")


class _persisted:
    """Persist inputs that a job reads with several actions; released on exit.

    Only for jobs whose result is small and built on the driver, so nothing
    lazy still depends on the cached data after the job returns.
    """

    def __init__(self, *frames: DataFrame):
        from pyspark import StorageLevel
        self.frames = [f.persist(StorageLevel.MEMORY_AND_DISK) for f in frames]

    def __enter__(self):
        return self.frames

    def __exit__(self, *exc):
        for f in self.frames:
            f.unpersist()
        return False


def drift_summary(spark: SparkSession, data_dir: str, base: DataFrame | None = None,
                  cur: DataFrame | None = None) -> dict:
    """Drift status and counts for the summary report (driver-side dict)."""
    base = base if base is not None else baseline_wide(spark, data_dir)
    cur = cur if cur is not None else current_wide(spark, data_dir)
    n_base, n_cur = base.count(), cur.count()
    if n_base == 0 or n_cur == 0:
        return {"status": "skipped", "n_columns": 0, "n_drifted": 0, "drift_share": 0.0, "dataset_drift": False,
                "columns": []}
    rows = column_drift(base, cur, DRIFT_TEST_COLUMNS, n_base)
    tested = [r for r in rows if r[3] is not None]
    n_drift = sum(r[3] for r in tested)
    return {"status": "completed", "n_columns": len(tested), "n_drifted": n_drift,
            "drift_share": n_drift / len(tested) if tested else 0.0, "dataset_drift": dataset_drift([r[3] for r in rows]), "columns": [list(r) for r in rows]}


def alerts_from(summary: dict) -> list[tuple[str, str, str]]:
    """Alerts of the summary report from the drift result."""
    if summary["status"] == "skipped":
        return [("info", "data_availability", "Drift analysis skipped: baseline or production data is empty")]
    if summary["dataset_drift"]:
        pct = f"{summary['drift_share'] * 100:.1f}%"
        return [("warning", "drift", f"Dataset drift detected: {pct} of columns drifted")]
    return []


def summary_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts combining the drift and quality results; the summary is written as JSON."""
    store = Store.for_dataset(spark, data_dir)
    with _persisted(baseline_wide(spark, data_dir), current_wide(spark, data_dir)) as (base, cur):
        summary = drift_summary(spark, data_dir, base, cur)
        q = quality.missing_values(cur)
        store.write_report("quality_prediction_log", q)
        total = q.where(F.col("column").isNull()).first()
    alerts = alerts_from(summary)
    doc = {"drift": {k: v for k, v in summary.items() if k != "columns"},
           "quality": {"missing_cells": int(total.missing) if total else 0},
           "alerts": [dict(zip(("severity", "type", "message"), a)) for a in alerts]}
    store.write_report("summary", spark.createDataFrame([(json.dumps(doc),)], "summary string"))
    return spark.createDataFrame(alerts, "severity string, type string, message string")


def monitoring_report(spark: SparkSession, data_dir: str, quality_only: bool = False) -> DataFrame:
    """Drift, data-quality and summary reports of production against the baseline,
    written per run; one summary row is returned."""
    store = Store.for_dataset(spark, data_dir)
    with _persisted(baseline_wide(spark, data_dir), current_wide(spark, data_dir)) as (base, cur):
        q = quality.missing_values(cur)
        store.write_report("quality", q)
        total = q.where(F.col("column").isNull()).first()
        if quality_only:
            summary = {"status": "skipped", "n_columns": 0, "n_drifted": 0, "drift_share": 0.0,
                       "dataset_drift": False, "columns": []}
        else:
            summary = drift_summary(spark, data_dir, base, cur)
    missing_cells = int(total.missing) if total else 0
    n_rows = int(total.n_rows) if total else 0
    n_cols = int(total.n_columns) if total else len(cur.columns)
    missing_share = missing_cells / (n_rows * n_cols) if n_rows * n_cols else 0.0
    alerts = [] if quality_only else alerts_from(summary)
    if not quality_only:
        store.write_report("drift", spark.createDataFrame(
            [tuple(c) for c in summary["columns"]], "column string, test string, statistic double, drifted boolean"))
        store.write_report("summary", spark.createDataFrame(
            [(json.dumps({"drift": {k: v for k, v in summary.items() if k != "columns"},
                          "quality": {"missing_cells": missing_cells, "missing_share": missing_share},
                          "alerts": alerts}),)], "summary string"))
    top = "warning" if any(a[0] == "warning" for a in alerts) else ("info" if alerts else None)
    return spark.createDataFrame(
        [(summary["status"], summary["n_columns"], summary["n_drifted"], float(summary["drift_share"]),
          bool(summary["dataset_drift"]), n_rows, n_cols, missing_cells, float(missing_share), len(alerts), top)],
        "drift_status string, n_columns bigint, n_drifted bigint, drift_share double, dataset_drift boolean, "
        "current_rows bigint, current_columns bigint, missing_cells bigint, missing_share double, n_alerts bigint, "
        "top_severity string")
