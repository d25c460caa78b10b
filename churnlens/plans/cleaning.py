"""Jobs that read, clean and browse the raw tables.

Every public function takes ``(spark, data_dir)`` (plus optional parameters),
reads the tables it needs from ``data_dir`` and returns a DataFrame. Jobs that
maintain tables write them through :class:`churnlens.sources.store.Store` and
return the stored result.

The ``*_SQL`` constants state the same results in plain SQL over the raw
tables; the test suite runs them on DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from churnlens.functions.parsing import strip_ws
from churnlens.functions.timegrid import MICROS_PER_SECOND, utc_day
from churnlens.operators import clean
from churnlens.sources.store import Store, ensure_checkpoint_dir
from churnlens.sources.tables import SCHEMAS, file_schema, read_table, table_path


# -- guarded scan ------------------------------------------------------------

def scan_status(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str | None, int]:
    """(table, status, reason, n_rows) for one table or path; never raises.

    A bare name is looked up in ``data_dir`` with its declared schema; a path is
    read as Parquet and must carry the declared columns of the table it is
    named after, when that name is known.
    """
    path = name if "/" in name else table_path(data_dir, name)
    base = path.rstrip("/").rsplit("/", 1)[-1].removesuffix(".parquet")
    try:
        df = spark.read.parquet(path)
    except AnalysisException as e:
        msg = str(e)
        reason = "missing" if "PATH_NOT_FOUND" in msg or "does not exist" in msg.lower() else "unreadable"
        return name, "skipped", reason, 0
    except Exception:
        return name, "skipped", "unreadable", 0
    declared = SCHEMAS.get(base)
    if declared is not None:
        actual = {f.name: f.dataType for f in df.schema.fields}
        if any(f.name not in actual or actual[f.name] != f.dataType for f in declared.fields):
            return name, "skipped", "unreadable", 0
        df = spark.read.schema(declared).parquet(path)
    try:
        n = df.count()
    except Exception:
        return name, "skipped", "unreadable", 0
    if n == 0:
        return name, "skipped", "empty", 0
    return name, "ok", None, n


DEFAULT_SCANNED = ["subscriber_records", "survey_answers", "scoring_payloads", "request_log", "prediction_log",
                   "label_feedback"]


def guarded_scan_status(spark: SparkSession, data_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Usability of each requested table: status, reason and row count."""
    rows = [scan_status(spark, data_dir, t) for t in (tables or DEFAULT_SCANNED)]
    return spark.createDataFrame(rows, "table string, status string, reason string, n_rows bigint")


# -- subscriber export -------------------------------------------------------

def coerce_total_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """TotalCharges of every subscriber record as a number, with the fill flag."""
    return clean.coerce_total_charges(read_table(spark, data_dir, "subscriber_records"))


COERCE_TOTAL_CHARGES_SQL = r"""
WITH p AS (
  SELECT customerID, updated_at, TotalCharges AS raw, MonthlyCharges,
         CASE WHEN regexp_matches(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS parsed
  FROM subscriber_records)
SELECT customerID, updated_at, raw, parsed, coalesce(parsed, MonthlyCharges) AS total_charges,
       parsed IS NULL AS filled
FROM p
"""


def binary_map_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-valued columns and the label of every record as 0/1."""
    return clean.binary_map(read_table(spark, data_dir, "subscriber_records"))


def _binary_sql(c: str) -> str:
    return (f"CAST(CASE {c} WHEN 'Yes' THEN 1 WHEN 'Male' THEN 1 WHEN 'No' THEN 0 WHEN 'Female' THEN 0 END"
            f" AS INTEGER)")


BINARY_MAP_SUBSCRIBERS_SQL = (
    "SELECT customerID, updated_at, "
    + ", ".join(f"{_binary_sql(c)} AS {c}" for c in clean.BINARY_COLUMNS)
    + ", CAST(" + " + ".join(
        f"(CASE WHEN {c} IS NOT NULL AND {_binary_sql(c)} IS NULL THEN 1 ELSE 0 END)" for c in clean.BINARY_COLUMNS)
    + " AS INTEGER) AS n_unmapped FROM subscriber_records"
)


def labeled_rows(spark: SparkSession, data_dir: str, label: str = "Churn") -> DataFrame:
    """Latest record per customer with a usable 0/1 label, label kept apart."""
    raw = read_table(spark, data_dir, "subscriber_records")
    if label not in file_schema(spark, data_dir, "subscriber_records").names:
        raise ValueError(f"label column {label!r} is missing from subscriber_records")
    return labeled_from_raw(raw, label)


def labeled_from_raw(raw: DataFrame, label: str = "Churn") -> DataFrame:
    latest = clean.latest_subscribers(raw.select("customerID", "updated_at", label))
    y = F.when(F.col(label) == "Yes", 1).when(F.col(label) == "No", 0)
    return latest.select(F.col("customerID").alias("customer_id"), y.cast("int").alias("label")) \
        .where(F.col("label").isNotNull())


LATEST_SUBSCRIBER_CTE = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY customerID ORDER BY updated_at DESC) AS rn_
    FROM subscriber_records) WHERE rn_ = 1)
"""

LABELED_ROWS_SQL = "WITH " + LATEST_SUBSCRIBER_CTE + """
SELECT customerID AS customer_id, CAST(CASE Churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS label
FROM latest WHERE Churn IN ('Yes', 'No')
"""


SNAPSHOT_COLUMNS = ["customerID", "tenure", "MonthlyCharges", "TotalCharges", "Churn", "Contract", "updated_at"]


def latest_subscriber_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the current-state table: latest record per customer, with all its columns.

    The export is a full dump, so counts come from it; customers that an
    earlier export had and this one lacks are kept as they were. Rerunning on
    the same export gives the same table.
    """
    raw = read_table(spark, data_dir, "subscriber_records")
    export = snapshot_from_raw(raw)

    def merged(previous: DataFrame | None) -> DataFrame:
        if previous is None:
            return export
        kept = previous.join(export.select("customerID"), "customerID", "left_anti")
        newer = (previous.join(export.select("customerID", F.col("updated_at").alias("_u")), "customerID")
                 .where(F.col("updated_at") > F.col("_u")).drop("_u"))
        return export.join(newer.select("customerID"), "customerID", "left_anti").unionByName(newer).unionByName(kept)

    stored = Store.for_dataset(spark, data_dir).update("subscriber_snapshot", merged)
    return stored.select(*SNAPSHOT_COLUMNS, "n_rows", "n_distinct", "first_seen")


def snapshot_from_raw(raw: DataFrame) -> DataFrame:
    distinct_rows = raw.distinct().groupBy("customerID").agg(F.count(F.lit(1)).alias("n_distinct"))
    latest = clean.latest_per_key(
        raw, "customerID", "updated_at",
        [F.count(F.lit(1)).alias("n_rows"), F.min("updated_at").alias("first_seen")],
    )
    return (latest.join(distinct_rows, "customerID")
            .select(*raw.columns, "n_rows", "n_distinct", "first_seen"))


LATEST_SUBSCRIBER_SNAPSHOT_SQL = "WITH " + LATEST_SUBSCRIBER_CTE + """,
counts AS (SELECT customerID, count(*) AS n_rows, min(updated_at) AS first_seen
           FROM subscriber_records GROUP BY customerID),
dist AS (SELECT customerID, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM subscriber_records)
         GROUP BY customerID)
SELECT l.customerID, l.tenure, l.MonthlyCharges, l.TotalCharges, l.Churn, l.Contract, l.updated_at,
       c.n_rows, d.n_distinct, c.first_seen
FROM latest l JOIN counts c USING (customerID) JOIN dist d USING (customerID)
"""


def ingest_subscriber_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export with its declared schema, clean it, quarantine invalid
    customers with their failing columns and replace the clean subscriber table."""
    raw = read_table(spark, data_dir, "subscriber_records")
    store = Store.for_dataset(spark, data_dir)
    cleaned = store.replace("subscribers_clean", clean.clean_subscribers(raw))
    store.write_snapshot(
        "subscribers_quarantine",
        cleaned.where(~F.col("is_valid")).select("customer_id", "updated_at", "invalid_columns"),
    )
    return cleaned.select("customer_id", "tenure", "monthly_charges", "total_charges", "churn", "updated_at",
                          "n_versions", "is_valid")


def _levels_sql() -> str:
    return " AND ".join(
        f"coalesce({c} IN ({', '.join(repr(v) for v in levels)}), false)"
        for c, levels in clean.DOCUMENTED_LEVELS.items()
    )


INGEST_SUBSCRIBER_EXPORT_SQL = "WITH " + LATEST_SUBSCRIBER_CTE + r""",
nv AS (SELECT customerID, count(DISTINCT updated_at) AS n_versions FROM subscriber_records GROUP BY customerID)
SELECT l.customerID AS customer_id, tenure, MonthlyCharges AS monthly_charges,
       coalesce(CASE WHEN regexp_matches(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'),
                                         '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                     THEN CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END,
                MonthlyCharges) AS total_charges,
       CAST(CASE Churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS INTEGER) AS churn,
       updated_at, n_versions,
       (""" + _levels_sql() + """ AND MonthlyCharges IS NOT NULL) AS is_valid
FROM latest l JOIN nv USING (customerID)
"""


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each export column with its normalised name and the role operators pick it by."""
    schema = file_schema(spark, data_dir, "subscriber_records")
    return spark.createDataFrame(
        [(f.name, normalize_name(f.name), column_role(f), i + 1) for i, f in enumerate(schema.fields)],
        "column string, normalized string, role string, position int",
    )


def normalize_name(name: str) -> str:
    return name.strip().replace(" ", "_")


def column_role(field: T.StructField, key: str = "customerID", label: str = "Churn") -> str:
    if field.name == key:
        return "id"
    if field.name == label:
        return "label"
    t = field.dataType
    if isinstance(t, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return "time"
    if isinstance(t, T.BooleanType):
        return "boolean"
    if isinstance(t, T.NumericType):
        return "numeric"
    return "categorical"


# -- survey answers ----------------------------------------------------------

def validate_survey_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and failed checks per distinct submission; valid and quarantined
    rows are written to their own tables."""
    checked = clean.validate_survey(read_table(spark, data_dir, "survey_answers"))
    store = Store.for_dataset(spark, data_dir)
    stored = store.replace("survey_checked", checked)
    store.write_snapshot("survey_valid", stored.where("valid").drop("reasons", "valid"))
    store.write_snapshot("survey_quarantine", stored.where("NOT valid"))
    return stored.select("submission_id", "valid", "reasons")


SURVEY_REASONS_SQL_EXPR = r"""list_sort(list_filter([
    CASE WHEN name IS NULL OR regexp_replace(name, '^\s+|\s+$', '', 'g') = '' THEN 'name' END,
    CASE WHEN email IS NULL OR NOT regexp_matches(regexp_replace(email, '^\s+|\s+$', '', 'g'),
                                                  '^[^\s@]+@[^\s@]+\.[^\s@]+$') THEN 'email' END,
    CASE WHEN tenure IS NULL OR isnan(tenure) OR tenure < 0 THEN 'tenure' END,
    CASE WHEN monthlyCharges IS NULL OR isnan(monthlyCharges) OR monthlyCharges < 0 THEN 'monthlyCharges' END,
    CASE WHEN totalCharges IS NULL OR isnan(totalCharges) OR totalCharges < 0 THEN 'totalCharges' END,
    CASE WHEN paperlessBilling IS NULL OR noInternetService IS NULL THEN 'flags' END], lambda x: x IS NOT NULL))"""

VALIDATE_SURVEY_ANSWERS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM survey_answers),
r AS (SELECT submission_id, {SURVEY_REASONS_SQL_EXPR} AS reasons FROM d)
SELECT submission_id, len(reasons) = 0 AS valid, reasons FROM r
"""


def survey_to_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight model features of every distinct submission."""
    answers = clean.dedupe_by_key(read_table(spark, data_dir, "survey_answers"), "submission_id")
    return clean.survey_features(answers)


SURVEY_TO_FEATURES_SQL = """
SELECT DISTINCT submission_id, tenure,
       coalesce(internetService = 'Fiber optic', false) AS InternetService_Fiber_optic,
       coalesce(contract = 'Two year', false) AS Contract_Two_year,
       coalesce(paymentMethod = 'Electronic check', false) AS PaymentMethod_Electronic_check,
       CAST(CASE WHEN noInternetService THEN 1 ELSE 0 END AS INTEGER) AS No_internet_service,
       totalCharges AS TotalCharges, monthlyCharges AS MonthlyCharges,
       CAST(CASE WHEN paperlessBilling THEN 1 ELSE 0 END AS INTEGER) AS PaperlessBilling
FROM survey_answers
"""


def sort_by_column(spark: SparkSession, data_dir: str, column: str = "name", ascending: bool = True) -> DataFrame:
    """Distinct submissions ranked on one column: text by Unicode collation
    (root locale: letters first, then accents, then case), numbers and times
    numerically, nulls last, ties by submission_id."""
    answers = read_table(spark, data_dir, "survey_answers").distinct()
    # The global order is the feature: the sort range-partitions rows by key,
    # the sorted result is checkpointed so its partitioning is fixed, and ranks
    # are partition offsets plus positions, with no single-partition window.
    ensure_checkpoint_dir(spark)
    ordered = (answers.select("submission_id", F.col(column), F.col(column).cast("string").alias("value"))
               .orderBy(*_order_on(answers, column, ascending)))
    return rank_sorted(ordered.checkpoint()).select(F.col("rank"), "submission_id", "value")


def _order_on(df: DataFrame, column: str, ascending: bool) -> list:
    key = F.col(column)
    if isinstance(df.schema[column].dataType, T.StringType):
        key = F.collate(key, "UNICODE")
    return [key.asc_nulls_last() if ascending else key.desc_nulls_last(), F.col("submission_id").asc()]


def rank_sorted(sorted_df: DataFrame) -> DataFrame:
    """1-based position of each row of a sorted, materialised DataFrame.

    Partition sizes become offsets (one small aggregate), so ranking a globally
    sorted table needs no single-partition window.
    """
    from pyspark.sql import Window
    with_pid = sorted_df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id())
    counts = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_p0"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (with_pid.join(F.broadcast(offsets.select("_pid", "_off", "_p0")), "_pid")
            .withColumn("rank", (F.col("_off") + F.col("_pos") - F.col("_p0") + 1).cast("long"))
            .drop("_pid", "_pos", "_off", "_p0"))


# -- prediction log browsing -------------------------------------------------

def dedupe_prediction_log(spark: SparkSession, data_dir: str, late_after_seconds: int = 300) -> DataFrame:
    """Per UTC day: rows, distinct events, copies dropped and late-logged events.

    The deduplicated log is written partitioned by day.
    """
    log = read_table(spark, data_dir, "prediction_log")
    per_event = log.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("copies"), F.first("ts").alias("ts"), F.first("logged_at").alias("logged_at"))
    late = F.unix_micros("logged_at") - F.unix_micros("ts") > late_after_seconds * MICROS_PER_SECOND
    report = per_event.groupBy(utc_day("ts").alias("day")).agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(late).alias("n_late"),
    ).select("day", F.col("n_rows").cast("long"), "n_events", (F.col("n_rows") - F.col("n_events")).alias("n_copies"),
             "n_late")
    store = Store.for_dataset(spark, data_dir)
    store.write_snapshot("prediction_log_dedup",
                         clean.dedupe_prediction_log(log).withColumn("day", utc_day("ts")), partition_by=["day"])
    return report


UTC_DAY_SQL = "(DATE '1970-01-01' + CAST(floor(epoch_us({c}) / 86400000000) AS INTEGER))"

DEDUPE_PREDICTION_LOG_SQL = f"""
WITH e AS (SELECT event_id, count(*) AS copies, min(ts) AS ts, min(logged_at) AS logged_at
           FROM prediction_log GROUP BY event_id)
SELECT {UTC_DAY_SQL.format(c='ts')} AS day, CAST(sum(copies) AS BIGINT) AS n_rows, count(*) AS n_events,
       CAST(sum(copies) - count(*) AS BIGINT) AS n_copies,
       count(*) FILTER (WHERE epoch_us(logged_at) - epoch_us(ts) > 300000000) AS n_late
FROM e GROUP BY 1
"""


def row_search(spark: SparkSession, data_dir: str, term: str = "fiber") -> DataFrame:
    """Prediction-log rows whose JSON text contains ``term``, case-insensitively."""
    log = read_table(spark, data_dir, "prediction_log")
    text = F.lower(F.to_json(F.struct(*[F.col(c) for c in log.columns])))
    return log.where(text.contains(term.lower())).select("event_id", "model_version")


def label_filter(spark: SparkSession, data_dir: str, mode: str = "yes") -> DataFrame:
    """Feedback rows filtered by outcome: 'all', 'yes' or 'no'."""
    fb = read_table(spark, data_dir, "label_feedback")
    is_positive = F.col("label").isin("Yes", "1", "true")
    if mode == "yes":
        fb = fb.where(is_positive)  # plain predicates reach the Parquet scan
    elif mode == "no":
        fb = fb.where(F.col("label").isNull() | ~is_positive)
    elif mode != "all":
        raise ValueError(f"mode must be 'all', 'yes' or 'no', not {mode!r}")
    return fb.select("feedback_id", "event_id", "label", F.coalesce(is_positive, F.lit(False)).alias("positive"))


LABEL_FILTER_SQL = """
SELECT feedback_id, event_id, label, coalesce(label IN ('Yes', '1', 'true'), false) AS positive
FROM label_feedback WHERE coalesce(label IN ('Yes', '1', 'true'), false)
"""


def latest_first(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Newest events first with the total event count, as the log browser shows them."""
    log = clean.dedupe_prediction_log(read_table(spark, data_dir, "prediction_log")
                                      .select("event_id", "ts", "model_version", "prediction"))
    total = log.count()  # one scalar for the header line
    # Top-k: each partition keeps its best ``limit`` rows before the final sort.
    top = log.orderBy(F.col("ts").desc(), F.col("event_id").desc()).limit(limit)
    from pyspark.sql import Window
    w = Window.orderBy(F.col("ts").desc(), F.col("event_id").desc())
    return top.select(F.row_number().over(w).alias("rank"), "event_id", "ts", "model_version", "prediction",
                      F.lit(total).cast("long").alias("total"))


LATEST_FIRST_SQL = """
WITH d AS (SELECT DISTINCT event_id, ts, model_version, prediction FROM prediction_log)
SELECT CAST(row_number() OVER (ORDER BY ts DESC, event_id DESC) AS INTEGER) AS rank, event_id, ts, model_version,
       prediction, (SELECT count(*) FROM d) AS total
FROM d ORDER BY ts DESC, event_id DESC LIMIT 100
"""


def merge_label_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert effective labels into the deduplicated log and mark each prediction.

    The labelled log is replaced as a whole (idempotent on rerun); feedback
    naming an unknown event is set aside.
    """
    log = read_table(spark, data_dir, "prediction_log")
    fb = read_table(spark, data_dir, "label_feedback")
    merged = clean.merge_label_feedback(log, fb).select(
        "event_id", "model_version", "prediction", "label", "label_received_at", "n_feedback", "correct")
    store = Store.for_dataset(spark, data_dir)
    stored = store.replace("labelled_log", merged)
    store.write_snapshot("feedback_unknown_events",
                         fb.join(log.select("event_id").distinct(), "event_id", "left_anti"))
    return stored


EFFECTIVE_LABELS_CTE = r"""
fbv AS (SELECT DISTINCT feedback_id, event_id, received_at,
               CASE WHEN lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('yes', '1', 'true') THEN 1
                    WHEN lower(regexp_replace(label, '^\s+|\s+$', '', 'g')) IN ('no', '0', 'false') THEN 0 END AS y
        FROM label_feedback),
fbr AS (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at DESC, feedback_id DESC) AS rn
        FROM fbv WHERE y IS NOT NULL),
lab AS (SELECT event_id, max(CASE WHEN rn = 1 THEN y END) AS label,
               max(CASE WHEN rn = 1 THEN received_at END) AS label_received_at,
               count(DISTINCT feedback_id) AS n_feedback
        FROM fbr GROUP BY event_id),
ev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ts) AS rn_
                      FROM prediction_log) WHERE rn_ = 1),
merged AS (SELECT ev.*, CAST(lab.label AS INTEGER) AS label, lab.label_received_at,
                  coalesce(lab.n_feedback, 0) AS n_feedback,
                  CASE WHEN lab.label IS NOT NULL THEN ev.prediction = lab.label END AS correct
           FROM ev LEFT JOIN lab USING (event_id))
"""

MERGE_LABEL_FEEDBACK_SQL = "WITH " + EFFECTIVE_LABELS_CTE + """
SELECT event_id, model_version, prediction, label, label_received_at, n_feedback, correct FROM merged
"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus copies per raw table: whole rows, and all columns but the key."""
    tables = {
        "subscriber_records": ["customerID"],
        "survey_answers": ["submission_id", "submitted_at"],
        "request_log": ["request_id"],
        "prediction_log": ["event_id"],
        "label_feedback": ["feedback_id"],
    }
    rows = []
    for name, key in tables.items():
        df = read_table(spark, data_dir, name)
        content = [c for c in df.columns if c not in key]
        # Distinct rows with their multiplicity, then distinct content rows:
        # both are partial aggregates, copies collapse before the shuffle.
        whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        n_rows, n_distinct = whole.agg(F.sum("_c"), F.count(F.lit(1))).first()
        n_content = whole.select(*content).distinct().count()
        n_rows = int(n_rows or 0)
        rows.append((name, n_rows, n_rows - int(n_distinct), n_rows - int(n_content)))
    return spark.createDataFrame(rows, "table string, n_rows bigint, exact_surplus bigint, content_surplus bigint")


def _dup_sql(name: str, key: list[str], cols: list[str]) -> str:
    content = ", ".join(c for c in cols if c not in key)
    return (f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM {name}) AS n_rows, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS exact_surplus, "
            f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM (SELECT DISTINCT {content} FROM {name}))"
            f" AS content_surplus")


DUPLICATE_ROWS_SQL = " UNION ALL ".join([
    _dup_sql("subscriber_records", ["customerID"], SCHEMAS["subscriber_records"].fieldNames()),
    _dup_sql("survey_answers", ["submission_id", "submitted_at"], SCHEMAS["survey_answers"].fieldNames()),
    _dup_sql("request_log", ["request_id"], SCHEMAS["request_log"].fieldNames()),
    _dup_sql("prediction_log", ["event_id"], SCHEMAS["prediction_log"].fieldNames()),
    _dup_sql("label_feedback", ["feedback_id"], SCHEMAS["label_feedback"].fieldNames()),
])


def type_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text column of the export: non-null values and those not of its declared type."""
    raw = read_table(spark, data_dir, "subscriber_records")
    from churnlens.functions.parsing import DECIMAL_PATTERN
    rules = {"TotalCharges": strip_ws(F.col("TotalCharges")).rlike(DECIMAL_PATTERN)}
    levels = dict(clean.DOCUMENTED_LEVELS)
    levels["Churn"] = clean.YES_NO
    for c, lv in levels.items():
        rules[c] = F.col(c).isin(lv)
    order = ["TotalCharges", "gender", "Partner", "Dependents", "PhoneService", "PaperlessBilling", "Churn",
             "Contract", "InternetService", "PaymentMethod", "MultipleLines", "OnlineSecurity", "OnlineBackup",
             "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies"]
    stacked = raw.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("v"), (~rules[c]).alias("bad")) for c in order
    ])).alias("s")).select("s.*").where(F.col("v").isNotNull())
    counts = stacked.groupBy("column").agg(F.count(F.lit(1)).alias("n_nonnull"), F.count_if("bad").alias("n_bad"))
    # Bad values are pre-aggregated to distinct values per column before the
    # three smallest are kept, so a column full of junk never gathers in one task.
    bad = stacked.where("bad").select("column", F.collate(F.col("v"), "UTF8_BINARY").alias("v")).distinct()
    from pyspark.sql import Window
    w = Window.partitionBy("column").orderBy("v")
    examples = (bad.withColumn("r", F.row_number().over(w)).where("r <= 3")
                .groupBy("column").agg(F.array_sort(F.collect_list("v")).alias("examples")))
    names = spark.createDataFrame([(c,) for c in order], "column string")
    return (names.join(counts, "column", "left").join(examples, "column", "left")
            .select("column", F.coalesce("n_nonnull", F.lit(0)).alias("n_nonnull"),
                    F.coalesce("n_bad", F.lit(0)).alias("n_bad"),
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))
