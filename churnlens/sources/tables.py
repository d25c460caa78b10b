"""Declared schemas of the input tables and reads that honour them.

Every table is read with an explicit schema so that column pruning and filter
pushdown reach the Parquet scan and a drifting file schema fails loudly instead
of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S, _L, _D, _B, _TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The eight model features in the order the scorer and the logs use.
MODEL_FEATURES = [
    "tenure",
    "InternetService_Fiber_optic",
    "Contract_Two_year",
    "PaymentMethod_Electronic_check",
    "No_internet_service",
    "TotalCharges",
    "MonthlyCharges",
    "PaperlessBilling",
]
BOOLEAN_FEATURES = ["InternetService_Fiber_optic", "Contract_Two_year", "PaymentMethod_Electronic_check"]

SCHEMAS: dict[str, T.StructType] = {
    "subscriber_records": _schema(
        ("customerID", _S), ("gender", _S), ("SeniorCitizen", _L), ("Partner", _S), ("Dependents", _S),
        ("tenure", _L), ("PhoneService", _S), ("MultipleLines", _S), ("InternetService", _S),
        ("OnlineSecurity", _S), ("OnlineBackup", _S), ("DeviceProtection", _S), ("TechSupport", _S),
        ("StreamingTV", _S), ("StreamingMovies", _S), ("Contract", _S), ("PaperlessBilling", _S),
        ("PaymentMethod", _S), ("MonthlyCharges", _D), ("TotalCharges", _S), ("Churn", _S),
        ("updated_at", _TS),
    ),
    "survey_answers": _schema(
        ("submission_id", _L), ("submitted_at", _TS), ("name", _S), ("email", _S), ("internetService", _S),
        ("contract", _S), ("paymentMethod", _S), ("tenure", _D), ("monthlyCharges", _D), ("totalCharges", _D),
        ("paperlessBilling", _B), ("noInternetService", _B), ("message", _S),
    ),
    "scoring_payloads": _schema(("payload_id", _L), ("received_at", _TS), ("body", _S)),
    "request_log": _schema(
        ("request_id", _L), ("ts", _TS), ("handler", _S), ("method", _S), ("status", _L), ("latency_s", _D),
        ("model_version", _L), ("error_type", _S), ("n_instances", _L),
    ),
    "prediction_log": _schema(
        ("event_id", _L), ("request_id", _L), ("ts", _TS), ("logged_at", _TS), ("route", _S),
        ("model_version", _L), ("stage", _S), ("customer_id", _S), ("tenure", _D),
        ("InternetService_Fiber_optic", _B), ("Contract_Two_year", _B), ("PaymentMethod_Electronic_check", _B),
        ("No_internet_service", _L), ("TotalCharges", _D), ("MonthlyCharges", _D), ("PaperlessBilling", _L),
        ("prediction", _L), ("probability", _D),
    ),
    "label_feedback": _schema(
        ("feedback_id", _L), ("event_id", _L), ("label", _S), ("received_at", _TS), ("source", _S),
    ),
    "model_registry": _schema(
        ("version", _L), ("model_name", _S), ("stage", _S), ("run_id", _S), ("created_at", _TS),
        ("stage_updated_at", _TS),
    ),
    "model_weights": _schema(("version", _L), ("feature", _S), ("weight", _D)),
}

# Texts that stand for a missing value in CSV exports.
MISSING_MARKS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL",
    "NaN", "None", "n/a", "nan", "null",
]

# The key of each table: rows that agree on it are copies of one record.
TABLE_KEYS = {
    "subscriber_records": "customerID",
    "survey_answers": "submission_id",
    "scoring_payloads": "payload_id",
    "request_log": "request_id",
    "prediction_log": "event_id",
    "label_feedback": "feedback_id",
    "model_registry": "version",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def file_schema(spark: SparkSession, data_dir: str, name: str) -> T.StructType:
    """The columns that a table's files really have, in their order."""
    return spark.read.parquet(table_path(data_dir, name)).schema


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream.

    The table may be a single Parquet file or a folder of Parquet files; either
    way the stream source watches its parent folder and picks the table's files
    by name, so new files dropped next to it are read as new micro-batches.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def read_csv(spark: SparkSession, path: str, fallback: str | None = None,
             schema: T.StructType | None = None) -> DataFrame:
    """Read a headered CSV export, trying ``fallback`` when ``path`` does not exist.

    Columns are found by their header, in any order; those that the schema lacks
    are left out, and one that the file lacks is an error. Without a schema all
    columns are text. Quoted fields may hold line breaks, so a file is read by
    one task: export large tables as a folder of files. Empty fields and the
    usual marks of missing values are null, as are numbers that can't be read;
    times without an offset are in UTC.
    """
    for candidate in (path, fallback):
        if candidate and _exists(spark, candidate):
            text = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(candidate)
            fields = schema.fields if schema is not None else text.schema.fields
            absent = [f.name for f in fields if f.name not in text.columns]
            if absent:
                raise ValueError(f"{candidate!r} has no column {', '.join(absent)}")
            return text.select(*[_typed(f.name, f.dataType).alias(f.name) for f in fields])
    raise FileNotFoundError(f"neither {path!r} nor {fallback!r} exists")


def _typed(name: str, to: T.DataType) -> Column:
    """A CSV field as a value of type ``to``."""
    text = F.when(~F.col(f"`{name}`").isin("", *MISSING_MARKS), F.col(f"`{name}`"))
    if isinstance(to, T.StringType):
        return text
    if isinstance(to, T.TimestampType):
        has_offset = text.rlike(r"(Z|[+-]\d\d:?\d\d)$")
        return F.when(has_offset, text).otherwise(F.concat(text, F.lit("Z"))).try_cast(to)
    if isinstance(to, T.LongType):
        number = text.try_cast("double")  # whole numbers are often exported as 12.0
        return F.coalesce(text.try_cast(to), F.when(number == F.floor(number), number.try_cast(to)))
    return text.try_cast(to)


def read_subscriber_export(spark: SparkSession, path: str, fallback: str | None = None) -> DataFrame:
    """The subscriber export from a CSV file or folder, typed, without the customer's identifier."""
    fields = [f for f in SCHEMAS["subscriber_records"].fields if f.name != "customerID"]
    return read_csv(spark, path, fallback, T.StructType(fields))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath))
