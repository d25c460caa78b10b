"""CSV export reading, table store round trips and column dropping."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from churnlens.operators.clean import drop_columns
from churnlens.sources.store import Store
from churnlens.sources.tables import SCHEMAS, read_csv, read_subscriber_export, read_table


def test_csv_round_trip_with_declared_schema(spark, sf0001, tmp_path):
    raw = read_table(spark, sf0001, "subscriber_records").drop("updated_at")
    path = str(tmp_path / "export.csv")
    raw.write.option("header", True).option("ignoreLeadingWhiteSpace", False) \
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    schema = SCHEMAS["subscriber_records"]
    schema = type(schema)([f for f in schema.fields if f.name != "updated_at"])
    back = read_csv(spark, str(tmp_path / "missing.csv"), fallback=path, schema=schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)


def test_csv_missing_everywhere_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "a.csv"), fallback=str(tmp_path / "b.csv"))


def test_subscriber_export_keeps_text_and_reads_missing_marks(spark, tmp_path):
    # A made-up export: columns in another order, quoted line breaks and quotes, marks of missing values.
    names = ["tenure", "customerID"] + [f.name for f in SCHEMAS["subscriber_records"].fields
                                        if f.name not in ("tenure", "customerID")]
    def line(**values):
        return ",".join(values.get(n, "") for n in names) + "\n"
    path = tmp_path / "export.csv"
    path.write_text(",".join(names) + "\n"
                    + line(tenure="12.0", customerID="a", gender='"x, ""y""\r\nz\u00e9"', Partner=" No ", TotalCharges=" ",
                           MonthlyCharges="20.5", updated_at="2026-01-02 03:04:05.123456")
                    + line(tenure="NaN", Partner='""', Dependents="NA", Churn="na", MonthlyCharges="x"), newline="")
    back = read_subscriber_export(spark, str(path))
    first, second = sorted(back.collect(), key=lambda r: r.tenure is None)
    assert "customerID" not in back.columns and back.columns[0] == "gender"
    assert (first.tenure, first.gender, first.Partner, first.TotalCharges, first.MonthlyCharges) == (
        12, 'x, "y"\r\nz\u00e9', " No ", " ", 20.5)
    assert back.where("unix_micros(updated_at) = 1767323045123456").count() == 1
    assert (second.tenure, second.Partner, second.Dependents, second.Churn, second.MonthlyCharges) == (
        None, None, None, "na", None)


def test_drop_columns_ignores_absent(spark):
    df = spark.createDataFrame([(1, "x")], "customerID long, gender string")
    assert drop_columns(df, ["customerID", "nope"]).columns == ["gender"]


def test_store_replaces_by_version(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.replace("t", spark.range(3))
    latest = store.replace("t", spark.range(5))
    assert latest.count() == 5 and store.read_latest("t").count() == 5
    store.write_batch("b", spark.range(2), 0)
    store.write_batch("b", spark.range(2), 0)  # a replayed batch
    store.write_batch("b", spark.range(1), 1)
    assert store.read_batches("b").count() == 3
    assert store.read_batches("b").agg(F.countDistinct("batch_id")).first()[0] == 2


def test_jobs_that_register_at_once_all_stay(spark, tmp_path):
    """Each change waits for the others to have read the same version, so all but one must be made again."""
    store, met = Store(spark, str(tmp_path / "store")), threading.Barrier(3)
    store.replace("t", spark.range(1))
    first = {}

    def add(number: int) -> None:
        def change(table):
            if first.setdefault(number, True):
                first[number] = False
                met.wait()
            return table.unionByName(spark.range(number, number + 1))
        store.update("t", change)

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(add, (1, 2, 3)))
    assert sorted(r.id for r in store.read_latest("t").collect()) == [0, 1, 2, 3]


def test_batches_by_day(spark, tmp_path):
    store, schema = Store(spark, str(tmp_path / "store")), "id long, day date"
    assert store.read_batches("b", schema).count() == 0
    rows = spark.range(4).selectExpr("id", "date_add(DATE'2026-01-01', CAST(id AS INT) % 2) AS day")
    store.write_batch("b", rows, 0, by="day")
    store.write_batch("b", rows.where("false"), 1, by="day")
    store.write_batch("b", rows.where("id = 1"), 2, by="day")
    assert store.read_batches("b", schema, range(1, 2)).count() == 0
    one = store.read_batches("b", schema).where("day = DATE'2026-01-02'")
    assert sorted(r.id for r in one.collect()) == [1, 1, 3]
    assert one.select(F.input_file_name()).distinct().where("input_file_name() LIKE '%2026-01-01%'").count() == 0
