"""Subscriber history on made-up records, loaded in any order."""

from __future__ import annotations

import datetime as dt
import itertools

from churnlens.plans import history
from churnlens.sources.store import Store
from churnlens.sources.tables import SCHEMAS, read_table


def at(day: int) -> dt.datetime:
    return dt.datetime(2026, 1, day)


def test_history_is_the_same_however_it_is_loaded(spark, tmp_path):
    names = SCHEMAS["subscriber_records"].fieldNames()
    make = lambda rows: spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMAS["subscriber_records"])
    a = dict(customerID="a", SeniorCitizen=0, tenure=1, Churn="No", gender=None)
    records = [a | dict(updated_at=at(1)), a | dict(updated_at=at(5)), a | dict(updated_at=at(3), tenure=2, Contract="One year"),
               dict(customerID="b", SeniorCitizen=1, tenure=9, updated_at=at(2))]
    expected = [("a", 1, at(1), at(3), [], 1), ("a", 2, at(3), at(5), ["Contract", "tenure"], 2),
                ("a", 3, at(5), None, ["Contract", "tenure"], 1), ("b", 1, at(2), None, [], 9)]
    for number, order in enumerate(itertools.islice(itertools.permutations(records), 0, 24, 7)):
        store = Store(spark, str(tmp_path / str(number)))
        for part in (order[:2], order[2:], order[1:3]):
            found = history.load_export(store, make(part))
        rows = found.select("customerID", "version_no", "valid_from", "valid_to", "changed_columns", "tenure").orderBy("customerID", "version_no")
        assert [tuple(r) for r in rows.collect()] == expected
    assert {r.customerID: r.tenure for r in history.as_of(found, at(4)).collect()} == {"a": 2, "b": 9}
    assert history.as_of(found, dt.datetime(2025, 1, 1)).count() == 0


def test_periods_of_the_export_follow_each_other(spark, sf0001):
    rows = history.subscriber_history(spark, sf0001).orderBy("customerID", "version_no").collect()
    assert len({r.customerID for r in rows}) == read_table(spark, sf0001, "subscriber_records").select("customerID").distinct().count()
    for one, two in itertools.pairwise(rows):
        if one.customerID == two.customerID:
            assert two.version_no == one.version_no + 1 and one.valid_to == two.valid_from and two.changed_columns
        else:
            assert one.valid_to is None and two.version_no == 1
