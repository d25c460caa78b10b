"""Cases that only show with unusual data: new values, late rows, ties, quick writes, retraining after drift."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest

from churnlens.operators import drift as drift_ops
from churnlens.plans import drift, training
from churnlens.sources.store import Store


def test_new_values_count_as_drift(spark):
    base = spark.createDataFrame([(float(i % 3),) for i in range(90)], "tenure double")
    cur = spark.createDataFrame([(float(10 + i % 40),) for i in range(90)], "tenure double")
    same = spark.createDataFrame([(float(i % 3),) for i in range(60)], "tenure double")
    assert drift.column_drift(base, cur, ["tenure"], 90) == [("tenure", "chi_square", 0.0, True)]
    (_, test, p, drifted), = drift.column_drift(base, same, ["tenure"], 90)
    assert (test, drifted) == ("chi_square", False) and p == pytest.approx(1.0)


def test_constant_baseline_counts_other_values_as_out_of_range(spark):
    base = spark.createDataFrame([("a", 1.0)] * 5, "feature string, value double")
    cur = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 0.0)], "feature string, value double")
    row = drift_ops.psi(base, cur).first()
    assert (row.psi, row.n_current, row.n_out_of_range) == (0.0, 3, 2)


def test_quick_replaces_read_back_the_last(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    for n in range(1, 13):
        store.replace("t", spark.range(n).coalesce(1))
        assert store.read_latest("t").count() == n


def test_retraining_after_drift_uses_combined_rows_and_keeps_versions(spark, sf0001):
    light = training.ModelProfile(lr_max_iter=20, rf_trees=3, rf_max_depth=3, gbt_rounds=2, mlp_hidden=(4, 3),
                                  mlp_max_iter=5, folds=2)
    alone = training.feature_table(spark, sf0001).wide().count()
    first = training.drift_retrain(spark, sf0001, threshold=-1.0, profile=light).first()
    second = training.drift_retrain(spark, sf0001, threshold=-1.0, profile=light, self_labelled=True).first()
    assert first.training_source == second.training_source == "combined"
    assert second.training_rows > first.training_rows > alone
    assert 0 < first.winner_test_accuracy <= 1 and 0 < second.winner_test_accuracy <= 1
    assert second.new_version == first.new_version + 1
