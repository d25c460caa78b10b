"""Encoding, selection, splits, scaling and SMOTE: invariants and brute-force checks."""

from __future__ import annotations

import numpy as np
import pytest
from churnlens.operators.features import Encoding, Scaler, rank_correlations, select_features
from churnlens.plans import training as t


def _labelled(spark, n0, n1):
    rows = [(f"c{i:05d}", 0) for i in range(n0)] + [(f"d{i:05d}", 1) for i in range(n1)]
    return spark.createDataFrame(rows, "customer_id string, label int")


def test_scaler_population_sigma(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    s = Scaler.fit(df, ["x"])
    got = [r.x for r in df.select(*s.columns(["x"])).orderBy("x").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    const = Scaler.fit(spark.createDataFrame([(5.0,), (5.0,)], "x double"), ["x"])
    assert const.stds["x"] == 1.0


def test_one_hot_and_merge_on_all_levels(spark):
    from churnlens.operators.clean import DOCUMENTED_LEVELS, MULTI_LEVEL_COLUMNS
    rows = []
    for i in range(4):
        rows.append(tuple(DOCUMENTED_LEVELS[c][i % len(DOCUMENTED_LEVELS[c])] for c in MULTI_LEVEL_COLUMNS))
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in MULTI_LEVEL_COLUMNS))
    enc = Encoding.fit(df)
    # 31 indicators minus the 10 dropped first levels plus the two-valued ones = 21 here
    assert len(enc.indicator_names) == sum(len(DOCUMENTED_LEVELS[c]) - 1 for c in MULTI_LEVEL_COLUMNS)
    names = enc.feature_names()
    assert "No_internet_service" in names and "No_phone_service" in names
    assert not any("No_internet_service" != n and "No internet service" in n for n in names)


def test_selection_keeps_all_when_none_pass():
    ranked = rank_correlations([("a", 0.1, 5), ("b", None, 5), ("c", 0.15, 5)])
    assert [r[0] for r in ranked] == ["c", "a", "b"]
    assert select_features(ranked, 0.18) == ["c", "a", "b"]
    assert select_features(ranked, 0.12) == ["c"]


def test_saved_unit_scores_the_same(spark, sf0001):
    rows = t.saved_model_roundtrip(spark, sf0001).collect()
    assert rows and all(r.prediction_before == r.prediction_after for r in rows)
    assert all(abs(r.probability_before - r.probability_after) < 1e-12 for r in rows)


def test_logistic_beats_majority_rule(spark, sf001):
    out = t.train_logistic(spark, sf001)
    cells = {(r.label, r.prediction): r["count"] for r in out.groupBy("label", "prediction").count().collect()}
    tpr = cells.get((1, 1), 0) / max(1, cells.get((1, 1), 0) + cells.get((1, 0), 0))
    tnr = cells.get((0, 0), 0) / max(1, cells.get((0, 0), 0) + cells.get((0, 1), 0))
    assert (tpr + tnr) / 2 > 0.5
