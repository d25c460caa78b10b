"""Fitting and comparing classifiers: votes of forests, folds, and models of the caller's own."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from churnlens.plans import training


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows: the label follows the first feature, with exceptions."""
    made = [(f"{i:04d}", int((i * 37 % 200 > 90) != (i % 7 == 0)), [i * 37 % 200 / 100, i % 11 / 10]) for i in range(400)]
    return spark.createDataFrame(made, "id string, label int, features array<double>").cache()


def test_cross_validation_fits_each_fold_on_the_others(rows):
    """A fold that holds all rows of one class teaches the others' models nothing about it."""
    results, fitted = training.cross_validate_rows(rows, {"bayes": NaiveBayes(featuresCol="vec")}, 4, final=True)
    assert [(name, fold) for name, fold, _ in results] == [("bayes", f) for f in range(4)]
    folds = training.fold_rows(rows, 4).withColumn("vec", array_to_vector("features")).cache()
    for _, fold, accuracy in results:
        alone = NaiveBayes(featuresCol="vec").fit(folds.where(F.col("fold") != fold))
        right = alone.transform(folds.where(F.col("fold") == fold)).agg(F.avg((F.col("prediction") == F.col("label")).cast("double")))
        assert accuracy == pytest.approx(right.first()[0])
    assert set(fitted) == {"bayes"}
