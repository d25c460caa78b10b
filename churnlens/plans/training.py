"""Feature table, training-set preparation and model training jobs.

Flow: latest record per customer -> encode (binary codes, named one-hot
indicators, merged service flags, numerics) -> rank by |r| with churn -> keep
|r| > 0.18 -> stratified 80/20 split -> scale on train -> SMOTE on train ->
fit and compare four classifiers -> save the winner as one PipelineModel whose
first stage re-encodes and scales raw records.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.functions.parsing import parse_decimal, yes_no_label
from churnlens.operators import clean, sampling
from churnlens.operators.candidates import (
    SERVICE_SETTINGS,
    Candidate,
    ModelProfile,
    StoredForest,
    fit_all,
    standard_candidates,
)
from churnlens.operators.features import (
    CORRELATION_THRESHOLD,
    LABEL,
    LABEL_ENCODED_COLUMNS,
    Encoding,
    Scaler,
    fit_levels,
    label_codes,
    merge_service_columns,
    normalize_name,
    one_hot_columns,
    one_hot_names,
    rank_correlations,
    select_features,
    target_correlations,
)
from churnlens.plans.evaluation import report_rows
from churnlens.sources.registry import change_registry, current_registry
from churnlens.sources.store import Store, checkpointed
from churnlens.sources.tables import read_table


# -- subscriber rows ------------------------------------------------------------------

def subscriber_rows(raw: DataFrame, drop_unlabelled: bool = False) -> DataFrame:
    """Latest record per customer, TotalCharges coerced, Churn as strict 0/1."""
    latest = clean.latest_subscribers(raw)
    out = latest.select(
        F.col("customerID").alias("customer_id"), "updated_at",
        *[F.col(c) for c in raw.columns if c not in ("customerID", "updated_at", "TotalCharges", "Churn")],
        F.coalesce(parse_decimal(F.col("TotalCharges")), F.col("MonthlyCharges")).alias("TotalCharges"),
        yes_no_label(F.col("Churn")).cast("int").alias(LABEL),
    )
    return out.where(F.col(LABEL).isNotNull()) if drop_unlabelled else out


def _subscribers(spark: SparkSession, data_dir: str, drop_unlabelled: bool = False) -> DataFrame:
    return subscriber_rows(read_table(spark, data_dir, "subscriber_records"), drop_unlabelled)


# -- encoding queries ----------------------------------------------------------------

def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named true/false indicators of the ten multi-level attributes (first sorted level dropped)."""
    rows = _subscribers(spark, data_dir)
    enc = Encoding.fit(rows)
    Store.for_dataset(spark, data_dir).write_json_text("one_hot_levels", enc.levels)
    wide = rows.select("customer_id", *one_hot_columns(enc.levels))
    return wide.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("indicator"), F.col(f"`{n}`").alias("value")) for n in enc.indicator_names
    ])).alias("i")).select("customer_id", "i.indicator", "i.value")


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based rank of each two-valued attribute's raw text among its sorted values ('nan' for NULL)."""
    rows = _subscribers(spark, data_dir)
    levels = fit_levels(rows, LABEL_ENCODED_COLUMNS, fill_null="nan")
    Store.for_dataset(spark, data_dir).write_json_text("label_levels", levels)
    wide = rows.select("customer_id", *label_codes(levels))
    return wide.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("code")) for c in LABEL_ENCODED_COLUMNS
    ])).alias("c")).select("customer_id", "c.column", "c.code")


def merge_service_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'no internet service' and 'no phone service' indicators folded into two flags."""
    raw = read_table(spark, data_dir, "subscriber_records")
    latest = clean.latest_subscribers(raw)
    enc = Encoding.fit(latest)
    flags, dropped = merge_service_columns(enc.indicator_names)
    wide = latest.select("customerID", "updated_at", *one_hot_columns(enc.levels))
    return wide.select("customerID", "updated_at", *flags, F.lit(len(dropped)).alias("n_indicators_dropped"))


# -- feature table -----------------------------------------------------------------

@dataclass
class FeatureTable:
    encoding: Encoding
    ranked: list[tuple[str, float | None, int, int]]
    selected: list[str]
    encoded: DataFrame  # customer_id, every encoded feature, Churn

    def wide(self) -> DataFrame:
        """customer_id, the selected features in rank order, Churn."""
        return self.encoded.select("customer_id", *[F.col(f"`{f}`") for f in self.selected], LABEL)


def build_features(rows: DataFrame, threshold: float = CORRELATION_THRESHOLD) -> FeatureTable:
    enc = Encoding.fit(rows)
    encoded = checkpointed(enc.encode(rows, ["customer_id"]))
    ranked = rank_correlations(target_correlations(encoded, enc.feature_names()))
    return FeatureTable(enc, ranked, select_features(ranked, threshold), encoded)


def feature_table(spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD) -> FeatureTable:
    return build_features(_subscribers(spark, data_dir, drop_unlabelled=True), threshold)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every encoded feature ranked by |Pearson r| with churn."""
    ft = feature_table(spark, data_dir)
    return spark.createDataFrame(ft.ranked, "feature string, abs_r double, n_pairs bigint, rank int")


def select_by_correlation(spark: SparkSession, data_dir: str, threshold: float = CORRELATION_THRESHOLD) -> DataFrame:
    """Selected features in rank order, then the label."""
    ft = feature_table(spark, data_dir, threshold)
    rows = [(f, i + 1, False) for i, f in enumerate(ft.selected)] + [(LABEL, len(ft.selected) + 1, True)]
    return spark.createDataFrame(rows, "feature string, position int, is_label boolean")


def to_long(wide: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return wide.select(key, F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for c in columns
    ])).alias("f")).select(key, "f.feature", "f.value")


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded and selected feature table, long form; both tables and the fitted
    encoding with the selected columns are written."""
    ft = feature_table(spark, data_dir)
    store = Store.for_dataset(spark, data_dir)
    store.write_snapshot("encoded_subscribers", ft.encoded)
    stored = store.replace("feature_table", ft.wide())
    store.write_json_text("feature_selection", {"levels": ft.encoding.levels, "selected": ft.selected,
                                                "label": LABEL})
    return to_long(stored, "customer_id", ft.selected + [LABEL])


# -- training set -----------------------------------------------------------------

@dataclass
class TrainingSet:
    features: list[str]
    scaler: Scaler
    split: DataFrame       # customer_id, label, split
    train: DataFrame       # customer_id, label, features array (scaled, NULL as 0)
    test: DataFrame
    synthetic: DataFrame   # smote rows
    table: FeatureTable

    def resampled(self) -> DataFrame:
        """Scaled train rows plus synthetic rows: id, label, features."""
        return self.train.select(F.col("customer_id").alias("id"), "label", "features").unionByName(
            self.synthetic.select(F.col("synthetic_id").cast("string").alias("id"), "label", "features"))


def scaled_arrays(wide: DataFrame, scaler: Scaler, features: list[str]) -> DataFrame:
    cols = scaler.columns(features)
    return wide.select("customer_id", F.col(LABEL).cast("int").alias("label"), "split",
                       F.array(*[F.coalesce(c, F.lit(0.0)) for c in cols]).alias("features"))


def prepare_training(ft: FeatureTable, smote_k: int = 5, oversample: bool = True) -> TrainingSet:
    wide = ft.wide()
    labelled = wide.select("customer_id", F.col(LABEL).alias("label"))
    split = sampling.stratified_split(labelled)
    with_split = wide.join(split.select("customer_id", "split").hint("merge"), "customer_id")
    scaler = Scaler.fit(with_split.where("split = 'train'"), ft.selected)
    arrays = checkpointed(scaled_arrays(with_split, scaler, ft.selected))
    train = arrays.where("split = 'train'").drop("split")
    test = arrays.where("split = 'test'").drop("split")
    synthetic = checkpointed(sampling.smote(train if oversample else train.limit(0), k=smote_k))
    return TrainingSet(ft.selected, scaler, split, train, test, synthetic, ft)


def training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    return prepare_training(feature_table(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled customers split 80/20 with exact per-class test quotas."""
    from churnlens.plans.cleaning import labeled_rows
    return sampling.stratified_split(labeled_rows(spark, data_dir)).select("customer_id", "label", "split")


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected features standardised with train-only mean and population deviation."""
    ft = feature_table(spark, data_dir)
    split = sampling.stratified_split(ft.wide().select("customer_id", F.col(LABEL).alias("label")))
    wide = ft.wide().join(split.select("customer_id", "split").hint("merge"), "customer_id")
    scaler = Scaler.fit(wide.where("split = 'train'"), ft.selected)
    Store.for_dataset(spark, data_dir).write_json_text("scaler", {"means": scaler.means, "stds": scaler.stds})
    scaled = wide.select("customer_id", "split", *scaler.columns(ft.selected))
    return scaled.select("customer_id", "split", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"`{f}`").alias("scaled")) for f in ft.selected
    ])).alias("s")).select("customer_id", "s.feature", "split", "s.scaled")


def _train_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from churnlens.plans.cleaning import labeled_rows
    return sampling.stratified_split(labeled_rows(spark, data_dir)).where("split = 'train'")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weight of the training rows."""
    return sampling.class_weights(_train_labels(spark, data_dir)).select("label", "n_rows", "weight")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Training rows assigned to k class-balanced folds."""
    return sampling.stratified_folds(_train_labels(spark, data_dir), k).select("customer_id", "label", "fold")


def smote_oversample(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Synthetic minority rows of the scaled training set (exact neighbours)."""
    ts = prepare_training(feature_table(spark, data_dir), smote_k=k)
    return ts.synthetic


def approx_neighbour_smote(spark: SparkSession, data_dir: str, k: int = 5, bucket_length: float = 2.0,
                           num_tables: int = 4) -> DataFrame:
    """SMOTE rows whose neighbours come from LSH buckets (for training sets too
    large for the exact all-blocks search); rows left short of k candidates
    fall back to exact neighbours."""
    ts = prepare_training(feature_table(spark, data_dir), oversample=False)
    counts = {int(r[0]): int(r[1]) for r in ts.train.groupBy("label").count().collect()}
    if len(counts) < 2:
        return ts.synthetic
    minority = min(counts, key=lambda c: (counts[c], c))
    k_eff = min(k, counts[minority] - 1)
    mins = ts.train.where(F.col("label") == minority).select(F.col("customer_id").alias("id"),
                                                             F.col("features").alias("vec"))
    knn = sampling.approx_neighbours(mins, k_eff, bucket_length, num_tables)
    return sampling.smote(ts.train, k=k, neighbours=knn)


# -- models ---------------------------------------------------------------------

def with_weights(instances: DataFrame) -> DataFrame:
    """Class weights that balance each model's own rows (one row per model and class, broadcast)."""
    model = Window.partitionBy("model")
    weights = instances.groupBy("model", "label").agg(F.count("*").alias("n")).select(
        "model", "label", (F.sum("n").over(model) / (F.count("*").over(model) * F.col("n"))).alias("weight"))
    return instances.join(F.broadcast(weights), ["model", "label"])


ROWS_PER_PARTITION = 200_000
FIT_PARALLELISM = 8  # least number of concurrent fits; each is a chain of small jobs on a right-sized input


def fit_models(instances: DataFrame, candidates: dict[str, Candidate], parallelism: int = FIT_PARALLELISM) -> dict:
    """Fit every candidate on the rows of every model number; the result's keys are (name, number).

    ``instances`` holds training rows (id, label, features) with the ``model`` that learns from them. Fits run side by
    side, as iterative learners issue many small jobs. Partitions hold ~200k rows: on small sets the overhead of tasks,
    not the arithmetic, is the cost.
    """
    instances = checkpointed(with_weights(instances))
    sizes = {r.model: (r.n, r.width) for r in instances.groupBy("model").agg(
        F.count("*").alias("n"), F.max(F.size("features")).alias("width")).collect()}
    rows = {m: instances.where(F.col("model") == m).repartition(max(1, math.ceil(n / ROWS_PER_PARTITION)), "id")
            .sortWithinPartitions("id").withColumn("vec", array_to_vector("features")).cache() for m, (n, _) in sizes.items()}
    fitted = fit_all(candidates, rows, sizes, max(parallelism, instances.sparkSession.sparkContext.defaultParallelism))
    for part in rows.values():
        part.unpersist()
    return fitted


def fit(name: str, rows: DataFrame, profile: ModelProfile = SERVICE_SETTINGS):
    """Fit one standard candidate on all ``rows`` (id, label, features)."""
    return fit_models(rows.withColumn("model", F.lit(0)), {name: standard_candidates(profile)[name]})[name, 0]


def predict(model, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's prediction and ``p1``, the probability of class 1 (null if the model gives none)."""
    out = model.transform(rows.withColumn("vec", array_to_vector("features")))
    p1 = vector_to_array("probability")[1] if "probability" in out.columns else F.lit(None).cast("double")
    return out.withColumn("p1", p1)


def train_and_predict(spark: SparkSession, data_dir: str, name: str, profile: ModelProfile = SERVICE_SETTINGS) -> DataFrame:
    ts = training_set(spark, data_dir)
    model = fit(name, ts.resampled(), profile)
    scored = predict(model, ts.test)
    return scored.select("customer_id", "label", F.col("p1").alias("probability"),
                         F.col("prediction").cast("int").alias("prediction"))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted L2 logistic regression on the resampled training set, scored on the test split."""
    return train_and_predict(spark, data_dir, "logistic")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """300-tree class-weighted random forest, scored on the test split."""
    return train_and_predict(spark, data_dir, "random_forest")


def train_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (500 rounds, step 0.05), scored on the test split."""
    return train_and_predict(spark, data_dir, "boosted_trees")


def train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network with hidden layers of 64 and 32 units, scored on the test split."""
    return train_and_predict(spark, data_dir, "mlp")


# -- cross-validation and comparison ---------------------------------------------------

def fold_rows(resampled: DataFrame, k: int) -> DataFrame:
    """Folds by the class-balanced hash rule, keyed by customer or synthetic id."""
    return sampling.stratified_folds(resampled, k, key="id")


def accuracy_of(scored: DataFrame) -> float:
    r = scored.agg(F.avg(F.when(F.col("prediction") == F.col("label"), 1.0).otherwise(0.0))).first()[0]
    return float(r or 0.0)


def held_out_accuracy(fitted: dict, held: DataFrame, names: Iterable[str], folds: int) -> list[tuple[str, int, float]]:
    """(candidate, fold, accuracy) of each fold's models on the rows of ``held`` with that fold."""
    tasks = [(name, f) for name in names for f in range(folds)]
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        found = list(pool.map(lambda t: accuracy_of(predict(fitted[t], held.where(F.col("fold") == t[1]))), tasks))
    return [(name, f, a) for (name, f), a in zip(tasks, found)]


def cross_validate_rows(resampled: DataFrame, candidates: dict[str, Candidate], folds: int,
                        final: bool = False) -> tuple[list[tuple[str, int, float]], dict]:
    """(candidate, fold, accuracy) for every candidate and fold and, if ``final``, each candidate fitted on all rows.

    Model number f learns from all folds but f; the number after the last fold learns from all rows.
    """
    folded = checkpointed(fold_rows(resampled, folds))
    instances = folded.withColumn("model", F.explode(F.sequence(F.lit(0), F.lit(folds - 1 + int(final))))) \
        .where(F.col("model") != F.col("fold"))
    fitted = fit_models(instances, candidates)
    return (held_out_accuracy(fitted, folded, candidates, folds),
            {name: fitted[name, folds] for name in candidates} if final else {})


def cv_summary(results: list[tuple[str, int, float]]) -> dict[str, tuple[float, float]]:
    out = {}
    for m in {r[0] for r in results}:
        accs = [a for mm, _, a in results if mm == m]
        mean = sum(accs) / len(accs)
        out[m] = (mean, math.sqrt(sum((a - mean) ** 2 for a in accs) / len(accs)))
    return out


def cross_validate(spark: SparkSession, data_dir: str, profile: ModelProfile = SERVICE_SETTINGS) -> DataFrame:
    """Accuracy of each candidate on each of five stratified folds, plus mean and deviation."""
    ts = training_set(spark, data_dir)
    results, _ = cross_validate_rows(ts.resampled(), standard_candidates(profile), profile.folds)
    summary = cv_summary(results)
    rows = [(m, f, a, None) for m, f, a in results] + [(m, -1, mean, std) for m, (mean, std) in summary.items()]
    return spark.createDataFrame(rows, "model string, fold int, accuracy double, accuracy_std double")


def test_metrics(scored: DataFrame) -> tuple[float, float, float, float]:
    from churnlens.operators import evaluation as ev
    cells = ev.cell_counts(scored.withColumn("prediction", F.col("prediction").cast("int")), [])
    r = cells.select(ev.accuracy().alias("a"), ev.weighted("precision").alias("p"),
                     ev.weighted("recall").alias("r"), ev.weighted("f1").alias("f")).first()
    return float(r.a), float(r.p), float(r.r), float(r.f)


def all_test_metrics(models: dict, rows: DataFrame) -> dict[str, tuple[float, float, float, float]]:
    """``test_metrics`` of every model on the same ``rows``, taken side by side."""
    with ThreadPoolExecutor(max_workers=FIT_PARALLELISM) as pool:
        return dict(zip(models, pool.map(lambda model: test_metrics(predict(model, rows)), models.values())))


def compare_candidates(ts: TrainingSet, candidates: dict[str, Candidate], folds: int):
    """Leaderboard rows and fitted models: CV on the resampled set, test metrics on
    the test split. Fold fits and final fits run together."""
    results, fitted = cross_validate_rows(ts.resampled(), candidates, folds, final=True)
    cv = cv_summary(results)
    rows = [[m, *cv[m], *figures] for m, figures in all_test_metrics(fitted, ts.test).items()]
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    return rows, best, fitted


# -- the saved unit ---------------------------------------------------------------

def _sql_literal(v: str) -> str:
    return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"


def feature_sql(encoding: Encoding, name: str) -> str:
    """SQL for one encoded feature computed from raw export columns."""
    binary = {c for c in clean.BINARY_COLUMNS if c != LABEL}
    if name in binary:
        return (f"CAST(CASE `{name}` WHEN 'Yes' THEN 1 WHEN 'Male' THEN 1 WHEN 'No' THEN 0 "
                f"WHEN 'Female' THEN 0 END AS DOUBLE)")
    if name == "TotalCharges":
        t = r"regexp_replace(`TotalCharges`, '^\\s+|\\s+$', '')"
        return (f"coalesce(CASE WHEN {t} RLIKE '^[+-]?([0-9]+(\\\\.[0-9]*)?|\\\\.[0-9]+)([eE][+-]?[0-9]+)?$' "
                f"THEN try_cast({t} AS DOUBLE) END, `MonthlyCharges`)")
    if name in ("SeniorCitizen", "tenure", "MonthlyCharges"):
        return f"CAST(`{name}` AS DOUBLE)"
    names = {normalize_name(n): (n, c, lv) for n, c, lv in one_hot_names(encoding.levels)}
    internet = [n for n, _, _ in one_hot_names(encoding.levels)
                if "No internet service" in n or n == "InternetService_No"]
    phone = [n for n, _, _ in one_hot_names(encoding.levels) if n == "MultipleLines_No phone service"]

    def indicator(raw_name: str) -> str:
        _, c, lv = next(t for t in one_hot_names(encoding.levels) if t[0] == raw_name)
        return f"CASE WHEN `{c}` = {_sql_literal(lv)} THEN 1.0 ELSE 0.0 END"

    if name == "No_internet_service":
        return "greatest(0.0, " + ", ".join(indicator(n) for n in internet) + ")" if internet else "0.0"
    if name == "No_phone_service":
        return "greatest(0.0, " + ", ".join(indicator(n) for n in phone) + ")" if phone else "0.0"
    return indicator(names[name][0])


def encoding_stage(encoding: Encoding, scaler: Scaler, features: list[str]) -> SQLTransformer:
    """Raw export columns -> scaled selected features (NULL as 0), as one SQL stage."""
    cols = ", ".join(
        f"coalesce(({feature_sql(encoding, f)} - {scaler.means[f]!r}) / {scaler.stds[f]!r}, 0.0) AS `f_{i}`"
        for i, f in enumerate(features))
    return SQLTransformer(statement=f"SELECT *, {cols} FROM __THIS__")


def scoring_unit(ts: TrainingSet, model) -> PipelineModel:
    """Encoding + scaling + assembler + fitted classifier as one PipelineModel."""
    features = ts.features
    enc = encoding_stage(ts.table.encoding, ts.scaler, features)
    assembler = VectorAssembler(inputCols=[f"f_{i}" for i in range(len(features))], outputCol="vec")
    if isinstance(model, StoredForest):
        model = model.joined(ts.train.sparkSession)
    return PipelineModel(stages=[enc, assembler, model])


def saved_model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit encoding, scaler and logistic model, save them as one unit, reload,
    and score raw latest records with both."""
    ts = training_set(spark, data_dir)
    model = fit("logistic", ts.resampled())
    unit = scoring_unit(ts, model)
    store = Store.for_dataset(spark, data_dir)
    path = store.model_dir("attrition_classifier")
    unit.save(path)
    reloaded = PipelineModel.load(path)
    raw = _subscribers(spark, data_dir)

    def score(u, tag):
        out = u.transform(raw).select("customer_id", F.col("prediction").cast("int").alias(f"prediction_{tag}"),
                                      vector_to_array("probability")[1].alias(f"probability_{tag}"))
        return out

    return score(unit, "before").join(score(reloaded, "after"), "customer_id").select(
        "customer_id", "prediction_before", "prediction_after", "probability_before", "probability_after")


# -- promotion jobs ------------------------------------------------------------------

LEADERBOARD_SCHEMA = ("model string, cv_accuracy_mean double, cv_accuracy_std double, test_accuracy double, "
                      "test_precision double, test_recall double, test_f1 double, is_winner boolean, "
                      "new_version bigint, assigned_stage string")


def _register(spark: SparkSession, data_dir: str, store: Store, stage: str, archive_previous: bool,
              winner: str, unit: PipelineModel) -> int:
    """Save ``unit`` and add it to the registry under the next version number."""
    run_id = uuid.uuid4().hex
    unit.save(store.model_path(run_id))
    now = F.current_timestamp()

    def with_winner(registry: DataFrame) -> DataFrame:
        version = int(registry.agg(F.max("version")).first()[0] or 0) + 1
        if archive_previous:
            registry = registry.withColumn("stage_updated_at", F.when(F.col("stage") == stage, now)
                                           .otherwise(F.col("stage_updated_at"))) \
                .withColumn("stage", F.when(F.col("stage") == stage, F.lit("Archived")).otherwise(F.col("stage")))
        row = spark.createDataFrame([(version, f"attrition_{winner}", stage, run_id)],
                                    "version long, model_name string, stage string, run_id string")
        return registry.unionByName(row.withColumn("created_at", now).withColumn("stage_updated_at", now))

    return change_registry(spark, data_dir, store, with_winner).where(F.col("run_id") == run_id).first().version


def train_and_promote(spark: SparkSession, data_dir: str, profile: ModelProfile = SERVICE_SETTINGS) -> DataFrame:
    """Compare the four candidates, register the winner as Production (if none) or
    Staging (archiving that stage's holder), save it as one reloadable unit and
    write its classification report."""
    ts = training_set(spark, data_dir)
    rows, best, fitted = compare_candidates(ts, standard_candidates(profile), profile.folds)
    store = Store.for_dataset(spark, data_dir)
    registry = current_registry(spark, data_dir, store)
    has_production = registry.where(F.col("stage") == "Production").limit(1).count() > 0
    stage = "Staging" if has_production else "Production"
    winner = rows[best][0]
    unit = scoring_unit(ts, fitted[winner])
    version = _register(spark, data_dir, store, stage, True, winner, unit)
    store.write_report("winner_classification_report", report_rows(
        predict(fitted[winner], ts.test).withColumn("prediction", F.col("prediction").cast("int"))))
    out = []
    for i, r in enumerate(rows):
        win = i == best
        out.append((*r, win, version if win else None, stage if win else None))
    return spark.createDataFrame(out, LEADERBOARD_SCHEMA)


def align_union(features: DataFrame, production: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows of ``features`` followed by ``production`` rows on the common columns,
    in the first table's order; rows without a label are dropped. Without a
    label column in ``production`` the first table is returned unchanged."""
    if label not in production.columns:
        return features
    common = [c for c in features.columns if c in production.columns]
    return features.select(*common).unionByName(production.select(*common)).where(F.col(label).isNotNull())


def flags_as_numbers(events: DataFrame) -> DataFrame:
    """Logged events with their true/false features as 1 and 0, as the feature table has them."""
    flags = ["InternetService_Fiber_optic", "Contract_Two_year", "PaymentMethod_Electronic_check"]
    return events.withColumns({c: F.col(c).cast("int") for c in flags})


def labelled_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct logged events with their effective feedback label as Churn (the
    served prediction is never used as a label)."""
    log = read_table(spark, data_dir, "prediction_log")
    fb = read_table(spark, data_dir, "label_feedback")
    merged = clean.merge_label_feedback(log, fb)
    cols = [c for c in merged.columns if c not in ("label", "prediction", "probability", "correct", "n_feedback",
                                                    "label_received_at")]
    out = merged.select(*cols, F.col("label").alias(LABEL))
    return flags_as_numbers(out)


def align_union_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table plus labelled production rows on common columns, long form."""
    ft = feature_table(spark, data_dir)
    wide = ft.wide().withColumn("source", F.lit("features")).withColumn("row_id", F.col("customer_id"))
    prod = labelled_production(spark, data_dir).withColumn("source", F.lit("production")) \
        .withColumn("row_id", F.col("event_id").cast("string"))
    both = align_union(wide.drop("customer_id"), prod)
    value_cols = [c for c in both.columns if c not in ("source", "row_id")]
    return both.select("source", "row_id", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"`{c}`").cast("double").alias("value")) for c in value_cols
    ])).alias("f")).select("source", "row_id", "f.feature", "f.value")


def drift_retrain(spark: SparkSession, data_dir: str, threshold: float = 0.2,
                  profile: ModelProfile = SERVICE_SETTINGS, self_labelled: bool = False) -> DataFrame:
    """PSI verdict between the clean subscriber table and the deduplicated log;
    retrain on combined data when drifted, else on the feature table alone, and
    stage the winner (nothing is archived)."""
    from churnlens.plans import drift as drift_plans

    base = drift_plans.baseline_wide(spark, data_dir)
    cur = drift_plans.current_wide(spark, data_dir)
    n_base, n_cur = base.count(), cur.count()
    from churnlens.operators import drift as drift_ops
    psi_rows = drift_ops.psi(drift_ops.long_values(base, drift_plans.FEATURES),
                             drift_ops.long_values(cur, drift_plans.FEATURES), features=drift_plans.FEATURES)
    report = drift_plans.psi_report(psi_rows, n_base, n_cur, threshold)
    store = Store.for_dataset(spark, data_dir)
    store.write_report("drift_retrain_psi", spark.createDataFrame(
        [(report["status"], report["max_psi"], report["mean_psi"], report["is_drift"])],
        "status string, max_psi double, mean_psi double, is_drift boolean"))
    ft = feature_table(spark, data_dir)
    wide = ft.wide()
    if report["is_drift"] and n_cur > 0:
        prod = self_labelled_production(spark, data_dir) if self_labelled else labelled_production(spark, data_dir)
        combined = align_union(wide, prod.withColumn("customer_id", F.col("event_id").cast("string")))
        source = "combined"
    else:
        combined, source = wide, "features_only"
    combined = checkpointed(combined)
    n_rows = combined.count()
    features = [c for c in ft.selected if c in combined.columns]
    table = FeatureTable(ft.encoding, ft.ranked, features, combined.select("customer_id", *features, LABEL))
    ts = prepare_training(table)
    rows, best, fitted = compare_candidates(ts, standard_candidates(profile), profile.folds)
    winner = rows[best][0]
    version = _register(spark, data_dir, store, "Staging", False, winner, scoring_unit(ts, fitted[winner]))
    return spark.createDataFrame(
        [(float(report["max_psi"]), float(report["mean_psi"]), bool(report["is_drift"]), source, n_rows, winner,
          float(rows[best][3]), version, "Staging")],
        "max_psi double, mean_psi double, is_drift boolean, training_source string, training_rows bigint, "
        "winner_model string, winner_test_accuracy double, new_version bigint, stage string")


def self_labelled_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in: production rows labelled with the model's own served prediction."""
    log = clean.dedupe_prediction_log(read_table(spark, data_dir, "prediction_log"))
    out = log.withColumn(LABEL, F.col("prediction").cast("int")).drop("prediction", "probability")
    return flags_as_numbers(out)


def self_labelled_retrain(spark: SparkSession, data_dir: str, profile: ModelProfile = SERVICE_SETTINGS) -> DataFrame:
    """Retraining that labels production rows with served predictions (opt-in)."""
    return drift_retrain(spark, data_dir, profile=profile, self_labelled=True)


def leakage_free_cross_validation(spark: SparkSession, data_dir: str,
                                  profile: ModelProfile = SERVICE_SETTINGS) -> DataFrame:
    """Cross-validation with selection, scaling and SMOTE refitted inside every fold.

    Folds are assigned to labelled customers first; each fold's training part
    is encoded, ranked, scaled and oversampled on its own, and the held-out
    part is transformed with those fitted statistics only.
    """
    rows = _subscribers(spark, data_dir, drop_unlabelled=True)
    folds = sampling.stratified_folds(rows.select("customer_id", F.col(LABEL).alias("label")), profile.folds)
    rows = checkpointed(rows.join(folds.select("customer_id", "fold").hint("merge"), "customer_id"))
    parts, held_parts, selected = [], [], []
    for f in range(profile.folds):
        train_rows = rows.where(F.col("fold") != f).drop("fold")
        held = rows.where(F.col("fold") == f).drop("fold")
        ft = build_features(train_rows)
        scaler = Scaler.fit(ft.wide(), ft.selected)
        train_arr = checkpointed(
            scaled_arrays(ft.wide().withColumn("split", F.lit("train")), scaler, ft.selected).drop("split"))
        synthetic = sampling.smote(train_arr)
        parts.append(train_arr.select(F.col("customer_id").alias("id"), "label", "features").unionByName(
            synthetic.select(F.col("synthetic_id").cast("string").alias("id"), "label", "features"))
            .withColumn("model", F.lit(f)))
        held_wide = ft.encoding.encode(held, ["customer_id"]).select(
            "customer_id", *[F.col(f"`{c}`") for c in ft.selected], LABEL).withColumn("split", F.lit("test"))
        held_parts.append(scaled_arrays(held_wide, scaler, ft.selected).drop("split").withColumn("fold", F.lit(f)))
        selected.append(len(ft.selected))

    def together(frames: list[DataFrame]) -> DataFrame:
        """The folds' rows in one table; arrays of folds with fewer features end in zeros, which no model can use."""
        return reduce(DataFrame.unionByName, [
            df.withColumn("features", F.concat("features", F.array_repeat(F.lit(0.0), max(selected) - n)))
            for df, n in zip(frames, selected)])

    candidates = standard_candidates(profile)
    fitted = fit_models(together(parts), candidates)
    scored = held_out_accuracy(fitted, checkpointed(together(held_parts)), candidates, profile.folds)
    out = [(m, f, a, selected[f]) for m, f, a in scored]
    summary = cv_summary([(m, f, a) for m, f, a, _ in out])
    result = [(m, f, a, None, n) for m, f, a, n in out] + [(m, -1, mean, std, None)
                                                            for m, (mean, std) in summary.items()]
    return spark.createDataFrame(result, "model string, fold int, accuracy double, accuracy_std double, "
                                         "n_selected int")
