"""Distribution drift between a baseline and a current sample, per feature.

Samples are "long" DataFrames ``(group..., feature, value)`` with NULL and NaN
already removed (see :func:`long_values`), so every feature is handled by the
same few aggregates instead of one scan per column.

Scale notes:

- Exact decile edges are picked by running sums per value range, so no task
  holds all distinct values of a feature; ``approx=True`` switches to ``percentile_approx`` (a bounded-size sketch).
- Edge tables have one row per feature and are broadcast; binning is a
  projection, counting is a partial/final hash aggregate.
- Empirical CDFs are built on the table of distinct values (value counts of
  both samples), and their running sums run per value range, so neither the
  row count nor a feature's number of distinct values lands in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.ranking import exact_quantiles, running_sum_by_value
from churnlens.sources.store import checkpointed

DECILES = [i / 10 for i in range(11)]
SHARE_EPS = 1e-12
SHARE_FLOOR = 1e-6


def long_values(df: DataFrame, features: list[str], ids: list[str] | None = None) -> DataFrame:
    """Unpivot ``features`` into (ids..., feature, value) and drop NULL/NaN values."""
    ids = ids or []
    cast = df.select(*ids, *[F.col(f).cast("double").alias(f) for f in features])
    long = cast.unpivot(ids, features, "feature", "value") if ids else cast.unpivot([], features, "feature", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


# -- edges and bins --------------------------------------------------------------

def counted(sample: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """(group..., feature, value, n): a sample reduced to its distinct values.

    Everything downstream (edges, bins, totals) reads this one aggregate, so
    each input is scanned and shuffled once and later stages scale with the
    number of distinct values, not rows.
    """
    g = group_cols or []
    return sample.groupBy(*g, "feature", "value").agg(F.count(F.lit(1)).alias("n"))


def decile_edges(baseline: DataFrame, approx: bool = False, accuracy: int = 10_000,
                 baseline_counts: DataFrame | None = None) -> DataFrame:
    """(feature, edges, n_baseline, lo, hi): distinct baseline deciles per feature.

    Exact edges come from running sums over value counts; ``approx=True``
    uses ``percentile_approx`` (a bounded-size sketch) over the raw values.
    """
    qs = F.array(*[F.lit(q) for q in DECILES])
    if approx:
        agg = baseline.groupBy("feature").agg(F.array_distinct(F.percentile_approx("value", qs, accuracy)).alias("edges"),
                                              F.count(F.lit(1)).alias("n_baseline"))
    else:
        bvc = baseline_counts if baseline_counts is not None else counted(baseline)
        agg = (exact_quantiles(bvc, "feature", "value", "n", DECILES).select("feature", F.array_distinct("quantiles").alias("edges"))
               .join(bvc.groupBy("feature").agg(F.sum("n").alias("n_baseline")), "feature"))
    return agg.select("feature", "edges", "n_baseline",
                      F.element_at("edges", 1).alias("lo"), F.element_at("edges", -1).alias("hi"))


def bin_of(value: Column, edges: Column) -> Column:
    """0-based bin of ``value`` among sorted ``edges`` ([lo, hi) bins, the last
    closed); -1 when outside the first and last edge."""
    n = F.size(edges)
    below_or_equal = F.size(F.filter(edges, lambda e: e <= value))
    return (F.when((value < F.element_at(edges, 1)) | (value > F.element_at(edges, -1)), F.lit(-1))
            .otherwise(F.least(below_or_equal - 1, n - 2)))


def binned(sample: DataFrame, edges: DataFrame) -> DataFrame:
    """Attach each value's bin; ``edges`` (one row per feature) is broadcast."""
    e = edges.where(F.size("edges") >= 2).select("feature", "edges")
    return sample.join(F.broadcast(e), "feature").withColumn("bin", bin_of(F.col("value"), F.col("edges")))


def bin_counts(vc: DataFrame, edges: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """(group..., feature, bin, n) from a value-count table; bin -1 is out of range."""
    g = group_cols or []
    return binned(vc, edges).groupBy(*g, "feature", "bin").agg(F.sum("n").alias("n"))


def quantile_histogram(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """(feature, bin, lo, hi, baseline_count, current_count) on baseline deciles."""
    bvc, cvc = counted(baseline), counted(current)
    edges = decile_edges(baseline, baseline_counts=bvc)
    b = bin_counts(bvc, edges).where("bin >= 0").withColumnRenamed("n", "baseline_count")
    c = bin_counts(cvc, edges).where("bin >= 0").withColumnRenamed("n", "current_count")
    n_current = cvc.groupBy("feature").agg(F.sum("n").alias("_nc"))
    bins = (edges.join(n_current, "feature").where((F.size("edges") >= 2) & (F.col("_nc") > 0))
            .select("feature", F.posexplode(F.slice("edges", 1, F.size("edges") - 1)).alias("bin", "lo"), "edges")
            .select("feature", F.col("bin").cast("int").alias("bin"), "lo",
                    F.element_at("edges", F.col("bin") + 2).alias("hi")))
    return (bins.join(b, ["feature", "bin"], "left").join(c, ["feature", "bin"], "left")
            .select("feature", "bin", "lo", "hi",
                    F.coalesce("baseline_count", F.lit(0)).cast("long").alias("baseline_count"),
                    F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count")))


# -- PSI ---------------------------------------------------------------------------

def _clip_share(count: Column, total: Column) -> Column:
    return F.least(F.greatest(count / (total + F.lit(SHARE_EPS)), F.lit(SHARE_FLOOR)), F.lit(1.0))


def _psi_term(cur: Column, base: Column) -> Column:
    return (cur - base) * F.ln(cur / base)


MAX_FEATURES = 10_000  # features whose fitted edges may be inlined into one expression


def fitted_edges(baseline: DataFrame, approx: bool = False) -> tuple[dict, dict, dict]:
    """Fit PSI on the baseline: edges, clipped bin shares and sample size per feature.

    These are bounded statistics (at most 11 edges and 10 shares per feature)
    and are returned to the driver to be inlined into the production-side
    expression, which then needs no join at all.
    """
    bvc = counted(baseline)
    edges_df = decile_edges(baseline, approx=approx, baseline_counts=bvc)
    rows = edges_df.collect()
    if len(rows) > MAX_FEATURES:
        raise ValueError(f"{len(rows)} features is more than can be inlined")
    edges = {r.feature: [float(x) for x in r.edges] for r in rows}
    n_base = {r.feature: int(r.n_baseline) for r in rows}
    counts: dict[str, dict[int, int]] = {}
    usable = {f: e for f, e in edges.items() if len(e) >= 2}
    if usable:
        bins = bvc.withColumn("bin", bin_of(F.col("value"), edges_literal(usable)))
        for r in bins.where("bin >= 0").groupBy("feature", "bin").agg(F.sum("n").alias("n")).collect():
            counts.setdefault(r.feature, {})[int(r.bin)] = int(r.n)
    shares = {}
    for f, e in usable.items():
        c = counts.get(f, {})
        total = sum(c.values())
        shares[f] = [min(max(c.get(b, 0) / (total + SHARE_EPS), SHARE_FLOOR), 1.0) for b in range(len(e) - 1)]
    return edges, shares, n_base


def edges_literal(edges: dict[str, list[float]]) -> Column:
    """The edge array of each row's feature, as a literal lookup."""
    out = None
    for f, e in edges.items():
        arr = F.array(*[F.lit(x) for x in e])
        out = F.when(F.col("feature") == f, arr) if out is None else out.when(F.col("feature") == f, arr)
    return out


def psi(baseline: DataFrame, current: DataFrame, group_cols: list[str] | None = None,
        approx: bool = False, features: list[str] | None = None) -> DataFrame:
    """PSI per (group..., feature) of ``current`` against ``baseline``.

    Output: group..., feature, psi, n_baseline, n_current, n_out_of_range.
    The baseline is fitted once (edges and shares, inlined as literals); the
    production side is binned in one projection and counted per group and bin.
    The sum over bins is a baseline-only constant (every bin taken as empty on
    the current side) plus a correction for the bins a group actually fills,
    so no group x bin grid is materialised.
    """
    g = group_cols or []
    edges, shares, n_base = fitted_edges(baseline, approx)
    usable = {f: e for f, e in edges.items() if len(e) >= 2}
    t0 = {f: sum((SHARE_FLOOR - b) * math.log(SHARE_FLOOR / b) for b in s) for f, s in shares.items()}

    # a constant baseline has no bins, but values other than its own are out of range
    constant = _lookup({f: e[0] for f, e in edges.items() if len(e) == 1}, F.col("value"))
    bin_col = F.when(F.col("value") != constant, F.lit(-1))
    if usable:
        bin_col = F.when(F.col("feature").isin(list(usable)), bin_of(F.col("value"), edges_literal(usable))) \
            .otherwise(bin_col)
    counts = current.select(*g, "feature", bin_col.alias("bin")).groupBy(*g, "feature", "bin").agg(
        F.count(F.lit(1)).alias("nc"))
    w = Window.partitionBy(*g, "feature")
    share_map = F.create_map(*[x for f, s in shares.items() for b, v in enumerate(s)
                               for x in (F.lit(f"{f}:{b}"), F.lit(v))]) if shares else None
    with_tot = counts.withColumn("tc", F.sum(F.when(F.col("bin") >= 0, F.col("nc")).otherwise(0)).over(w))
    if share_map is not None:
        bs = F.element_at(share_map, F.concat(F.col("feature"), F.lit(":"), F.col("bin").cast("string")))
        cs = _clip_share(F.col("nc"), F.col("tc"))
        term = F.when(F.col("bin") >= 0, _psi_term(cs, bs) - _psi_term(F.lit(SHARE_FLOOR), bs)).otherwise(0.0)
    else:
        term = F.lit(0.0)
    per_group = with_tot.groupBy(*g, "feature").agg(
        F.sum("nc").alias("n_current"),
        F.sum(F.when(F.col("bin") < 0, F.col("nc")).otherwise(0)).alias("n_out_of_range"),
        F.sum(term).alias("dt"),
    )
    if features is not None and not g:
        names = current.sparkSession.createDataFrame([(f,) for f in features], "feature string")
        per_group = names.join(per_group, "feature", "left")
    t0_col = _lookup(t0, F.lit(0.0))
    nb_col = _lookup({f: float(v) for f, v in n_base.items()}, F.lit(0.0))
    valid = (nb_col > 0) & (F.coalesce("n_current", F.lit(0)) > 0) & F.col("feature").isin(list(usable) or [""])
    value = F.when(valid, t0_col + F.coalesce("dt", F.lit(0.0))).otherwise(F.lit(0.0))
    return per_group.select(
        *g, "feature", value.alias("psi"), nb_col.cast("long").alias("n_baseline"),
        F.coalesce("n_current", F.lit(0)).cast("long").alias("n_current"),
        F.coalesce("n_out_of_range", F.lit(0)).cast("long").alias("n_out_of_range"),
    )


def _lookup(values: dict[str, float], default: Column) -> Column:
    out = None
    for f, v in values.items():
        out = F.when(F.col("feature") == f, F.lit(v)) if out is None else out.when(F.col("feature") == f, F.lit(v))
    return default if out is None else out.otherwise(default)


# -- empirical CDFs -------------------------------------------------------------

def value_counts(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """(feature, value, na, nb): counts of each distinct value on both sides."""
    return both_counts(counted(baseline), counted(current))


def both_counts(baseline_counts: DataFrame, current_counts: DataFrame) -> DataFrame:
    """``value_counts`` of samples that are :func:`counted` already."""
    a, b = baseline_counts.withColumnRenamed("n", "na"), current_counts.withColumnRenamed("n", "nb")
    return (a.join(b, ["feature", "value"], "full")
            .select("feature", "value", F.coalesce("na", F.lit(0)).alias("na"), F.coalesce("nb", F.lit(0)).alias("nb")))


def ecdf(counts: DataFrame) -> DataFrame:
    """Adds Fa, Fa_minus, Fb, Fb_minus, next_value and side totals to value counts.

    Shares of a side without values are null. Running counts use value-range blocks (see
    :func:`churnlens.functions.ranking.running_sum_by_value`), so a feature
    with many distinct values is spread over many tasks.
    """
    totals = counts.groupBy("feature").agg(F.sum("na").alias("ta"), F.sum("nb").alias("tb"))
    run = running_sum_by_value(counts, ["feature"], "value", ["na", "nb"])
    return (run.join(F.broadcast(totals), "feature")
            .withColumnRenamed("cum_na", "ca").withColumnRenamed("cum_nb", "cb")
            .withColumn("Fa", F.try_divide("ca", "ta")).withColumn("Fa_minus", F.try_divide(F.col("ca") - F.col("na"), "ta"))
            .withColumn("Fb", F.try_divide("cb", "tb")).withColumn("Fb_minus", F.try_divide(F.col("cb") - F.col("nb"), "tb")))


def ks(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """(feature, d_stat, d_stat_stepwise, n_baseline, n_current) for features with both sides non-empty."""
    return ks_of_counts(value_counts(baseline, current))


def ks_of_counts(counts: DataFrame) -> DataFrame:
    """``ks`` from the value counts of both samples."""
    e = ecdf(counts).where((F.col("ta") > 0) & (F.col("tb") > 0))
    return e.groupBy("feature").agg(
        F.max(F.abs(F.col("Fa") - F.col("Fb"))).alias("d_stat"),
        F.max(F.greatest(F.abs(F.col("Fa") - F.col("Fb")), F.abs(F.col("Fa") - F.col("Fb_minus")))).alias("d_stat_stepwise"),
        F.first("ta").alias("n_baseline"),
        F.first("tb").alias("n_current"),
    )


COMMON_VALUE = 100_000  # rows that share a value before it is looked up by broadcast
TASK_VALUES = 500_000  # values of whole groups that one task sorts


def grouped_ks(baseline: DataFrame, current: DataFrame, group_cols: list[str]) -> DataFrame:
    """KS of every group of ``current`` against the whole baseline.

    The baseline CDF is evaluated at the distinct current values through one
    CDF over distinct values per feature; each group then only needs a running
    count over its own values. Values that very many rows share are looked up by broadcast,
    as a join would send all rows of one value to one task. Output: group..., feature, n, d_stat, d_stat_stepwise.
    """
    a = baseline.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("na"), F.lit(0).cast("long").alias("rows"))
    probe = current.groupBy("feature", "value").agg(F.lit(0).cast("long").alias("na"), F.count(F.lit(1)).alias("rows"))
    merged = a.unionByName(probe).groupBy("feature", "value").agg(F.sum("na").alias("na"), F.sum("rows").alias("rows"))
    totals = a.groupBy("feature").agg(F.sum("na").alias("ta"))
    lookup = (running_sum_by_value(merged, ["feature"], "value", ["na"])
              .join(F.broadcast(totals), "feature").where(F.col("ta") > 0)
              .select("feature", "value", "rows", (F.col("cum_na") / F.col("ta")).alias("Fa"),
                      ((F.col("cum_na") - F.col("na")) / F.col("ta")).alias("Fa_minus")))
    per_value = current.groupBy(*group_cols, "feature", "value").agg(F.count(F.lit(1)).alias("nb"))
    wg = Window.partitionBy(*group_cols, "feature").orderBy("value")
    lookup = checkpointed(lookup.where("rows > 0"))
    tasks = math.ceil((lookup.agg(F.sum("rows")).first()[0] or 0) / TASK_VALUES)
    common = F.col("rows") > COMMON_VALUE
    found = per_value.join(lookup.where(~common), ["feature", "value"]).unionByName(
        per_value.join(F.broadcast(lookup.where(common)), ["feature", "value"]))
    if tasks > int(current.sparkSession.conf.get("spark.sql.shuffle.partitions")):  # else a task's share would grow with the input
        found = found.repartition(tasks, *group_cols)
    joined = (found
              .withColumn("tb", F.sum("nb").over(Window.partitionBy(*group_cols, "feature")))
              .withColumn("cb", F.sum("nb").over(wg.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("Fb", F.col("cb") / F.col("tb"))
              .withColumn("Fb_minus", (F.col("cb") - F.col("nb")) / F.col("tb")))
    hi = F.abs(F.col("Fa") - F.col("Fb"))
    lo = F.abs(F.col("Fa_minus") - F.col("Fb_minus"))
    return joined.groupBy(*group_cols, "feature").agg(
        F.first("tb").cast("long").alias("n"),
        F.max(F.greatest(hi, lo)).alias("d_stat"),
        F.max(F.greatest(hi, lo, F.abs(F.col("Fa") - F.col("Fb_minus")))).alias("d_stat_stepwise"),
    )


def _level_stats() -> dict[str, Column]:
    """Aggregates over (na, nb, ta, tb) of each distinct value, for tests that compare the shares of values.

    js is the base-2 Jensen-Shannon distance; homogeneity is Pearson's statistic of both samples against their common shares.
    """
    p, q = F.col("na") / F.col("ta"), F.col("nb") / F.col("tb")
    both = (F.col("na") + F.col("nb")) / (F.col("ta") + F.col("tb"))

    def kl(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / ((p + q) / 2))).otherwise(F.lit(0.0))

    return {
        "n_a": F.first("ta"), "n_b": F.first("tb"),
        "distinct_a": F.count_if(F.col("na") > 0), "distinct_all": F.count(F.lit(1)),
        "js": F.sqrt(F.greatest(F.sum(kl(p) + kl(q)) / 2, F.lit(0.0))),
        "homogeneity": F.sum(F.pow(F.col("na") - both * F.col("ta"), F.lit(2)) / (both * F.col("ta"))
                             + F.pow(F.col("nb") - both * F.col("tb"), F.lit(2)) / (both * F.col("tb"))),
    }


def level_drift_inputs(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Per feature with values on both sides, how far apart the shares of its values are (see ``_level_stats``); values of any type."""
    counts = value_counts(baseline, current)
    totals = counts.groupBy("feature").agg(F.sum("na").alias("ta"), F.sum("nb").alias("tb")).where("ta > 0 AND tb > 0")
    return counts.join(F.broadcast(totals), "feature").groupBy("feature").agg(*[c.alias(n) for n, c in _level_stats().items()])


def column_drift_inputs(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Per feature with values on both sides, everything the drift tests need, in one row:

    those of ``level_drift_inputs``, d_stat, wasserstein (W1), std_a, chi_square (Pearson's
    statistic of the current counts against the baseline's shares; infinite if a
    value is new), and low_a, low_b (counts of the smallest value).
    """
    e = ecdf(value_counts(baseline, current)).where("ta > 0 AND tb > 0")
    w1_term = F.abs(F.col("Fa") - F.col("Fb")) * (F.col("next_value") - F.col("value"))
    p = F.col("na") / F.col("ta")
    stats = e.groupBy("feature").agg(
        *[c.alias(n) for n, c in _level_stats().items()],
        F.max(F.abs(F.col("Fa") - F.col("Fb"))).alias("d_stat"),
        F.sum(F.coalesce(w1_term, F.lit(0.0))).alias("wasserstein"),
        F.sum(F.when(F.col("na") > 0, F.pow(F.col("nb") - p * F.col("tb"), F.lit(2)) / (p * F.col("tb")))
              .otherwise(F.lit(math.inf))).alias("chi_square"),
        F.min_by("na", "value").alias("low_a"), F.min_by("nb", "value").alias("low_b"),
    )
    return stats.join(baseline.groupBy("feature").agg(F.stddev_pop("value").alias("std_a")), "feature", "left")
