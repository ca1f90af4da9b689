"""Statistics as aggregate jobs.

Exact quantiles and ranks are computed from value counts, never by sorting
rows in one global window: rows are first reduced to (group, value, count)
with map-side partial aggregation, and only those counts are ranked.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.session import checkpoint_root


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str, qs: list[float], names: list[str]) -> DataFrame:
    """Quantiles with linear interpolation at position q * (n - 1) (0-based).

    One row per group with one column per quantile.  Null values are ignored.
    """
    vals = df.where(F.col(value).isNotNull())
    counts = vals.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c"))
    by_group = Window.partitionBy(*group_cols)
    running = by_group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_hi": F.sum("_c").over(running), "_n": F.sum("_c").over(by_group)}).withColumn(
        "_lo", F.col("_hi") - F.col("_c")
    )
    aggs = []
    for q, name in zip(qs, names):
        pos = F.lit(q) * (F.col("_n") - 1)
        k = F.floor(pos)
        at_k = F.when((F.col("_lo") <= k) & (k < F.col("_hi")), F.col(value))
        at_k1 = F.when((F.col("_lo") <= k + 1) & (k + 1 < F.col("_hi")), F.col(value))
        aggs += [
            F.max(at_k).alias(f"_{name}_a"),
            F.max(at_k1).alias(f"_{name}_b"),
            F.max(pos - k).alias(f"_{name}_f"),
        ]
    wide = ranked.groupBy(*group_cols).agg(*aggs)
    outs = []
    for name in names:
        a, b, f = F.col(f"_{name}_a"), F.col(f"_{name}_b"), F.col(f"_{name}_f")
        outs.append(F.when((f == 0) | b.isNull(), a).otherwise(a + f * (b - a)).alias(name))
    return wide.select(*group_cols, *outs)


def medians(df: DataFrame, group_cols: list[str], value: str, name: str = "median") -> DataFrame:
    return exact_quantiles(df, group_cols, value, [0.5], [name])


def spearman_pairs(df: DataFrame, features: list[str]) -> DataFrame:
    """Spearman's rho for every ordered pair of ``features`` with pairwise
    deletion of nulls and average ranks for ties.

    Equal rows are counted first, so that each is paired up only once.  They are then reduced
    to joint value counts per unordered pair, which are stored because they are read
    three times.  Mid-ranks come from running sums of the marginal counts, and
    rho is the count-weighted Pearson correlation of the mid-ranks.
    """
    checkpoint_root(df.sparkSession)
    pairs = list(combinations_with_replacement(range(len(features)), 2))
    cells = F.array(
        *[
            F.struct(
                F.lit(features[i]).alias("a"),
                F.lit(features[j]).alias("b"),
                F.col(features[i]).cast("double").alias("x"),
                F.col(features[j]).cast("double").alias("y"),
            )
            for i, j in pairs
        ]
    )
    equal = df.groupBy(*features).agg(F.count(F.lit(1)).alias("n"))
    long = equal.select("n", F.explode(cells).alias("c")).select("n", "c.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    joint = long.groupBy("a", "b", "x", "y").agg(F.sum("n").alias("n")).checkpoint()

    def midranks(axis: str) -> DataFrame:
        marg = joint.groupBy("a", "b", axis).agg(F.sum("n").alias("_m"))
        w = Window.partitionBy("a", "b").orderBy(axis).rowsBetween(Window.unboundedPreceding, -1)
        before = F.coalesce(F.sum("_m").over(w), F.lit(0))
        return marg.select("a", "b", axis, (before + (F.col("_m") + 1) / 2.0).alias("r" + axis))

    ranked = joint.join(midranks("x"), ["a", "b", "x"]).join(midranks("y"), ["a", "b", "y"])
    n = F.col("n")
    s = ranked.groupBy("a", "b").agg(
        F.sum(n).alias("N"),
        F.sum(n * F.col("rx")).alias("sx"),
        F.sum(n * F.col("ry")).alias("sy"),
        F.sum(n * F.col("rx") * F.col("rx")).alias("sxx"),
        F.sum(n * F.col("ry") * F.col("ry")).alias("syy"),
        F.sum(n * F.col("rx") * F.col("ry")).alias("sxy"),
    )
    N = F.col("N")
    cov = F.col("sxy") - F.col("sx") * F.col("sy") / N
    vx = F.col("sxx") - F.col("sx") * F.col("sx") / N
    vy = F.col("syy") - F.col("sy") * F.col("sy") / N
    eps = 1e-9
    rho = F.when((N >= 2) & (vx > eps) & (vy > eps), cov / F.sqrt(vx * vy))
    clamped = F.when(rho.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), rho)))
    rho = F.when(F.col("a") == F.col("b"), F.when(rho.isNotNull(), F.lit(1.0))).otherwise(clamped)
    upper = s.select(F.col("a").alias("feature_a"), F.col("b").alias("feature_b"), rho.alias("rho"))
    lower = upper.where(F.col("feature_a") != F.col("feature_b")).select(
        F.col("feature_b").alias("feature_a"), F.col("feature_a").alias("feature_b"), "rho"
    )
    names = df.sparkSession.createDataFrame([(a, b) for a in features for b in features], "feature_a string, feature_b string")
    return names.join(upper.unionByName(lower), ["feature_a", "feature_b"], "left")


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row aggregate to every row of ``df``.

    ``one_row`` is a global aggregate (exactly one row), so broadcasting it is
    bounded whatever the size of ``df``."""
    left = df.withColumn("_scalar_key", F.lit(0))
    right = one_row.withColumn("_scalar_key", F.lit(0))
    return left.join(F.broadcast(right), "_scalar_key").drop("_scalar_key")


def histogram(values: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max] (last bin closed); all bins returned."""
    v = values.where(F.col(value).isNotNull()).select(F.col(value).alias("v"))
    rng = v.agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"), F.count(F.lit(1)).alias("_n"))
    rng = rng.select(
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
        "_n",
    ).where(F.col("_n") > 0)
    width = (F.col("_hi") - F.col("_lo")) / bins

    def edge(k: Column) -> Column:
        return F.when(k >= bins, F.col("_hi")).otherwise(F.col("_lo") + k * width)

    tagged = with_scalars(v, rng)
    k0 = F.least(F.greatest(F.floor((F.col("v") - F.col("_lo")) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    tagged = tagged.withColumn("_k", k0)
    fixed = (
        F.when(F.col("v") < edge(F.col("_k")), F.col("_k") - 1)
        .when((F.col("v") >= edge(F.col("_k") + 1)) & (F.col("_k") < bins - 1), F.col("_k") + 1)
        .otherwise(F.col("_k"))
    )
    counts = tagged.select((fixed + 1).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "_lo", "_hi")
    k = F.col("bin") - 1
    return grid.join(counts, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"),
        edge(k).alias("lower"),
        edge(k + 1).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def kernel_density(values: DataFrame, group_cols: list[str], value: str, points: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian KDE per group with Scott's bandwidth (sample std * n^(-1/5)).

    Values are first reduced to (group, value, count), so the grid-by-value
    product is bounded by the number of distinct values, not rows."""
    v = values.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("v"))
    stats = v.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("v").alias("_sd"), F.min("v").alias("_lo"), F.max("v").alias("_hi")
    ).where((F.col("_n") >= 2) & (F.col("_sd") > 0))
    stats = stats.withColumn("_h", F.col("_sd") * F.pow(F.col("_n"), F.lit(-0.2)))
    start = F.col("_lo") - cut * F.col("_h")
    stop = F.col("_hi") + cut * F.col("_h")
    grid = stats.select(*group_cols, "_n", "_h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"), start.alias("_a"), stop.alias("_b"))
    grid = grid.withColumn("x", F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("point") / (points - 1))
    counts = v.groupBy(*group_cols, "v").agg(F.count(F.lit(1)).alias("_c"))
    z = (F.col("x") - F.col("v")) / F.col("_h")
    pdf = F.exp(-0.5 * z * z) / (F.col("_h") * F.sqrt(F.lit(2 * 3.141592653589793)))
    dens = grid.join(counts, group_cols).groupBy(*group_cols, "point", "x").agg(
        (F.sum(F.col("_c") * pdf) / F.first("_n")).alias("density")
    )
    return dens.select(*group_cols, F.col("point").cast("int").alias("point"), "x", "density")


def box_stats(values: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """n, quartiles (linear interpolation), 1.5 IQR whiskers and outlier count."""
    v = values.where(F.col(value).isNotNull())
    q = exact_quantiles(v, group_cols, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"])
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*group_cols, "q1", "median", "q3", (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    joined = v.join(fences, group_cols)
    x = F.col(value)
    inside = (x >= F.col("_lf")) & (x <= F.col("_uf"))
    return joined.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(x >= F.col("_lf"), x)).alias("whisker_low"),
        F.max(F.when(x <= F.col("_uf"), x)).alias("whisker_high"),
        F.count_if(~inside).alias("n_outliers"),
    )


def linear_fit(df: DataFrame, group_cols: list[str], x: str, y: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group."""
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y), F.col(x)).alias("slope"),
        F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
        F.regr_r2(F.col(y), F.col(x)).alias("r2"),
    )


def top_labels(df: DataFrame, col: str, k: int) -> DataFrame:
    """The k most frequent non-null labels (ties by label), with 0-based rank."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_cnt"))
    top = counts.orderBy(F.desc("_cnt"), F.asc(col)).limit(k)
    return top.select(col, "_cnt", (F.row_number().over(Window.orderBy(F.desc("_cnt"), F.asc(col))) - 1).alias("_rank"))
