"""Named model queries on current feed postings: imputation, encoding,
scaling, the salary regression and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.operators import feed as FD
from hirescope.operators import kmeans as KM
from hirescope.operators import ml as M
from hirescope.operators.skills import load_vocabulary
from hirescope.operators.stats import with_scalars
from hirescope.plans.feed import current_feed, salary_subset
from hirescope.plans.store import materialized

CATEGORICAL = ["city", "company_type", "level"]
NUMERIC = ["experience_years"]


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    cur = current_feed(spark, base_dir)
    ctype = F.trim(F.col("company_type"))
    return cur.select(
        "job_id",
        FD.level_label(F.col("level")).alias("level"),
        F.when(ctype != "", ctype).alias("company_type"),
        F.col("experience_years").cast("double").alias("experience_years"),
    )


def impute(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _labelled(spark, base_dir)
    scalars = with_scalars(with_scalars(M.mode_of(rows, "level"), M.mode_of(rows, "company_type")), M.median_of(rows, "experience_years"))
    joined = with_scalars(rows, scalars)
    filled = {
        "level": F.coalesce("level", "_mode_level"),
        "company_type": F.coalesce("company_type", "_mode_company_type"),
        "experience_years": F.coalesce("experience_years", "_median_experience_years"),
    }
    n_filled = sum(
        (F.col(c).isNull() & F.col(s).isNotNull()).cast("int")
        for c, s in [("level", "_mode_level"), ("company_type", "_mode_company_type"), ("experience_years", "_median_experience_years")]
    )
    return joined.select("job_id", *[v.alias(k) for k, v in filled.items()], n_filled.cast("int").alias("imputed"))


def one_hot(spark: SparkSession, base_dir: str) -> DataFrame:
    imp = impute(spark, base_dir)
    cats = imp.agg(F.array_sort(F.collect_set("level")).alias("_cats"))
    joined = with_scalars(imp, cats)
    idx = (F.array_position(F.col("_cats"), F.col("level")) - 1).cast("int")
    onehot = F.transform(F.col("_cats"), lambda c: F.when(c == F.col("level"), 1).otherwise(0))
    return joined.select("job_id", "level", F.when(idx >= 0, idx).alias("level_index"), onehot.alias("level_onehot"))


def zscore(df: DataFrame, col: str, out: str) -> DataFrame:
    s = df.agg(F.avg(col).alias("_mu"), F.stddev_pop(col).alias("_sd"))
    z = F.when(F.col("_sd") > 0, (F.col(col) - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0))
    return with_scalars(df, s).withColumn(out, z).drop("_mu", "_sd")


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    imp = impute(spark, base_dir)
    return zscore(imp.select("job_id", "experience_years"), "experience_years", "experience_z")


def train_test_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return salary_subset(spark, base_dir).select("job_id", M.seeded_part(F.col("job_id"), seed).alias("part"))


def _model_rows(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    cur = current_feed(spark, base_dir).select("job_id", F.trim("company_type").alias("_ct"))
    sub = salary_subset(spark, base_dir)
    rows = sub.join(cur, "job_id").select(
        "job_id",
        "city",
        F.when(F.col("_ct") != "", F.col("_ct")).alias("company_type"),
        "level",
        F.col("experience_years").cast("double").alias("experience_years"),
        "salary_m",
        M.seeded_part(F.col("job_id"), seed).alias("part"),
    )
    return rows.persist()


def salary_regression(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    rows = _model_rows(spark, base_dir, seed)
    train = rows.where(F.col("part") == "train")
    filled = M.fill_with_training(rows, train, CATEGORICAL, NUMERIC)
    model = M.fit_least_squares(filled.where(F.col("part") == "train"), CATEGORICAL, NUMERIC, "salary_m")
    return model.transform(filled).select("job_id", "part", "salary_m", "predicted")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.regression_scores(salary_regression(spark, base_dir))


def salary_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression_metrics(spark, base_dir).select("mae", "r2", "n_train", "n_test")


def _segment_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feature vectors of current postings: experience_z, salary z, skill-count z, level one-hot."""
    exp = standardize(spark, base_dir).select("job_id", "experience_z")
    sal = salary_subset(spark, base_dir).select("job_id", "salary_m")
    cur = current_feed(spark, base_dir).select("job_id")
    vocab = load_vocabulary(spark, base_dir)
    nskills = FD.skill_tags(current_feed(spark, base_dir), vocab.aliases).groupBy("job_id").agg(F.count(F.lit(1)).alias("_k"))
    oh = one_hot(spark, base_dir).select("job_id", "level_onehot")
    rows = (
        cur.join(exp, "job_id", "left")
        .join(sal, "job_id", "left")
        .join(nskills, "job_id", "left")
        .join(oh, "job_id", "left")
        .withColumn("_k", F.coalesce(F.col("_k"), F.lit(0)).cast("double"))
    )
    med = M.median_of(rows, "salary_m")
    rows = with_scalars(rows, med).withColumn("salary_f", F.coalesce("salary_m", "_median_salary_m")).drop("_median_salary_m")
    rows = zscore(rows, "salary_f", "salary_z")
    rows = zscore(rows, "_k", "skills_z")
    arr = F.concat(F.array(F.col("experience_z"), F.col("salary_z"), F.col("skills_z")), F.col("level_onehot").cast("array<double>"))
    return rows.select("job_id", arr.alias("features"))


# The tables that clusters and their features follow from.
_CLUSTER_INPUTS = ["postings_raw", "feed_postings", "rule_keywords", "skill_terms"]


def _clustered(spark: SparkSession, base_dir: str, name: str, vectors_of) -> DataFrame:
    """(job_id, features, cluster) from the best of twenty seeded k-means
    starts, fitted once per input and session.

    Vectors are stored as tables, where their many zeros take next to no room."""

    def build() -> DataFrame:
        vectors = materialized(spark, base_dir, f"{name}_vectors", _CLUSTER_INPUTS, lambda: vectors_of(spark, base_dir))
        centres, _cost = KM.fit_multi_start(vectors, "job_id", "features", k=4, starts=20, seed=42)
        return KM.assign_clusters(vectors, "features", centres)

    return materialized(spark, base_dir, f"{name}_clusters", _CLUSTER_INPUTS, build)


def kmeans_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return _clustered(spark, base_dir, "feed", _segment_vectors).select("job_id", "cluster")


def projection_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    clustered = M.assemble(_clustered(spark, base_dir, "feed", _segment_vectors), "features", "_vec")
    return M.pca_2d(clustered, "_vec").select("job_id", "cluster", "pc1", "pc2")


def cluster_means_2d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean 2-D point of each cluster."""
    return projection_2d(spark, base_dir).groupBy("cluster").agg(F.avg("pc1").alias("pc1"), F.avg("pc2").alias("pc2"))


# ---------------------------------------------------------------- posting segments

SEGMENT_CATEGORICAL = [
    "job_title_group",
    "level",
    "location",
    "company_type",
    "remote_option",
    "main_language",
    "main_framework",
    "skill_domain",
]
SEGMENT_NUMERIC = [
    "experience_years",
    "skills_count",
    "requires_english",
    "has_ai",
    "has_python",
    "has_java",
    "has_js_ts",
    "has_sql",
    "has_cloud",
    "has_data",
    "has_devops",
    "has_mobile",
    "has_testing",
    "has_backend",
    "has_frontend",
]
PROFILE_COLUMNS = ["experience_years", "skills_count", "requires_english", "has_ai", "has_devops", "has_frontend", "has_backend"]

# Segment names, each given to the cluster scoring highest on its indicators
# among the clusters not yet named; the rest are General.
SEGMENT_NAMES = [
    ("Data/AI", ["has_ai", "has_data"]),
    ("Web/Full-stack", ["has_frontend", "has_js_ts"]),
    ("Backend/Platform", ["has_backend", "has_devops", "has_cloud"]),
]
DEFAULT_SEGMENT = "General"


def feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """23 clustering features of clean postings as one numeric vector.

    Categories: most frequent value fills a gap (ties: smallest), then one-hot
    over the sorted categories.  Numbers: median fills a gap, then z-score with
    the population deviation.  Output: job_id and ``features`` (array<double>).
    """
    from hirescope.plans.analysis import feature_table

    feats = feature_table(spark, base_dir).select("job_id", *SEGMENT_CATEGORICAL, *[F.col(c).cast("double").alias(c) for c in SEGMENT_NUMERIC])
    scalars = None
    for c in SEGMENT_CATEGORICAL:
        m = M.mode_of(feats, c)
        cats = feats.where(F.col(c).isNotNull()).agg(F.array_sort(F.collect_set(c)).alias("_cats_" + c))
        part = with_scalars(m, cats)
        scalars = part if scalars is None else with_scalars(scalars, part)
    for c in SEGMENT_NUMERIC:
        med = M.median_of(feats, c)
        scalars = with_scalars(scalars, med)
    filled = with_scalars(feats, scalars)
    filled = filled.withColumns(
        {**{c: F.coalesce(F.col(c), F.col("_mode_" + c)) for c in SEGMENT_CATEGORICAL},
         **{c: F.coalesce(F.col(c), F.col("_median_" + c)) for c in SEGMENT_NUMERIC}}
    )
    moments = filled.agg(*[F.avg(c).alias("_mu_" + c) for c in SEGMENT_NUMERIC], *[F.stddev_pop(c).alias("_sd_" + c) for c in SEGMENT_NUMERIC])
    filled = with_scalars(filled, moments)
    def indicator(col_name: str):
        return lambda v: F.when(v == F.col(col_name), 1.0).otherwise(0.0)

    parts = [F.transform(F.col("_cats_" + c), indicator(c)) for c in SEGMENT_CATEGORICAL]
    z = [
        F.when(F.col("_sd_" + c) > 0, (F.col(c) - F.col("_mu_" + c)) / F.col("_sd_" + c)).otherwise(F.lit(0.0))
        for c in SEGMENT_NUMERIC
    ]
    parts.append(F.array(*z))
    return filled.select("job_id", F.concat(*parts).alias("features"))


def _named_clusters(spark: SparkSession, base_dir: str, clustered: DataFrame) -> DataFrame:
    """cluster -> cluster_name, decided from the (k-row) cluster profiles."""
    from hirescope.plans.analysis import feature_table

    feats = feature_table(spark, base_dir)
    cols = sorted({c for _, cs in SEGMENT_NAMES for c in cs})
    prof = clustered.select("job_id", "cluster").join(feats.select("job_id", *cols), "job_id").groupBy("cluster").agg(
        *[F.avg(F.col(c).cast("double")).alias(c) for c in cols]
    )
    rows = prof.collect()
    names: dict[int, str] = {}
    for name, indicators in SEGMENT_NAMES:
        free = [r for r in rows if r["cluster"] not in names]
        if not free:
            break
        best = max(free, key=lambda r: (sum(r[c] or 0.0 for c in indicators), -r["cluster"]))
        names[best["cluster"]] = name
    pairs = [(int(r["cluster"]), names.get(r["cluster"], DEFAULT_SEGMENT)) for r in rows]
    return spark.createDataFrame(pairs, "cluster int, cluster_name string")


def posting_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four named clusters of clean postings with a 2-D principal-component map."""
    clustered = _clustered(spark, base_dir, "postings", feature_vectors)
    names = _named_clusters(spark, base_dir, clustered)
    mapped = M.pca_2d(M.assemble(clustered, "features", "_vec"), "_vec")
    return mapped.join(F.broadcast(names), "cluster").select("job_id", "cluster", "cluster_name", "pc1", "pc2")


def cluster_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of seven features per posting cluster, and each mean rescaled across
    clusters as (x - min) / (max - min + 1e-9)."""
    from hirescope.plans.analysis import feature_table

    seg = posting_segments(spark, base_dir).select("job_id", "cluster", "cluster_name")
    feats = feature_table(spark, base_dir).select("job_id", *[F.col(c).cast("double").alias(c) for c in PROFILE_COLUMNS])
    means = seg.join(feats, "job_id").groupBy("cluster", "cluster_name").agg(*[F.avg(c).alias(c) for c in PROFILE_COLUMNS])
    long = means.unpivot(["cluster", "cluster_name"], PROFILE_COLUMNS, "feature", "mean")
    w = Window.partitionBy("feature")
    scaled = (F.col("mean") - F.min("mean").over(w)) / (F.max("mean").over(w) - F.min("mean").over(w) + 1e-9)
    return long.select("cluster", "cluster_name", "feature", "mean", scaled.alias("scaled"))
