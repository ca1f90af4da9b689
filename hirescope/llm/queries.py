"""The operators of this subpackage applied to whole tables.

Each function takes (spark, base_dir), where base_dir holds the tables as
``<name>.parquet``, and returns the full result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.decontaminate import benchmark_matches
from hirescope.llm.exact_dedup import exact_duplicates
from hirescope.llm.line_dedup import drop_boilerplate, html_lines
from hirescope.llm.mixing import branch_weight, mix
from hirescope.llm.near_vectors import near_vectors
from hirescope.llm.ngram_join import ngram_groups
from hirescope.llm.personal_data import personal_data
from hirescope.llm.phrases import collocations
from hirescope.llm.quality import quality, train_quality
from hirescope.llm.sharding import shard
from hirescope.llm.toxicity import toxicity, train_toxicity
from hirescope.llm.url_filter import Rule, judge_urls, with_host_and_path
from hirescope.sources.tables import read_table


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items word for word, and which items."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(read_table(spark, base_dir, "benchmark"), F.col("text"))
    items = F.array_sort(F.array_distinct(F.transform("m.matches", lambda m: m.item_id)))
    return (
        docs.select("doc_id", found.alias("m"))
        .select("doc_id", "m.n_words", "m.n_hit", "m.matches", items.alias("items"))
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("items").cast("long").alias("n_items"),
            F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
            (F.col("n_hit") > 0).alias("contaminated"),
            "matches",
        )
    )


def ngram_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common four-word runs, and each document's number of links."""
    groups = ngram_groups(read_table(spark, base_dir, "documents"), n=4, percent=85, count_links=True)
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), F.col("group_id").alias("component_id"), "n_links")


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, and all spans as kind:start:end."""
    spans = read_table(spark, base_dir, "documents").select("doc_id", personal_data("text").alias("spans"))
    proven = ("email", "ip", "card", "phone")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    def listed(chosen: Column) -> Column:
        return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return spans.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in proven),
        F.sha2(listed(of(*proven)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        F.col("spans").alias("scored_spans"),
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, to measure accuracy on it."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document; a third of the labelled ones are held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    model = train_quality(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labelled ones are held out of training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = _held_out(4, 2)
    model = train_toxicity(docs, read_table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


#: Hosts and languages that were reviewed by hand.
URL_RULES = [
    Rule("org", "/", allow=True),
    Rule("example.org", "/es/", allow=False),
    Rule("example.org", "/en/1", allow=False),
    Rule("com", "/fr/", allow=True),
    Rule("com", "/de/", allow=False),
]


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL: reviewed hosts by rule, the others by likeness to them."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "block_score")


def site_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text of every web page without the lines that its host repeats on many pages."""
    pages = with_host_and_path(read_table(spark, base_dir, "pages"))
    return drop_boilerplate(pages.select("page_id", "host", "html"), F.col("host"), html_lines(F.col("html"))).drop("html")


#: The group of each source; sources that aren't named are a group of their own.
SOURCE_GROUPS = {"first": [f"src{i}" for i in range(10)], "second": [f"src{i}" for i in range(10, 20)]}

#: Weights of groups and, within each, of languages; the sources of a language keep their proportions.
MIXTURE = {
    "mix_group": {"first": 0.5, "second": 0.5},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "source": None,
}
#: Weight of groups and languages that aren't named.
OTHER = 0.05


def _whole_budget(docs: DataFrame) -> float:
    """The tokens at which the weights leave no document out, at most twice those there are."""
    branches = docs.groupBy("mix_group", "lang").agg(F.sum("mix_tokens").alias("held"))
    branches = branches.withColumns({"g": branch_weight("mix_group", MIXTURE["mix_group"], OTHER), "l": branch_weight("lang", MIXTURE["lang"], OTHER)})
    groups = branches.groupBy("mix_group", "g").agg((F.sum("l") * F.max(F.col("held") / F.col("l"))).alias("needed"), F.sum("held").alias("held"))
    needed, held = groups.agg(F.sum("g") * F.max(F.col("needed") / F.col("g")), F.sum("held")).first()
    return min(needed or 0.0, 2.0 * (held or 0))


def with_copies(docs: DataFrame, text_bytes: Column) -> DataFrame:
    """Add ``copies``, how often a document belongs in the mixture by source group, language and source.

    Every document belongs in it once at least: scarce groups and languages reach
    their weights by repetition, not by leaving out others.  Also adds what that rests
    on: ``mix_group`` and ``mix_tokens`` (one for every four of ``text_bytes``).
    """
    group = F.lit("other")
    for name, sources in SOURCE_GROUPS.items():
        group = F.when(F.col("source").isin(sources), name).otherwise(group)
    described = docs.withColumns({"mix_group": group, "mix_tokens": F.coalesce(F.ceil(text_bytes / 4), F.lit(0))})
    return mix(described, ["mix_group", "lang", "source"], MIXTURE, F.col("mix_tokens"), budget=_whole_budget(described), min_epochs=1, other=OTHER)


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document belongs in the training mixture."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "lang", "source", F.octet_length("text").alias("bytes"))
    return with_copies(docs, F.col("bytes")).select("doc_id", F.col("mix_group").alias("source_group"), "lang", "source", F.col("mix_tokens").alias("n_tokens"), "copies")


def even_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forty shards with equally many documents and the same mixture of sources."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard(docs, 40).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are copies of another, and which one of each group stays."""
    return exact_duplicates(read_table(spark, base_dir, "documents"))


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with the same label that are linked by a cosine of 0.93 or more."""
    groups = near_vectors(read_table(spark, base_dir, "embeddings"), cosine=0.93)
    return groups.select("vec_id", "n_links", F.col("group_id").alias("component_id"), (F.col("vec_id") == F.col("group_id")).alias("kept"))


def common_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two thousand most telling phrases of two to four words in each language."""
    return collocations(read_table(spark, base_dir, "documents"))
