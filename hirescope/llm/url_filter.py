"""Allowing or blocking pages by their URL alone.

Rules settle the hosts and paths they name.  For all other URLs, gradient-boosted
trees judge by lexical features, trained on the URLs that the rules settle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: URLs that the trees are trained on, at most.
TRAINING_URLS = 20_000
#: Endings that the model knows by their share of blocked URLs, at most.
KNOWN_ENDINGS = 1_000

FEATURES = ["length", "host_length", "host_parts", "depth", "digit_ratio", "entropy", "parameters", "host_ending_rate", "path_ending_rate", "opening_rate"]
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """``host`` with all its subdomains, and paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        own_host = (F.col("host") == self.host) | F.col("host").endswith("." + self.host)
        return own_host & F.col("path").startswith(self.path)


def with_host_and_path(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both are empty for a null URL or one without ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    return pages.withColumns({"host": F.translate(F.regexp_extract(url, _URL, 1), _CAPITALS, _SMALL), "path": F.regexp_extract(url, _URL, 2)})


def matching_rule(rules: list[Rule]) -> tuple[Column, Column]:
    """The text of the longest rule that fits, and whether it allows; null where none does.

    Of rules of one length the longer host wins, and of equal rules the blocking one.
    """
    text, allow = F.lit(None).cast("string"), F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r.text), len(r.host), not r.allow)):
        text, allow = F.when(rule.fits(), rule.text).otherwise(text), F.when(rule.fits(), rule.allow).otherwise(allow)
    return text, allow


def _entropy(text: Column) -> Column:
    """Bits per character, from how often each distinct character occurs."""
    size = F.length(text)
    share = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    bits = F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0), lambda total, c: F.when(c == "", total).otherwise(total - share(c) * F.log2(share(c))))
    return F.when(size > 0, bits).otherwise(0.0)


def lexical_features(pages: DataFrame, url_col: str) -> DataFrame:
    """Add what the trees look at, except the endings' rates, which a model knows."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    return pages.withColumns(
        {
            "length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_parts": F.size(F.split("host", r"\.")).cast("double"),
            "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")).cast("double"),
            "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
            "entropy": _entropy(url),
            "parameters": F.when(F.instr(url, "?") > 0, F.size(F.split(F.substring_index(url, "?", -1), "&"))).otherwise(0).cast("double"),
            "host_ending": F.substring_index("host", ".", -1),
            "path_ending": F.regexp_extract("path", r"(\.[A-Za-z0-9]{1,8}|/)$", 1),
            "opening": F.coalesce(F.try_element_at(F.split("path", "/"), F.lit(2)), F.lit("")),
        }
    )


@dataclass
class UrlModel:
    """Trees and the blocked share by ending; without trees every URL has the probability ``usual``."""

    usual: float
    rates: dict[str, dict[str, float]]
    trees: GBTClassificationModel | None

    def add_features(self, described: DataFrame) -> DataFrame:
        rates = {}
        for part, known in self.rates.items():
            table = F.create_map(*[F.lit(x) for pair in known.items() for x in pair]) if known else None
            rates[f"{part}_rate"] = F.coalesce(table[F.col(part)], F.lit(self.usual)) if known else F.lit(self.usual)
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(described.withColumns(rates))

    def block_probability(self, described: DataFrame) -> DataFrame:
        """Add ``block_score`` from 0 to 1."""
        if self.trees is None:
            return described.withColumn("block_score", F.lit(self.usual))
        scored = self.trees.transform(self.add_features(described))
        return scored.withColumn("block_score", vector_to_array("probability")[1])


def train_url_model(labelled: DataFrame, url_col: str = "url", label_col: str = "block", seed: int = 7) -> UrlModel:
    """Train on URLs with a label (true: block); at most ``TRAINING_URLS`` distinct ones, the same in every run.

    With fewer than two kinds of labels there is nothing to tell apart: the model
    then gives every URL the share of blocked ones (0 without any).
    """
    known = with_host_and_path(labelled.where(F.col(url_col).isNotNull() & F.col(label_col).isNotNull()).select(url_col, F.col(label_col).cast("double").alias("_label")), url_col)
    sample = known.distinct().orderBy(F.xxhash64(url_col), url_col, "_label").limit(TRAINING_URLS)
    described = lexical_features(sample, url_col).persist()
    count, usual = described.agg(F.count("*"), F.avg("_label")).first()
    rates = {}
    for part in ("host_ending", "path_ending", "opening"):
        # Rare endings lean towards the usual share.
        rate = (F.sum("_label") + 5 * F.lit(usual or 0.0)) / (F.count("*") + 5)
        top = described.groupBy(part).agg(rate.alias("rate"), F.count("*").alias("n")).orderBy(F.desc("n"), part).limit(KNOWN_ENDINGS)
        rates[part] = {row[part]: row["rate"] for row in top.collect()}
    model = UrlModel(usual or 0.0, rates, None)
    if count and 0 < usual < 1:
        trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxDepth=4, maxIter=15, seed=seed)
        model.trees = trees.fit(model.add_features(described).select("_features", "_label").coalesce(4))
    described.unpersist()
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel | None = None, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``block_score`` and ``verdict`` (allow or block) to every row.

    The longest fitting rule decides (``rule`` is null where none fits), otherwise
    the model, which by default is trained on the URLs that rules decide.  A null
    URL has an empty host and path, so no rule fits it.  Existing columns of these
    names are replaced.
    """
    rule, allow = matching_rule(rules)
    own = ["host", "path", "rule", "block_score", "verdict"]
    held = pages.select(F.struct(*(pages[c] for c in pages.columns if c not in own)).alias("_row"), pages[url_col].alias("_url"))
    settled = with_host_and_path(held, "_url").withColumns({"rule": rule, "_allow": allow})
    if model is None:
        model = train_url_model(settled.where("rule is not null").select("_url", (~F.col("_allow")).alias("block")), "_url")
    scored = model.block_probability(lexical_features(settled, "_url"))
    allowed = F.coalesce("_allow", F.col("block_score") < 0.5)
    return scored.withColumn("verdict", F.when(allowed, "allow").otherwise("block")).select("_row.*", *own)
