"""What skills are worth and how often they will be asked for, and the words that mark a role.

All of it follows from counts: postings are grouped first, and only counts are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.operators.stats import with_scalars
from hirescope.session import checkpoint_root

WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def salary_premium(postings: DataFrame) -> DataFrame:
    """Median salary of the postings that name a skill, and their mean distance from the
    median of those of the same level that don't.

    ``postings`` has ``level``, ``salary_m`` and ``skills``, a list without repetitions from a
    bounded vocabulary.  The other postings of a level aren't listed for each skill.  The one at
    place k among them is at place k + s among all postings of the level, where s counts
    the postings before it that name the skill.
    """
    checkpoint_root(postings.sparkSession)
    counts = postings.groupBy("level", "salary_m", F.array_sort("skills").alias("skills")).agg(F.count("*").alias("c")).checkpoint()
    level = Window.partitionBy("level")
    up_to = level.orderBy("salary_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    salaries = counts.groupBy("level", "salary_m").agg(F.sum("c").alias("c"))
    salaries = salaries.select("level", "salary_m", "c", F.sum("c").over(up_to).alias("end"), F.sum("c").over(level).alias("all")).checkpoint()

    named = counts.select("level", "salary_m", "c", F.explode("skills").alias("skill")).groupBy("skill", "level", "salary_m").agg(F.sum("c").alias("c"))
    group = Window.partitionBy("skill", "level")
    up_to = group.orderBy("salary_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = named.join(salaries.drop("c"), ["level", "salary_m"]).withColumns({"before": F.sum("c").over(up_to), "n": F.sum("c").over(group)})
    others = F.col("all") - F.col("n")
    middle = {"low": F.floor((others - 1) / 2), "high": F.floor(others / 2)}
    passed = {k: F.max(F.when(F.col("end") - F.col("before") <= place, F.col("before"))) for k, place in middle.items()}
    groups = placed.groupBy("skill", "level", "n", "all").agg(F.sum(F.col("c") * F.col("salary_m")).alias("paid"), *(v.alias(k) for k, v in passed.items()))
    wanted = groups.where(others > 0).withColumns({k: place + F.coalesce(k, F.lit(0)) for k, place in middle.items()})

    # One row per skill and level, as many as the vocabulary allows.
    at = {k: (F.col("end") - F.col("c") <= F.col(k)) & (F.col(k) < F.col("end")) for k in middle}
    found = salaries.drop("all").join(F.broadcast(wanted), "level").where(at["low"] | at["high"])
    usual = found.groupBy("skill", "level", "n", "paid").agg(*(F.max(F.when(hit, F.col("salary_m"))).alias(k) for k, hit in at.items()))
    premium = usual.groupBy("skill").agg((F.sum(F.col("paid") - F.col("n") * (F.col("low") + F.col("high")) / 2) / F.sum("n")).alias("premium_m"))
    totals = placed.groupBy("skill").agg(F.sum("c").alias("postings"))
    return totals.join(_weighted_medians(named), "skill").join(premium, "skill", "left").select("skill", "postings", "median_m", "premium_m")


def _weighted_medians(named: DataFrame) -> DataFrame:
    """``median_m`` of each skill, from its number of postings at each salary."""
    skill = Window.partitionBy("skill")
    counts = named.groupBy("skill", "salary_m").agg(F.sum("c").alias("c"))
    end = F.sum("c").over(skill.orderBy("salary_m").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = counts.withColumns({"end": end, "n": F.sum("c").over(skill)})
    low, high = F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)
    at = [F.min(F.when(F.col("end") > place, F.col("salary_m"))) for place in (low, high)]
    return placed.groupBy("skill").agg(((at[0] + at[1]) / 2).alias("median_m"))


def telling_words(texts: DataFrame, group: str, text: str, words: int = 15) -> DataFrame:
    """The words with the highest TF-IDF score of each group, counted once per text.

    A word is a run of letters and digits with at least one letter, in lower case.  Its score is
    its share of the group's texts times ln(all texts / texts with the word).  Equal
    scores are ranked by word.  Texts and groups that are null don't count; the number of
    groups must be small.
    """
    known = texts.where(F.col(group).isNotNull() & F.col(text).isNotNull())
    sizes = known.groupBy(group).agg(F.count("*").alias("size"))
    runs = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    each = known.select(group, F.explode(F.filter(runs, lambda w: w.rlike(r"\p{L}"))).alias("word"))
    counts = each.groupBy("word", group).agg(F.count("*").alias("postings"))
    counts = counts.withColumn("everywhere", F.sum("postings").over(Window.partitionBy("word")))
    scored = with_scalars(counts.join(F.broadcast(sizes), group), sizes.agg(F.sum("size").alias("n")))
    scored = scored.withColumn("score", F.col("postings") / F.col("size") * F.log(F.col("n") / F.col("everywhere")))
    rank = F.row_number().over(Window.partitionBy(group).orderBy(F.desc("score"), "word"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= words).select(group, "rank", "word", "postings", "score")


def skill_forecast(postings: DataFrame, span: int = 26, ahead: int = 4) -> DataFrame:
    """Weekly share of postings that name each skill, and the share to expect from the weeks before.

    ``postings`` has ``day`` and ``skills``.  Expected is the share over the last ``span`` weeks that
    have postings; a single week says little about a rare skill.  For the ``ahead`` weeks after
    the last one only the forecast is known.  Weeks start on Monday.
    """
    weekly = postings.where("day is not null").select(F.to_date(F.date_trunc("week", "day")).alias("week_start"), F.array_sort("skills").alias("skills"))
    checkpoint_root(postings.sparkSession)
    lists = weekly.groupBy("week_start", "skills").agg(F.count("*").alias("c")).checkpoint()
    weeks = lists.groupBy("week_start").agg(F.sum("c").alias("of"))
    calendar = weeks.agg(F.collect_list(F.struct("week_start", "of")).alias("past"), F.date_add(F.max("week_start"), 7).alias("next"))
    calendar = calendar.select(F.concat("past", F.array(F.struct(F.col("next").alias("week_start"), F.lit(None).cast("bigint").alias("of")))).alias("weeks"))

    named = lists.select("week_start", "c", F.explode("skills").alias("skill")).groupBy("skill", "week_start").agg(F.sum("c").alias("named"))
    grid = with_scalars(named.select("skill").distinct(), calendar).select("skill", F.inline("weeks"))
    full = grid.join(named, ["skill", "week_start"], "left").withColumn("postings", F.when(F.col("of").isNotNull(), F.coalesce("named", F.lit(0))))
    before = Window.partitionBy("skill").orderBy("week_start").rowsBetween(-span, -1)
    expected = full.withColumn("forecast_share", F.sum("postings").over(before) / F.sum("of").over(before))
    coming = F.transform(F.sequence(F.lit(0), F.lit(ahead - 1)), lambda i: F.date_add("week_start", i * 7))
    dates = F.when(F.col("of").isNull(), coming).otherwise(F.array("week_start"))
    return expected.select("skill", F.explode(dates).alias("week_start"), "postings", (F.col("postings") / F.col("of")).alias("share"), "forecast_share")
