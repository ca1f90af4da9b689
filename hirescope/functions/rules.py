"""Compiling the keyword rule table into column expressions.

A rule set is an ordered list of ``(priority, rule_id, label, keyword,
excluded)`` rows.  Matching is substring matching on slugs, lowest priority
first, so a rule set compiles into one ``CASE WHEN`` whose branches are plain
``contains`` tests: the whole classification runs inside whole-stage codegen
with no join and no Python.

The rule table is configuration (about a hundred rows); it is collected once
on the driver behind a size check.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.sources.tables import collect_small, read_table


@dataclass(frozen=True)
class Rule:
    priority: int
    rule_id: int
    label: str
    keyword: str
    excluded: tuple[str, ...]


@dataclass(frozen=True)
class RuleBook:
    """All rule sets, each sorted by priority then rule id."""

    sets: dict[str, tuple[Rule, ...]]

    def rules(self, rule_set: str) -> tuple[Rule, ...]:
        return self.sets.get(rule_set, ())

    def labels(self, rule_set: str) -> list[str]:
        seen: list[str] = []
        for r in self.rules(rule_set):
            if r.label not in seen:
                seen.append(r.label)
        return seen


def rulebook_from_df(df: DataFrame) -> RuleBook:
    rows = collect_small(df.select("rule_id", "rule_set", "priority", "label", "keyword", "excluded"), "rule_keywords")
    sets: dict[str, list[Rule]] = {}
    for r in rows:
        sets.setdefault(r["rule_set"], []).append(
            Rule(int(r["priority"]), int(r["rule_id"]), r["label"], r["keyword"], tuple(r["excluded"] or ()))
        )
    return RuleBook({k: tuple(sorted(v, key=lambda x: (x.priority, x.rule_id))) for k, v in sets.items()})


def load_rulebook(spark: SparkSession, base_dir: str) -> RuleBook:
    return rulebook_from_df(read_table(spark, base_dir, "rule_keywords"))


def _any_contains(text: Column, words) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(w) for w in words])


def rule_hit(text: Column, rule: Rule) -> Column:
    hit = text.contains(rule.keyword)
    if rule.excluded:
        hit = hit & ~_any_contains(text, rule.excluded)
    return hit


def first_label(text: Column, rules, default: Column | None = None) -> Column:
    """Label of the first rule whose keyword is a substring of ``text``."""
    if not rules:
        return default if default is not None else F.lit(None).cast("string")
    expr = None
    for rule in rules:
        cond = rule_hit(text, rule)
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    return expr.otherwise(default if default is not None else F.lit(None).cast("string"))


def lookup_map(rules) -> Column:
    """Exact keyword -> label map; the first (lowest-priority) rule of a keyword wins."""
    pairs: list = []
    seen: set[str] = set()
    for rule in rules:
        if rule.keyword in seen:
            continue
        seen.add(rule.keyword)
        pairs += [F.lit(rule.keyword), F.lit(rule.label)]
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*pairs)
