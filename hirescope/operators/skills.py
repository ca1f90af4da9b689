"""Skill features from the skill vocabulary table.

The search text is title, tech stack and description (normalised, joined by
spaces), lower-cased, accent-folded, with every character other than
``a-z0-9+#./-`` and white space turned into a space.  An alias is present when
it occurs with no letter or digit directly before or after it.  Matches may
overlap ("spring boot" also holds "spring").  Aliases of letters and digits alone,
by far the most, are therefore looked up among the words of the text, which is cut
only once.  The others are tested one by one: a cheap ``contains`` guard first,
then one anchored regex.  All tests are JVM expressions compiled from the
vocabulary (about a hundred rows, collected once behind a size check), so the
whole feature step is a single projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions import text as T
from hirescope.sources.tables import collect_small, read_table

# The twelve skill-family flags, in output order.
FLAG_GROUPS = ["ai", "python", "java", "js_ts", "sql", "cloud", "data", "devops", "mobile", "testing", "backend", "frontend"]

# Domains decided from flags, first match wins; General otherwise.
DOMAIN_ORDER = [
    ("Data/AI", ["ai", "data"]),
    ("Cloud/DevOps", ["cloud", "devops"]),
    ("Mobile", ["mobile"]),
    ("Testing", ["testing"]),
    ("Frontend", ["frontend"]),
    ("Backend", ["backend"]),
]
DEFAULT_DOMAIN = "General"

# Words that show a posting asks for English.
ENGLISH_WORDS = ["english", "ielts", "toeic", "toefl", "cefr"]


@dataclass(frozen=True)
class Vocabulary:
    aliases: tuple[tuple[str, str], ...]  # (alias, term)
    term_groups: dict[str, frozenset]
    language_order: tuple[str, ...]
    framework_order: tuple[str, ...]
    term_kind: dict[str, str]


def vocabulary_from_df(df: DataFrame) -> Vocabulary:
    rows = collect_small(df.select("alias", "term", "kind", "priority", "flag_groups"), "skill_terms")
    groups: dict[str, set] = {}
    kinds: dict[str, str] = {}
    ranked: dict[str, list] = {"language": [], "framework": []}
    for r in rows:
        groups.setdefault(r["term"], set()).update(r["flag_groups"] or [])
        kinds.setdefault(r["term"], r["kind"])
        if r["kind"] in ranked and r["priority"] is not None:
            ranked[r["kind"]].append((int(r["priority"]), r["term"]))
    order = {k: tuple(dict.fromkeys(t for _, t in sorted(v))) for k, v in ranked.items()}
    aliases = tuple(sorted(((r["alias"], r["term"]) for r in rows), key=lambda a: (-len(a[0]), a[0])))
    return Vocabulary(
        aliases=aliases,
        term_groups={t: frozenset(g) for t, g in groups.items()},
        language_order=order["language"],
        framework_order=order["framework"],
        term_kind=kinds,
    )


def load_vocabulary(spark: SparkSession, base_dir: str) -> Vocabulary:
    return vocabulary_from_df(read_table(spark, base_dir, "skill_terms"))


def search_text(*cols: Column) -> Column:
    """Lower-case, accent-folded text with only ``a-z0-9+#./-`` and spaces."""
    joined = F.concat_ws(" ", *cols)
    return F.regexp_replace(T.fold_accents(F.lower(joined)), rf"[^{T.KEY_CHARACTERS}+#./\-]+", " ")


def _bounded(word: str) -> str:
    return f"(?<![{T.KEY_CHARACTERS}])" + re.escape(word).replace("\\ ", " ") + f"(?![{T.KEY_CHARACTERS}])"


def word_present(text: Column, word: str) -> Column:
    return text.contains(word) & text.rlike(_bounded(word))


def skill_terms_present(text: Column, vocab: Vocabulary) -> Column:
    """Sorted distinct terms whose alias occurs in ``text``."""
    named: dict[str, set[str]] = {}
    for alias, term in vocab.aliases:
        named.setdefault(alias, set()).add(term)
    words = [alias for alias in named if alias and set(alias) <= set(T.KEY_CHARACTERS)]
    found = [F.when(word_present(text, alias), F.array(*map(F.lit, sorted(named[alias])))) for alias in named if alias not in words]
    if words:
        terms = F.create_map(*(x for word in words for x in (F.lit(word), F.array(*map(F.lit, sorted(named[word]))))))
        held = F.array_intersect(F.split(text, f"[^{T.KEY_CHARACTERS}]+"), F.array(*map(F.lit, words)))
        found.append(F.flatten(F.transform(held, lambda word: F.element_at(terms, word))))
    if not found:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.flatten(F.array_compact(F.array(*found)))))


def skill_feature_columns(skills: Column, text: Column, vocab: Vocabulary) -> dict[str, Column]:
    """skills_count, has_* flags, main language and framework, English, domain."""
    out: dict[str, Column] = {"skills_count": F.size(skills).cast("int")}
    flags: dict[str, Column] = {}
    for g in FLAG_GROUPS:
        terms = sorted(t for t, gs in vocab.term_groups.items() if g in gs)
        flag = F.arrays_overlap(skills, F.array(*[F.lit(t) for t in terms])) if terms else F.lit(False)
        flags[g] = F.coalesce(flag, F.lit(False))
        out["has_" + g] = flags[g].cast("int")

    def first_of(order) -> Column:
        if not order:
            return F.lit(None).cast("string")
        return F.get(F.filter(F.array(*[F.lit(t) for t in order]), lambda t: F.array_contains(skills, t)), 0)

    out["main_language"] = first_of(vocab.language_order)
    out["main_framework"] = first_of(vocab.framework_order)
    english = None
    for w in ENGLISH_WORDS:
        english = word_present(text, w) if english is None else english | word_present(text, w)
    out["requires_english"] = english.cast("int")
    domain = None
    for label, groups in DOMAIN_ORDER:
        cond = flags[groups[0]]
        for g in groups[1:]:
            cond = cond | flags[g]
        domain = F.when(cond, label) if domain is None else domain.when(cond, label)
    out["skill_domain"] = domain.otherwise(DEFAULT_DOMAIN)
    return out


FEATURE_COLUMNS = (
    ["skills_extracted", "skills_count"]
    + ["has_" + g for g in FLAG_GROUPS]
    + ["main_language", "main_framework", "requires_english", "skill_domain"]
)


def add_skill_features(df: DataFrame, vocab: Vocabulary, title="job_title", stack="tech_stack", desc="job_description") -> DataFrame:
    """Add the skill feature columns computed from normalised title, stack and description."""
    staged = df.withColumn("_search", search_text(F.col(title), F.col(stack), F.col(desc)))
    staged = staged.withColumn("skills_extracted", skill_terms_present(F.col("_search"), vocab))
    feats = skill_feature_columns(F.col("skills_extracted"), F.col("_search"), vocab)
    return staged.withColumns(feats).drop("_search")
