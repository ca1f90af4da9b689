"""Pay and demand per skill, telling words, and cleaning with columns that nobody announced."""

import datetime
import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict

import pytest
from hirescope.operators.demand import salary_premium, skill_forecast, telling_words


def test_premium_equals_listing_the_others(spark):
    rows = [("ABC"[i % 3], float((i * 37) % 11 + i % 2 / 2), [s for j, s in enumerate(["go", "java", "sql", "rare"]) if (i * (j + 3)) % (j + 2) == 0]) for i in range(80)]
    rows += [("D", 5.0, ["go"]), ("D", 7.0, ["go", "cobol"]), ("A", 9.0, []), ("E", 3.0, ["only"])]

    def found(shift):
        df = spark.createDataFrame([(a, b + shift, c) for a, b, c in rows], "level string, salary_m double, skills array<string>")
        return {r.skill: (r.postings, r.median_m, r.premium_m) for r in salary_premium(df).collect()}

    want = {}
    for skill in {s for r in rows for s in r[2]}:
        own = [r for r in rows if skill in r[2]]
        gaps = []
        for level, salary, _ in own:
            others = [r[1] for r in rows if r[0] == level and skill not in r[2]]
            gaps += [salary - statistics.median(others)] if others else []
        want[skill] = (len(own), statistics.median(r[1] for r in own), statistics.mean(gaps) if gaps else None)
    for shift in (0.0, 100.0):
        got = found(shift)
        assert set(got) == set(want)
        for skill, (n, median, premium) in want.items():
            assert got[skill] == (n, pytest.approx(median + shift), premium if premium is None else pytest.approx(premium))
    assert want["only"] == (1, 3.0, None) and want["cobol"] == (1, 7.0, 2.0)


def test_words_that_mark_a_group(spark):
    texts = [
        ("data", "Phân tích dữ liệu, SQL; phân tích 2024 K8s"),
        ("data", "SQL and Python. python!"),
        ("web", "HTML and SQL"),
        ("web", "12 345"),
        ("web", ""),
        (None, "nobody sees sql"),
        ("none", None),
    ] + [("many", " ".join(f"w{i:02d}" for i in range(20)) + " sql")]
    known = [(g, t) for g, t in texts if g and t is not None]
    sets = [(g, {w for w in re.findall(r"[^\W_]+", unicodedata.normalize("NFC", t.lower())) if not w.isdigit()}) for g, t in known]
    everywhere, size = Counter(w for _, words in sets for w in words), Counter(g for g, _ in sets)
    want = {}
    for g in size:
        counts = Counter(w for h, words in sets if h == g for w in words)
        scored = sorted((-n / size[g] * math.log(len(sets) / everywhere[w]), w, n) for w, n in counts.items())
        want |= {(g, i): (w, n, pytest.approx(-score)) for i, (score, w, n) in enumerate(scored[:15], 1)}
    df = spark.createDataFrame(texts, "role string, body string")
    assert {(r.role, r["rank"]): (r.word, r.postings, r.score) for r in telling_words(df, "role", "body").collect()} == want


def test_forecast_knows_only_earlier_weeks(spark):
    monday = datetime.date(2026, 1, 5)
    rows = [(monday + datetime.timedelta(days=7 * w + i % 7), ["go"] if i % 3 == w % 2 else ["sql"] if i % 5 else []) for w in (0, 1, 2, 5) for i in range(10)]
    rows += [(None, ["lost"])]

    def forecast(rows):
        df = spark.createDataFrame(rows, "day date, skills array<string>")
        return {(r.skill, (r.week_start - monday).days // 7): r for r in skill_forecast(df).collect()}

    found = forecast(rows)
    assert set(found) == {(s, w) for s in ("go", "sql") for w in (0, 1, 2, 5, 6, 7, 8, 9)}
    named = defaultdict(int)
    for day, skills in rows[:-1]:
        for s in skills:
            named[s, (day - monday).days // 7] += 1
    for (skill, week), r in found.items():
        before = [w for w in (0, 1, 2, 5) if w < week]
        assert r.postings == (named[skill, week] if week < 6 else None) and r.share == (r.postings / 10 if week < 6 else None)
        assert r.forecast_share == (pytest.approx(sum(named[skill, w] for w in before) / 10 / len(before)) if before else None)
    changed = forecast([r for r in rows[:-1] if r[0] < monday + datetime.timedelta(days=35)] + [(monday + datetime.timedelta(days=35), ["go"])])
    assert all(changed[key].forecast_share == r.forecast_share for key, r in found.items() if key[1] <= 5)
