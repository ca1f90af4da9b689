"""The corpus operators against brute-force versions on small made-up tables."""

import collections
import hashlib
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hirescope.llm import ngram_join
from hirescope.llm.components import connected_components
from hirescope.llm.decontaminate import benchmark_matches, decontaminate, matches_in, read_items
from hirescope.llm.exact_dedup import _name_batches, exact_duplicates
from hirescope.llm.line_dedup import drop_boilerplate, html_lines
from hirescope.llm.mixing import mix
from hirescope.llm.personal_data import luhn, mod97, personal_data, personal_spans
from hirescope.llm.quality import quality, train_quality
from hirescope.llm.scratch import Scratch
from hirescope.llm.sharding import shard
from hirescope.llm.toxicity import toxicity, train_toxicity
from hirescope.llm.url_filter import Rule, judge_urls

ASCII_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ASCII_UPPER = {ord(v): k for k, v in ASCII_LOWER.items()}
WORDS = [a + b for a in ("ka", "Lo", "mé", "ri", "SU", "to") for b in ("na", "x", "vel", "dor", "9")]


def invented_text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts with copies, near copies, nulls, blanks, a repeated row and a very long text."""
    rng = random.Random(5)
    rows = [(i, invented_text(rng, rng.choice([1, 3, 30, 80]))) for i in range(60)]
    base = invented_text(rng, 90).split()
    for i in range(60, 110):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3])):
            words[rng.randrange(len(words))] = "edit%d" % i
        rows.append((i, " ".join(words)))
    rows += [(110, None), (111, ""), (112, " \n\t"), (113, rows[3][1].translate(ASCII_UPPER)), (113, rows[3][1].translate(ASCII_UPPER)), (None, rows[4][1]), (114, invented_text(rng, 50_000))]
    return spark.createDataFrame([(i, t, "src%d" % ((i or 0) % 3) if i != 7 else None, 1) for i, t in rows], "doc_id bigint, text string, source string, shard int").repartition(5)


def ngram_set(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize("paired_rows", [32, 3])
def test_ngram_groups_find_every_link(docs, monkeypatch, paired_rows):
    monkeypatch.setattr(ngram_join, "PAIRED_ROWS", paired_rows)
    rows = [(r.doc_id, ngram_set(r.text, 4)) for r in docs.collect()]
    known = [r for r in rows if r[0] is not None]
    group = {i: i for i, _ in known}
    for _ in range(len(known)):
        before = dict(group)
        for a, s in known:
            for b, t in known:
                if s and t and 100 * len(s & t) >= 85 * len(s | t):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    got = ngram_join.ngram_groups(docs, 4, 85).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter((i, len(s), group.get(i)) for i, s in rows)


@pytest.mark.parametrize("block_ngrams", [1 << 18, 2_000])
def test_ngram_links_are_counted_in_crowds(docs, monkeypatch, block_ngrams):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block_ngrams)
    rows = [(r.doc_id, ngram_set(r.text, 4)) for r in docs.collect()]
    known = [s for i, s in rows if i is not None and s]
    want = collections.Counter((i, None if i is None else sum(100 * len(s & t) >= 85 * len(s | t) for t in known) - 1 if s else 0) for i, s in rows)
    assert max(n or 0 for _, n in want) > ngram_join.PAIRED_ROWS
    got = ngram_join.ngram_groups(docs, 4, 85, count_links=True).select("doc_id", "n_links").collect()
    assert collections.Counter(map(tuple, got)) == want


def test_one_per_group_keeps_one_row(docs):
    kept = [r.doc_id for r in ngram_join.one_per_group(docs, 4, 85).collect()]
    assert kept.count(113) == 0 and kept.count(3) == 1 and {None, 110, 111, 112, 114} <= set(kept)


def test_one_per_group_keeps_the_other_text_of_a_repeated_id(spark):
    rng = random.Random(3)
    first, second, third = (invented_text(rng, 40) for _ in range(3))
    rows = [(1, first, "a"), (2, first, "b"), (2, second, "c"), (2, second, "c"), (3, second, "d"), (4, third, "e"), (4, None, "f")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, set_id string")
    kept = ngram_join.one_per_group(table).collect()
    assert sorted(r.set_id for r in kept) == ["a", "c", "e", "f"]


def test_the_filter_of_moved_texts_loses_none(docs, monkeypatch):
    want = collections.Counter(map(tuple, ngram_join.ngram_groups(docs, 4, 85, count_links=True).collect()))
    monkeypatch.setattr(ngram_join, "FILTER_BITS", 64)
    assert collections.Counter(map(tuple, ngram_join.ngram_groups(docs, 4, 85, count_links=True).collect())) == want


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (41, 50), (7, 7)], "a bigint, b bigint")
    roots = {r.node: r.root for r in connected_components(links, Scratch(spark, "test")).collect()}
    assert roots == {i: 1 for i in range(1, 31)} | {40: 40, 41: 40, 50: 40}


def test_exact_duplicates_match_text_equality(docs):
    groups = collections.defaultdict(list)
    for r in docs.collect():
        groups[(r.text or "").translate(ASCII_LOWER)].append(r.doc_id)
    want = collections.Counter()
    for text, ids in groups.items():
        last = max((i for i in ids if i is not None), default=None)
        for k, i in enumerate(sorted(ids, key=lambda i: (i is not None, i))):
            want[i, last, len(ids), k == len(ids) - 1, hashlib.sha256(text.encode()).hexdigest()] += 1
    assert collections.Counter(map(tuple, exact_duplicates(docs).collect())) == want


def test_benchmark_matches_cover_every_window(spark, docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.text and r.doc_id is not None}
    words = {i: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", t.translate(ASCII_LOWER)) for i, t in texts.items()}
    items = [("a", " ".join(words[60][5:40])), ("b", " ".join(words[114][100:112]) + " unseen"), ("b2", " ".join(words[114][100:112])), ("short", "edit61 " + words[61][0]), ("none", None), ("blank", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    for name, text in items:
        w = (text or "").split()
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(name)
    for r in docs.where("doc_id is not null and text is not null").select("doc_id", benchmark_matches(benchmark, F.col("text")).alias("m")).distinct().collect():
        w, hit, names = words.get(r.doc_id, []), set(), set()
        for window, found in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    names |= found
        assert (r.m.n_words, r.m.n_hit, {x.item_id for x in r.m.matches}) == (len(w), len(hit), names)
    assert decontaminate(docs, benchmark.limit(0)).count() == docs.count()
    assert 114 not in {r.doc_id for r in decontaminate(docs, benchmark).collect()}


def test_personal_data_spans(spark):
    # All numbers and addresses are made up for the test.
    text = "Mail é.a@x-y.org now, card 4111 1111 1111 1111, host 10.0.0.300 or 10.0.0.3; bank GB82 WEST 1234 5698 7654 32, call +1 (555) 010-9999 end 123-45-6789 ssn 123-45-6789"
    found = [(s["kind"], text[s["start"] : s["end"]]) for s in personal_spans(text)]
    assert found == [("email", ".a@x-y.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.3"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("phone", "+1 (555) 010-9999"), ("ssn", "123-45-6789"), ("ssn", "123-45-6789")]
    assert luhn("4111111111111111") and not luhn("4111111111111112") and mod97("GB82WEST12345698765432")
    odd = spark.createDataFrame([(None,), ("",), ("9" * 200_000,), ("a" * 200_000 + "@",)], "text string")
    assert [r.s for r in odd.select(personal_data("text").alias("s")).collect()] == [[], [], [], []]


def test_classifiers_learn_and_take_odd_rows(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        good = i % 2
        text = invented_text(rng, 60) if good else " ".join(w.upper() + "!!" for w in invented_text(rng, 60).split())
        rows.append((i, text + (" grumbl" + rng.choice("aeiou") if i % 5 == 0 else ""), good, int(i % 5 == 0)))
    table = spark.createDataFrame(rows + [(900, None, None, None), (901, "", 1, 0)], "doc_id bigint, text string, quality int, toxic int")
    docs, labels = table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")
    train, held = labels.where("doc_id % 4 != 1"), table.where("doc_id % 4 = 1 and doc_id < 400 or doc_id >= 900")
    scored = held.withColumns({"q": quality(held, train_quality(docs, train)), "t": toxicity(held, train_toxicity(docs, train))}).collect()
    known = [r for r in scored if r.doc_id < 400]
    assert sum((r.q >= 0.5) == (r.quality == 1) for r in known) >= 0.97 * len(known)
    assert sum((r.t >= 0.3) == (r.toxic == 1) for r in known) >= 0.97 * len(known)
    assert all(0 <= r.q <= 1 and 0 <= r.t <= 1 for r in scored)
    unlabelled = docs.select(quality(docs, train_quality(docs, labels.limit(0))).alias("q"), toxicity(docs, train_toxicity(docs, labels.limit(0))).alias("t"))
    assert {(r.q, round(r.t, 6)) for r in unlabelled.collect()} == {(0.5, 0.1)}


def test_toxicity_of_a_pair_whose_words_are_harmless_alone(spark):
    rng = random.Random(2)
    rows = []
    for i in range(4_000):
        left, right = rng.random() < 0.5, rng.random() < 0.5
        words = [*invented_text(rng, 12).split(), "zebra" if left else "otter", "purple" if right else "yellow"]
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(left == right)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train_toxicity(table.select("doc_id", "text"), table.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    held = table.where("doc_id % 4 = 2").withColumn("t", toxicity(table, model)).collect()
    assert sum((r.t >= 0.5) == (r.toxic == 1) for r in held) >= 0.95 * len(held)


def test_url_rules_and_model(spark):
    rules = [Rule("org", "/", True), Rule("example.org", "/es/", False), Rule("com", "/de/", False)]
    urls = ["http://A.Example.org/es/1?x", "https://example.org/en", "notexample.org/es/", "http://my.com/de/x#y", "http://badexample.org/es/", "http://x.org", None, "", "http://other.net/de/7?a=1&b=2"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r.page_id: r for r in judge_urls(pages, rules).collect()}
    assert [got[i].rule for i in range(9)] == ["example.org/es/", "org/", None, "com/de/", "org/", None, None, None, None]
    assert (got[0].host, got[0].path, got[0].verdict) == ("a.example.org", "/es/1", "block") and (got[6].host, got[6].path) == ("", "")
    assert {r.verdict for r in got.values()} <= {"allow", "block"}
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_boilerplate_lines_go_per_site(spark):
    pages = [(i, "a", f"<nav>Menu</nav><p>Own <b>line</b> {i}</p><script>x</script>") for i in range(10)] + [(20, "b", "<p>Menu</p>"), (21, None, None)]
    table = spark.createDataFrame(pages, "page_id int, host string, html string")
    got = {r.page_id: r for r in drop_boilerplate(table, F.col("host"), html_lines(F.col("html"))).collect()}
    assert got[3].text == "Own line 3" and got[3].n_dropped == 1 and got[20].text == "Menu" and got[21].text == "" and len(got) == 12


def test_boilerplate_goes_from_small_and_varied_sites(spark):
    pages = [(i, "small", f"<p>Own {i}</p><p>Footer</p>") for i in range(2)]
    pages += [(i, "large", f"<p>Own {i}</p>" + "<p>One of several footers</p>" * (i % 8 == 0)) for i in range(10, 330)]
    pages += [(i, "twice", "<p>The same article</p>") for i in (400, 401)] + [(402, "twice", "<p>Another</p>")]
    table = spark.createDataFrame(pages, "page_id int, host string, html string")
    got = {r.page_id: r.text for r in drop_boilerplate(table, F.col("host"), html_lines(F.col("html"))).collect()}
    assert got == {i: f"Own {i}" for i in [0, 1, *range(10, 330)]} | {400: "The same article", 401: "The same article", 402: "Another"}


def test_versions_of_an_article_keep_their_sentences(spark):
    story = "<p>The council met on Monday.</p><p>It agreed on a new bridge over the river.</p><p>Works start soon.</p>"
    pages = [(i, "news", f"<p>Updated {i} May</p>{story}<p>All rights reserved</p>") for i in range(1, 4)]
    pages += [(i, "news", f"<p>Quite another story, number {i}</p><p>All rights reserved</p>") for i in range(4, 9)]
    got = {r.page_id: r for r in drop_boilerplate(spark.createDataFrame(pages, "page_id int, host string, html string"), F.col("host"), html_lines(F.col("html"))).collect()}
    assert {r.n_dropped for r in got.values()} == {1} and len(got) == 8
    assert got[2].text == "Updated 2 May\nThe council met on Monday.\nIt agreed on a new bridge over the river.\nWorks start soon."


def test_repetitive_texts_match_without_all_pairs_in_memory():
    def longest(text, item):
        """(place in the item, in the text, words) of all matches that can't begin earlier."""
        found = []
        for i in range(len(item)):
            for k in range(len(text)):
                n = 0
                while i + n < len(item) and k + n < len(text) and item[i + n] == text[k + n]:
                    n += 1
                if n >= min(10, len(item)) and not (i and k and item[i - 1] == text[k - 1]):
                    found.append((i, k, n))
        return sorted(found)

    rng = random.Random(3)
    texts = [["go"] * 40, ["go"] * 25 + ["stop"] + ["go"] * 15, rng.choices(["go", "stop"], weights=[9, 1], k=300), ["x", "go", "stop"]]
    items = [["go"] * 12, ["stop", *["go"] * 30, "stop"], rng.choices(["go", "stop"], weights=[9, 1], k=60), ["go", "stop"]]
    block = read_items([str(i) for i in range(len(items))], [" ".join(w) for w in items], 10)
    (found,) = (part.field("matches").to_pylist() for part in matches_in(pa.array([" ".join(t) for t in texts]), [block]))
    for text, matches in zip(texts, found):
        for i, item in enumerate(items):
            assert sorted((m["item_word"], m["doc_word"], m["n_words"]) for m in matches if m["item_id"] == str(i)) == longest(text, item)

    # As many pairs of equal windows as words in the text times words in the item.
    block = read_items(["much"], ["go " * 1000], 10)
    tracemalloc.start()
    parts = list(matches_in(pa.array(["go " * 200_000]), [block]))
    assert tracemalloc.get_traced_memory()[1] < 600e6
    tracemalloc.stop()
    assert sum(p.field("n_hit")[0].as_py() for p in parts) == 200_000


def test_mixture_reaches_weights_and_respects_supply(spark):
    rows = [(i, "web", "en", 10) for i in range(600)] + [(i, "web", "de", 10) for i in range(600, 610)] + [(i, "book", "en", 10) for i in range(610, 1000)] + [(1000, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, kind string, lang string, size int")
    weights = {"kind": {"web": 0.5, "book": 0.5}, "lang": {"en": 0.5, "de": 0.5}}
    got = mix(table, ["kind", "lang"], weights, F.col("size"), budget=8_000, max_epochs=2, other=1e-6).collect()
    used = collections.Counter()
    for r in got:
        used[r.kind, r.lang] += (r.size or 0) * r.copies
    # German web texts supply 200 tokens at most; English web texts, their siblings, make up for the rest.
    assert len(got) == len(rows) and used["web", "de"] == 200 and abs(used["web", "en"] - 3_800) <= 10 and abs(used["book", "en"] - 4_000) <= 10


def test_shards_are_even_and_mixed(docs):
    rows = shard(docs, 4).collect()
    by_shard = collections.defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    sizes = [len(v) for v in by_shard.values()]
    assert len(rows) == docs.count() and len(sizes) == 4 and max(sizes) - min(sizes) <= 1
    for part in by_shard.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    for source in ("src0", "src1", "src2"):
        counts = [sum(r.source == source for r in part) for part in by_shard.values()]
        assert max(counts) - min(counts) <= 2
    assert shard(docs.limit(0), 4).count() == 0


def test_texts_that_differ_in_the_middle_are_not_brought_together():
    """Invented form letters of one length, whose beginning, middle and end are equal."""
    letters = [f"{'a' * 40}{i:08d}{'b' * 200}" for i in range(50)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(letters * 2)], names=["id", "text"])
    (named,) = _name_batches(iter([batch]))
    assert len(set(named["key"].drop_null().to_pylist())) == 50
    assert named["unit"].to_pylist() == [*range(50)] * 2
