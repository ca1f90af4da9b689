"""Skill features of postings, from a small vocabulary."""

from pyspark.sql import functions as F

from hirescope.operators.skills import add_skill_features, search_text, skill_terms_present, vocabulary_from_df

TERMS = [
    ("java", "java", "language", 1, ["java", "backend"]),
    ("spring", "spring", "framework", 2, ["backend"]),
    ("spring boot", "spring boot", "framework", 1, ["backend"]),
    ("node.js", "node.js", "framework", 3, ["js_ts"]),
    ("nodejs", "node.js", "framework", 3, ["js_ts"]),
    ("dam may", "cloud", "cloud", None, ["cloud"]),
]


def test_skills_of_postings(spark):
    vocab = vocabulary_from_df(spark.createDataFrame(TERMS, "alias string, term string, kind string, priority int, flag_groups array<string>"))
    texts = [
        (1, "Java Dev", "Spring Boot", "IELTS 6.0"),
        (2, "JavaScript", "NodeJS, Node.js", None),
        (3, None, None, "Điện toán đám mây"),
        (4, None, None, None),
    ]
    rows = add_skill_features(spark.createDataFrame(texts, "id int, job_title string, tech_stack string, job_description string"), vocab)
    got = [
        (r.skills_extracted, r.has_java, r.has_cloud, r.main_language, r.main_framework, r.requires_english, r.skill_domain)
        for r in rows.orderBy("id").collect()
    ]
    assert got == [
        (["java", "spring", "spring boot"], 1, 0, "java", "spring boot", 1, "Backend"),
        (["node.js"], 0, 0, None, "node.js", 0, "General"),
        (["cloud"], 0, 1, None, None, 0, "Cloud/DevOps"),
        ([], 0, 0, None, None, 0, "General"),
    ]


def test_search_text_keeps_signs_of_skill_names_and_drops_accents(spark):
    text = "Kỹ sư  C++/C#,\u00a0(.NET) Trie\u0302\u0323n khai CI/CD – Node.js!"
    found = spark.createDataFrame([(text,)], "t string").select(search_text(F.col("t"))).first()[0]
    assert found == "ky su c++/c# .net trien khai ci/cd node.js "


def test_skills_of_one_word_need_no_pattern_each(spark):
    schema = "alias string, term string, kind string, priority int, flag_groups array<string>"
    text = spark.createDataFrame([("word7 word70 c++ word3.js aword5 data word8",)], "t string")

    def found(n_words):
        terms = [(f"word{i}", f"term{i}", "tool", None, ["data"]) for i in range(n_words)] + [("c++", "c++", "language", 1, ["backend"]), ("data word8", "pair", "tool", None, [])]
        return text.select(skill_terms_present(F.col("t"), vocabulary_from_df(spark.createDataFrame(terms, schema))).alias("terms"))

    assert found(50).first().terms == ["c++", "pair", "term3", "term7", "term8"]
    patterns = [found(n)._jdf.queryExecution().analyzed().toString().lower().count("rlike") for n in (1, 50)]
    assert patterns[0] == patterns[1] > 0
