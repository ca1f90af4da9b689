import unicodedata

from pyspark.sql import functions as F

from hirescope.functions import text as T


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_slug_examples(spark):
    assert _one(spark, T.slug, "C#/.NET Dev") == "c net dev"
    assert _one(spark, T.slug, "Hồ Chí Minh") == "ho chi minh"
    assert _one(spark, T.slug, "Đà Nẵng") == "da nang"
    assert _one(spark, T.slug, None) == ""


def test_slug_ignores_case_accents_and_form(spark):
    composed = "Trưởng Phòng  Kỹ thuật"
    decomposed = unicodedata.normalize("NFD", composed)
    a = _one(spark, T.slug, composed)
    assert a == _one(spark, T.slug, decomposed) == _one(spark, T.slug, composed.upper())
    assert _one(spark, T.slug, a) == a


def test_normalize_whitespace_markers_and_nfc(spark):
    assert _one(spark, T.normalize, "  Senior  Java\n\tDev ") == "Senior Java Dev"
    for marker in ["N/A", " NA ", "null", "None", "nan", "", "   "]:
        assert _one(spark, T.normalize, marker) is None
    nfd = unicodedata.normalize("NFD", "Hà Nội")
    out = _one(spark, T.normalize, nfd)
    assert out == "Hà Nội" and unicodedata.is_normalized("NFC", out)
    assert _one(spark, T.normalize, out) == out


def test_both_ways_to_slugs_agree_on_every_character(spark):
    codes = [c for c in [*range(1, 0x10000), 0x1D167, 0x1D400, 0x1F600, 0x10FFFF] if not 0xD800 <= c < 0xE000]
    rows = [("".join(f"x{chr(c)}Y {chr(c)} " for c in codes[at : at + 500]),) for at in range(0, len(codes), 500)]
    texts = spark.createDataFrame([*rows, (None,), (" ",)], "value string")
    both = texts.select(T.normalize_with_slug(F.col("value")).alias("long")).select("long.*")
    assert both.where(~F.col("slug").eqNullSafe(T.slug(F.col("text")))).collect() == []
