"""Text expressions shared by every posting job.

Normalised text is: null-like markers to null, Unicode NFC, every run of white
space to one space, trimmed, empty to null.  A slug is the accent-free,
lower-case key used for matching: lower-case, compatibility decomposition with
combining marks dropped, ``đ`` to ``d``, runs of anything but ``a-z0-9`` to one
space, trimmed.

Spark has no Unicode normaliser, so text is normalised in one Arrow UDF,
which also settles white space: on long descriptions that is several times faster
than regular expressions, and Spark computes it once however often it is used.
Accent folding for slugs of short texts stays in the JVM: a ``translate`` table generated
once from ``unicodedata`` maps every precomposed letter to its base letter and deletes
any combining marks left by decomposed input.  Descriptions are long, so their slugs are
made from the same table while they are normalised.
"""

from __future__ import annotations

import string
import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType, StructField, StructType

# Text that landed CSV files use for a missing value (compared after trimming).
NULL_MARKERS = ["", "N/A", "NA", "null", "None", "nan"]

# Unicode white space as Python's str.split understands it, in Java regex form.
WS_CLASS = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
WS_RUN = WS_CLASS + "+"

# What slugs keep.  Java looks up single characters of a class in one table, but tries ranges one by one.
KEY_CHARACTERS = string.ascii_lowercase + string.digits


@pandas_udf(StringType())
def _nfc(values: pd.Series) -> pd.Series:
    def one(v):
        if v is None or (isinstance(v, float) and v != v):
            return None
        return unicodedata.normalize("NFC", v)

    return values.map(one)


def nfc(col: Column) -> Column:
    """Unicode NFC composition; the Python worker gets null in place of ASCII-only values."""
    return F.coalesce(_nfc(F.when(col.rlike(r"[^\x00-\x7F]"), col)), col)


def null_if_marker(col: Column) -> Column:
    """Null for null-like text (after trimming white space)."""
    marker = rf"\A{WS_CLASS}*(?:{'|'.join(NULL_MARKERS)}){WS_CLASS}*\z"
    return F.when(~col.rlike(marker), col)


def collapse_ws(col: Column) -> Column:
    """Runs of white space to one space, trimmed, empty to null."""
    return F.nullif(F.trim(F.regexp_replace(col, WS_RUN, " ")), F.lit(""))


#: Texts that are Python strings at a time; a batch may hold thousands of long ones.
_AT_ONCE = 256


def _normal(text: str | None) -> str | None:
    if text is None:
        return None
    text = " ".join(unicodedata.normalize("NFC", text).split())
    return None if text in NULL_MARKERS else text


@F.arrow_udf(StringType())
def _normalized(texts: pa.Array) -> pa.Array:
    parts = [pa.array([_normal(t) for t in texts.slice(at, _AT_ONCE).to_pylist()], texts.type) for at in range(0, len(texts), _AT_ONCE)]
    return pa.concat_arrays(parts) if parts else texts


def normalize(col: Column) -> Column:
    """Normalised free text: null markers to null, NFC, white space collapsed."""
    return _normalized(col)


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("slug", StringType())]))
def _normalized_with_slug(texts: pa.Array) -> pa.Array:
    parts = []
    for at in range(0, len(texts), _AT_ONCE):
        normal = [_normal(t) for t in texts.slice(at, _AT_ONCE).to_pylist()]
        slugs = [_slug(t) for t in normal]
        parts.append(pa.StructArray.from_arrays([pa.array(normal, pa.string()), pa.array(slugs, pa.string())], ["text", "slug"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct({"text": pa.string(), "slug": pa.string()}))


def normalize_with_slug(col: Column) -> Column:
    """``text`` as by :func:`normalize` and its ``slug`` as by :func:`slug`, for long texts: one pass gives both."""
    return _normalized_with_slug(col)


def normalize_composed(col: Column) -> Column:
    """As :func:`normalize` for a column that is already NFC."""
    return collapse_ws(null_if_marker(col))


@lru_cache(maxsize=1)
def _fold_table() -> tuple[str, str]:
    """(from, to) strings mapping single characters to their accent-free form.

    Covers every BMP character whose compatibility decomposition, with
    combining marks removed and lower-cased, is one ASCII letter or digit.
    Combining marks come last and have no counterpart, so that ``translate`` drops them.
    """
    src, dst = [], []
    for cp in range(0x80, 0x10000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if ch.lower() != ch and len(ch.lower()) == 1:
            # upper-case letters are lowered before folding
            continue
        decomposed = unicodedata.normalize("NFKD", ch)
        base = "".join(c for c in decomposed if not unicodedata.combining(c)).lower()
        if len(base) == 1 and base.isascii() and base.isalnum() and base != ch:
            src.append(ch)
            dst.append(base)
    src.append("đ")  # đ
    dst.append("d")
    marks = [c for c in map(chr, range(0x300, sys.maxunicode + 1)) if unicodedata.category(c)[0] == "M"]
    return "".join(src + marks), "".join(dst)


@lru_cache(maxsize=1)
def _slug_bytes() -> np.ndarray:
    """What each character of a text is in its slug: a letter or digit, a blank, or nothing (0)."""
    src, dst = _fold_table()
    fold = dict.fromkeys(src, "") | dict(zip(src, dst))
    table = np.full(sys.maxunicode + 1, ord(" "), np.uint8)
    table[[ord(c) for c in src[len(dst):]]] = 0
    for cp in range(0x10000):
        found = "".join(fold.get(c, c) for c in chr(cp).lower())
        if found and found in KEY_CHARACTERS:
            table[cp] = ord(found)
    return table


def _slug(text: str | None) -> str:
    if text is None:
        return ""
    found = _slug_bytes()[np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    return b" ".join(found[found > 0].tobytes().split()).decode()


def fold_accents(lowered: Column) -> Column:
    """Drop accents from lower-cased text (composed or decomposed)."""
    src, dst = _fold_table()
    return F.translate(lowered, src, dst)


def slug(col: Column) -> Column:
    """Accent-free lower-case key; null gives the empty string."""
    folded = fold_accents(F.lower(col))
    return F.coalesce(F.trim(F.regexp_replace(folded, f"[^{KEY_CHARACTERS}]+", " ")), F.lit(""))


def title_case_words(col: Column) -> Column:
    """Each space-separated word with its first letter upper, the rest lower."""
    return F.array_join(
        F.transform(
            F.split(col, " "),
            lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ),
        " ",
    )
