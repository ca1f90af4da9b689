"""Landing crawl lines: one raw row per (source_file, line_no), tagged with the
board and crawl time taken from the file name, numbered in input order.

The input order (file name by byte order, then line number) is what keep-first
rules downstream rely on.  ``row_seq`` is computed without sorting the lines
globally: they are cut into blocks of at most ``block_lines`` line numbers per
file, and a block's offset is the size of the blocks before it.  Those sizes are
summed within ranges of blocks and over the ranges, so no task holds more than
one block of lines or one range of the block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions.text import null_if_marker
from hirescope.session import checkpoint_root

# The fifteen raw text columns of a landed posting line, in landed order.
POSTING_TEXT_COLUMNS = [
    "job_title",
    "tech_stack",
    "experience_years",
    "location",
    "company_name",
    "company_type",
    "company_industry",
    "remote_option",
    "salary_min",
    "salary_max",
    "currency",
    "posted_date",
    "deadline",
    "job_description",
    "level",
]

# Board names recognised in file names, in the order they are tried.
KNOWN_BOARDS = ["itviec", "topcv", "topdev"]

BLOCK_LINES = 1 << 16


def file_stem(name: Column) -> Column:
    """File name without folders and without its last suffix."""
    base = F.regexp_extract(name, r"([^/\\]*)$", 1)
    return F.regexp_replace(base, r"(?<=.)\.[^.]*$", "")


def board_from_stem(stem: Column) -> Column:
    """First known board contained in the lower-cased stem, else the stem."""
    low = F.lower(stem)
    expr = None
    for board in KNOWN_BOARDS:
        cond = low.contains(board)
        expr = F.when(cond, F.lit(board)) if expr is None else expr.when(cond, F.lit(board))
    return expr.otherwise(low)


def crawl_time_from_stem(stem: Column) -> Column:
    """First ``yyyyMMdd_HHmmss`` in the stem as a time stamp; null if absent or invalid."""
    pat = r"(\d{4})(\d{2})(\d{2})_(\d{2})(\d{2})(\d{2})"
    parts = [F.regexp_extract(stem, pat, i) for i in range(1, 7)]
    has = stem.rlike(pat)
    ts = F.try_make_timestamp_ntz(*[p.cast("int") for p in parts[:5]], parts[5].cast("decimal(16,6)"))
    return F.when(has, ts)


def _line_texts(raw: DataFrame) -> DataFrame:
    present = set(raw.columns)
    text = [F.col(c) if c in present else F.lit(None).cast("string").alias(c) for c in POSTING_TEXT_COLUMNS]
    return raw.select("source_file", F.col("line_no").cast("bigint").alias("line_no"), *text)


def _tagged(lines: DataFrame) -> DataFrame:
    stem = file_stem(F.col("source_file"))
    return lines.select(
        "source_file",
        "line_no",
        board_from_stem(stem).alias("source"),
        crawl_time_from_stem(stem).alias("crawl_date"),
        *[null_if_marker(F.col(c)).alias(c) for c in POSTING_TEXT_COLUMNS],
    )


def distinct_lines(raw: DataFrame) -> DataFrame:
    """Each landed line once, tagged with its board and crawl time.

    Columns: source_file, line_no, source, crawl_date and the fifteen text columns
    with null-like text turned into null; a text column that ``raw`` lacks is null.
    A query that selects few of them reads only those from the files.
    """
    return _tagged(_line_texts(raw).dropDuplicates(["source_file", "line_no"]))


def repeated_lines(raw: DataFrame) -> DataFrame:
    """As :func:`distinct_lines`, but a line that was landed twice comes twice, so no line is moved."""
    return _tagged(_line_texts(raw))


def block_offsets(lines: DataFrame) -> DataFrame:
    """(source_file, _blk, _off): how many lines come before each block.

    The block table is written once, as its ranges must be the same for both sums."""
    checkpoint_root(lines.sparkSession)
    sizes = lines.groupBy("source_file", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    ranged = sizes.repartitionByRange("source_file", "_blk").withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(F.sum("_n").alias("_n")).select("_range", F.sum("_n").over(earlier).alias("_ahead"))
    within = Window.partitionBy("_range").orderBy("source_file", "_blk").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0)
    return (
        ranged.withColumn("_before", F.sum("_n").over(within))
        .join(ranges, "_range")
        .select("source_file", "_blk", (F.coalesce("_ahead", zero) + F.coalesce("_before", zero)).alias("_off"))
    )


def number_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Add ``row_seq``, the rank of a line by (source_file, line_no) from 1."""
    blocks = lines.withColumn("_blk", F.floor(F.col("line_no") / F.lit(block_lines)))
    place = F.row_number().over(Window.partitionBy("source_file", "_blk").orderBy("line_no"))
    return (
        blocks.withColumn("_place", place)
        .join(block_offsets(blocks), ["source_file", "_blk"])
        .select("source_file", "line_no", (F.col("_off") + F.col("_place")).cast("bigint").alias("row_seq"), *lines.columns[2:])
    )


def land_lines(raw: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """The landed raw table: :func:`distinct_lines` with ``row_seq``."""
    return number_lines(distinct_lines(raw), block_lines)
