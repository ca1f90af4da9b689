"""Training shards that each hold the same mixture of sources.

Every source's rows are shuffled and ranked; a row's rank as a fraction of its
source's size says where in the whole data set it belongs.  Sorted by that
fraction, any stretch of rows has the sources in their overall proportions, so
the order only needs to be cut into equal shards.

Only ids and sources are ranked; the rows themselves are moved once, to meet their places.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.running import draw, pieces_for, running_total


def shard(docs: DataFrame, n_shards: int, source_col: str = "source", id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place within the shard, from 0 without gaps) to every row.

    Shards differ by one row at most; with fewer rows than shards some stay empty.
    Rows with a null source count as one more source together with those whose
    source is empty.  Repeated rows are placed independently.  Existing columns
    named ``shard`` or ``slot`` are replaced.
    """
    rows = docs.count()
    n_pieces = pieces_for(rows)
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    source = F.coalesce(docs[source_col].cast("string"), F.lit(""))
    held = docs.select(F.struct(*(docs[c] for c in columns)).alias("row"), source.alias("source"), docs[id_col].alias("id"))
    # Rows with equal keys are numbered, so that each gets one place.
    keyed = held.withColumns({"key": F.xxhash64("row"), "draw": draw(seed, "source", "id")})
    same = Window.partitionBy("key").orderBy("id", "source")
    narrow = keyed.select("key", "source", "draw", "id").withColumn("copy", F.row_number().over(same))
    ranked = running_total(narrow, ["source"], "draw", ["draw", "id", "key", "copy"], 1, n_pieces)
    placed = ranked.select("key", "copy", "source", "draw", "id", ((F.col("before") + 0.5) / F.col("total")).alias("fraction"))
    merged = running_total(placed, [], "fraction", ["fraction", "source", "draw", "id", "key", "copy"], 1, n_pieces)
    number = F.expr(f"before * {n_shards} div {max(rows, 1)}")
    first = F.expr(f"(shard * {max(rows, 1)} + {n_shards - 1}) div {n_shards}")
    places = merged.withColumn("shard", number).select("key", "copy", F.col("shard").cast("int").alias("shard"), (F.col("before") - first).alias("slot"))
    # Joined on the key alone, by which the rows are already dealt out for their numbers.
    whole = keyed.select("row", "key", "id", "source").withColumn("n", F.row_number().over(same))
    return whole.join(places.hint("merge"), "key").where(F.col("n") - F.col("copy") == 0).select("row.*", "shard", "slot")
