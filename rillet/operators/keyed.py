"""Keyed cells: counts laid out as `row_key, family, qualifier, value` cells,
the versioned cell dump read back, and merges of new counts into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.orders import ORDER_FIELDS

FAMILY = "cf"
WORDS = "words"
COUNTS = "counts"

CELL_KEY = ["row_key", "family", "qualifier"]


def to_cells(counts: DataFrame, key_col: str = "word", count_col: str = "count", family: str = FAMILY) -> DataFrame:
    """Two cells per non-null, non-empty key: `words` holds the key and
    `counts` the count as decimal text."""
    rows = counts.where(F.col(key_col).isNotNull() & (F.col(key_col) != "")).select(
        F.col(key_col).alias("row_key"),
        F.col(key_col).alias(WORDS),
        F.col(count_col).cast("string").alias(COUNTS),
    )
    return rows.unpivot("row_key", [WORDS, COUNTS], "qualifier", "value").select(
        "row_key", F.lit(family).alias("family"), "qualifier", "value"
    )


def cells_as_table(cells: DataFrame) -> DataFrame:
    """Cells pivoted back to one row per key: `row_key, words, counts`."""
    return cells.where(F.col("family") == FAMILY).groupBy("row_key").agg(
        F.max(F.when(F.col("qualifier") == WORDS, F.col("value"))).alias(WORDS),
        F.max(F.when(F.col("qualifier") == COUNTS, F.col("value"))).alias(COUNTS),
    )


def latest_cells(versions: DataFrame) -> DataFrame:
    """Newest version of every cell of a versioned cell dump.

    `cell_ts` is the newest stamp; `value` the value written with it, the
    greatest in byte order when several differ (`conflict` is then true);
    `versions` counts distinct stamps.
    """
    # Each step is a hash aggregation with map-side combining, so a cell
    # with very many stored rows is reduced before any shuffle.
    per_ts = (
        versions.select(*CELL_KEY, "cell_ts", "value")
        .distinct()
        .groupBy(*CELL_KEY, "cell_ts")
        .agg(F.max("value").alias("_v"), F.count(F.lit(1)).alias("_nv"))
    )
    return per_ts.groupBy(*CELL_KEY).agg(
        F.max(F.struct("cell_ts", "_v", "_nv")).alias("_top"), F.count(F.lit(1)).alias("versions")
    ).select(
        *CELL_KEY,
        F.col("_top.cell_ts").alias("cell_ts"),
        F.col("_top._v").alias("value"),
        (F.col("_top._nv") > 1).alias("conflict"),
        F.col("versions").cast("long"),
    )


def cells_to_counts(latest: DataFrame) -> DataFrame:
    """One row per key with a `words` or `counts` cell in family `cf`:
    `row_key, words, counts_text, count`; count is the text read as a
    base-ten integer when it is ASCII digits only, else NULL."""
    t = cells_as_table(latest.where(F.col("qualifier").isin(WORDS, COUNTS)))
    text = F.col(COUNTS)
    return t.select(
        "row_key",
        WORDS,
        text.alias("counts_text"),
        F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long")).alias("count"),
    )


def repair_reset_counts(cells: DataFrame) -> DataFrame:
    """True totals where a restarted counter began again and overwrote the
    stored count: `row_key, resets, stored, total`.

    A reset is a version of a key's count that is smaller than the version
    before it; `total` adds each count lost that way to the newest one. Counts
    other than 1 to 10 ASCII digits are ignored, and of several with one
    version stamp the largest holds. Versions are compared within a day first
    and then from day to day, so a key with very many is spread over tasks.
    """
    counts = cells.where((F.col("family") == FAMILY) & (F.col("qualifier") == COUNTS) & F.col("value").rlike(r"^[0-9]{1,10}\z"))
    versions = (
        counts.groupBy("row_key", "cell_ts")
        .agg(F.max(F.col("value").try_cast("long")).alias("n"))
        .withColumn("day", F.floor(F.unix_seconds("cell_ts") / 86400))
    )
    before = F.lag("n").over(Window.partitionBy("row_key", "day").orderBy("cell_ts"))
    days = (
        versions.withColumn("lost", F.when(before > F.col("n"), before))
        .groupBy("row_key", "day")
        .agg(
            F.count("lost").alias("resets"),
            F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"),
            F.min_by("n", "cell_ts").alias("first"),
            F.max_by("n", "cell_ts").alias("last"),
        )
    )
    before = F.lag("last").over(Window.partitionBy("row_key").orderBy("day"))
    crossed = days.withColumn("crossed", F.when(before > F.col("first"), before))
    stored = F.max_by("last", "day")
    return crossed.groupBy("row_key").agg(
        (F.sum("resets") + F.count("crossed")).alias("resets"),
        stored.alias("stored"),
        (stored + F.sum("lost") + F.coalesce(F.sum("crossed"), F.lit(0))).alias("total"),
    )


def merge_cells(stored: DataFrame, writes: DataFrame) -> DataFrame:
    """Stored cells with every written cell replacing the one at the same
    (row_key, family, qualifier); untouched cells are kept as they are."""
    keep = stored.select(*CELL_KEY, "value").join(writes.select(*CELL_KEY), CELL_KEY, "left_anti")
    return keep.unionByName(writes.select(*CELL_KEY, "value"))


def increment_counts(stored_counts: DataFrame, added_counts: DataFrame) -> DataFrame:
    """Stored totals plus new counts per key: `row_key, stored, added, total`.

    `stored_counts` is `row_key, count` (NULL counts as 0); `added_counts`
    is `word, count` over non-null, non-empty keys.
    """
    s = stored_counts.select("row_key", F.coalesce(F.col("count"), F.lit(0)).alias("stored"))
    a = added_counts.where(F.col("word").isNotNull() & (F.col("word") != "")).select(
        F.col("word").alias("row_key"), F.col("count").alias("added")
    )
    return s.join(a, "row_key", "full_outer").select(
        "row_key",
        F.coalesce("stored", F.lit(0)).cast("long").alias("stored"),
        F.coalesce("added", F.lit(0)).cast("long").alias("added"),
        (F.coalesce("stored", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long").alias("total"),
    )


UPSERT_ORDER = ["msg_ts", "part_id", "msg_offset"]


def latest_by_key(orders: DataFrame, key_col: str = "id", order_cols: list[str] = UPSERT_ORDER) -> DataFrame:
    """The last write per key, writes ordered by `order_cols`: the whole row
    of that write. A partial `max_by` per task keeps hot keys cheap."""
    rest = [c for c in [*ORDER_FIELDS, "part_id", "msg_offset", "msg_ts"] if c != key_col and c in orders.columns]
    best = F.max_by(F.struct(*rest), F.struct(*order_cols))
    return orders.groupBy(key_col).agg(best.alias("_r")).select(key_col, *[F.col(f"_r.{c}").alias(c) for c in rest])
