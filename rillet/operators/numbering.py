"""Gapless numbering without a single-task sort.

A plain `row_number()` over an unpartitioned window, or over one hot key,
moves every row of that group into one task. Here rows are cut into blocks
whose keys rise with the sort order (for topic data: the partition and the
offset divided by a block size). Each block is counted, the counts are
turned into running bases over the small table of blocks, and every row gets
its base plus its position inside its block. The large rows are shuffled
once, by block, and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import written

# Offsets per block: bounds the rows any single window task must sort.
DEFAULT_BLOCK = 1 << 16

_BASE = "_rank_base"
_N = "_rank_n"


def offset_block(offset_col: str = "msg_offset", block: int = DEFAULT_BLOCK) -> Column:
    """Block number of an offset: rises with the offset."""
    return F.floor(F.col(offset_col) / F.lit(block)).cast("long")


def rank_in_blocks(
    df: DataFrame,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    out: str = "rank",
    distinct_on: Sequence[str] | None = None,
    cache: bool = True,
) -> DataFrame:
    """Add `out`: the 1-based position of each row within `group_cols`,
    sorted by `order_cols`.

    `block_cols` must be non-null and non-decreasing along `order_cols`
    within a group, and `order_cols` must break all ties. `group_cols` must be
    non-null. With `distinct_on`, rows equal in those columns (which must
    then be equal in every column, like copies of a message) are first
    reduced to one; the dedupe reuses the block shuffle.
    With two or more block columns the first is a coarse level (the topic
    partition, a day): block sizes are summed within each (group, coarse
    value) first, and only the per-coarse totals of a group meet in one
    window, so even a group with very many blocks never sorts them all in
    one task.
    """
    keys = [*group_cols, *block_cols]
    rows = df.repartition(*keys)
    if distinct_on:
        # Rows equal in `distinct_on` are whole-row copies: a hash distinct
        # on all columns reuses the block partitioning.
        rows = rows.distinct()
    # The rows feed both the block sizes and the numbering; writing them to the
    # shared folder reads and validates the input once instead of once per
    # branch. Callers that already hold `df` pass cache=False.
    if cache:
        rows = written(rows, "numbered-rows")
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(_N))
    bases = _block_bases(sizes, list(group_cols), list(block_cols))
    w_row = Window.partitionBy(*keys).orderBy(*order_cols)
    return (
        rows.join(bases, keys)
        .withColumn(out, (F.col(_BASE) + F.row_number().over(w_row)).cast("long"))
        .drop(_BASE)
    )


def _block_bases(sizes: DataFrame, group_cols: list[str], block_cols: list[str]) -> DataFrame:
    """Rows before each block within its group: `group, blocks, _rank_base`."""
    keys = [*group_cols, *block_cols]
    before = Window.unboundedPreceding
    coarse, fine = block_cols[0], block_cols[1:]
    if not fine:
        part = Window.partitionBy(*group_cols) if group_cols else Window
        w = part.orderBy(coarse).rowsBetween(before, -1)
        return sizes.select(*keys, F.coalesce(F.sum(_N).over(w), F.lit(0)).alias(_BASE))
    w_in = Window.partitionBy(*group_cols, coarse).orderBy(*fine).rowsBetween(before, -1)
    inner = sizes.select(*keys, F.coalesce(F.sum(_N).over(w_in), F.lit(0)).alias("_inner"))
    totals = sizes.groupBy(*group_cols, coarse).agg(F.sum(_N).alias("_total"))
    # One row per (group, coarse value). Without a group this is the only
    # window over the whole input: one row per topic partition.
    part = Window.partitionBy(*group_cols) if group_cols else Window
    w_out = part.orderBy(coarse).rowsBetween(before, -1)
    outer = totals.select(*group_cols, coarse, F.coalesce(F.sum("_total").over(w_out), F.lit(0)).alias("_outer"))
    return inner.join(outer, [*group_cols, coarse]).select(*keys, (F.col("_outer") + F.col("_inner")).alias(_BASE))


def number_rows(
    df: DataFrame,
    out: str = "seq",
    part_col: str = "part_id",
    offset_col: str = "msg_offset",
    block: int = DEFAULT_BLOCK,
    distinct: bool = True,
    cache: bool = True,
    n_rows: int | None = None,
) -> DataFrame:
    """Gapless 0-based position of each row in (partition, offset) order.

    Equals `row_number() over (order by part_id, msg_offset) - 1`, computed
    block-wise so the sort is spread over many tasks. With `distinct`, copies
    of a message (equal partition and offset) are numbered once. `n_rows` is
    the number of rows, where the caller knows it: no more than a block holds are
    numbered by one task, without the steps that chain blocks.
    """
    if n_rows is not None and n_rows <= block and not distinct:
        return df.withColumn(out, F.row_number().over(Window.orderBy(part_col, offset_col)).cast("long") - 1)
    blocked = df.withColumn("_blk", offset_block(offset_col, block))
    ranked = rank_in_blocks(
        blocked,
        [],
        [part_col, "_blk"],
        [part_col, offset_col],
        out=out,
        distinct_on=[part_col, offset_col] if distinct else None,
        cache=cache,
    )
    return ranked.withColumn(out, F.col(out) - 1).drop("_blk")


def running_count(
    df: DataFrame,
    key_col: str,
    out: str = "count",
    part_col: str = "part_id",
    offset_col: str = "msg_offset",
    block: int = DEFAULT_BLOCK,
    distinct: bool = True,
    cache: bool = True,
) -> DataFrame:
    """1-based occurrence number of each row among rows with the same key,
    in (partition, offset) order. A NULL key is a key of its own.

    Blocks are (key, partition, offset block), so a key that holds a large
    share of all rows is spread over many tasks instead of one.
    """
    blocked = df.withColumns(
        {
            "_knull": F.col(key_col).isNull(),
            "_k": F.coalesce(F.col(key_col), F.lit("")),
            "_blk": offset_block(offset_col, block),
        }
    )
    ranked = rank_in_blocks(
        blocked,
        ["_knull", "_k"],
        [part_col, "_blk"],
        [part_col, offset_col],
        out=out,
        distinct_on=[part_col, offset_col] if distinct else None,
        cache=cache,
    )
    return ranked.drop("_knull", "_k", "_blk")
