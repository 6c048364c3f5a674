"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 20_000


def group_key(column: str) -> Column:
    """``column`` as text that is never NULL, so that NULL joins as a group of its own."""
    text = F.col(column).cast("string")
    return F.when(text.isNull(), F.lit("null")).otherwise(F.concat(F.lit("="), text))


def written_start(df: DataFrame, group: str, name: str) -> DataFrame:
    """``df`` plus ``name``: how many rows of the same group were written earlier.

    ``df`` reads Parquet files of one write, whose numbered names and rows
    keep the order of the rows written. Blocks of each file are counted
    first, so a group holding most rows is shared by many tasks.
    """
    file, row = F.col("_metadata.file_name"), F.col("_metadata.row_index")
    number = F.coalesce(F.regexp_extract(file, "^part-([0-9]+)", 1).try_cast("bigint"), F.lit(0))
    keyed = df.withColumns({
        "_ws_group": group_key(group), "_ws_row": row,
        "_ws_block": F.struct(number.alias("number"), file.alias("file"), F.floor(row / ROWS_PER_BLOCK).alias("part")),
    })
    sums = keyed.groupBy("_ws_group", "_ws_block").agg(F.count(F.lit(1)).alias("_ws_sum"))
    earlier = Window.partitionBy("_ws_group").orderBy("_ws_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_ws_start", F.coalesce(F.sum("_ws_sum").over(earlier), F.lit(0))).drop("_ws_sum")
    inside = F.row_number().over(Window.partitionBy("_ws_group", "_ws_block").orderBy("_ws_row")) - 1
    placed = keyed.withColumn("_ws_inside", inside).join(starts, ["_ws_group", "_ws_block"])
    return placed.select(*[F.col(f"`{c}`") for c in df.columns if c != name], (F.col("_ws_start") + F.col("_ws_inside")).alias(name))


def running_start(df: DataFrame, group: str, order: list[str], value: str | None, name: str,
                  per_group: DataFrame | None = None, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``df`` plus ``name``: the sum of ``value`` over the rows of the same group that come earlier.

    Without ``value`` rows are counted. Within a group, rows stand in the
    order of a hash of the ``order`` columns, which is random but the same
    in every run. Each group is cut by that hash into blocks, so a group
    holding most rows is shared by many tasks; the sums of the blocks give
    each block its start. NULL is a group of its own. Rows equal in all of
    ``order`` may swap places.

    ``per_group`` may hold one row per group, under the name of the group
    column; its other columns are added to the rows.
    """
    blocks = max(1, math.ceil(df.count() / rows_per_block))
    amount = F.lit(1) if value is None else F.col(value)
    keyed = df.withColumns({
        "_rs_group": group_key(group), "_rs_hash": F.xxhash64(*order), "_rs_value": amount.cast("bigint"),
    }).withColumn("_rs_block", F.pmod("_rs_hash", F.lit(blocks)))
    sums = keyed.groupBy("_rs_group", "_rs_block").agg(F.sum("_rs_value").alias("_rs_sum"))
    earlier = Window.partitionBy("_rs_group").orderBy("_rs_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.withColumn("_rs_start", F.coalesce(F.sum("_rs_sum").over(earlier), F.lit(0))).drop("_rs_sum")
    added = []
    if per_group is not None:
        added = [c for c in per_group.columns if c != group]
        starts = starts.join(per_group.select(group_key(group).alias("_rs_group"), *added), "_rs_group")
    inside = (Window.partitionBy("_rs_group", "_rs_block").orderBy("_rs_hash", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = keyed.withColumn("_rs_inside", F.coalesce(F.sum("_rs_value").over(inside), F.lit(0)))
    kept = [c for c in df.columns if c not in (name, *added)]
    out = placed.select(*kept, "_rs_group", "_rs_block", "_rs_inside").join(starts, ["_rs_group", "_rs_block"])
    return out.select(*kept, *added, (F.col("_rs_start") + F.col("_rs_inside")).alias(name))
