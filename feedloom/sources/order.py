"""Table order without a global sort.

A row's position in a table is the number of rows stored before it: rows of
earlier files (files ordered by path) plus its row index inside its own file.
Only one small row per file goes into the offset table, so this scales with
the number of files, not rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import shared_dir

# Rows per block when running values are computed along the table order.
BLOCK_ROWS = 1 << 20


def file_offsets(df: DataFrame) -> DataFrame:
    """``_file, _offset``: rows stored in files that sort before each file."""
    files = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("_file", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))


def with_positions(df: DataFrame, name: str = "position") -> DataFrame:
    """Add the 0-based table position of each row (needs ``_file``, ``_row``)."""
    return (
        df.join(file_offsets(df), "_file")
        .withColumn(name, F.col("_offset") + F.col("_row"))
        .drop("_offset")
    )


def running_max_before(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the largest ``value`` among rows stored before each row.

    Rows are cut into blocks of consecutive rows; the maximum of all earlier
    blocks comes from a one-row-per-block table and the rest from a window
    inside the block, so no task holds more than one block.
    """
    blocked = df.withColumn("_block", F.floor(F.col("_row") / BLOCK_ROWS))
    blocks = blocked.groupBy("_file", "_block").agg(F.max(value).alias("_bmax"))
    earlier = Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select("_file", "_block", F.max("_bmax").over(earlier).alias("_prior"))
    inside = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocked.join(prior, ["_file", "_block"])
        .withColumn(name, F.greatest(F.col("_prior"), F.max(value).over(inside)))
        .drop("_block", "_prior")
    )


def sorted_positions(df: DataFrame, order, name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in a total order, without a
    single-partition window.

    The rows are range-partitioned and sorted; each sorted partition counts its
    rows, a one-row-per-partition table turns counts into offsets, and a row's
    position is its partition's offset plus its place inside the partition.
    The order must be total (ties fully broken) for positions to be stable.
    """
    # The sorted rows are checkpointed with their partition and row ids, so the
    # count per partition and the numbering below read the same fixed values;
    # two separate reads of the sort could be split into partitions
    # differently by adaptive execution.
    shared_dir(df.sparkSession)
    ordered = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_mid") - F.col("_first") + 1)
        .drop("_pid", "_mid", "_first", "_offset")
    )


def ranked_within(df: DataFrame, groups, order, name: str = "rank") -> DataFrame:
    """Add a 1-based rank inside each group, for groups of any size.

    A window partitioned by a hot group would sort that whole group in one
    task; instead rows get positions in one global order (groups first), and
    a group's rank is its position minus the group's first position.
    """
    placed = sorted_positions(df, [F.col(g) for g in groups] + list(order), "_gpos")
    starts = placed.groupBy(*groups).agg(F.min("_gpos").alias("_start"))
    return (
        placed.join(starts, groups)
        .withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("int"))
        .drop("_gpos", "_start")
    )
