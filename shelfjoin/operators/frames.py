"""Frame-level helpers: dense row ids, positional slices, projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

_LOW_BITS = (1 << 33) - 1


def with_serial_id(df: DataFrame, id_col: str = "id", order: list[Column] | None = None,
                   total_col: str | None = None) -> DataFrame:
    """Add dense ids 1..n without moving all rows through one task.

    With ``order`` the ids follow that order (a range-partitioned sort);
    without it any assignment is allowed and no sort runs.  The frame is
    checkpointed so the counting pass and the numbering pass see the same
    partitions, then each row gets its partition's offset plus its position
    in the partition.  Only one count per partition is combined, in a tiny
    frame that is broadcast back (its size is the number of partitions).
    ``total_col`` also adds the row count n to every row.
    """
    base = df.orderBy(*order) if order else df
    base = materialize(base).withColumns({
        "__pid": F.spark_partition_id(),
        "__pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)),
    })
    counts = base.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"))
    running = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__cnt").over(running), F.lit(0)))
    if total_col:
        offsets = offsets.withColumn(total_col, F.sum("__cnt").over(Window.partitionBy()))
    out = base.join(F.broadcast(offsets.drop("__cnt")), "__pid")
    out = out.withColumn(id_col, (F.col("__off") + F.col("__pos") + 1).cast("bigint"))
    return out.drop("__pid", "__pos", "__off")


def with_grouped_serial_id(df: DataFrame, group: Column, id_col: str = "id") -> DataFrame:
    """Dense ids 1..n that follow the order of ``group``; any order within a group.

    No global sort: rows are sorted by group inside their own partition,
    checkpointed, and numbered from offsets over a table with one row per
    (group, partition), which is broadcast back.
    """
    base = materialize(df.withColumn("__g", group).sortWithinPartitions("__g"))
    base = base.withColumns({
        "__pid": F.spark_partition_id(),
        "__pos": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)),
    })
    counts = base.groupBy("__g", "__pid").agg(F.count(F.lit(1)).alias("__cnt"), F.min("__pos").alias("__first"))
    running = Window.orderBy("__g", "__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__off", F.coalesce(F.sum("__cnt").over(running), F.lit(0))).drop("__cnt")
    out = base.join(F.broadcast(offsets), ["__g", "__pid"])
    out = out.withColumn(id_col, (F.col("__off") + F.col("__pos") - F.col("__first") + 1).cast("bigint"))
    return out.drop("__g", "__pid", "__pos", "__off", "__first")


def row_slice(df: DataFrame, order: list[Column], start: int, stop: int) -> DataFrame:
    """Rows at positions ``start`` to ``stop`` (from 1, inclusive) under ``order``.

    A top-k with offset: each task keeps only its first ``stop`` rows.
    """
    return df.orderBy(*order).offset(start - 1).limit(stop - start + 1)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column (``''`` is a value)."""
    return df.dropna(how="any")


def lookup(df: DataFrame, column: str, value: str) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; pushed to the Parquet scan."""
    return df.where(F.col(column) == F.lit(value))


def project_to(df: DataFrame, columns: dict[str, str], mapping: dict[str, str] | None = None) -> DataFrame:
    """Select ``columns`` (name -> SQL type) from ``df``, renaming by ``mapping``.

    Columns absent from ``df`` are filled with typed NULLs.
    """
    mapping = mapping or {}
    present = set(df.columns)
    out = []
    for name, dtype in columns.items():
        source = mapping.get(name, name)
        out.append((F.col(source) if source in present else F.lit(None)).cast(dtype).alias(name))
    return df.select(*out)


def concat_parts(*parts: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become NULL."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
