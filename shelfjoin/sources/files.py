"""Sources and sinks: CSV, text lines, stage tables, halves and JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.frames import with_serial_id

# CSV dialect of the delivered files: comma separated, double quotes, a
# doubled quote inside quotes, cells never trimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Tokens pandas reads as missing by default.
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
             "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]


def save_stage(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a stage table: ``overwrite`` replaces it, ``append`` extends it."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header, no index column and untrimmed cells."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with a fixed schema; empty cells read as NULL.

    Quoted cells may hold newlines, so records are read whole.
    """
    df = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").schema(schema).csv(path)
    return df.select(*[
        F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """Read CSV with inferred column types; ``NaN``, ``NA`` and similar tokens become NULL."""
    raw = (spark.read.options(**CSV_OPTIONS).option("header", str(header).lower())
           .option("multiLine", "true").option("mode", "PERMISSIVE").csv(path))
    return infer_types(without_na(raw))


def _column(name: str) -> F.Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def without_na(df: DataFrame) -> DataFrame:
    """Text columns with the tokens for missing values as NULL."""
    return df.select(*[F.when(~_column(c).isin(NA_TOKENS), _column(c)).alias(c) for c in df.columns])


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each text column to bigint, double or boolean when every non-null value fits."""
    checks = []
    for c in df.columns:
        v = _column(c)
        checks += [
            F.bool_and(v.isNull() | v.try_cast("bigint").isNotNull()).alias(f"{c}\x00long"),
            F.bool_and(v.isNull() | v.try_cast("double").isNotNull()).alias(f"{c}\x00double"),
            F.bool_and(v.isNull() | F.lower(v).isin("true", "false")).alias(f"{c}\x00bool"),
        ]
    # One small row of per-column flags decides the schema.
    flags = df.agg(*checks).first().asDict() if checks else {}
    out = []
    for c in df.columns:
        if flags.get(f"{c}\x00long"):
            out.append(_column(c).try_cast("bigint").alias(c))
        elif flags.get(f"{c}\x00double"):
            out.append(_column(c).try_cast("double").alias(c))
        elif flags.get(f"{c}\x00bool"):
            out.append((F.lower(_column(c)) == "true").alias(c))
        else:
            out.append(_column(c))
    return df.select(*out)


def split_halves(df: DataFrame, order_col: str, dense: bool = False) -> DataFrame:
    """Add ``half``: 1 for the first floor(n/2) rows in ``order_col`` order, 2 for the rest.

    With ``dense`` the column already holds 1..n, so only the row count is needed.
    """
    if dense:
        n = df.count()
        return df.withColumn("half", F.when(F.col(order_col) <= n // 2, F.lit(1)).otherwise(F.lit(2)))
    numbered = with_serial_id(df, "_pos", order=[F.col(order_col)], total_col="_n")
    half = F.when(F.col("_pos") <= F.floor(F.col("_n") / 2), F.lit(1)).otherwise(F.lit(2))
    return numbered.withColumn("half", half.cast("int")).drop("_pos", "_n")


def write_halves_csv(df: DataFrame, out_dir: str) -> None:
    """Write half 1 and half 2 as separate CSV folders ``half=1`` and ``half=2`` with headers."""
    for h in (1, 2):
        write_csv(df.where(F.col("half") == h).drop("half"), f"{out_dir}/half={h}")


def write_halves_parquet(df: DataFrame, out_dir: str) -> None:
    """Write each half to its own Parquet folder ``half=1`` and ``half=2``."""
    for h in (1, 2):
        df.where(F.col("half") == h).drop("half").write.parquet(f"{out_dir}/half={h}")


def write_lines(lines: DataFrame, out_dir: str, partitions: int | None = None) -> None:
    """Write each file's lines, in ``line_no`` order, under ``out_dir/file=<name>/``.

    Lines are range-partitioned on ``(file, line_no)``, so a large file is
    written by several tasks as consecutive part files whose names sort in
    line order; read them back with :func:`read_numbered_lines` and
    ``per_folder=True``.  No file is ever written by one task alone.
    """
    ranged = (lines.repartitionByRange(partitions, "file", "line_no") if partitions
              else lines.repartitionByRange("file", "line_no"))
    (ranged.sortWithinPartitions("file", "line_no")
     .select("file", "line").write.partitionBy("file").option("lineSep", "\n").text(out_dir))


def read_numbered_lines(spark: SparkSession, path: str, per_folder: bool = False) -> DataFrame:
    """Read text files as ``(file_path, line_no, line)`` with line numbers from 1.

    Lines are numbered per file, or with ``per_folder`` per folder across its
    part files in the order of their numbers.  Large files are split across tasks; each
    split's rows are counted, the counts are summed in split order over a
    table with one row per split, and added back as offsets.
    """
    df = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("part_path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_mono"))
    group = F.regexp_replace("part_path", "/[^/]*$", "") if per_folder else F.col("part_path")
    df = df.withColumn("file_path", group)
    splits = df.groupBy("file_path", "part_path", "block").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = (Window.partitionBy("file_path").orderBy(
        F.regexp_extract("part_path", r"/part-(\d+)[^/]*$", 1).try_cast("bigint"), "part_path", "block")
              .rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.withColumn("_off", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    out = df.join(splits.drop("_cnt"), ["file_path", "part_path", "block"])
    return out.select("file_path", (F.col("_off") + F.col("_mono") - F.col("_first") + 1).alias("line_no"),
                      "line")


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
              num_partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a database table in ``num_partitions`` ranges of a numeric column."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=num_partitions, properties=properties or {})
