"""Data-quality profiles of a table, each one pass over the data.

Per-column statistics are computed from a long ``(column_name, value)``
form grouped by value, so exact distinct counts of many columns share one
shuffle; small per-column results are combined from the aggregated rows,
never from driver-side loops over data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import digit_mask, shape_mask
from ..session import materialize


def _struct_rows(df: DataFrame, structs: list[Column]) -> DataFrame:
    """One aggregate row holding an array of per-column structs, exploded into rows."""
    return df.agg(F.array(*structs).alias("_rows")).select(F.inline("_rows"))


def frame_info(df: DataFrame) -> DataFrame:
    """Per column in schema order: its SQL type, non-null count and the row count."""
    structs = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.count(f.name).alias("non_null"), F.count(F.lit(1)).alias("rows"))
        for f in df.schema.fields
    ]
    return _struct_rows(df, structs)


def _long(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value")


def digest(c: str) -> Column:
    """A text that stands for ``c`` in a grouping: itself if short, else a digest, so long texts aren't shuffled."""
    text = F.col(c)
    return F.when(F.length(text) > 64, F.concat(F.lit("sha256:"), F.sha2(text, 256))).otherwise(text)


def profile_columns(df: DataFrame, exclude: list[str] = (), numeric: list[str] = (),
                    with_numeric_stats: bool = False) -> DataFrame:
    """Per column: rows, missing, distinct non-null values and text length range.

    Lengths are NULL for columns that are not strings.  With
    ``with_numeric_stats`` the ``numeric`` columns also get min, max, mean
    and sample standard deviation.
    """
    columns = [c for c in df.columns if c not in exclude]
    text_cols = [f.name for f in df.schema.fields
                 if f.name in columns and isinstance(f.dataType, T.StringType)]
    counted = _long(df, columns).groupBy("column_name", digest("value").alias("value"), F.length("value").alias("length")).agg(
        F.count(F.lit(1)).alias("cnt"))
    is_text = F.col("column_name").isin(text_cols) if text_cols else F.lit(False)
    out = counted.groupBy("column_name").agg(
        F.sum("cnt").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("missing"),
        F.count("value").alias("distinct_values"),
        F.min("length").cast("bigint").alias("min_length"),
        F.max("length").cast("bigint").alias("max_length"),
    ).withColumns({
        "min_length": F.when(is_text, F.col("min_length")),
        "max_length": F.when(is_text, F.col("max_length")),
    })
    # An empty table has no values to count, but still one row per column.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(out, "column_name", "left").fillna(0, ["rows", "missing", "distinct_values"])
    if not with_numeric_stats:
        return out
    stats = [
        F.struct(F.lit(c).alias("column_name"), F.min(c).cast("double").alias("min_value"),
                 F.max(c).cast("double").alias("max_value"), F.avg(c).alias("mean"),
                 F.stddev_samp(c).alias("stddev"))
        for c in numeric
    ]
    numeric_rows = _struct_rows(df, stats) if stats else None
    if numeric_rows is None:
        return out.withColumns({k: F.lit(None).cast("double")
                                for k in ["min_value", "max_value", "mean", "stddev"]})
    return out.join(F.broadcast(numeric_rows), "column_name", "left")


QUANTILES = {"p5": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def profile_numbers(df: DataFrame, column: str) -> DataFrame:
    """``(column_name, statistic, value)``: count, zeros, exact quantiles and a histogram of whole-number bins.

    Equal values are counted first.  Their ranks are running sums of the counts, within
    ranges of values that tasks sort on their own, plus the totals of the ranges before.
    A quantile lies between the two values at its place, in proportion.  NULLs don't
    count; without values there are no bins, and quantiles are NULL.
    """
    value = F.col(column).cast("double")
    counts = df.where(F.col(column).isNotNull()).groupBy(value.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    counts = materialize(counts.orderBy("v")).withColumn("part", F.spark_partition_id())
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    ranges = counts.groupBy("part").agg(F.sum("n").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("earlier"), F.sum("size").over(Window.partitionBy()).alias("total"))
    upto = F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    ranked = counts.withColumn("upto", upto).join(F.broadcast(ranges), "part").withColumn("upto", F.col("upto") + F.col("earlier"))

    def at(place: Column) -> Column:
        """The value that stands at ``place``, from 0, of all values in order."""
        return F.max(F.when((place < F.col("upto")) & (place >= F.col("upto") - F.col("n")), F.col("v")))

    parts = {"values": F.coalesce(F.sum("n"), F.lit(0)), "zeros": F.coalesce(F.sum(F.when(F.col("v") == 0, F.col("n"))), F.lit(0))}
    for name, q in QUANTILES.items():
        place = q * (F.col("total") - 1)
        low, high = at(F.floor(place)), at(F.ceil(place))
        parts[name] = low + (high - low) * F.max(place - F.floor(place))
    rows = [F.struct(F.lit(name).alias("statistic"), v.cast("double").alias("value")) for name, v in parts.items()]
    bins = counts.groupBy(F.floor("v").alias("bin")).agg(F.sum("n").cast("double").alias("value")).select(
        F.concat(F.lit("bin "), F.col("bin").cast("string")).alias("statistic"), "value")
    return _struct_rows(ranked, rows).unionAll(bins).select(F.lit(column).alias("column_name"), "statistic", "value")


def profile_values(df: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null values of each column, ties by value in code point order.

    The rank filter is planned as a window group limit, so each task keeps
    only its own top ``k`` per column before the final shuffle.  Values are
    counted by digest; whole texts are fetched for the top ones alone.
    """
    values = _long(df, columns).where(F.col("value").isNotNull()).withColumn("key", digest("value"))
    counted = values.groupBy("column_name", "key", F.left("value", F.lit(64)).alias("head")).agg(F.count(F.lit(1)).alias("n"))
    by_head = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("head"))
    top = counted.withColumn("rank", F.rank().over(by_head)).where(F.col("rank") <= k).select("column_name", "key", "n")
    found = values.join(top, ["column_name", "key"]).groupBy("column_name", "key", "n").agg(F.min("value").alias("value"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    return (found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("column_name", "rank", "value", "n"))


def profile_table(df: DataFrame, exclude: list[str] = ()) -> DataFrame:
    """Rows, repeated rows (rows minus distinct rows, NULL equal to NULL) and missing cells."""
    columns = [c for c in df.columns if c not in exclude]
    missing = sum((F.col(c).isNull().cast("int") for c in columns), F.lit(0))
    keys = [digest(f.name).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields if f.name in columns]
    groups = df.select(*keys).groupBy(*columns).agg(F.count(F.lit(1)).alias("cnt"), F.first(missing).alias("m"))
    return groups.agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce(F.sum("cnt"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.col("m") * F.col("cnt")), F.lit(0)).cast("bigint").alias("missing_cells"))


def missingness_correlation(df: DataFrame, exclude: list[str] = ()) -> DataFrame:
    """Pearson correlation of the null indicators of each pair of non-constant columns."""
    columns = sorted(c for c in df.columns if c not in exclude)
    ind = df.select(*[F.col(c).isNull().cast("double").alias(c) for c in columns])

    def varies(c: str) -> Column:
        return F.min(c) < F.max(c)

    structs = [
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b)).alias("corr"),
                 (varies(a) & varies(b)).alias("keep"))
        for i, a in enumerate(columns) for b in columns[i + 1:]
    ]
    if not structs:
        return df.sparkSession.createDataFrame([], "column_a string, column_b string, corr double")
    return _struct_rows(ind, structs).where("keep").drop("keep")


def approx_profile_columns(df: DataFrame, columns: list[str], rsd: float = 0.01,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate distinct count (HyperLogLog++) and median text length per column."""
    structs = [
        F.struct(F.lit(c).alias("column_name"),
                 F.approx_count_distinct(c, rsd).cast("bigint").alias("approx_distinct"),
                 F.percentile_approx(F.length(c), 0.5, accuracy).cast("bigint").alias("approx_median_length"))
        for c in columns
    ]
    return _struct_rows(df, structs)


def completeness(df: DataFrame, empty_is_missing: bool = False) -> DataFrame:
    """Rows, rows with a value in every column, and their share in percent."""
    def present(f: T.StructField) -> Column:
        c = F.col(f.name).isNotNull()
        if empty_is_missing and isinstance(f.dataType, T.StringType):
            c = c & (F.col(f.name) != "")
        return c

    complete = F.lit(True)
    for f in df.schema.fields:
        complete = complete & present(f)
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("complete_rows"))
    return out.withColumn("complete_pct", F.try_divide(F.col("complete_rows") * 100.0, F.col("rows")))


def duplicate_titles(df: DataFrame, column: str = "title") -> DataFrame:
    """Values of ``column`` occurring more than once (NULL forms one group), most frequent first."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).alias("cant")).where(F.col("cant") > 1)
            .orderBy(F.col("cant").desc()))


def distinct_formats(df: DataFrame, column: str) -> DataFrame:
    """Distinct digit masks of a column (digits become x; NULL kept once)."""
    return df.select(digit_mask(column).alias("mask")).distinct()


def format_counts(df: DataFrame, column: str) -> DataFrame:
    """Rows per shape mask (letters become a, then digits n), most frequent first."""
    return df.groupBy(shape_mask(column).alias("mask")).agg(F.count(F.lit(1)).alias("n")).orderBy(
        F.col("n").desc())
