"""Structured Streaming forms of line flagging and rating averages.

Both read their table as a stream of arriving Parquet files, keep progress
in a checkpoint under the session's shared folder, and are exactly-once:
a restart after a stop resumes from the last committed micro-batch, so no
line or rating is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import rating_value
from ..operators.lines import flag_lines

BATCH_BYTES = 256 << 30  # of files in one micro-batch: many small files make no more batches than a few large ones


def _stream(spark: SparkSession, path: str, schema, bytes_per_batch: int) -> DataFrame:
    """A stream over the Parquet files of ``path`` (a folder, or one file read through its folder)."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())


def stream_flag_lines(spark: SparkSession, source: str, out_dir: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Flag lines as files arrive; flagged lines are appended to ``out_dir/lines``.

    The file sink's commit log makes the output exactly-once; the final
    table is read back through that log.
    """
    schema = spark.read.parquet(source).schema
    lines = _stream(spark, source, schema, bytes_per_batch)
    query = (flag_lines(lines).writeStream.format("parquet")
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .option("path", f"{out_dir}/lines")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/lines")


def stream_rating_averages(spark: SparkSession, source: str, out_dir: str,
                           bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Per ISBN: count and mean of numeric ratings over a stream of rating files.

    Each micro-batch is reduced to per-ISBN partial sums and written under
    its batch id, replacing any earlier attempt of the same batch; the
    result sums the partials.  State stays on disk as small partial tables
    instead of one ever-growing state store.
    """
    schema = spark.read.parquet(source).schema
    ratings = _stream(spark, source, schema, bytes_per_batch)
    partials = f"{out_dir}/partials"

    def write_partial(batch: DataFrame, batch_id: int) -> None:
        v = rating_value("book_rating")
        (batch.groupBy("isbn").agg(F.count(v).alias("n"), F.sum(v).alias("s"))
         .write.mode("overwrite").parquet(f"{partials}/batch={batch_id}"))

    query = (ratings.writeStream.foreachBatch(write_partial)
             .option("checkpointLocation", f"{out_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    totals = spark.read.parquet(partials).groupBy("isbn").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.sum("s").alias("_s"))
    return totals.select("isbn", "n_ratings",
                         F.when(F.col("n_ratings") > 0, F.col("_s") / F.col("n_ratings")).alias("avg_rating"))
