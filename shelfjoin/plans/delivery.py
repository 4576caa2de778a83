"""Jobs over the raw L1 delivery lines: validation, repair, CSV records and loading."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip
from ..operators import lines as ln
from ..operators import parsers, repair
from ..operators import records as rec
from ..operators.batch import RunLog
from ..session import materialize, run_dir, stable_dir, write_table
from ..sources import files
from ..sources.tables import l1_lines, table, table_files
from ..streaming import jobs as streams

L1_FIELDS = rec.FIELDS


def flag_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line flagged against the strict six-field grammar."""
    return ln.flag_lines(l1_lines(spark, root))


def quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines ending in two digits set aside; kept and rejected lines written apart."""
    out = run_dir(spark, "quarantine_lines")
    marked = ln.quarantine_lines(l1_lines(spark, root))
    files.write_lines(marked.where(~F.col("rejected")), f"{out}/cleaned")
    files.write_lines(marked.where(F.col("rejected")), f"{out}/rejected")
    return marked


def quote_titles(spark: SparkSession, root: str) -> DataFrame:
    """Unquoted titles holding commas wrapped in quotes."""
    return ln.quote_titles(l1_lines(spark, root))


def pad_trailing_date(spark: SparkSession, root: str) -> DataFrame:
    """A comma appended to lines ending in a short trailing date."""
    return ln.pad_trailing_date(l1_lines(spark, root))


def mirror_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines reversed with square brackets swapped."""
    return ln.mirror_lines(l1_lines(spark, root))


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stripped lines without headers and blank lines."""
    return ln.read_lines(l1_lines(spark, root))


def write_lines(spark: SparkSession, root: str) -> DataFrame:
    """Stripped lines written as one text file per delivery file, then read back in order."""
    out = run_dir(spark, "write_lines")
    files.write_lines(ln.strip_lines(l1_lines(spark, root)), out)
    back = files.read_numbered_lines(spark, out, per_folder=True)
    name = F.url_decode(F.regexp_extract("file_path", "file=([^/]+)$", 1))
    return back.select(name.alias("file"), "line_no", "line")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return rec.records(l1_lines(spark, root))


def fit_width_merge(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV record forced to six cells: padded with '' or surplus merged into the last."""
    return rec.fit_width_merge(_records(spark, root))


def fit_width_truncate(spark: SparkSession, root: str) -> DataFrame:
    """Every CSV record after the header forced to six cells: padded with NULL or cut."""
    return rec.fit_width_truncate(_records(spark, root))


def width_histogram(spark: SparkSession, root: str) -> DataFrame:
    """CSV records counted by number of cells."""
    return rec.width_histogram(rec.record_widths(l1_lines(spark, root)))


def width_summary(spark: SparkSession, root: str) -> DataFrame:
    """CSV records with exactly, fewer than and more than six cells."""
    return rec.width_summary(rec.record_widths(l1_lines(spark, root)))


def realign_cells(spark: SparkSession, root: str) -> DataFrame:
    """Each line's cells realigned by shape into the six fields."""
    return rec.realign_cells(l1_lines(spark, root))


def load_lines(lines: DataFrame, columns: list[str], path: str) -> DataFrame:
    """Load CSV lines by position into the table ``path`` if every record has one cell per column.

    Returns the records that don't, as ``(file, line_no, width)``; with any of these, nothing is written.
    """
    refused = materialize(rec.refused_records(lines, len(columns)))
    if not refused.take(1):
        rec.load_by_position(rec.records(lines), columns).write.parquet(path)
    return refused


def load_csv_failfast(spark: SparkSession, root: str) -> DataFrame:
    """Load the delivery files by position into six text columns, or report every record of another width.

    No rows mean that all records were loaded; with any refused record none is.
    """
    return load_lines(l1_lines(spark, root), L1_FIELDS, f"{run_dir(spark, 'load_csv_failfast')}/l1_books")


def clean_and_load_l1(spark: SparkSession, root: str) -> DataFrame:
    """Write the reviewed file (each line flagged ``1,``/``0,``), then load it by position.

    Returns the reviewed lines.  The load reads the reviewed files back as CSV records
    of seven cells.  Beside the reviewed files, ``l1_books`` holds the typed rows if all
    records fit, ``refused`` the records that don't, and ``load_status`` says which it was.
    """
    out = run_dir(spark, "clean_and_load_l1")
    reviewed = ln.reviewed_lines(l1_lines(spark, root))
    files.write_lines(reviewed.withColumnRenamed("reviewed_line", "line"), f"{out}/reviewed")
    back = files.read_numbered_lines(spark, f"{out}/reviewed", per_folder=True)
    back = back.select(F.url_decode(F.regexp_extract("file_path", "file=([^/]+)$", 1)).alias("file"),
                       "line_no", "line")
    refused = load_lines(back, ["correct_flag", *L1_FIELDS], f"{out}/untyped")
    refused.write.parquet(f"{out}/refused")
    n_refused = refused.count()
    if not n_refused:
        loaded = spark.read.parquet(f"{out}/untyped")
        loaded.select((F.col("correct_flag") == "1").alias("correct"), *L1_FIELDS).write.parquet(f"{out}/l1_books")
    status = f"refused: {n_refused} records of another width" if n_refused else "loaded"
    spark.createDataFrame([(status,)], "status string").write.json(f"{out}/load_status")
    return reviewed


def stream_dir(spark: SparkSession, root: str, name: str, job: str) -> str:
    """The progress folder of ``job`` over a table that grows by files.

    It stays the same while all files seen by the last run are still there unchanged, so
    new ones resume the stream.  If any was replaced or has gone, the stream starts anew.
    """
    log = RunLog(spark, stable_dir(spark, job, root, name))
    now, seen = table_files(spark, root, name), log.finished("sources")
    run, progress = 0, None
    if seen:
        past = spark.read.parquet(*seen)
        run, progress = past.agg(F.max(F.struct("run", "progress")).alias("last")).select("last.*").first()
        if past.where(F.col("run") == run).join(now, now.columns, "left_anti").take(1):
            progress = None
    progress = progress or uuid.uuid4().hex
    now.withColumns({"run": F.lit(run + 1), "progress": F.lit(progress)}).write.parquet(f"{log.folder}/sources/{uuid.uuid4().hex}")
    return f"{log.folder}/{progress}"


def stream_flag_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines flagged as they arrive in a stream; a rerun resumes from its checkpoint."""
    out = streams.stream_flag_lines(spark, f"{root.rstrip('/')}/l1_lines.parquet", stream_dir(spark, root, "l1_lines", "stream_flag_lines"))
    return out.select("file", "line_no", "correct", "line")


def stream_rating_averages(spark: SparkSession, root: str) -> DataFrame:
    """Per-ISBN count and mean of numeric ratings kept over a stream of rating files."""
    return streams.stream_rating_averages(spark, f"{root.rstrip('/')}/l2_ratings.parquet",
                                          stream_dir(spark, root, "l2_ratings", "stream_rating_averages"))


def read_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """The delivery files, as written, read as CSV with headers and one inferred type per column.

    Columns are matched by name over the files.  Records of another width are read as far
    as they go; ``NaN``, ``NA`` and similar tokens become NULL.
    """
    return files.infer_types(files.without_na(rec.columns_by_name(_records(spark, root))))


def extract_fields(spark: SparkSession, root: str) -> DataFrame:
    """Bracket groups, the values between them and a leading title and description per line."""
    return parsers.extract_fields(l1_lines(spark, root))


def parse_bracketed(spark: SparkSession, root: str) -> DataFrame:
    """Lines parsed by comma count, bracket groups and quoted strings."""
    return parsers.parse_bracketed(l1_lines(spark, root))


def parse_loose(spark: SparkSession, root: str) -> DataFrame:
    """Lines parsed by one lazy six-group pattern."""
    return parsers.parse_loose(l1_lines(spark, root))


def parse_quoted(spark: SparkSession, root: str) -> DataFrame:
    """Lines parsed allowing quoted title and description, with a checked date."""
    return parsers.parse_quoted(l1_lines(spark, root))


def parse_hybrid(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank lines after the header parsed by the first strategy that works."""
    lines = l1_lines(spark, root)
    body = lines.where((F.col("line_no") != 1) & (strip("line") != ""))
    return parsers.parse_hybrid(body).select("file", "line_no", *L1_FIELDS, "parsed_by")


def rebuild_by_content(spark: SparkSession, root: str) -> DataFrame:
    """Records forced to six cells, then reassigned to fields by what the cells look like."""
    cells6 = rec.fit_width_merge(_records(spark, root)).where(F.col("line_no") != 1)
    return parsers.rebuild_by_content(cells6)


def delivered_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines of both L1 deliveries, each with the name of its table as ``source``."""
    parts = [table(spark, root, name).select(F.lit(name).alias("source"), "file", "line_no", "line") for name in ("l1_lines", "l1_late_lines")]
    return parts[0].unionAll(parts[1])


def repair_lines(lines: DataFrame) -> DataFrame:
    """Six fields for every line but headers and blank ones; ``parsed_by`` names the strategy, 'none' if all failed.

    Short trailing dates get a cell of their own, and swapped dates and categories change places.
    """
    body = lines.withColumn("line", ln.padded("line")).where((F.col("line_no") != 1) & (F.col("line") != ""))
    parsed = repair.fix_swapped(parsers.parse_hybrid(body, whole_lists=True))
    keys = [c for c in lines.columns if c != "line"]
    return parsed.select(*keys, *L1_FIELDS, F.coalesce("parsed_by", F.lit("none")).alias("parsed_by"))


def repair_l1_lines(spark: SparkSession, root: str) -> DataFrame:
    """Both deliveries' lines repaired into records and written as CSV."""
    out = run_dir(spark, "repair_l1_lines")
    repaired = write_table(repair_lines(delivered_lines(spark, root)), f"{out}/records")
    files.write_csv(repaired, f"{out}/l1_repaired")
    return repaired
