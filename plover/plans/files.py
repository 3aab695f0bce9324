"""Line-oriented jobs over delivered files: per-file shapes, line slices,
search in the most recent files, file catalogues and fixed-width flag
search.  The inputs are line tables (``ontime_csv``, ``daily_records``);
:mod:`plover.sources.text` builds the same tables from files on disk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions import text as tx
from plover.session import read_table, run_dir
from plover.sources.keyed import state_of_files
from plover.sources.line_index import index_blocks, lines_between
from plover.sources.notes import current_run, publish


def _csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ontime_csv")


def file_shapes(lines: DataFrame) -> DataFrame:
    """Per file: number of distinct line numbers, the header (line 1), the
    first record (line 2) and the header's comma-field count.  One grouped
    aggregate; copies of a file collapse because only distinct line numbers
    are counted and both copies carry the same text."""
    shapes = lines.groupBy("file_path").agg(
        F.count_distinct("line_no").alias("lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.max(F.when(F.col("line_no") == 2, F.col("line"))).alias("first_record"),
    )
    commas = F.length("header") - F.length(F.replace(F.col("header"), F.lit(","), F.lit("")))
    return shapes.withColumn("columns", (commas + 1).cast("int"))


def csv_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line count, header, first record and column count of every delivered
    CSV file (like ``wc -l``, ``head -2`` and a field count per file)."""
    return file_shapes(_csv_lines(spark, data_dir)).select("file_path", "lines", "header", "first_record", "columns")


CSV_FILE_SHAPES_SQL = """
SELECT file_path, count(DISTINCT line_no) AS lines, max(line) FILTER (WHERE line_no = 1) AS header,
  max(line) FILTER (WHERE line_no = 2) AS first_record,
  CAST(length(max(line) FILTER (WHERE line_no = 1)) - length(replace(max(line) FILTER (WHERE line_no = 1), ',', '')) + 1 AS INTEGER) AS columns
FROM ontime_csv GROUP BY 1
"""


def slice_lines(lines: DataFrame, start: int, stop: int, blocks: DataFrame | None = None) -> DataFrame:
    """Lines at 1-based positions ``start..stop`` of the file-then-line
    order (``sed -n 'start,stop p'`` over all files).

    ``blocks`` is the index of the lines (:mod:`plover.sources.line_index`);
    without one, it is built for this call.
    """
    if start < 1 or stop < start:
        raise ValueError("need 1 <= start <= stop")
    return lines_between(lines, index_blocks(lines) if blocks is None else blocks, start, stop)


def delivered_line_index(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The index of the delivered lines. A stored one is used as long as the
    files of the line table are the same; otherwise a new one is written and
    becomes the current version."""
    run = run_dir(spark, "line_index", out_dir)
    about = state_of_files(spark, f"{data_dir.rstrip('/')}/ontime_csv.parquet")
    found = current_run(spark, run.rpartition("/")[0], about)
    if found is None:
        index_blocks(_csv_lines(spark, data_dir)).write.parquet(f"{run}/blocks")
        publish(spark, run, about)
    return spark.read.parquet(f"{found or run}/blocks")


def line_slice(spark: SparkSession, data_dir: str, start: int = 1000, stop: int = 1010, out_dir: str | None = None) -> DataFrame:
    """The delivered lines at positions ``start..stop`` in file and line order.
    Only the first call reads all lines, to build their index."""
    return slice_lines(_csv_lines(spark, data_dir), start, stop, delivered_line_index(spark, data_dir, out_dir))


LINE_SLICE_SQL = """
SELECT position, file_path, line_no, line FROM (
  SELECT row_number() OVER (ORDER BY file_path, line_no) AS position, file_path, line_no, line
  FROM (SELECT DISTINCT file_path, line_no, line FROM ontime_csv)
) WHERE position BETWEEN 1000 AND 1010
"""


def grep_recent(lines: DataFrame, glob: str, k: int, pattern: str) -> DataFrame:
    """Lines matching ``pattern`` in the ``k`` most recently modified files
    whose name (after the last slash) matches ``glob``; ties by path.

    The file table (one row per file) yields a top-k of paths, which is
    broadcast (k rows) to filter the lines before the regex runs.
    """
    name_ok = tx.file_name(F.col("file_path")).rlike(tx.glob_regex(glob, slash_special=True))
    files = lines.filter(name_ok).groupBy("file_path").agg(F.max("modified_at").alias("_t"))
    chosen = files.orderBy(F.desc("_t"), F.asc("file_path")).limit(k).select("file_path")
    hits = lines.join(F.broadcast(chosen), "file_path").filter(F.col("line").rlike(tx.line_regex(pattern)))
    return hits.select("file_path", "line_no", "line").distinct()


DEFAULT_RECENT_GLOB = "*.csv*"
DEFAULT_RECENT_PATTERN = r"^[0-9]{4},12,"


def recent_files_grep(
    spark: SparkSession,
    data_dir: str,
    glob: str = DEFAULT_RECENT_GLOB,
    k: int = 5,
    pattern: str = DEFAULT_RECENT_PATTERN,
) -> DataFrame:
    """Search the ``k`` newest delivered files matching ``glob`` for lines
    matching ``pattern`` (default: December flight records)."""
    return grep_recent(_csv_lines(spark, data_dir), glob, k, pattern)


RECENT_FILES_GREP_SQL = r"""
WITH f AS (
  SELECT file_path, max(modified_at) AS t FROM ontime_csv
  WHERE regexp_full_match(regexp_extract(file_path, '[^/]*$'), '[^/]*\.csv[^/]*')
  GROUP BY 1 ORDER BY t DESC, file_path LIMIT 5
)
SELECT DISTINCT l.file_path, l.line_no, l.line FROM ontime_csv l JOIN f USING (file_path)
WHERE regexp_matches(l.line, '^[0-9]{4},12,')
"""


def catalog_lines(csv_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Per file of either line table: modification time, distinct lines and
    bytes (UTF-8 length plus one line end per line)."""
    size = (F.octet_length("line") + 1).alias("size")
    csv = csv_lines.select("file_path", "modified_at", "line_no", size).distinct()
    a = csv.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("size").alias("bytes"),
    )
    b = records.groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.octet_length("line") + 1).alias("bytes"),
    )
    return a.unionByName(b).groupBy("file_path").agg(
        F.max("modified_at").alias("modified_at"), F.sum("lines").alias("lines"), F.sum("bytes").cast("bigint").alias("bytes")
    )


def file_catalog(
    spark: SparkSession,
    data_dir: str,
    glob: str = "*",
    modified_after: str = "1970-01-01 00:00:00",
) -> DataFrame:
    """Delivered files (flight CSV and station files) whose whole path
    matches ``glob`` and that were modified after ``modified_after``, with
    their line and byte totals.  The name and age filters run before the
    per-file aggregation."""
    match = F.col("file_path").rlike(tx.glob_regex(glob)) & (
        F.col("modified_at") > F.lit(modified_after).cast("timestamp_ntz")
    )
    csv = _csv_lines(spark, data_dir).filter(match)
    daily = read_table(spark, data_dir, "daily_records").filter(match)
    return catalog_lines(csv, daily)


FILE_CATALOG_SQL = """
SELECT file_path, max(modified_at) AS modified_at, count(*) AS lines, CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM (SELECT DISTINCT file_path, modified_at, line_no, line FROM ontime_csv WHERE modified_at > TIMESTAMP '1970-01-01 00:00:00')
GROUP BY 1
UNION ALL
SELECT file_path, max(modified_at), count(*), CAST(sum(octet_length(encode(line)) + 1) AS BIGINT)
FROM daily_records WHERE modified_at > TIMESTAMP '1970-01-01 00:00:00' GROUP BY 1
"""

# 1-based byte offsets of the 31 daily source flags of a fixed-width station
# record: 29, 37, ..., 269.
DAILY_FLAG_OFFSETS = list(range(29, 270, 8))


def fixed_width_flags(line, offsets=DAILY_FLAG_OFFSETS):
    """The bytes of the UTF-8 encoding of ``line`` at 1-based ``offsets``,
    concatenated in offset order and read as text, one character for each
    byte (ISO-8859-1), as an offset can fall inside a longer character; offsets
    past the end contribute nothing."""
    raw = F.encode(line, "UTF-8")
    return F.decode(F.concat(*[F.substring(raw, p, 1) for p in offsets]), "ISO-8859-1")


def daily_flag_search(spark: SparkSession, data_dir: str, flag: str = "S") -> DataFrame:
    """Station records whose source flag is ``flag`` on any day."""
    if len(flag) != 1 or not flag.isascii():
        raise ValueError("flag must be one ASCII character")
    records = read_table(spark, data_dir, "daily_records")
    with_flags = records.select("file_path", "line", fixed_width_flags(F.col("line")).alias("flags"))
    return with_flags.filter(F.col("flags").contains(flag))


DAILY_FLAG_SEARCH_SQL = (
    "SELECT file_path, line, flags FROM (SELECT file_path, line, decode(unhex("
    + " || ".join(f"substr(hex(encode(line)), {2 * p - 1}, 2)" for p in DAILY_FLAG_OFFSETS)
    + ")) AS flags FROM daily_records) WHERE contains(flags, 'S')"
)


def grep_recent_files_on_disk(spark: SparkSession, path: str, glob: str, k: int, pattern: str) -> DataFrame:
    """The same search over files on disk: the catalogue (listing only, no
    contents) picks the ``k`` newest files matching ``glob``, and only those
    files are read and numbered."""
    from plover.sources.text import file_catalog as list_files
    from plover.sources.text import read_numbered_lines

    newest = list_files(spark, path, glob=glob).orderBy(F.desc("modified_at"), F.asc("file_path")).limit(k)
    chosen = [r.file_path for r in newest.collect()]  # at most k paths
    if not chosen:
        return spark.createDataFrame([], "file_path string, line_no int, line string")
    lines = read_numbered_lines(spark, chosen, recursive=False)
    return lines.filter(F.col("line").rlike(tx.line_regex(pattern))).select("file_path", "line_no", "line")


def csv_shapes_on_disk(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Line count, header, first record and column count of CSV files on
    disk (plain or compressed)."""
    from plover.sources.text import read_numbered_lines

    return file_shapes(read_numbered_lines(spark, path, glob=glob)).select(
        "file_path", "lines", "header", "first_record", "columns"
    )
