"""Follow a landing folder of delivered flight CSV files.

Spark's file source lists the folder on every trigger and reads only files
it has not seen; the set of seen files and the progress are kept in the
checkpoint, so a stopped job resumes where it stopped and a file delivered
again under the same path is not read twice.

* :func:`follow_flight_records` appends the typed rows of each micro-batch
  to a table and its malformed lines to a quarantine.
* :func:`follow_origin_counts` keeps running counts per origin and year in
  the checkpointed state of a streaming aggregation (one state row per
  origin and year) and writes the rows that changed in each trigger;
  :func:`read_origin_counts` takes the latest count of every key.
* :func:`follow_delay_regression` keeps the cross products of the delay
  regression: each batch adds its own to the totals of the batch before it, so
  :func:`read_delay_regression` has a current fit after every batch.

All three write through :mod:`plover.streaming.batches`: restarts neither lose
nor repeat a row, and small batches are merged after every ``merge_every`` of
them, so readers open a few folders however long the job has run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.models import linear as lm
from plover.sources import delivered as dv
from plover.sources.text import number_lines, split_offsets, text_with_positions
from plover.streaming.batches import BatchTables

#: Columns of the streamed flight record table.
RECORD_COLUMNS = ["file_path", "line_no", "year", "month", "unique_carrier", "origin", "dest",
                  "arr_delay", "dep_delay", "distance"]


#: Longer than any two files can lie apart, so that none is skipped or forgotten.
NO_AGE_LIMIT = "36500d"


def _source(spark: SparkSession, landing: str, max_files_per_trigger: int | None, max_file_age: str) -> DataFrame:
    """New text files under ``landing``.

    Spark skips files whose modification time is more than ``max_file_age``
    older than the newest one seen, and forgets seen paths of that age, so a
    shorter limit bounds the checkpointed file list but loses files that come
    late and counts old ones again if they are redelivered."""
    reader = (
        spark.readStream.format("text")
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing)


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def follow_flight_records(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    max_file_age: str = NO_AGE_LIMIT,
    merge_every: int = 100,
) -> StreamingQuery:
    """Start the job that appends typed records of newly arrived files and
    their malformed lines to the tables in ``out``.

    With ``available_now`` the query processes everything that has arrived
    and stops (``awaitTermination`` returns); otherwise it polls every
    ``interval``.
    """
    raw = text_with_positions(_source(spark, landing, max_files_per_trigger, max_file_age), with_ids=False)
    tables = BatchTables(out, merge_every)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        cached = batch.withColumn("_mid", F.monotonically_increasing_id()).persist()
        offsets = split_offsets(cached).persist()
        try:
            # Reads the files, in one job. Spark then knows how small the offsets are and needs no shuffle to number the lines.
            offsets.count()
            lines = number_lines(cached, offsets)
            recs = dv.typed_flights(lines).select(*RECORD_COLUMNS)
            bad = dv.malformed_lines(lines).select("file_path", "line_no", "line")
            tables.add(batch.sparkSession, batch_id, {"records": recs, "quarantine": bad})
        finally:
            offsets.unpersist()
            cached.unpersist()

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def _written(rows: DataFrame | None, out: str) -> DataFrame:
    if rows is None:
        raise FileNotFoundError(f"no batch has been written to {out}")
    return rows


def read_flight_records(spark: SparkSession, out: str) -> DataFrame:
    """The table written by :func:`follow_flight_records`: one row per
    delivered line."""
    return _written(BatchTables(out).read(spark, "records"), out).select(*RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """The malformed lines set aside by :func:`follow_flight_records`."""
    return _written(BatchTables(out).read(spark, "quarantine"), out).drop("batch_id")


def _stream_record_fields(raw: DataFrame, positions: Sequence[int]) -> DataFrame:
    """Typed fields of the valid data lines of a line stream; a streamed
    file is read once, so no per-line de-duplication state is needed."""
    text = dv.strip_one_cr(F.col("line"))
    parsed = (
        raw.select(F.col("value").alias("line"))
        .select(text.alias("text"))
        .withColumn("fields", F.split(F.col("text"), ",", -1))
        .withColumn("is_header", (F.col("text") == "Year") | F.col("text").startswith("Year,"))
    )
    return parsed.filter(dv.valid_condition()).select(*[dv.typed_field(F.col("fields"), p, text_as_written=True) for p in positions])


def follow_origin_counts(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    max_file_age: str = NO_AGE_LIMIT,
    merge_every: int = 100,
) -> StreamingQuery:
    """Start the job that keeps flights per origin and year up to date in
    the tables in ``out`` as files arrive."""
    counts = (
        _stream_record_fields(_source(spark, landing, max_files_per_trigger, max_file_age), [17, 1])
        .groupBy("origin", "year")
        .agg(F.count(F.lit(1)).alias("flights"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        BatchTables(out, merge_every, _latest_counts).add(batch.sparkSession, batch_id, {"counts": batch})

    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, interval).start()


def _latest_counts(rows: DataFrame) -> DataFrame:
    """Each key's count from the latest batch that changed it."""
    return rows.groupBy("origin", "year").agg(F.max_by("flights", "batch_id").alias("flights"), F.max("batch_id").alias("batch_id"))


def read_origin_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current flights per origin and year."""
    return _written(BatchTables(out, keep=_latest_counts).read(spark, "counts"), out).drop("batch_id")


def _latest_batch(rows: DataFrame) -> DataFrame:
    """The rows of the newest batch (one batch has one row)."""
    return rows.orderBy(F.desc("batch_id")).limit(1)


def follow_delay_regression(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
    max_file_age: str = NO_AGE_LIMIT,
    merge_every: int = 100,
) -> StreamingQuery:
    """Start the job that keeps the regression of arrival delay on distance
    and day of week current as files arrive.

    A batch writes one row: the cross products of all lines so far.  A batch
    that is replayed starts from the same predecessor, so it counts nothing
    twice.
    """
    flights = lm.screened(_stream_record_fields(_source(spark, landing, max_files_per_trigger, max_file_age), [4, 15, 19]))
    tables = BatchTables(out, merge_every, _latest_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        sums = lm.gram_sums(batch, lm.delay_features(), lm.delay_label())
        before = tables.read(batch.sparkSession, "sums", before=batch_id)
        if before is not None:
            sums = sums.unionByName(before.drop("batch_id")).agg(*[F.sum(c).alias(c) for c in sums.columns])
        tables.add(batch.sparkSession, batch_id, {"sums": sums.coalesce(1)})

    writer = flights.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def read_delay_regression(spark: SparkSession, out: str) -> DataFrame:
    """The current fit: ``term``, ``coefficient``, ``std_error`` and ``n``, the lines used.

    Coefficients are null while the lines don't determine them, standard
    errors also while there are no more lines than terms.
    """
    latest = _written(BatchTables(out, keep=_latest_batch).read(spark, "sums"), out).first()
    return lm.term_estimates(spark, lm.Normal.from_gram(lm.gram_from_row(latest, len(lm.DELAY_TERMS) + 1)), lm.DELAY_TERMS)
