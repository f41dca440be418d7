"""Structured Streaming versions of the log jobs.

Log files arrive in a folder and are read as a file stream; the prefix lookup
is a static table joined to every micro-batch. Progress and aggregation state
live in the checkpoint folder, so a stopped job restarts at the next
unprocessed batch: no line is lost or counted twice.

Outputs:

* ``stream_country_counts`` and ``stream_label_counts`` keep the running
  aggregate in the state store and, after every batch, replace the published
  table with the full current result. Rewriting a whole small result is
  idempotent, so a batch replayed after a failure publishes the same table.
  The published folder belongs to the stream: give each stream its own.
* ``stream_parsed_log`` appends records through the file sink, whose commit
  log makes each batch land exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.logs import LABELS
from quarry.operators import logs

ACCESS_LOG_SCHEMA = "file_name string, line_no bigint, line string"


def read_log_stream(
    spark: SparkSession,
    source: str,
    max_files_per_trigger: int | None = None,
    pattern: str | None = None,
) -> DataFrame:
    """Parquet log files (``file_name, line_no, line``) arriving in the folder
    ``source``; ``pattern`` (a file-name glob) narrows which files count.
    """
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(source)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_country_counts(
    spark: SparkSession,
    source: str,
    lookup: DataFrame,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Keeps ``country, access_count`` at ``output`` current as lines arrive.

    The state holds one count per prefix. Countries are looked up when the
    table is published, so a corrected lookup also corrects earlier hits."""
    records = logs.log_records(read_log_stream(spark, source, max_files_per_trigger, pattern))
    counts = logs.valid_records(records).groupBy("prefix").agg(F.count(F.lit(1)).alias("access_count"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        logs.totals_by_country(batch, lookup).where("country is not null").write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def _label_table(batch: DataFrame) -> DataFrame:
    """The six-row ``label, lines, share`` table from running label counts."""
    wide = batch.agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("_total"),
        *[F.coalesce(F.sum(F.when(F.col("label") == lab, F.col("lines"))), F.lit(0)).alias(lab) for lab in LABELS],
    )
    pairs = ", ".join(f"'{lab}', `{lab}`" for lab in LABELS)
    stacked = wide.select("_total", F.expr(f"stack({len(LABELS)}, {pairs}) as (label, lines)"))
    return stacked.select(
        "label",
        F.col("lines").cast("long").alias("lines"),
        F.when(F.col("_total") > 0, F.col("lines") / F.col("_total")).alias("share"),
    )


def stream_label_counts(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Keeps the six-row ``label, lines, share`` table at ``output`` current."""
    records = logs.log_records(read_log_stream(spark, source, max_files_per_trigger, pattern))
    counts = records.groupBy("label").agg(F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        _label_table(batch).write.mode("overwrite").parquet(output)

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish)
    return _start(writer, checkpoint, available_now)


def stream_parsed_log(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    pattern: str | None = None,
) -> StreamingQuery:
    """Appends ``file_name, line_no`` and the parsed record of every valid line
    to the Parquet table at ``output``, exactly once across restarts."""
    parsed = logs.parse_access_log(
        read_log_stream(spark, source, max_files_per_trigger, pattern), keep=("file_name", "line_no")
    )
    writer = parsed.writeStream.outputMode("append").format("parquet").option("path", output)
    return _start(writer, checkpoint, available_now)
