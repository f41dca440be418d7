"""Clean requests out of the shipped access log, and the visits they form.

The shipped log repeats blocks of lines and carries late ones. Here every line
counts once, with a checked event time, its country and typed fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.logs import VALID
from quarry.operators.logs import LOG_TIME_FORMAT, log_records

REQUEST_COLUMNS = (
    "file_name", "line_no", "seq", "event_time", "ip", "country", "method", "endpoint", "status_code", "bytes", "user_agent",
)
REJECTED_COLUMNS = ("file_name", "line_no", "seq", "line", "label")

# dd/Mon/yyyy:HH:MM:SS and an offset of at most 18 hours. Whether the day exists is left to the conversion.
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
EVENT_TIME = (
    rf"\A[0-9]{{2}}/(?:{_MONTHS})/[0-9]{{4}}:(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    r" [+-](?:(?:0[0-9]|1[0-7])[0-5][0-9]|1800)\z"
)


def event_time(text: Column) -> Column:
    """The instant that a log line's time names, offset applied; null unless it
    is written exactly as ``dd/Mon/yyyy:HH:MM:SS +hhmm`` and exists."""
    return F.when(text.rlike(EVENT_TIME), F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def utc_date(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def shipped_once(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` with each line once, however often it was shipped.

    Spark sorts the lines by their keys for this. The number comes first, since it
    is compared faster than names that begin alike.
    """
    return lines.groupBy("line_no", "file_name").agg(F.min("line").alias("line")).select("file_name", "line_no", "line")


def labelled_requests(lines: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every logical line once, valid or not: ``label, line``, ``REQUEST_COLUMNS``
    and the further fields of the line that ``keep`` names.

    ``bytes`` is null unless it is written in ASCII digits and fits; ``user_agent``
    is null when absent, and may be empty. ``country`` is as the lookup stores it.
    """
    records = log_records(shipped_once(lines))
    typed = records.select(
        "file_name", "line_no", "seq", "line", "label", "ip", "method", "endpoint", "status_code",
        F.when(F.col("label") == VALID, F.col("prefix")).alias("_prefix"),
        event_time(F.col("timestamp")).alias("event_time"),
        F.when(F.col("bytes").rlike(r"\A[0-9]+\z"), F.expr("try_cast(bytes AS BIGINT)")).alias("bytes"),
        F.col("agent").alias("user_agent"),
        *keep,
    )
    countries = lookup.select(F.col("prefix").alias("_prefix"), "country")
    return typed.join(countries, "_prefix", "left").select("label", "line", *REQUEST_COLUMNS, *keep)


def requests(lines: DataFrame, lookup: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The valid requests of a shipped log, each once: ``REQUEST_COLUMNS`` and ``keep``."""
    return labelled_requests(lines, lookup, keep).where(F.col("label") == VALID).select(*REQUEST_COLUMNS, *keep)


def visits(requests: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The visits of each client (``ip`` with ``user_agent``, where null is an agent
    of its own): a new one begins when more than ``gap_minutes`` have passed since
    the client's last request. Requests without an ``event_time`` take no part.

    Requests are first summed per client and slot of ``gap_minutes``, within which
    no visit can end. Tasks do that before the shuffle, so a crawler that sends a
    tenth of the log is spread over all of them, and only its slots, at most 48 a
    day, come together to be joined into visits at their borders.
    """
    gap = gap_minutes * 60_000_000
    client = ["ip", "user_agent"]
    micros = F.unix_micros("event_time")
    place = F.struct("event_time", "file_name", "line_no", "seq", "endpoint")  # the order of requests
    slots = (
        requests.where("event_time is not null")
        .groupBy(*client, F.floor(micros / gap).alias("slot"))
        .agg(
            F.min(place).alias("entry"),
            F.max(place).alias("exit"),
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("status_code") >= 400).alias("failed_requests"),
            F.min("country").alias("country"),
        )
    )
    in_order = Window.partitionBy(*client).orderBy("slot")
    pause = F.unix_micros("entry.event_time") - F.lag(F.unix_micros("exit.event_time")).over(in_order)
    begun = slots.withColumn("begins", F.when(pause <= gap, 0).otherwise(1))
    numbered = begun.withColumn("visit", F.sum("begins").over(in_order))
    joined = numbered.groupBy(*client, "visit").agg(
        F.min("entry").alias("entry"),
        F.max("exit").alias("exit"),
        F.sum("requests").alias("requests"),
        F.sum("failed_requests").cast("long").alias("failed_requests"),
        F.min("country").alias("country"),
    )
    return joined.select(
        *client,
        "country",
        F.col("entry.event_time").alias("visit_start"),
        F.col("exit.event_time").alias("visit_end"),
        "requests",
        "failed_requests",
        F.col("entry.endpoint").alias("entry_endpoint"),
        F.col("exit.endpoint").alias("exit_endpoint"),
    )
