"""Jobs that turn the shipped access log into tables others build on: clean
requests with a quarantine, daily traffic kept right delivery by delivery, visits,
and reports of broken links, request bursts and server incidents. They read ``access_log`` and ``ip_prefixes`` from a folder."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logs import VALID
from quarry.operators import request_reports
from quarry.operators import requests as clean
from quarry.sources.catalog import read_named
from quarry.sources.sinks import materialize, write_partitioned
from quarry.sources.workspace import fresh_folder


def ingest(lines: DataFrame, lookup: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Writes the log's valid requests to ``table``, partitioned by UTC ``date``
    (null for those without an event time), and every rejected line with its
    label to ``quarantine``; returns the requests read back. Both folders must be
    new. The log is parsed once for both."""
    with materialize(clean.labelled_requests(lines, lookup)) as parsed:
        valid = F.col("label") == VALID
        dated = parsed.where(valid).select(*clean.REQUEST_COLUMNS, clean.utc_date(F.col("event_time")).alias("date"))
        write_partitioned(dated, table, ("date",))
        parsed.where(~valid).select(*clean.REJECTED_COLUMNS).write.parquet(quarantine)
    return lines.sparkSession.read.parquet(table).select(*clean.REQUEST_COLUMNS)


def ingest_access_log(spark: SparkSession, root: str) -> DataFrame:
    """The shipped log as a clean table by date, with its rejected lines in quarantine."""
    out = fresh_folder(spark, "ingest_access_log")
    return ingest(read_named(spark, root, "access_log"), read_named(spark, root, "ip_prefixes"), f"{out}/requests", f"{out}/quarantine")


def clean_requests(spark: SparkSession, root: str, keep: Sequence[str] = ()) -> DataFrame:
    """The valid requests of the shipped log, each once."""
    return clean.requests(read_named(spark, root, "access_log"), read_named(spark, root, "ip_prefixes"), keep)


def sessionize_visits(spark: SparkSession, root: str) -> DataFrame:
    """The visits of every client in the shipped log."""
    return clean.visits(clean_requests(spark, root))


def find_broken_links(spark: SparkSession, root: str) -> DataFrame:
    """Missing pages that visitors asked for, and the pages that link to them."""
    return request_reports.broken_links(clean_requests(spark, root, ("referer",)))


def find_request_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each client's busiest 60 minutes, to set rate limits by."""
    return request_reports.request_bursts(clean_requests(spark, root))


def find_server_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When each web server failed unusually often, and at which endpoint."""
    return request_reports.server_incidents(clean_requests(spark, root))


class DailyTraffic:
    """Requests and distinct clients per UTC date and country, kept at ``root``
    and updated with each delivery of log lines.

    Deliveries may come in any order, carry lines of earlier days and repeat
    lines: the table is the same as if all had come at once. Each one stores the
    requests that are new, and counts again only the dates they fall on. Its
    results are written to folders of their own and count from the moment one
    small file names them, so readers see all of a delivery or nothing, and a
    delivery that failed half-way can simply be repeated. One writer at a time.
    """

    _REQUESTS = "file_name string, line_no bigint, seq int, country string, ip string, delivery string, date date"
    _COUNTS = "date date, country string, requests bigint, clients bigint, delivery string"

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")

    def _published(self) -> list[str]:
        """Names of the deliveries that count, oldest first (one row each)."""
        try:
            return sorted(r.delivery for r in self._spark.read.schema("delivery string").parquet(f"{self._root}/published").collect())
        except AnalysisException as error:
            if "PATH_NOT_FOUND" in str(error):
                return []
            raise

    def _read(self, part: str, schema: str, deliveries: Sequence[str]) -> DataFrame:
        if not deliveries:
            return self._spark.createDataFrame([], schema)
        base = f"{self._root}/{part}"
        return self._spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/delivery={d}" for d in deliveries])

    def update(self, lines: DataFrame, lookup: DataFrame) -> None:
        """Adds a delivery (``file_name, line_no, line``) to the table."""
        earlier = self._published()
        name = f"{len(earlier):08d}-{uuid.uuid4().hex[:8]}"
        found = clean.requests(lines, lookup).where("event_time is not null")
        line = ["file_name", "line_no", "seq"]
        with materialize(found.select(*line, "country", "ip", clean.utc_date(F.col("event_time")).alias("date"))) as arrived:
            known = self._read("requests", self._REQUESTS, earlier).where(F.col("date").isin(self._dates(arrived)))
            new = arrived.join(known.select(*line), line, "left_anti")
            write_partitioned(new, f"{self._root}/requests/delivery={name}", ("date",))
        touched = self._dates(self._read("requests", self._REQUESTS, [name]))
        if touched:
            held = self._read("requests", self._REQUESTS, [*earlier, name]).where(F.col("date").isin(touched))
            counts = held.groupBy("date", "country").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
            counts.write.parquet(f"{self._root}/counts/delivery={name}")
            self._spark.createDataFrame([(name,)], "delivery string").coalesce(1).write.mode("append").parquet(f"{self._root}/published")

    @staticmethod
    def _dates(requests: DataFrame) -> list:
        """The dates that requests fall on: some for each delivery, so that only their folders are read."""
        return [r.date for r in requests.select("date").distinct().collect()]

    def table(self) -> DataFrame:
        """``date, country, requests, clients`` after all deliveries so far. A null
        country stands for all requests without one."""
        counts = self._read("counts", self._COUNTS, self._published())
        latest = counts.groupBy("date").agg(F.max("delivery").alias("delivery"))
        return counts.join(latest, ["date", "delivery"], "left_semi").select("date", "country", "requests", "clients")
