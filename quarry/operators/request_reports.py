"""Reports that site operators draw from clean requests: missing pages and the
links to them, the busiest hour of each client, and failing servers.

All take requests as ``quarry.operators.requests.requests`` gives them. Requests
without an ``event_time`` take no part. Each report first reduces the log to
counts that tasks combine before the shuffle, so neither a crawler nor one hot
page brings its rows together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import checkpointed

_HOUR = 3600


def broken_links(requests: DataFrame) -> DataFrame:
    """Pages that were missing, by the page that linked to them.

    Needs the field ``referer``; an empty one and a lone hyphen count as none.
    One row per endpoint and referer with a 404: how many requests and clients met
    it, when first and last, and whether the latest request for the endpoint, from
    wherever, still met it.
    """
    missing = F.col("status_code") == 404
    referer = F.when(~F.col("referer").isin("", "-"), F.col("referer"))
    place = F.struct("event_time", "file_name", "line_no", "seq", missing.alias("missing"))
    per_client = (
        requests.where("event_time is not null")
        .groupBy("endpoint", referer.alias("referer"), "ip")
        .agg(
            F.count_if(missing).alias("failed"),
            F.min(F.when(missing, F.col("event_time"))).alias("first_failure"),
            F.max(F.when(missing, F.col("event_time"))).alias("last_failure"),
            F.max(place).alias("latest"),
        )
    )
    links = checkpointed(
        per_client.groupBy("endpoint", "referer").agg(
            F.sum("failed").cast("long").alias("failed_requests"),
            F.count_if(F.col("failed") > 0).cast("long").alias("clients"),
            F.min("first_failure").alias("first_failure"),
            F.max("last_failure").alias("last_failure"),
            F.max("latest").alias("latest"),
        )
    )
    now = links.groupBy("endpoint").agg(F.max("latest").alias("latest")).select("endpoint", F.col("latest.missing").alias("still_missing"))
    return links.where("failed_requests > 0").drop("latest").join(now, "endpoint").select(
        "endpoint", "referer", "failed_requests", "clients", "first_failure", "last_failure", "still_missing"
    )


def request_bursts(requests: DataFrame) -> DataFrame:
    """Each client's fullest 60 minutes, wherever they begin.

    One row per ``ip``: its country, all its requests, the most that fall into one
    span (start included, end excluded), the first request that begins such a span,
    and the distinct endpoints in it. Log times are whole seconds, so an hour of a
    client is at most 3,600 counts however many requests it sent; a span reaches
    over two such hours, and each pair of hours is searched on its own.
    """
    second, hour = F.unix_seconds("event_time"), F.floor(F.col("second") / _HOUR)
    moments = checkpointed(
        requests.where("event_time is not null")
        .groupBy("ip", second.alias("second"), "endpoint")
        .agg(F.count(F.lit(1)).alias("n"), F.min("country").alias("country"))
        .withColumn("hour", hour)
    )
    seconds = moments.groupBy("ip", "hour", "second").agg(F.sum("n").alias("n"), F.min("country").alias("country"))
    span = Window.partitionBy("ip", "begins").orderBy("second").rangeBetween(0, _HOUR - 1)
    spans = (
        seconds.withColumn("begins", F.explode(F.array(F.col("hour"), F.col("hour") - 1)))
        .withColumn("held", F.sum("n").over(span))
        .where("begins = hour")
    )
    fullest = F.min(F.struct((-F.col("held")).alias("fewer"), "second"))
    peaks = spans.groupBy("ip").agg(F.min("country").alias("country"), F.sum("n").alias("requests"), fullest.alias("peak")).select(
        "ip", "country", "requests", (-F.col("peak.fewer")).alias("peak_requests"), F.col("peak.second").alias("start")
    )
    first_hour = F.floor(F.col("start") / _HOUR)
    reached = peaks.withColumn("hour", F.explode(F.array(first_hour, first_hour + 1)))
    within = F.col("second").between(F.col("start"), F.col("start") + (_HOUR - 1))
    return (
        reached.join(moments.select("ip", "hour", "second", "endpoint"), ["ip", "hour"])
        .where(within)
        .groupBy("ip", "country", "requests", "peak_requests", F.timestamp_seconds("start").alias("peak_start"))
        .agg(F.count_distinct("endpoint").alias("peak_endpoints"))
    )


def server_incidents(requests: DataFrame, least_errors: int = 2, times_usual: int = 2) -> DataFrame:
    """Stretches of UTC hours in which a server failed unusually often.

    The server is the first folder of ``file_name``. An hour counts as failing with
    at least ``least_errors`` responses of status 5xx and a share of them more than
    ``times_usual`` times the server's own over the whole log. Failing hours in a
    row are one incident, reported with its worst endpoint (in a tie the smallest).
    """
    failed = F.col("status_code").between(500, 599)
    counts = checkpointed(
        requests.where("event_time is not null")
        .groupBy(
            F.substring_index("file_name", "/", 1).alias("server"),
            F.floor(F.unix_seconds("event_time") / _HOUR).alias("hour"),
            "endpoint",
        )
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(failed).alias("errors"))
    )
    hours = counts.groupBy("server", "hour").agg(F.sum("requests").alias("requests"), F.sum("errors").alias("errors"))
    usual = hours.groupBy("server").agg(F.sum("requests").alias("all_requests"), F.sum("errors").alias("all_errors"))

    def product(a: str, b: str):  # of whole numbers, which may pass 64 bits
        return F.col(a).cast("decimal(18, 0)") * F.col(b).cast("decimal(18, 0)")

    unusual = product("errors", "all_requests") > times_usual * product("all_errors", "requests")
    failing = hours.join(usual, "server").where((F.col("errors") >= least_errors) & unusual)
    in_order = Window.partitionBy("server").orderBy("hour")
    incidents = failing.select("server", "hour", (F.col("hour") - F.row_number().over(in_order)).alias("incident"))
    per_endpoint = counts.join(incidents, ["server", "hour"]).groupBy("server", "incident", "endpoint").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
    )
    worst = F.min(F.struct((-F.col("errors")).alias("fewer"), "endpoint"))
    found = per_endpoint.groupBy("server", "incident").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("errors").alias("errors"), worst.alias("worst")
    )
    return found.select(
        "server",
        F.timestamp_seconds(F.col("first") * _HOUR).alias("incident_start"),
        F.timestamp_seconds((F.col("last") + 1) * _HOUR).alias("incident_end"),
        "requests",
        F.col("errors").alias("server_errors"),
        F.col("worst.endpoint").alias("worst_endpoint"),
    )
