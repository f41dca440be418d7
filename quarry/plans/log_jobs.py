"""Access-log jobs over a folder of tables holding ``access_log``
(``file_name, line_no, line``) and ``ip_prefixes`` (``prefix, country``).

Each job takes the session and the folder and returns a DataFrame; jobs that
write use a fresh folder below the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.logs import PREFIX24, VALID
from quarry.operators import logs, synth
from quarry.operators.contracts import audit_lookup, require_passed
from quarry.plans import log_report
from quarry.sources.catalog import read_named, table_path
from quarry.sources.files import bare_path, bare_path_text, read_log_lines
from quarry.sources.workspace import checkpointed, fresh_folder
from quarry.streaming import logs as streaming

TOP_N = 10
SYNTH_SEED = 42
STREAM_FILES_PER_BATCH = 1_000


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "access_log")


def _lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_named(spark, root, "ip_prefixes")


def _records(spark: SparkSession, root: str) -> DataFrame:
    return logs.log_records(_lines(spark, root))


def _enriched(spark: SparkSession, root: str) -> DataFrame:
    return logs.enrich_with_country(logs.parse_access_log(_lines(spark, root)), _lookup(spark, root))


def classify_log_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every logical line with its label."""
    return logs.classify_log_lines(_lines(spark, root))


def parse_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed records of the valid lines."""
    return logs.parse_access_log(_lines(spark, root))


def count_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Malformed logical lines, counted in the parsing pass."""
    return logs.count_rejects(_records(spark, root))


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines and share per label, all six labels."""
    return logs.label_counts(_records(spark, root))


def label_counts_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Lines and share per log file and occurring label."""
    return logs.label_counts_by_file(_records(spark, root))


def status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Valid records per status code, most frequent first."""
    return logs.status_distribution(_records(spark, root))


def endpoint_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Valid records per endpoint path, most requested first."""
    return logs.endpoint_distribution(_records(spark, root))


def hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Valid records per UTC date and hour."""
    return logs.hourly_traffic(_records(spark, root))


def enrich_with_country(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records with their country."""
    return _enriched(spark, root)


def count_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Hits per resolved country."""
    return logs.counts_from_summary(logs.log_summary(_records(spark, root), _lookup(spark, root)))


def top_countries(spark: SparkSession, root: str) -> DataFrame:
    """The ten countries with the most hits."""
    return logs.top_countries(count_by_country(spark, root), TOP_N)


def unique_clients_by_country_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct client addresses per resolved country."""
    return logs.unique_clients_by_country(_enriched(spark, root))


def country_report(spark: SparkSession, root: str) -> DataFrame:
    """Top ten countries plus the invalid-record count, saved as one CSV file."""
    out = fresh_folder(spark, "country_report")
    return log_report.country_report(_lines(spark, root), _lookup(spark, root), out, TOP_N)


def log_funnel(spark: SparkSession, root: str) -> DataFrame:
    """One-row summary of the log job."""
    return log_report.log_funnel(_lines(spark, root), _lookup(spark, root))


def uncovered_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Prefixes of well-shaped lines with a valid address that the lookup lacks."""
    return logs.uncovered_prefixes(_records(spark, root), _lookup(spark, root))


def audit_ip_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Checks of the prefix lookup against the prefixes parsed records use."""
    facts = logs.valid_records(_records(spark, root)).select("prefix")
    return audit_lookup(_lookup(spark, root), "prefix", "country", facts, PREFIX24)


def expected_log_mix(total: int) -> dict[str, int]:
    """The mix a generated log should have: exact fault quotas per kind, the
    rest valid, and no out-of-range status."""
    quotas = synth.fault_quotas(total)
    return {VALID: total - sum(quotas.values()), **quotas}


def check_log_mix(
    spark: SparkSession, root: str, expected_total: int | None = None, expected: Mapping[str, int] | None = None
) -> DataFrame:
    """The log's label mix against an expected one: logical lines in all, lines
    per label (absent labels expect none), and that every fault kind occurs.

    Without expectations, the log's own counts are taken, so only a missing fault
    kind fails. The report is saved to a fresh folder first; then the job fails if any check did.
    """
    counts = checkpointed(logs.label_counts(_records(spark, root)))
    own = {r.label: r.lines for r in counts.collect()}  # six labels
    total = sum(own.values()) if expected_total is None else expected_total
    path = fresh_folder(spark, "log-mix")
    logs.check_label_mix(counts, total, own if expected is None else expected).write.parquet(path)
    report = spark.read.parquet(path)
    require_passed(report)
    return report


def _valid_fields(spark: SparkSession, root: str) -> DataFrame:
    return logs.valid_records(_records(spark, root)).select(
        "file_name", "line_no", "seq", "ip", "ident", "user", "timestamp", "request", "status", "bytes", "referer", "agent"
    )


def render_access_log(spark: SparkSession, root: str) -> DataFrame:
    """The fields of every valid line rendered back into a log line."""
    return synth.render_access_log(_valid_fields(spark, root), keep=("file_name", "line_no", "seq"))


def inject_log_faults(spark: SparkSession, root: str) -> DataFrame:
    """Rendered valid lines, numbered in log order, with exact fault quotas."""
    rendered = synth.render_access_log(_valid_fields(spark, root), keep=("file_name", "line_no", "seq"))
    numbered = synth.dense_ids(rendered, ["file_name", "line_no", "seq"]).select("id", "line")
    total = numbered.count()
    return synth.inject_log_faults(numbered, total)


def _synth_size(spark: SparkSession, root: str) -> int:
    """Synthetic logs are as long as the real one, so load tests grow with it."""
    return read_named(spark, root, "access_log").count()


def synthesize_access_log(spark: SparkSession, root: str) -> DataFrame:
    """A reproducible log as long as ``access_log`` from the prefix lookup."""
    return synth.synthesize_access_log(spark, _lookup(spark, root), _synth_size(spark, root), SYNTH_SEED)


def synthetic_load_test(spark: SparkSession, root: str) -> DataFrame:
    """The country report over a synthesized log written as text files."""
    out = fresh_folder(spark, "synthetic_load_test")
    lines = synth.synthesize_access_log(spark, _lookup(spark, root), _synth_size(spark, root), SYNTH_SEED)
    lines.select("line").write.text(f"{out}/log")
    return log_report.country_report(read_log_lines(spark, f"{out}/log"), _lookup(spark, root), f"{out}/report", TOP_N)


def _stream_source(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file-name pattern a stream watches for the log: the table's
    own folder when ``access_log.parquet`` is a folder of part files, else the
    tables' folder narrowed to that one file name."""
    path = table_path(root, "access_log")
    first = (
        spark.read.format("binaryFile")
        .load(path)
        .select(bare_path(F.col("path")).alias("file"))
        .limit(1)
        .first()
    )
    if first is not None and first.file == bare_path_text(path):
        return root, "access_log.parquet"
    return path, "*.parquet"


def _run_stream(start, output: str, spark: SparkSession) -> DataFrame:
    query = start()
    query.awaitTermination()
    return spark.read.parquet(output)


def stream_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Country counts kept current by a stream over the log files."""
    work = fresh_folder(spark, "stream_country_counts")
    source, pattern = _stream_source(spark, root)
    return _run_stream(
        lambda: streaming.stream_country_counts(
            spark, source, _lookup(spark, root), f"{work}/out", f"{work}/checkpoint",
            pattern=pattern, max_files_per_trigger=STREAM_FILES_PER_BATCH,
        ),
        f"{work}/out",
        spark,
    )


def stream_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Label counts kept current by a stream over the log files."""
    work = fresh_folder(spark, "stream_label_counts")
    source, pattern = _stream_source(spark, root)
    return _run_stream(
        lambda: streaming.stream_label_counts(
            spark, source, f"{work}/out", f"{work}/checkpoint", pattern=pattern, max_files_per_trigger=STREAM_FILES_PER_BATCH
        ),
        f"{work}/out",
        spark,
    )


def stream_parsed_log(spark: SparkSession, root: str) -> DataFrame:
    """Parsed records appended exactly once by a stream over the log files."""
    work = fresh_folder(spark, "stream_parsed_log")
    source, pattern = _stream_source(spark, root)
    return _run_stream(
        lambda: streaming.stream_parsed_log(
            spark, source, f"{work}/out", f"{work}/checkpoint", pattern=pattern, max_files_per_trigger=STREAM_FILES_PER_BATCH
        ),
        f"{work}/out",
        spark,
    )
