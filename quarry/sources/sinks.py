"""Writers for the compared formats and layouts, and persistence of shared inputs.

Writes fail when the target exists (``mode="errorifexists"``) unless the
caller asks for ``mode="overwrite"``. The jobs in this library write below
fresh folders they name themselves (see ``quarry.sources.workspace``) and
replace only folders they wrote earlier in the same run.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.files import CSV_OPTIONS, FORMATS, JSON_OPTIONS
from quarry.sources.workspace import fresh_folder

# Codec per format as the comparison records it: text formats uncompressed,
# columnar formats with Snappy (pinned, because Spark's ORC default is zstd).
DEFAULT_CODECS = {"csv": "uncompressed", "json": "uncompressed", "parquet": "snappy", "orc": "snappy"}


WRITE_MODE = "errorifexists"


def write_csv(df: DataFrame, path: str, mode: str = WRITE_MODE, compression: str = "uncompressed") -> None:
    """CSV with a header; round-trips with ``read_csv``."""
    df.write.mode(mode).options(**CSV_OPTIONS).option("compression", compression).csv(path)


def write_json(df: DataFrame, path: str, mode: str = WRITE_MODE, compression: str = "uncompressed") -> None:
    """JSON Lines; round-trips with ``read_json``."""
    df.write.mode(mode).options(**JSON_OPTIONS).option("compression", compression).json(path)


def write_parquet(df: DataFrame, path: str, compression: str = "snappy", mode: str = WRITE_MODE) -> None:
    """Parquet with the given codec."""
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_orc(df: DataFrame, path: str, compression: str = "snappy", mode: str = WRITE_MODE) -> None:
    """ORC with the given codec."""
    df.write.mode(mode).option("compression", compression).orc(path)


def write_table(
    df: DataFrame, fmt: str, path: str, compression: str | None = None, mode: str = WRITE_MODE
) -> None:
    """Writes one copy in ``fmt``; an unknown format raises ``ValueError``."""
    fmt = fmt.lower()
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {', '.join(FORMATS)}")
    codec = compression or DEFAULT_CODECS[fmt]
    if fmt == "csv":
        write_csv(df, path, mode, codec)
    elif fmt == "json":
        write_json(df, path, mode, codec)
    elif fmt == "parquet":
        write_parquet(df, path, codec, mode)
    else:
        write_orc(df, path, codec, mode)


def write_repartitioned(df: DataFrame, path: str, n: int = 20, mode: str = WRITE_MODE) -> None:
    """Full round-robin shuffle into ``n`` balanced Parquet files."""
    df.repartition(n).write.mode(mode).parquet(path)


def write_coalesced(df: DataFrame, path: str, n: int = 2, mode: str = WRITE_MODE) -> None:
    """Merges into at most ``n`` Parquet files without a shuffle."""
    df.coalesce(n).write.mode(mode).parquet(path)


def write_partitioned(
    df: DataFrame,
    path: str,
    by: Sequence[str] = ("Year", "Month"),
    rows_per_file: int = 1_000_000,
    mode: str = WRITE_MODE,
) -> None:
    """One folder per value of ``by``, with files of about ``rows_per_file`` rows.

    Rows are counted per folder first, and the counts saved: their true size is
    then known, so they join by broadcast and the table's rows are shuffled once,
    whatever the table's size. A folder with
    ``n`` rows is then split into ``ceil(n / rows_per_file)`` buckets by a
    hash of the whole row. The buckets of all folders are numbered, and each goes
    to the shuffle partition of its number. Each folder therefore gets a few full
    files instead of one file per task, and a folder holding a third of the table
    is written by many tasks, not one. The hash is deterministic, so a retried task
    writes the same rows. The per-folder counts are one row per folder; only they
    are numbered in one task.

    A task sorts its rows by folder before it writes them, so its memory grows
    with the rows it gets: those of one bucket, whatever the table's size.
    """
    keys = [F.col(f"`{c}`") for c in by]
    so_far = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sizes = df.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(rows_per_file)).alias("__buckets"))
    counts = fresh_folder(df.sparkSession, "folder-sizes")
    sizes.select(
        *[F.col(f"`{c}`").alias(f"__k_{i}") for i, c in enumerate(by)],
        "__buckets",
        (F.sum("__buckets").over(so_far) - F.col("__buckets")).alias("__first"),
    ).write.parquet(counts)
    sizes = df.sparkSession.read.parquet(counts)
    match = None
    for i, c in enumerate(by):
        cond = df[c].eqNullSafe(sizes[f"__k_{i}"])
        match = cond if match is None else match & cond
    bucket = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("__buckets"))
    bucketed = df.join(sizes, match, "left").withColumn("__bucket", (F.col("__first") + bucket).cast("int"))
    total = sizes.agg(F.sum("__buckets")).first()[0] or 1
    clustered = bucketed.repartitionById(int(total), "__bucket").select(*[F.col(f"`{c}`") for c in df.columns])
    clustered.write.mode(mode).partitionBy(*by).parquet(path)


@contextmanager
def materialize(df: DataFrame, level: StorageLevel = StorageLevel.DISK_ONLY) -> Iterator[DataFrame]:
    """Persists ``df``, evaluates it fully once, and releases it on exit.

    For an input that several actions share (timed writes, checks). Disk
    storage keeps executor memory free for the work itself; a lost executor
    only means its blocks are recomputed from the lineage.
    """
    kept = df.persist(level)
    try:
        kept.count()
        yield kept
    finally:
        kept.unpersist()
