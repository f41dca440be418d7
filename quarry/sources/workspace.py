"""Output folders for jobs that write intermediate or result tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir`` (the same place ``DataFrame.checkpoint`` uses), each
run in a fresh, uniquely named subfolder, so concurrent runs never collide and
no job ever replaces data it did not write.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    When none is configured, a local-mode session (one machine, so a local
    folder is shared by every task) gets a new private temporary folder as
    its checkpoint folder; any other session fails, asking for the setting.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder every executor can reach before running jobs that write"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared root for one run of ``name``."""
    return f"{shared_root(spark)}/quarry-runs/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` evaluated once and saved to the shared checkpoint folder, with
    its lineage cut: later actions read the saved rows, and a lost executor
    costs a re-read, not a recomputation."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def with_row_keys(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` with a number that no other row has, and that column's name. The
    rows are saved with their numbers, so these stay the same whenever they are read."""
    taken = {c.lower() for c in df.columns}
    key = next(name for i in range(len(taken) + 1) if (name := f"row_{i}") not in taken)
    folder = fresh_folder(df.sparkSession, "keyed")
    df.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder), key
