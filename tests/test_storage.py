"""Readers, writers, layouts and file statistics, checked against the files
on disk and by exact round trips."""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.profile import canonicalize_columns
from quarry.sources import files, sinks


@pytest.fixture()
def folder(scratch):
    return os.path.join(scratch, "storage-" + uuid.uuid4().hex[:8])


@pytest.fixture(scope="module")
def flights(spark, sf001):
    return canonicalize_columns(spark.read.parquet(os.path.join(sf001, "flights.parquet")))


def _walk(path):
    sizes = []
    for base, _, names in os.walk(path):
        sizes += [os.path.getsize(os.path.join(base, n)) for n in names if n.startswith("part-")]
    return sizes


def test_unknown_format_is_rejected(spark, flights, folder):
    with pytest.raises(ValueError):
        sinks.write_table(flights, "avro", folder)
    with pytest.raises(ValueError):
        files.read_table(spark, "xml", folder)


def test_read_file_set_names_every_missing_file(spark, flights, folder):
    flights.coalesce(1).write.parquet(f"{folder}/a")
    present = [os.path.join(f"{folder}/a", n) for n in os.listdir(f"{folder}/a") if n.startswith("part-")]
    missing = [f"{folder}/a/nope-1.parquet", f"{folder}/gone/nope-2.parquet"]
    with pytest.raises(FileNotFoundError) as err:
        files.read_file_set(spark, present + missing)
    assert all(m in str(err.value) for m in missing)
    assert files.read_file_set(spark, present).count() == flights.count()


def test_materialize_releases(spark, flights):
    with sinks.materialize(flights) as kept:
        assert kept.is_cached
    assert not kept.is_cached


def test_a_task_writes_few_folders(spark, folder):
    sinks.write_partitioned(spark.range(100).select((F.col("id") % 100).alias("k"), "id"), folder, ("k",))
    tasks = Counter(name.split("-")[1] for _, _, names in os.walk(folder) for name in names if name.startswith("part-"))
    assert sum(tasks.values()) == 100 and max(tasks.values()) <= 3
