"""From raw documents to token ids: drop toxic documents, keep one of each
group of near duplicates, drop documents with benchmark passages, mask personal
data, and encode what is left.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage
before kept; ``folder`` holds the tables ``documents``, ``labels`` and
``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, decontamination, personal_data, simhash
from quarry.llm.jobs import toxicity_chain
from quarry.sources.catalog import read_named
from quarry.sources.workspace import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose probability of being toxic is below one half."""
    return docs.where(F.element_at(toxicity_chain(spark, root).probabilities(F.col("text")), -1) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in which no ten-word window of a benchmark item occurs."""
    return decontamination.without_contaminated(docs, read_named(spark, root, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and lengths to match."""
    text = personal_data.masked(F.col("text"), personal_data.learn_potentials(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their token ids and the text decoded from those."""
    coded = docs.withColumn("coded", bpe.round_trip(F.col("text"), bpe.tokenizer_file()))
    return coded.select("doc_id", "lang", "source", F.size("coded.ids").cast("bigint").alias("n_tokens"), "coded.ids", F.col("coded.decoded").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", mask_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents``; each stage's result is saved in the shared folder."""
    docs, folder = read_named(spark, root, "documents"), fresh_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
