"""Corpus jobs: each function reads its tables from a folder and returns one
row per document, vector, page or turn, with digests in place of long values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bpe, chat_format, collocations, decontamination, language_id, licenses, neighbours, personal_data as pii, polytope, simhash, token_trees
from quarry.llm.toxicity import ToxicityChain
from quarry.sources.catalog import read_named


def _sha256(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ",").cast("binary"), 256)


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    found = licenses.license_scan(read_named(spark, root, "documents"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrase_starts").cast("bigint").alias("n_base"),
        F.array_min("phrase_starts").alias("first_word"),
        F.array_max("phrase_starts").alias("last_word"),
        F.array_join("phrase_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def nearest_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors to each vector whose id is divisible by 20, among all others."""
    vectors = read_named(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id in its group of near duplicates."""
    return simhash.near_duplicates(read_named(spark, root, "documents"), words_per_shingle=3, max_bits=3)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand inside ten-word windows of benchmark items, and of which items."""
    found = decontamination.contamination(read_named(spark, root, "documents"), read_named(spark, root, "benchmark"), window=10)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        _sha256(F.col("items")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text decoded from them."""
    coded = read_named(spark, root, "documents").select("doc_id", bpe.round_trip(F.col("text"), bpe.tokenizer_file()).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("bigint").alias("n_tokens"),
        _sha256(F.col("coded.ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: pattern matches per kind, a digest of
    them, and all spans as ``kind:start:end``."""
    docs = read_named(spark, root, "documents")
    found = docs.select("doc_id", pii.personal_spans(F.col("text"), pii.learn_potentials(docs)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == kind))).cast("bigint").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["base"])
    return found.select(
        "doc_id",
        *map(count, pii.KINDS),
        _sha256(listed(base)).alias("base_sha256"),
        F.array_join(listed(F.col("found")), ",").alias("spans"),
    )


def toxicity_chain(spark: SparkSession, root: str) -> ToxicityChain:
    """A chain fitted on the labelled documents: first their quality, then whether they are toxic."""
    return ToxicityChain(read_named(spark, root, "documents"), read_named(spark, root, "labels"), categories=("quality", "toxic"))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is toxic, and of good quality."""
    probabilities = toxicity_chain(spark, root).probabilities(F.col("text"))
    return read_named(spark, root, "documents").select("doc_id", probabilities.alias("p")).select(
        "doc_id",
        F.col("p")[0].alias("quality_probability"),
        F.col("p")[1].alias("toxic_probability"),
        (F.col("p")[1] >= 0.5).alias("toxic"),
    )


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count before and after its personal data is
    masked, and how many characters were encoded again for the second count."""
    docs, spec = read_named(spark, root, "documents"), bpe.tokenizer_file()
    potentials = pii.learn_potentials(docs)
    counted = token_trees.counts_after_edits(F.col("text"), lambda text: pii.mask_edits(text, potentials), spec)
    return docs.select("doc_id", counted.alias("c")).select(
        "doc_id", "c.n_tokens", "c.n_edits", F.col("c.n_tokens_edited").alias("n_tokens_masked"), F.col("c.encoded").alias("n_chars_encoded_again")
    )


def chat_formatting(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation turn with its repaired role and its piece of the formatted chat."""
    return chat_format.formatted_chats(read_named(spark, root, "conversations"))


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every web page, with text likelihoods learnt from ``documents``."""
    return language_id.identified_pages(read_named(spark, root, "pages"), language_id.learn_text_model(read_named(spark, root, "documents")))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of near duplicates, its group of them and whether it stands for the group."""
    return polytope.near_duplicates(read_named(spark, root, "embeddings"), least_cosine=0.9)


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations.collocations(read_named(spark, root, "documents"), support=100, longest=5, top=2000)
