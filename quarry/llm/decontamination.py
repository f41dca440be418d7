"""Benchmark passages in training documents.

Every window of consecutive words of a benchmark item goes into a hash set,
which travels with the plan as a bitmap. Scanning a document tests each of its
windows against the bitmap, so nearly all windows drop out where they are read.
The few that remain are joined with the items' windows by hash and verified
word by word. Everything is built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import words
from quarry.sources.workspace import checkpointed, with_row_keys

#: The bitmap has 2**10 to 2**26 bits (8 MB), about 64 for each benchmark window while that lasts.
BITMAP_BITS = (10, 26)


def item_windows(benchmark: DataFrame, id_column: str, text_column: str, size: int) -> DataFrame:
    """``item, size, hash, words``: the distinct windows of each item. An item
    with fewer words than ``size`` is one window; one without words has none."""
    items = benchmark.select(F.col(id_column).alias("item"), words(F.col(text_column)).alias("w")).where(F.size("w") > 0)
    n = F.least(F.lit(size), F.size("w"))
    return (
        items.select("item", n.alias("size"), "w", F.explode(F.sequence(F.lit(1), F.size("w") - n + 1)).alias("i"))
        .select("item", "size", F.slice("w", F.col("i"), F.col("size")).alias("words"))
        .select("item", "size", F.xxhash64(F.transform("words", lambda w: F.xxhash64(w))).alias("hash"), "words")
        .distinct()
    )


def _bitmap(windows: DataFrame, count: int) -> tuple[Column, int]:
    """A constant ``array<bigint>`` with the bit of every window's hash set, and its size as a power of two."""
    power = min(max((64 * count).bit_length(), BITMAP_BITS[0]), BITMAP_BITS[1])
    place = F.pmod("hash", F.lit(1 << power))
    cells = windows.groupBy(F.shiftright(place, 6).alias("cell")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(hash, {1 << power}) & 63))")))
    bits = [0] * (1 << power - 6)
    for cell, value in cells.toLocalIterator():
        bits[cell] = value
    return F.from_json(F.lit(str(bits)), "array<bigint>"), power


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
    window: int = 10,
) -> DataFrame:
    """``<id>, n_words, n_hit, hits, items``: one row per row of ``docs``.

    ``hits`` holds the places (``start``, ``size`` in words, from 0) where a
    benchmark window occurs, in order; ``n_hit`` counts the words they cover;
    ``items`` are the ids of the items they come from, sorted as strings. A
    null or empty text has no words; an item with a null id marks its places
    but isn't listed. Items and documents may repeat, and either table may be
    empty. Only the named columns are read.
    """
    windows = checkpointed(item_windows(benchmark, item_column, item_text_column, window))
    sizes = sorted(row[0] for row in windows.select("size").distinct().collect())  # at most `window` values
    bitmap, power = _bitmap(windows, windows.count())

    def listed(hash_: Column) -> Column:
        bit = F.pmod(hash_, F.lit(1 << power))
        return F.getbit(bitmap[F.shiftright(bit, 6).cast("int")], bit.bitwiseAND(F.lit(63)).cast("int")) == 1

    def starts(size: int) -> Column:
        last = F.size("hashes") - size + 1
        found = F.filter(F.sequence(F.lit(1), last), lambda i: listed(F.xxhash64(F.slice("hashes", i, size))))
        return F.transform(F.when(last > 0, found).otherwise(F.array().cast("array<int>")), lambda i: F.struct(i.alias("start"), F.lit(size).alias("size")))

    scanned = docs.select(F.col(id_column).alias("id"), words(F.col(text_column)).alias("w")).select(
        "id", "w", F.transform("w", lambda w: F.xxhash64(w)).alias("hashes")
    )
    none = F.array().cast("array<struct<start: int, size: int>>")
    places = scanned.select("id", "w", F.concat(none, *map(starts, sizes)).alias("places"))
    # Saved, so that row numbers given below stay the same when a task runs again.
    found = checkpointed(
        places.select(
            "id",
            F.size("w").cast("bigint").alias("n_words"),
            F.transform(
                "places",
                lambda p: F.struct((p["start"] - 1).alias("start"), p["size"].alias("size"), F.slice("w", p["start"], p["size"]).alias("words")),
            ).alias("places"),
        )
    ).withColumn("row", F.monotonically_increasing_id())

    listing = windows.groupBy("hash", "size", "words").agg(F.collect_set("item").alias("items"))
    verified = (
        found.select("row", F.explode("places").alias("place"))
        .select("row", "place.*", F.xxhash64(F.transform("place.words", lambda w: F.xxhash64(w))).alias("hash"))
        .join(listing, ["hash", "size", "words"])
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "size"))).alias("hits"), F.flatten(F.collect_set("items")).alias("items"))
    )
    covered = F.aggregate(
        "hits",
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, hit: F.struct(
            (seen["n"] + F.greatest(F.lit(0), hit["start"] + hit["size"] - F.greatest(seen["end"], hit["start"]))).alias("n"),
            F.greatest(seen["end"], hit["start"] + hit["size"]).alias("end"),
        ),
    )["n"]
    return found.join(verified, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_hit"),
        F.coalesce("hits", none).alias("hits"),
        F.coalesce(F.array_sort(F.array_distinct(F.col("items").cast("array<string>"))), F.array().cast("array<string>")).alias("items"),
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the rows in which a benchmark window occurs. Each row is
    judged by its own text, whether its id is missing, repeated or neither."""
    keyed, key = with_row_keys(docs)
    hit = contamination(keyed, benchmark, key, **options).where("n_hit > 0").select(key)
    return keyed.join(hit, key, "left_anti").select(docs.columns)
