"""Word collocations: phrases whose words stand together far more often than
their parts would by chance.

Frequent phrases are mined by partitioning. The tasks of a scan are dealt into a
few shards, and a phrase that occurs ``support`` times overall must occur
``support / shards`` times in one of them at least. So each shard is mined
completely at that lower support, length by length: a phrase can only be frequent
where the shorter phrases inside it are. The union of the shards' phrases is then
counted exactly over all texts. The number of shards is fixed, so the local
support doesn't fall as the corpus grows; a shard is counted by many tasks.

While mining, phrases are known by 64-bit hashes, and the union by a bit for each
hash. Phrases that pass by accident only cost a count: the last pass compares
words, not hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.workspace import checkpointed

_BLOCK_BYTES = 10 << 20  # about as much text as a task works on at a time

_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_kind = np.zeros(256, np.uint8)  # of each byte: 0 in a word, 1 between words, 2 between pieces
_kind[list(b" \t")] = 1
_kind[list(b".,;:!?\n\x0b\x0c\r")] = 2


class Words:
    """The words of a block of texts, as numbers into ``vocabulary``."""

    def __init__(self, languages: pa.Array, texts: pa.Array):
        nothing, line_break = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
        texts = pc.binary_join_element_wise(texts.cast(pa.large_string()).fill_null(""), nothing, line_break)  # a break after each text
        _, offsets, data = texts.buffers()
        borders = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
        raw = np.frombuffer(data, np.uint8)[: borders[-1]]
        kind = _kind[raw]
        inside = kind == 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        edges = np.concatenate([[0], edges, [len(raw)]]).astype(np.int32)
        runs = pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(edges), pa.py_buffer(_lower[raw])).dictionary_encode()
        first = 0 if inside[0] else 1
        starts = edges[first:-1:2]
        breaks = np.searchsorted(starts, np.flatnonzero(kind == 2))  # the word after each
        self.vocabulary = runs.dictionary
        self.words = runs.indices.to_numpy()[first::2]
        #: Whether each word follows the one before it in the same piece.
        self.follows = np.ones(len(starts) + 1, bool)
        self.follows[breaks] = False
        self.follows = self.follows[:-1]
        spoken = languages.cast(pa.string()).dictionary_encode()
        self.languages = spoken.dictionary
        self.language = np.repeat(spoken.indices.to_numpy(), np.diff(np.searchsorted(starts, borders)))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word and its language."""
        word, language = (np.array([xxhash.xxh64_intdigest(x) for x in names.cast(pa.binary()).to_pylist()], np.uint64) for names in (self.vocabulary, self.languages))
        return word[self.words] + language[self.language] if len(self.words) else np.empty(0, np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    for batch in batches:
        rows = max(1, len(batch) * _BLOCK_BYTES // max(batch.nbytes, 1))
        for start in range(0, len(batch), rows):
            yield Words(*batch.slice(start, rows).columns)


class HashSet:
    """A set of hashes as one bit each: it holds all its members, and some others.

    It has at least 16 bits for each member, but never more than ``2 ** 28`` in all.
    """

    def __init__(self, keys: DataFrame):
        size = min(max((16 * keys.count()).bit_length(), 16), 28)
        self._shift = np.uint64(64 - size)
        place = F.shiftrightunsigned("key", 64 - size)
        words = keys.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(key, {64 - size}) & 63 AS INT))")).alias("bits"))
        found = words.toArrow()
        self._bits = np.zeros(1 << size - 6, np.int64)
        self._bits[found["word"].to_numpy()] = found["bits"].to_numpy()

    def holds(self, keys: np.ndarray) -> np.ndarray:
        place = keys >> self._shift
        return (self._bits.view(np.uint64)[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


_STEP = np.uint64(0x9E3779B97F4A7C15)


def _phrases(block: Words, longest: int, frequent: Mapping[int, HashSet]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length from 2: the places where such phrases start and their
    hashes, with those left out that ``frequent`` doesn't hold or that contain one."""
    single = block.hashes()
    joined, starts = single, np.ones(len(single), bool)
    for length in range(2, longest + 1):
        if len(joined) < 2:
            return
        starts = starts[:-1] & starts[1:] & block.follows[length - 1 :]
        joined = joined[:-1] * _STEP + single[length - 1 :]
        places = np.flatnonzero(starts)
        keys = joined[places]
        if length in frequent:
            held = frequent[length].holds(keys)
            starts[places[~held]] = False
            places, keys = places[held], keys[held]
        yield length, places, keys


def _mine(batches: Iterator[pa.RecordBatch], lengths: range, frequent: Mapping[int, HashSet], shards: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase of ``lengths`` occurs in each block, by hash."""
    shard = TaskContext.get().partitionId() % shards
    for block in _blocks(batches):
        for length, _, keys in _phrases(block, lengths[-1], frequent):
            if length in lengths and len(keys):
                keys.sort()
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                counts = np.diff(first, append=len(keys))
                yield pa.record_batch([pa.array(np.full(len(first), shard, np.int32)), pa.array(keys[first].view(np.int64)), pa.array(counts)], ["shard", "key", "n"])


def _count(batches: Iterator[pa.RecordBatch], longest: int, frequent: Mapping[int, HashSet]) -> Iterator[pa.RecordBatch]:
    """How often each word and each phrase that ``frequent`` holds occurs in each block, and all words together as length 0."""

    def counted(length: int, numbers: np.ndarray, places: np.ndarray, size: int) -> pa.RecordBatch:
        first = np.zeros(size, np.int64)
        first[numbers[::-1]] = places[::-1]
        words = [block.vocabulary.take(pa.array(block.words[first + i])) for i in range(length)]
        text = pc.binary_join_element_wise(*words, " ") if length else pa.array([""] * size)
        columns = [block.languages.take(pa.array(block.language[first])), pa.array(np.full(size, length, np.int32)), text, pa.array(np.bincount(numbers, minlength=size))]
        return pa.record_batch(columns, ["lang", "length", "phrase", "n"])

    def numbered(codes: np.ndarray) -> tuple[np.ndarray, int]:
        found = pa.array(codes).dictionary_encode()
        return found.indices.to_numpy(), len(found.dictionary)

    for block in _blocks(batches):
        if not len(block.words):
            continue
        everywhere = np.arange(len(block.words))
        numbers, size = numbered(block.language)
        yield counted(0, numbers, everywhere, size)
        numbers, size = numbered(block.language.astype(np.int64) * len(block.vocabulary) + block.words)
        yield counted(1, numbers, everywhere, size)
        for length, places, _ in _phrases(block, longest, frequent):
            # A phrase is known exactly by the two phrases, one word shorter, that it starts and ends with.
            found, new_size = numbered(numbers[places].astype(np.int64) * size + numbers[places + 1])
            if not new_size:
                break
            yield counted(length, found, places, new_size)
            numbers, size = np.full(len(everywhere), -1, np.int64), new_size
            numbers[places] = found


def frequent_phrases(docs: DataFrame, support: int = 100, longest: int = 5, shards: int = 4, text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """``lang, length, phrase, n``: every word and every phrase of up to
    ``longest`` words that occurs ``support`` times or more in its language, and
    for each language the number of all its words, as length 0.

    Phrases don't cross ``. , ; : ! ?`` or line breaks. ``A`` to ``Z`` count as
    lower case. Texts without a language form the language ``und``; null texts
    have no words. Repeated rows count each time.
    """
    spoken = docs.select(F.coalesce(F.col(language_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))

    def passed(work: Callable, schema: str, **options) -> DataFrame:
        return spoken.mapInArrow(partial(work, **options), schema)

    frequent: dict[int, HashSet] = {}
    for lengths in (range(2, 3), range(3, 4), range(4, longest + 1)):
        lengths = range(lengths.start, min(lengths.stop, longest + 1))
        if lengths:
            mined = passed(_mine, "shard int, key long, n long", lengths=lengths, frequent=frequent, shards=shards)
            local = mined.groupBy("shard", "key").agg(F.sum("n").alias("n")).where(F.col("n") * shards >= support)
            union = HashSet(checkpointed(local.select("key").distinct()))
            frequent |= dict.fromkeys(lengths, union)
    counts = passed(_count, "lang string, length int, phrase string, n long", longest=longest, frequent=frequent)
    return counts.groupBy("lang", "length", "phrase").agg(F.sum("n").alias("n")).where(f"n >= {support} or length = 0")


def collocations(docs: DataFrame, support: int = 100, longest: int = 5, top: int = 2000, absorbed_percent: int = 100, **options) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases.

    ``a`` is how often a phrase occurs, and ``n`` the number of words. Cut in two,
    its parts occur ``l`` and ``r`` times, and ``score`` is ``1000 a n / (l r)``,
    rounded down; the cut with the lowest score counts, the first of equals. A
    phrase is left out if a longer frequent one contains it and occurs at least
    ``absorbed_percent`` percent as often. Ties in score go to the larger ``a``,
    then to the phrase that comes first in byte order.
    """
    counts = checkpointed(frequent_phrases(docs, support, longest, **options))
    phrases = counts.where("length > 1").select("lang", "length", "phrase", F.col("n").alias("a"))
    # Whatever contains a phrase and is frequent enough contains it with one more word that is so, too.
    inner = F.array(*[F.expr(f"substring_index(phrase, ' ', {side}(length - 1))") for side in ("", "-")])
    longer = phrases.where("length > 2").select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    closed = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed_percent} * a")

    cut = closed.select("lang", "phrase", "a", "length", F.explode(F.expr("sequence(1, length - 1)")).alias("k")).selectExpr(
        "*", "substring_index(phrase, ' ', k) as head", "substring_index(phrase, ' ', k - length) as tail"
    )
    parts = counts.where("length > 0")
    total = counts.where("length = 0").select("lang", F.col("n").alias("n"))
    scored = (
        cut.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
        .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
        .join(total, "lang")
        .withColumn("score", F.expr("(CAST(a AS DECIMAL(38, 0)) * n * 1000) div (CAST(l AS DECIMAL(38, 0)) * r)"))
    )
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
