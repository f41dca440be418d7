"""Near duplicates, benchmark contamination and token round trips against brute force."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm import bpe, components, decontamination, simhash

# Made up for these tests: plain, empty, null, very long and repeated texts.
PASSAGE = "one small step over the old river bridge before the winter market opens again"
TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    PASSAGE,
    f"Before. {PASSAGE.upper()}! After.",
    f"{PASSAGE}, {PASSAGE}",
    "one small step over the old river",
    "café naïve 東京 <|endoftext|>   \U0001f600\r\n  x",
    "lorem ipsum dolor " * 20_000,
    PASSAGE,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", -1) for i, t in enumerate(TEXTS)] + [(4, PASSAGE, "x", -1), (None, PASSAGE, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, hash long")


def _fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups(docs):
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    prints = {i: _fingerprint(t) for i, t in enumerate(TEXTS)}
    assert all(int(r.fingerprint, 16) == prints[r.doc_id] for r in rows if r.doc_id is not None)
    groups = {r.doc_id: r.component_id for r in rows}
    assert groups[0] == groups[1] == groups[2] == 0
    assert groups[10] == groups[4] == groups[None] == 4


def test_links_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(5)
    seeds = rng.integers(-(1 << 62), 1 << 62, 40)
    found = {int(s) ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(0, 4), replace=False)) for s in seeds for _ in range(8)}
    group = {x: x for x in found}
    for a in sorted(found):
        for b in found:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in found], "fingerprint long"))
    roots = {r.node: r.root for r in components.components(links).collect()}
    assert {x: roots.get(x, x) for x in found} == group


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_a_plain_scan(spark, docs):
    items = [(1, PASSAGE), (2, "the old river"), (3, None), (4, "..."), (5, "nowhere to be seen"), (2, "the old river"), (11, PASSAGE + " today")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contamination(docs, benchmark).collect()
    assert len(rows) == docs.count()
    for r in rows:
        w = _words(PASSAGE if r.doc_id is None else TEXTS[r.doc_id])
        hit, found = set(), set()
        for item, text in items:
            v = _words(text)
            n = min(10, len(v))
            windows = {tuple(v[i : i + n]) for i in range(len(v) - n + 1)} if v else set()
            for i in range(len(w) - n + 1) if n else ():
                if tuple(w[i : i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item))
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))


def test_contamination_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r.n_hit for r in decontamination.contamination(docs, none).collect()} == {0}
    assert decontamination.contamination(docs.limit(0), none).count() == 0
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_clean_documents_stay(spark, docs):
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    kept = decontamination.without_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1, 2, 3, 7, 8, 9]


def test_rows_are_dropped_by_their_own_text(spark):
    # Made-up rows: ids are missing or repeated, texts differ or are copies.
    other, third = "a quiet morning in the harbour with no wind at all today", "seven green lamps hang above the narrow door of the inn"
    rows = [(None, PASSAGE), (None, other), (None, other), (5, PASSAGE), (5, third), (5, other), (6, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id long, text string")
    clean = decontamination.without_contaminated(docs, benchmark).collect()
    assert sorted(map(str, clean)) == sorted(str(r) for r in docs.collect() if r.text != PASSAGE)
    assert {(r.doc_id, r.text) for r in simhash.one_of_each_group(docs).collect()} == {(5, PASSAGE), (5, third), (5, other)}
    unnamed = simhash.one_of_each_group(docs.where("doc_id is null")).collect()
    assert sorted(r.text for r in unnamed) == sorted([PASSAGE, other])


def test_token_ids_equal_the_library(spark, docs, data_dir):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain.no_truncation()
    plain.no_padding()
    documents = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    texts = docs.select("text").union(documents.select("text"))
    for r in texts.select("text", bpe.round_trip(texts.text, bpe.tokenizer_file()).alias("coded")).collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids
        assert r.coded.ids == ids
        assert r.coded.decoded == plain.decode(ids, skip_special_tokens=False)
