"""The corpus jobs and the whole pipeline over small stored tables, value by value.

All texts, addresses and insults are made up for these tests.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import bpe, jobs
from quarry.sources.workspace import fresh_folder

ITEM = "one small step over the old river bridge before the winter market opens again"
PLANTED = {
    9001: f"they wrote: {ITEM}. And then went home to sleep for a long while",
    9002: "write to jo@example.org or to 10.0.0.1 when the garden gate is locked at night",
    9003: "All rights reserved. See the General Public License; all rights reserved, again and for good",
    9004: "what a grumblefool he was to leave the window open all through the long cold season",
    9005: None,
    9006: "",
}
EMPTY = sha256(b"").hexdigest()


@pytest.fixture(scope="module")
def root(spark):
    """A folder of tables: 500 plain documents of which one in five is toxic, a
    copy of the second one, and the planted documents above."""
    rng = np.random.default_rng(4)
    plain = {i: " ".join(rng.choice([f"w{j}" for j in range(300)], 40)) for i in range(500)}
    plain |= {i: f"{rng.choice(['grumblefool', 'snarkhead'])} {text}" for i, text in plain.items() if i % 5 == 0}
    texts = plain | {8000: plain[1]} | PLANTED
    # The last two columns share names with columns that the stages make themselves.
    docs = [(i, text, "en", "made-up", None if text is None else len(text), "kept", -1) for i, text in texts.items()]
    folder = fresh_folder(spark, "corpus-test")
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long, words string, fingerprint long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 7 == 0), int(i % 5 == 0)) for i in range(400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(7, ITEM), (8, None), (9, "never seen")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def _planted(job, spark, root):
    return {r.doc_id: tuple(r)[1:] for r in job(spark, root).where("doc_id >= 9000").collect()}


def test_licence_columns(spark, root):
    found = _planted(jobs.license_scan, spark, root)
    assert found[9003][:5] == (15, 3, 0, 8, "gpl,reserved")
    assert found[9005][:5] == found[9006][:5] == (0, 0, None, None, "")


def test_personal_data_columns(spark, root):
    found = _planted(jobs.personal_data, spark, root)
    assert found[9002] == (1, 1, 0, 0, sha256(b"email:9:23,ip:30:38").hexdigest(), "email:9:23,ip:30:38")
    assert found[9005] == found[9006] == (0, 0, 0, 0, EMPTY, "")


def test_contamination_columns(spark, root):
    found = _planted(jobs.benchmark_contamination, spark, root)
    assert found[9001] == (26, 14, 1, sha256(b"7").hexdigest(), True)
    assert found[9005] == (0, 0, 0, EMPTY, False)


def test_token_columns(spark, root):
    found = _planted(jobs.token_round_trip, spark, root)
    library = Tokenizer.from_str(bpe.tokenizer_file())
    for i, text in PLANTED.items():
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i] == (len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest())


def test_the_pipeline_keeps_masks_and_encodes_clean_documents(spark, root):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    assert set(kept) == {i for i in range(500) if i % 5} | {9002, 9003, 9005}  # 9006 is as empty as 9005
    assert kept[9002].text == "write to <email> or to <ip> when the garden gate is locked at night"
    assert kept[9003].text == PLANTED[9003]
    library = Tokenizer.from_str(bpe.tokenizer_file())
    assert all(r.ids == library.encode(r.text, add_special_tokens=False).ids and r.n_tokens == len(r.ids) for r in kept.values())


def test_the_pipeline_takes_an_empty_table(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, root)
    assert docs.collect() == []
