"""Token counts of masked texts, and personal data among very long numbers.

All texts, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.llm import bpe, personal_data, token_trees

TEXTS = [
    None,
    "",
    "no personal data here",
    "call +4915112345678@example.org now",  # a phone number inside an address
    "0" * 5000 + ".1.2.3 and " + "7" * 5000 + ".1.2.3",
    "mail a.b@example.org, or 10.0.0.1; +49 151 1234 5678! " * 300,
]


def test_counts_are_those_of_the_masked_text(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    spec, counts = bpe.tokenizer_file(), personal_data.learn_potentials(docs)
    counted = token_trees.counts_after_edits(F.col("text"), lambda text: personal_data.mask_edits(text, counts), spec)
    masked = personal_data.masked(F.col("text"), counts)
    rows = {r.doc_id: r for r in docs.select("doc_id", "text", counted.alias("c"), masked.alias("masked")).collect()}
    own = bpe.codec(spec)
    for i, text in enumerate(TEXTS):
        assert rows[i].c.n_tokens == len(own.encode(text or ""))
        assert rows[i].c.n_tokens_edited == len(own.encode(rows[i].masked or ""))
    assert rows[3].masked == "call <email> now" or rows[3].masked == "call <phone> now"
    assert rows[4].c.n_edits == 1 and rows[5].c.n_edits == 900
