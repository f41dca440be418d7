"""Licence phrases, neighbours, personal data and toxicity against brute force or held-out rows.

All texts, numbers and addresses are made up for these tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import licenses, neighbours, personal_data
from quarry.llm.toxicity import ToxicityChain

LETTERS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def test_license_phrases_are_all_found(spark):
    texts = [None, "", "CC BY cc by\ncc-by 4.0", "Under the GNU General Public License. All rights reserved!", "by cc", "all rights " * 5000 + "reserved",
             "Licensed under the Apache License, Version 2.0."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.license_scan(docs).collect()}
    for i, text in enumerate(texts):
        w = re.findall(LETTERS, (text or "").lower())
        starts = sorted(s for p in licenses.PHRASES for s in range(len(w)) if w[s : s + len(p.split())] == p.split())
        assert (rows[i].n_words, rows[i].phrase_starts) == (len(w), starts)
    assert rows[3].phrase_labels == ["gpl", "reserved"] and rows[6].labels == ["apache-2.0"] and rows[1].score == 0
    assert licenses.license_scan(docs.limit(0)).count() == 0


def test_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 16))
    vectors[100:400] = vectors[100]  # a large group of copies
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [float("nan")] * 16, "x"), (9004, [None] * 16, "x"), (None, [1.0] * 16, "x")]
    held = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = neighbours.nearest_neighbours(held.where("vec_id % 20 = 0"), held, k=20, block_rows=500).toPandas()
    hits = []
    for q, group in found.groupby("query_id"):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        got = group.sort_values("rank")
        assert list(got["rank"]) == list(range(1, 21))
        assert np.allclose(got["score"], scores[got["vec_id"]])
        hits.append(len(set(order) & set(got["vec_id"])) / 20)
    assert len(hits) == 75 and np.mean(hits) >= 0.9


def test_short_and_altered_notices(spark):
    cases = [
        ("# MIT License", ["mit"], 1),
        ("Permission is given, free of charge, to any person obtaining a copy", ["mit"], None),
        ("free of charge to any visitor; a person obtaining a copy pays", [], 0),
        ("GNU Lesser General Public License, version 2.1", ["gpl", "lgpl-2.1"], 1),
        ("SPDX-License-Identifier: AGPL-3.0-only", ["agpl-3.0"], 1),
        ("under the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ["gpl", "gpl-3.0"], 1),
        ("binary forms and source use", [], 0),
        ("license MIT", [], 0),
        ("source and binary forms " * 2000 + "All rights reserved", ["reserved"], 1),
        ("in source and binary forms", [], 0),
        ("use in source and binary forms", ["bsd"], None),
        (None, [], 0),
    ]
    # further columns share their names with those that the scan makes
    docs = spark.createDataFrame([(i, text, 7, "x") for i, (text, _, _) in enumerate(cases)] * 2, "doc_id int, text string, n_words int, w string")
    rows = licenses.license_scan(docs).collect()
    assert len(rows) == 2 * len(cases)
    for row in rows:
        text, labels, score = cases[row.doc_id]
        assert row.labels == labels, text
        assert row.score == score if score is not None else 0 < row.score < 1, text


def test_pattern_spans_match_the_plain_patterns():
    pieces = ["a.b@c-d.example.org", "x@y", "@", "10.20.30.40", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
              "+1 (555) 010-0199", "+12", "555 010 0199", "word", "é", "7", ".", "+", "-", " "]
    plain = {
        0: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        1: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        2: (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and personal_data._passes_luhn(d)),
        3: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15),
    }
    rng = np.random.default_rng(1)
    for _ in range(3000):
        text = "".join(rng.choice(pieces) + rng.choice(["", " ", ""]) for _ in range(12))
        expected = [(k, *m.span()) for k, (p, ok) in plain.items() for m in re.finditer(p, text) if ok(m[0])]
        assert personal_data.pattern_spans(text) == expected, text
    assert personal_data.pattern_spans("4111111111111111")[0][0] == 2


def test_repeated_number_takes_the_label_of_its_double(spark):
    filler = " plain words" * 500
    text = f"Call +1 (555) 010-0199.{filler} Again: (555) 010-0199."
    docs = spark.createDataFrame([(0, text), (1, None), (2, ""), (3, "order 20301 of 7")], "id int, text string")
    counts = personal_data.learn_potentials(docs)
    rows = {r.id: r for r in docs.select("id", personal_data.personal_spans(docs.text, counts).alias("s"), personal_data.masked(docs.text, counts).alias("m")).collect()}
    assert [(s.kind, s.base) for s in rows[0].s] == [("phone", True), ("phone", False)]
    assert "010" not in rows[0].m and rows[1].m is None and rows[2].m == "" and rows[3].m == "order 20301 of 7"


def test_secrets_and_their_repeats(spark):
    # Made-up secrets, in a corpus where most long strings are harmless checksums.
    secret, checksum = "Zx81kQ0pLm44TtVw9sRb27", "0123456789abcdef0123456789abcdef01234567"
    texts = [f"api_key: '{secret}' then {'plain words ' * 300}{secret}.", *[f"checksum {i}{checksum}" for i in range(50)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    counts = personal_data.learn_potentials(docs)
    rows = docs.select("text", personal_data.personal_spans(docs.text, counts).alias("s")).orderBy("id").collect()
    assert [(x.kind, x.base, rows[0].text[x.start : x.end]) for x in rows[0].s] == [("secret", False, secret)] * 2
    assert not any(r.s for r in rows[1:])
    assert personal_data.learn_potentials(docs.limit(0)) == {}
    assert [x[0] for x in personal_data.find_spans(texts[0], {})] == [4, 4]


def test_damaged_personal_data_is_found_again(spark, data_dir):
    """The field learns from one half of the texts. In the other half, all that
    patterns go by is removed: country codes, the dots of hosts, names of secrets."""
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet").where("text is not null")
    counts = personal_data.learn_potentials(docs.where("doc_id % 2 = 0"))
    text = F.regexp_replace("text", r"\+1 (?=\()", "")
    text = F.regexp_replace(F.regexp_replace(text, r"(@mail\d)\.example\.com", "$1"), '(?i)token = (?=")', "")
    held_out = docs.where("doc_id % 2 = 1").select(text.alias("text"))
    damaged = {"phone": r"\(\d{3}\) 555-\d{4}", "email": r"[\w.]*@mail\d(?!\.)", "secret": r'(?<=")[0-9a-fA-F]{40}(?=")'}
    there = found = false_alarms = 0
    for row in held_out.select("text", personal_data.personal_spans(F.col("text"), counts).alias("spans")).toLocalIterator():
        own = [s for s in row.spans if not s.base]
        places = [(kind, *m.span()) for kind, pattern in damaged.items() for m in re.finditer(pattern, row.text)]
        there += len(places)
        found += sum(any(s.kind == kind and s.start < b and a < s.end for s in own) for kind, a, b in places)
        false_alarms += sum(not any(s.kind == kind and s.start < b and a < s.end for kind, a, b in places) for s in own)
    assert there > 100 and found >= 0.95 * there and false_alarms <= 0.02 * there


def test_belief_propagation_is_exact_on_a_chain():
    rng = np.random.default_rng(2)
    own, pair = rng.random((3, 5)), rng.random((2, 5, 5)) + 0.1
    joint = np.einsum("a,b,c,ab,bc->abc", *own, *pair)
    exact = np.stack([joint.sum(axis=(1, 2)), joint.sum(axis=(0, 2)), joint.sum(axis=(0, 1))]) / joint.sum()
    assert np.allclose(personal_data.marginals(own, np.array([[0, 1], [1, 2]]), pair), exact, atol=1e-2)


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(600):
        text = list(rng.choice(words, rng.integers(5, 200)))
        if i % 5 == 0:
            text[0] = rng.choice(["grumblefool", "snarkhead"])
        rows.append((i, " ".join(text), int(i % 5 == 0), int(i % 7 == 0)))
    docs = spark.createDataFrame([*rows, (None, None, None, None), (9999, None, None, None)], "doc_id long, text string, toxic int, quality int")
    labels = docs.where("doc_id < 400 or doc_id is null").select("doc_id", "toxic", "quality")
    chain = ToxicityChain(docs, labels, ("quality", "toxic"))
    scored = docs.where("doc_id >= 400").select("toxic", chain.probabilities(docs.text)[1].alias("p")).collect()
    assert all((r.p >= 0.5) == bool(r.toxic) for r in scored)
    empty = ToxicityChain(docs, labels.limit(0), ("toxic",))
    assert docs.select(empty.probabilities(docs.text)[0].alias("p")).agg({"p": "max"}).first()[0] == pytest.approx(0, abs=1e-6)


def test_rare_toxic_words_are_learnt(spark):
    # Made-up texts: each of twelve insults stands in 6 of 2,000 labelled rows.
    rng = np.random.default_rng(5)
    insults = [f"{word}{end}" for word in ("grumble", "snark", "blöd", "bête") for end in ("fool", "kopf", "tête")]
    rows = []
    for i in range(2400):
        text = list(rng.choice([f"w{j}" for j in range(300)], 30))
        toxic = i < 72 or i >= 2300
        if toxic:
            text[3] = insults[i % 12]
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    chain = ToxicityChain(docs, docs.where("doc_id < 2000"))
    scored = docs.where("doc_id >= 2000").select("toxic", chain.probabilities(docs.text)[0].alias("p")).collect()
    assert all((r.p >= 0.5) == bool(r.toxic) for r in scored)
