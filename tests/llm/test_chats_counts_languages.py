"""Chat repair against all ways to label turns, edited token counts against a
full count, and page languages on held-out pages."""

from __future__ import annotations

import itertools
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quarry.llm import bpe, chat_format, language_id, token_trees

OPEN = {"system": "S", "user": "U", "assistant": "A"}


def _legal(order: str) -> bool:
    turns = order.removeprefix("S")
    return bool(turns) and turns == "UA" * (len(turns) // 2)


def _cheapest(roles: list[str | None]) -> int:
    """Tries all labels, merges and up to three empty turns at every place."""
    best = 99
    fillers = ["", "U", "A", "UA", "AU"]
    for labels in itertools.product("SUA", repeat=len(roles)):
        relabelled = sum(OPEN.get(r) != label for r, label in zip(roles, labels)) * chat_format.RELABEL
        for joins in itertools.product([None, *fillers], repeat=len(roles) - 1):
            if any(j is None and a != b for j, a, b in zip(joins, labels, labels[1:])):
                continue
            middle = labels[0] + "".join("" if j is None else j + b for j, b in zip(joins, labels[1:]))
            for first, last in itertools.product(["", "U"], fillers):
                if _legal(order := first + middle + last):
                    inserted = len(order) - len(roles) + joins.count(None)
                    best = min(best, relabelled + joins.count(None) * chat_format.MERGE + inserted * chat_format.INSERT)
    return best


@pytest.mark.parametrize("block", [1, 2, 1000])
def test_chats_become_legal_at_the_least_cost(spark, block):
    # Made-up turns, with a role that doesn't exist and one that is missing.
    chats = [list(c) for n in (1, 2, 3) for c in itertools.product(["system", "user", "assistant", None], repeat=n)] + [["tool", "user"]]
    rows = [(i, t, role, f"{i}.{t}", "x") for i, chat in enumerate(chats) for t, role in enumerate(chat)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    found = chat_format.formatted_chats(turns, block=block).orderBy("conv_id", "position").collect()
    assert len(found) == len(rows)
    for i, group in itertools.groupby(found, key=lambda r: r.conv_id):
        group = list(group)
        text = "".join(r.rendered for r in group)
        pieces = text.split("<|im_start|>")[1:]
        assert all(p.endswith("<|im_end|>\n") for p in pieces)
        assert _legal("".join(OPEN[p.split("\n")[0]] for p in pieces))
        assert [line for line in text.replace("<|im_end|>", "\n").split("\n") if "." in line] == [f"{i}.{t}" for t in range(len(chats[i]))]
        cost = sum(r.merged * chat_format.MERGE + r.n_inserted * chat_format.INSERT + (r.role != r.repaired_role) * chat_format.RELABEL for r in group)
        assert cost == _cheapest(chats[i])


def test_odd_chats(spark):
    rows = [(None, None, None, None), (None, None, None, None), (1, 0, "user", "a"), (1, 0, "user", "a"), (1, None, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = chat_format.formatted_chats(turns).orderBy("conv_id", "position").collect()
    assert len(found) == 5
    assert "".join(r.rendered for r in found if r.conv_id == 1) == "<|im_start|>user\na\na<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert chat_format.formatted_chats(turns.limit(0)).count() == 0


def test_blocks_stay_small_where_turn_numbers_repeat(spark):
    # Made-up turns without a chat id, with few turn numbers or none, and many equal rows.
    rng = random.Random(6)
    rows = [(None, rng.choice([0, 1, None]), rng.choice(["user", "assistant", None]), rng.choice(["a", "b", None])) for _ in range(400)]
    rows += [(1, t, ["user", "assistant"][t % 2], f"t{t}") for t in range(30)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")

    def formatted(block):
        return chat_format.formatted_chats(turns, block=block).orderBy("conv_id", "position").collect()

    def cost(found):
        return sum(r.merged * chat_format.MERGE + r.n_inserted * chat_format.INSERT + (r.role != r.repaired_role) * chat_format.RELABEL for r in found)

    small, whole = formatted(7), formatted(1000)
    assert max(r.position["at"] for r in small) < 7
    assert [(r.conv_id, r.turn, r.role) for r in small] == [(r.conv_id, r.turn, r.role) for r in whole]
    assert cost(small) == cost(whole)
    assert "".join(r.rendered for r in small if r.conv_id) == "".join(r.rendered for r in whole if r.conv_id)


def test_the_block_size_changes_no_result(spark):
    # Made-up turns with one number and one role, whose texts begin alike.
    rows = [(1, 0, "user", "the same long beginning of every turn " * 3 + str(i % 35)) for i in range(40)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    first, *others = ([(r.role, r.merged, r.rendered) for r in chat_format.formatted_chats(turns, block=b).orderBy("position").collect()] for b in (1000, 10, 7))
    assert len(first) == 40 and all(x == first for x in others)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _count(tokenizer, text):
    return len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_edited_counts_equal_full_counts(tokenizer):
    own, rng = bpe.codec(bpe.tokenizer_file()), random.Random(3)
    # Made-up pieces that split differently next to one another.
    pieces = ["the", " ", "  ", "\n", "'", "r", "e", "'re", "42", " word", "é", "東京", "<|endof", "text|>", "<|endoftext|>", "!?", "\U0001f600", "s"]

    def text(n):
        return "".join(rng.choices(pieces, k=n))

    for _ in range(1500):
        old = text(rng.choice([0, 1, 5, 60, 400]))
        tree = token_trees.TokenTree.of(own, old)
        for _ in range(3):  # later edits reuse the updated tree
            edits = []
            for _ in range(rng.randrange(5)):
                start = rng.randint(0, len(old))
                edits.append({"start": start, "end": rng.randint(start, min(len(old), start + rng.choice([0, 3, 90]))), "replacement": text(rng.randrange(4))})
            expected = old
            for start, end, new in reversed(token_trees._in_order(edits, len(old))):
                expected = expected[:start] + new + expected[end:]
            old, _ = token_trees.apply_edits(own, tree, old, edits)
            assert old == expected
            assert (tree.n_chars, tree.n_tokens) == (len(old), _count(tokenizer, old))


def test_only_the_edited_region_is_encoded_again(spark, tokenizer):
    long = "some plain words in a row. " * 20_000
    rows = [(1, long, [(300_000, 300_005, "<email>")]), (2, None, None), (3, "", [(0, 0, "new")]), (4, "abc", [(2, 1, "x"), (0, 9, "x"), (None, 1, "x"), (1, 2, None)])]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, edits {token_trees.EDITS}")
    spec = bpe.tokenizer_file()
    counted = docs.withColumn("tree", token_trees.token_tree(F.col("text"), spec))
    new = counted.select("doc_id", token_trees.edited(F.col("text"), F.col("tree"), F.col("edits"), spec).alias("new"))
    found = {r.doc_id: r for r in new.select("doc_id", "new.text", "new.encoded", token_trees.token_count(F.col("new.tree")).alias("n")).collect()}
    assert found[1].encoded < 300
    assert [found[i].text for i in (2, 3, 4)] == ["", "new", "ac"]
    assert all(r.n == _count(tokenizer, r.text) for r in found.values())


def test_languages_of_held_out_pages(spark):
    # Made-up sentences in two languages.
    english = "the river runs through the old town and the people walk along it every evening".split()
    german = "der alte fluss fließt durch die stadt und die leute gehen jeden abend an ihm entlang".split()
    rng = random.Random(1)

    def text(words, n):
        return " ".join(rng.choices(words, k=n))

    docs = [(text(w, 40), lang) for w, lang in ((english, "en"), (german, "de")) for _ in range(20)] + [(None, "en"), ("x", None)]
    model = language_id.learn_text_model(spark.createDataFrame(docs, "text string, lang string"))
    assert model.languages == ["de", "en"]

    pages, truth = [], {}
    for i in range(80):
        words, lang = ((english, "en"), (german, "de"))[i % 2]
        pages.append((i, f"https://{lang}.example.{lang}/{i}", f'<html lang="{lang}"><style>the the the</style><p>{text(words, 12)}</p></html>', "x"))
        truth[i] = lang
    pages += [(100, "https://de.example.de/empty", None, "x"), (101, "https://new.example.de/", "", "x"), (102, None, f"<p>{text(english, 9)}", None), (None, None, None, None)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, declared string")
    found = {r.page_id: r for r in language_id.identified_pages(df, model).collect()}
    assert len(found) == len(pages)
    assert all(found[i].language == lang for i, lang in truth.items())
    assert found[100].language == found[101].language == "de" and found[100].text_language is None
    assert found[102].language == "en"
    assert language_id.identified_pages(df.limit(0), model).count() == 0
    unknown = language_id.learn_text_model(spark.createDataFrame([], "text string, lang string"))
    assert {r.language for r in language_id.identified_pages(df, unknown).collect()} == {"und"}
