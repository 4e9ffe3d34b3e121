"""Texts that stand next to each other, very short benchmark items and very long white space."""

import random

import pytest

from farecast.llm import decontaminate, mixing, token_ledger


@pytest.fixture(scope="module")
def item():
    """A made-up benchmark item."""
    draw = random.Random(2)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randrange(2, 9))) for _ in range(40))


def test_a_copy_is_found_whatever_text_stands_next_to_it(spark, item):
    words = item.split(" ")
    texts = []
    for n in range(1, 20):  # the text before ends as the copy begins, the text after begins as it ends
        texts += ["x " * n + " ".join(words[:n]), item, " ".join(words[-n:]) + " y" * n]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontaminate.benchmark_leaks(docs, benchmark).collect()
    assert sorted(tuple(r) for r in found) == [(i, 7, 0, len(item)) for i in range(1, len(texts), 3)]


def test_short_items_are_found_word_for_word(spark):
    texts = ["What is  2+2?", "so: WHAT IS 2+2? four", "what is 2+2?", "somewhat is 2+2?", None, "", "Oslo", "Oslofjord", "in Oslo.", "Osl o"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "What is 2+2?"), (2, "oslo"), (3, "Oslo"), (4, " "), (5, None), (None, "four")]
    found = decontaminate.benchmark_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 0, 16), (2, 1, 0, 12), (6, 2, 0, 4), (6, 3, 0, 4), (8, 2, 0, 7), (8, 3, 0, 7)]


def test_only_very_long_white_space_is_cut(monkeypatch):
    monkeypatch.setattr(token_ledger, "LONGEST_BLANK", 4)
    for text in ("", "a b", "ab    cd", "    ", "a \n\t b  c"):
        assert list(token_ledger.pieces(text)) == [text]
    assert list(token_ledger.pieces("ab" + " " * 9 + "c  d")) == ["ab    ", "    ", " c  d"]
    assert list(token_ledger.pieces(" " * 8)) == ["    ", "    "]


def test_a_mix_keeps_columns_with_the_names_it_uses(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", "n", "p") for i in range(20)], "doc_id long, text string, source string, numbers string, planned_id string")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy"] and mixed.where("numbers = 'n' and planned_id = 'p'").count() == mixed.count() > 20
