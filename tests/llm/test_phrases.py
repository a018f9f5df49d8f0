"""Collocations against counts of every phrase."""

import random

import pytest

from tests.llm import plain
from tidemark.llm import phrases


def made_up_docs(seed: int = 2) -> list[tuple]:
    """Texts of few words, so that long phrases repeat, with one prefix that a third of all phrases have."""
    r = random.Random(seed)
    word = lambda: r.choice(["a", "b", "É", "New", "york", "new", "x-1", "of", "the", "of", "the"])
    docs = [(t, None) for t in plain.ODD_TEXTS] + [("." * 50 + "a b", "en"), ("a\tb  a\u00a0b,a b", "en"), ("a b" * 40, "und")]
    for _ in range(120):
        text = "".join(word() + r.choice([" ", " ", " ", " ", "\t", ". ", ",", "\n"]) for _ in range(r.randint(1, 60)))
        docs.append((text + "in the new york times " * r.randint(0, 2), r.choice(["en", "en", "fr", None])))
    return docs


@pytest.mark.parametrize("room, capacity, top", [(phrases.TRIE_PHRASES, phrases.PARTITION_PHRASES, 2000), (300, 40, 25)])
def test_collocations_match_counts_of_all_phrases(spark, room, capacity, top):
    docs = made_up_docs()
    table = spark.createDataFrame([(t, l, "x", 1) for t, l in docs], "text STRING, lang STRING, word STRING, n INT").repartition(3)
    got = phrases.find_collocations(table, least=5, top=top, room=room, capacity=capacity).collect()
    want = plain.collocations(docs, 5, top)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert any(len(r["phrase"].split()) == 5 for r in got)


def test_texts_without_frequent_phrases(spark):
    docs = spark.createDataFrame([(None, "en"), ("one two", None), ("", "fr")], "text STRING, lang STRING")
    assert phrases.find_collocations(docs).count() == 0
    assert phrases.find_collocations(docs.where("false")).count() == 0
