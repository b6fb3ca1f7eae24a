"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

from orderlens.llm import spelling

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    at = next((n for n, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at + 1 :] == b[at + 1 :] if len(a) == len(b) else len(a) + 1 == len(b) and a[at:] == b[at + 1 :])


def made_up_counts() -> dict[str, int]:
    """Words with errors at every place, long words, and words that share their first half."""
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(250)}
    words |= {f"prefix{a}{b}" for a in "abcdef" for b in "abcdef"} | {"z" * 900, "z" * 901, "z" * 450 + "y" + "z" * 450, "strasse", "straße"}
    return {word: rng.choice([4, 5, 6, 30, 31, 200, 1200]) for word in sorted(words)}


def test_near_words_and_forms_match_all_pairs(spark):
    counts = made_up_counts()
    known = {x: n for x, n in counts.items() if len(x) >= 6 and n >= 5}
    near = {x: sorted((y for y in known if one_apart(x, y)), key=lambda y: (-known[y], y)) for x in known}
    form = {x: near[x][0] if near[x] and known[near[x][0]] >= 5 * known[x] else None for x in known}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    expected = {(x, form[x], root(x), known[x], len(near[x]), known.get(form[x])) for x in known}
    table = spark.createDataFrame([*counts.items(), (None, 50), ("nullcount", None)], "word string, n long")
    assert {tuple(row) for row in spelling.variants(table).collect()} == expected
    assert any(form[form[x]] for x in known if form[x])


def test_halves_of_many_words_are_split_over_shards(spark):
    table = spark.createDataFrame([(x, n) for x, n in made_up_counts().items()], "word string, n long")
    whole, split = (sorted(map(tuple, spelling.near_words(table, most).collect())) for most in (10**6, 7))
    assert whole == split and whole


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße STRASSE, été-Été 日本語abc x×y", None, "", "a1b " * 5000, "Straße"]
    expected = Counter(x.translate(LOWER) for text in texts for x in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    table = spark.createDataFrame([(x, "clash") for x in texts], "text string, word string")
    assert {row["word"]: row["n"] for row in spelling.word_counts(table).collect()} == expected


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling.word_counts(spark.createDataFrame([], "text string")).count() == 0
