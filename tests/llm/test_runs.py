"""Runs of repeated phrases against a search of all periods, and odd texts."""

from __future__ import annotations

import random
import re

from cartlens.llm.runs import find_runs, with_runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, found by comparing the words at every distance."""
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        same = "".join("1" if a == b else "0" for a, b in zip(words, words[period:]))
        for stretch in re.finditer("1+", same):
            start, length = stretch.start(), len(stretch[0]) + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
    return sorted((*place, period) for place, period in found.items())


def made_up_words(chooser: random.Random) -> list[str]:
    """Letters with repeated phrases of all lengths."""
    words: list[str] = []
    for _ in range(chooser.randint(0, 6)):
        letters = "abcdefgh"[:chooser.choice([2, 3, 8])]
        phrase = [chooser.choice(letters) for _ in range(chooser.randint(1, 9))] * chooser.randint(1, 9)
        words += phrase[:chooser.randint(0, len(phrase))] + [chooser.choice(letters) for _ in range(chooser.randint(0, 5))]
    return words


def test_runs_equal_a_search_of_all_periods():
    chooser = random.Random(5)
    for _ in range(400):
        texts = [made_up_words(chooser) for _ in range(chooser.randint(1, 6))]
        assert find_runs(texts) == [all_runs(t) for t in texts]


def test_long_runs():
    assert find_runs([["a"] * 300_000, [i % 999 for i in range(100_000)]]) == [[(0, 300_000, 1)], [(0, 100_000, 999)]]


def test_texts_lose_their_repeats(spark):
    rows = [(1, "buy now " * 5 + "or later", "p"), (2, None, "p"), (3, " \t\n", "p"), (4, "no no no no no", None), (5, "a b \x1c c", "p"),
            (1, "buy now " * 5 + "or later", "p"), (None, "x " * 6, None)]
    found = with_runs(spark.createDataFrame(rows, "doc_id long, text string, periodic string")).collect()
    assert [(r["doc_id"], r["periodic"]["n_words"], r["periodic"]["collapsed"]) for r in found] == [
        (1, 12, "buy now or later"), (2, 0, ""), (3, 0, ""), (4, 5, "no no no no no"), (5, 3, "a b \x1c c"),
        (1, 12, "buy now or later"), (None, 6, "x")]
    assert [tuple(run) for run in found[0]["periodic"]["runs"]] == [(0, 10, 2)]


def test_an_empty_table_stays_empty(spark):
    assert with_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
