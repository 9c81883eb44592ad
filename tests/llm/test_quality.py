"""Measures against a plain version on random texts, and the vote model on corpora of known quality."""

import random
from collections import Counter

import numpy as np
import pytest

from ridestar.llm import quality

# Texts made up for the tests.
GOOD = "The river was high after the rain, and the old bridge near the mill had to be closed for two days. "


def plain(text):
    """The measures by loops; only counts that the docstring defines."""
    text = text or ""
    cut = "".join(" " if c in "\t\n\v\f\r" else c for c in text)
    words = [w for w in cut.split(" ") if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_lines": len(lines),
        "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
        "n_repeat_words": len(repeated),
    }


def test_measures_of_random_texts(spark):
    draw = random.Random(1)
    pieces = ["a", "b", "é", "日本", "#", "<x>", " ", " ", "\n", "\n", "\t", " ", "\x1f", " ", "12"]
    texts = [None, "", " \n"] + ["".join(draw.choices(pieces, k=draw.randrange(60))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    for found in quality.with_measures(rows).collect():
        wanted = plain(texts[found.doc_id])
        assert {name: found[name] for name in wanted} == wanted, texts[found.doc_id]


def test_marks_are_parts_of_letters():
    letters = quality.MEASURES.index("n_letters")
    assert quality.measure("हिन्दी")[letters] == 6 and quality.measure("a1_ é")[letters] == 2


@pytest.mark.parametrize("seed", range(4))
def test_good_texts_in_two_styles_stay(seed):
    random_votes = np.random.default_rng(seed)
    votes = np.where(random_votes.random((4000, 7)) < 0.95, 1, -1) * (random_votes.random((4000, 7)) < 0.9)
    votes[:2000, :3] *= random_votes.random((2000, 3)) < 0.1
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    kept = counts[quality.posteriors(patterns, counts.astype(float)) >= 0.5].sum()
    assert kept > 0.97 * 4000


def test_bad_texts_among_good_ones(spark):
    texts = [GOOD * 3 + f"Chapter {i}." for i in range(60)] + [f"$$$ ### {i} <<>> %% BUY *** NOW ||| {i * 7} && " * 9 for i in range(12)]
    measures = quality.with_measures(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.quality for r in quality.judge(measures).collect()}
    assert min(found[i] for i in range(60)) > 0.5 > max(found[i] for i in range(60, 72))


def test_no_texts(spark):
    assert quality.judge(quality.with_measures(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
