"""Topics of texts: probabilities, coverage, and how well they explain the texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from meridian.operators import topics as topics_module
from meridian.operators.topics import text_topics


def _check(found, shares, written, topics):
    """Compares the probability of all texts with that by overall word frequency."""
    chance = defaultdict(lambda: [0.0] * topics)
    for r in found:
        chance[r.word][r.topic] = r.probability
    for topic in range(topics):
        assert sum(values[topic] for values in chance.values()) == pytest.approx(1)
    counts = Counter(word for text in written.values() for word in text.split(" ") if word)
    assert set(chance) == set(counts)
    assert set(shares) == set(written)
    assert all(sum(mix) == pytest.approx(1) for mix in shares.values())
    mixed = sum(
        math.log(sum(share * p for share, p in zip(shares[row], chance[word])))
        for row, text in written.items() for word in text.split(" ") if word
    )
    total = counts.total()
    return mixed, sum(n * math.log(n / total) for n in counts.values())


def test_two_subjects_are_told_apart(spark):
    # Texts made up for the test, with one that has no words.
    written = {i: "sea ship  sail" if i % 2 else "tree leaf root" for i in range(20)} | {20: " "}
    found, shares = text_topics(spark.createDataFrame(list(written.items()), "row long, text string"), topics=2, rounds=30)
    mixes = {r.row: r.shares for r in shares.collect()}
    mixed, plain = _check(found.collect(), mixes, written, 2)
    assert mixed == pytest.approx(60 * math.log(1 / 3), rel=0.01) and plain == pytest.approx(60 * math.log(1 / 6))
    assert mixes[20] == [0.5, 0.5]


def test_topics_travel_once_for_each_word_of_a_block(spark, monkeypatch):
    # Made-up texts: 3,000 of them share 30 words, so rounds must not handle a row for each word of each text.
    written = [(i, " ".join(f"w{(i * k) % 30}" for k in range(1, 20))) for i in range(3000)]
    sent = []
    kept = topics_module.stored
    monkeypatch.setattr(topics_module, "stored", lambda frame, name: sent.append((name, kept(frame, name))) or sent[-1][1])
    text_topics(spark.createDataFrame(written, "row long, text string"), topics=2, rounds=1)
    blocks = next(frame for name, frame in sent if name == "block-words")
    assert blocks.count() <= 30 * spark.sparkContext.defaultParallelism
