"""The byte models of toxicity against plain Python, and odd tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from freightledger.llm import toxicity

RNG = random.Random(12)


def _runs(text: str) -> list[bytes]:
    """Each byte of every word after the up to five before it; a word starts with a 1."""
    marked = [b"\1" + word.lower().encode() for word in text.split()]
    return [word[max(0, end - 6):end] for word in marked for end in range(2, len(word) + 1)]


def _short(run: bytes, size: int) -> bytes:
    return run[-size:]


def _shared(runs: set[bytes]) -> dict[bytes, float]:
    """Continuation probabilities of runs of four bytes, smoothed by those of two."""
    fours = {_short(run, 4) for run in runs}
    below = {b"": 1 / 256}
    for size, longer in ((2, fours), (4, runs)):
        count = Counter(_short(run, size) for run in longer)
        total, kinds = Counter(), Counter()
        for run, n in count.items():
            total[run[:-1]] += n
            kinds[run[:-1]] += 1
        below = {run: (n - 0.75 + 0.75 * kinds[run[:-1]] * below[_short(run, 2) if size == 4 else b""]) / total[run[:-1]]
                 for run, n in count.items()}
    return below


def test_ratios_follow_the_smoothing_formula(spark):
    # Made-up words.
    texts = [" ".join("".join(RNG.choice("abcé") for _ in range(RNG.randint(1, 9))) for _ in range(30)) for _ in range(40)]
    rows = [(text, (0, 1, None)[i % 3]) for i, text in enumerate(texts)]
    counts = toxicity._counts(spark.createDataFrame(rows, "text string, toxic int"))
    found = {r.run: r.ratio for r in toxicity._ratios(counts).collect()}

    classes = [Counter(run for text, toxic in rows if toxic == label for run in _runs(text)) for label in (1, 0)]
    shared = _shared({run for text in texts for run in _runs(text)})
    chance = []
    for count in classes:
        once, twice = (sum(n == k for n in count.values()) for k in (1, 2))
        discount = (once + 1) / (once + 2 * twice + 2)
        total, kinds = defaultdict(int), Counter()
        for run, n in count.items():
            total[run[:-1]] += n
            kinds[run[:-1]] += 1

        def probability(context, n, backoff, total=total, kinds=kinds, discount=discount):
            return (max(n - discount, 0) + discount * kinds[context] * backoff) / total[context] if context in total else backoff
        chance.append(probability)
    expected = {}
    for run in classes[0].keys() | classes[1].keys():
        backoff = shared[_short(run, 4)]
        expected[run] = log(chance[0](run[:-1], classes[0][run], backoff) / chance[1](run[:-1], classes[1][run], backoff))
        expected[run[:-1] + b"\0"] = log(chance[0](run[:-1], 0, 1.0) / chance[1](run[:-1], 0, 1.0))
    assert found == pytest.approx({int.from_bytes(run, "big"): ratio for run, ratio in expected.items()}, abs=1e-5)


@pytest.mark.parametrize("size", [0, 1, 7, 30_000])
def test_run_table_keeps_every_run(size):
    rng = np.random.default_rng(size)
    runs = np.unique(rng.integers(1, 1 << 48, size))
    ratios = rng.normal(size=len(runs)).astype(np.float32)
    order = rng.permutation(len(runs))
    table = toxicity.RunTable(runs[order], ratios[order])
    others = np.setdiff1d(rng.integers(1, 1 << 48, 5_000), runs)
    found, unknown = table.look_up(np.concatenate([runs, others]))
    assert (found == np.concatenate([ratios, np.zeros(len(others), np.float32)])).all()
    assert sorted(unknown) == list(range(len(runs), len(runs) + len(others)))


def test_odd_tables(spark):
    # Made-up insults in documents that stand twice, beside columns named like the model's own.
    schema = "doc_id bigint, text string, toxic string, row string, run int"
    rows = [(i, f"some plain words {i} here" + (" grobian groblich" if i % 3 == 0 else ""), "x", "y", 1) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] * 2, "doc_id bigint, toxic int")
    documents = spark.createDataFrame(rows * 2, schema)
    scores = [(r.doc_id, r.score, r.predicted) for r in toxicity.score_toxicity(documents, labels).collect()]
    assert len(scores) == 600 and len(set(scores)) == 300
    assert all(predicted == (i % 3 == 0) for i, _, predicted in scores)
    assert toxicity.score_toxicity(documents.limit(0), labels).collect() == []
    assert {r.score for r in toxicity.score_toxicity(documents, labels.limit(0)).collect()} == {0.0}
