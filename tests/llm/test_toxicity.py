"""Chain marginals against enumeration, and scores on made-up insults."""

import itertools
import random

import numpy as np

from stratus.llm.toxicity import chain_marginals, score_toxicity


def test_marginals_equal_enumeration_of_all_paths():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 1, 6, 2, 6])
    evidence, moves = rng.normal(size=lengths.sum()) * 2, rng.normal(size=(2, 2))
    ahead, behind = chain_marginals(evidence, lengths, moves)
    found = 1 / (1 + np.exp(-(ahead + behind)))
    at = 0
    for n in lengths:
        total, toxic = 0.0, np.zeros(n)
        for path in itertools.product((0, 1), repeat=int(n)):
            weight = np.exp(np.dot(path, evidence[at : at + n]) + sum(moves[a, b] for a, b in zip(path, path[1:])))
            total += weight
            toxic += weight * np.array(path)
        np.testing.assert_allclose(found[at : at + n], toxic / total)
        at += n


def test_finds_made_up_insults_and_odd_rows(spark):
    rnd = random.Random(4)
    plain = lambda n: [f"{rnd.choice('bcdfg')}{rnd.choice('aeiou')}{rnd.choice('lmnrst')}" for _ in range(n)]
    rows, labels = [], []
    for i in range(300):
        words = plain(40)
        if i % 3 == 0:
            # "grobble" stands for an insult; it is invented for this test.
            words[rnd.randrange(40)] = rnd.choice(["grobble", "grobbles", "Grobbled"])
        rows.append((i, " ".join(words[:20]) + ". " + " ".join(words[20:]), 1.0))
        labels.append((i, int(i % 3 == 0)))
    rows += [(900, None, 0.0), (901, "", 0.0), (None, "you grobblers!", 0.0), (902, "bab. " * 5000, 0.0), (902, "bab. " * 5000, 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marks = spark.createDataFrame([*labels, (None, 1), (5, None), (7777, 1)], "doc_id long, toxic int")
    found = score_toxicity(docs, marks).collect()
    assert len(found) == len(rows)
    truth = dict(labels) | {900: 0, 901: 0, None: 1, 902: 0}
    assert all(r.predicted == truth[r.id] and 0 <= r.score <= 1 for r in found)
    texts = {r[0]: r[1] for r in rows}
    assert all("grobble" in texts[r.id][s.start : s.end].lower() for r in found for s in r.spans)
    assert score_toxicity(docs.limit(0), marks).count() == 0
    assert {r.score for r in score_toxicity(docs, marks.limit(0)).collect()} == {0.0}


def test_learns_from_texts_of_any_length(spark):
    # "grobble" stands for an insult; it is invented for this test.
    rnd = random.Random(8)
    plain = lambda: "".join(rnd.choice("bcdfglmnaeiou") for _ in range(7))
    rows = [(i, " ".join("grobble" if j % 9 == 0 and i % 2 else plain() for j in range(9000))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    assert min(len(text) for _, text in rows) > 60_000
    assert all(r.predicted == r.id % 2 for r in score_toxicity(docs, marks).collect())
