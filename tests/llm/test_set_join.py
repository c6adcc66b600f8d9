"""Similar-text groups against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from stratus.llm import set_join
from stratus.llm.set_join import differences_allowed, signatures, similar_text_groups

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size))))


def brute_force(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and sets[j]:
                common = len(sets[i] & sets[j])
                if common * 100 >= percent * (len(sets[i]) + len(sets[j]) - common):
                    a, b = sorted((root(i), root(j)))
                    group[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


def made_up_texts():
    """Texts invented for the test: families of edited copies, short, odd and empty ones."""
    rnd = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "One", "one", "one two", "ONE TWO", "two one", "é É", "É é"]
    for length in (4, 9, 14, 25, 60, 150, 400):
        for _ in range(4):
            base = rnd.choices(words, k=length)
            texts.append(" ".join(base))
            for _ in range(9):
                copy = list(base)
                for _ in range(rnd.choice([0, 0, 1, 1, 2, length // 40, length // 25])):
                    copy[rnd.randrange(len(copy))] = rnd.choice(words)
                texts.append("\n".join(copy) if rnd.random() < 0.3 else " ".join(copy))
    rnd.shuffle(texts)
    return list(enumerate(texts, 1))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_groups_equal_comparison_of_all_pairs(spark, size, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, entry string, component long")
    found = similar_text_groups(docs, "doc_id", "text", size, percent).collect()
    assert {r.id: (r.n_shingles, r.component) for r in found} == brute_force(rows, size, percent)


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_text_groups(docs, "doc_id", "text").count() == 0
    docs = spark.createDataFrame([(2, "a b c"), (2, "a b c"), (1, "A b  c"), (None, "a b c"), (3, None)], "doc_id long, text string")
    found = [tuple(r) for r in similar_text_groups(docs, "doc_id", "text").collect()]
    assert sorted(found, key=str) == sorted([(2, 1, 1), (2, 1, 1), (1, 1, 1), (None, 1, 1), (3, 0, 3)], key=str)


@pytest.mark.parametrize("corpus", [1000, 10**10])
@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_two_entries(corpus, percent):
    """Also in a corpus so large that deletion neighbourhoods are used."""
    rng = np.random.default_rng(5)
    for _ in range(2000):
        n = int(rng.choice([5, 9, 12, 20, 30, 80, 200]))
        lost, added = rng.multinomial(rng.integers(0, differences_allowed(n, percent) + 1), [0.5, 0.5])
        x = rng.integers(0, 2**63, n, dtype=np.uint64)
        y = np.unique(np.concatenate([x[lost:], rng.integers(0, 2**63, added, dtype=np.uint64)]))
        x, common = np.unique(x), len(np.intersect1d(x, y))
        if common < max(len(x), len(y)) and 100 * common >= percent * (len(x) + len(y) - common):
            assert len(np.intersect1d(signatures(x, percent, corpus), signatures(y, percent, corpus))) >= 2


@pytest.mark.parametrize("percent", [80, 90])
def test_index_grows_little_with_the_corpus(percent):
    rng = np.random.default_rng(6)
    for n in (12, 60, 600, 3000):
        tokens = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
        small, large = (len(signatures(tokens, percent, corpus)) for corpus in (200_000, 10**9))
        assert small <= large <= 2 * small + 8


def test_texts_are_brought_together_without_their_hashes(spark, monkeypatch):
    """Hashed sets take several times the room of the texts that they are made from."""
    kinds, write = set(), set_join.store
    monkeypatch.setattr(set_join, "store", lambda df, label: kinds.update(kind for _, kind in df.dtypes) or write(df, label))
    words = [f"w{i}" for i in range(100)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:-2])), (3, " ".join(words[:60]))]
    found = similar_text_groups(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.id: r.component for r in found} == {1: 1, 2: 1, 3: 3}
    assert "string" in kinds and not any(kind.startswith("array") for kind in kinds)
