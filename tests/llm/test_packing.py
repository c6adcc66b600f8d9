"""Packing against a plain best-fit search, and its promises on whole tables."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stratus.llm import packing


def plain_best_fit(pieces, capacity, quota):
    bins, out = [], []
    for size, source, cluster in pieces:
        fits = [
            (capacity - sum(p[0] for p in b), i)
            for i, b in enumerate(bins)
            if sum(p[0] for p in b) + size <= capacity and cluster not in [p[2] for p in b] and [p[1] for p in b].count(source) < quota
        ]
        at = min(fits)[1] if fits else len(bins)
        if at == len(bins):
            bins.append([])
        bins[at].append((size, source, cluster))
        out.append(at)
    return out


@pytest.mark.parametrize("seed", range(5))
def test_equals_a_plain_search(seed):
    rnd = random.Random(seed)
    pieces = sorted(((rnd.randint(1, 60), rnd.choice("aaab"), rnd.randrange(60)) for _ in range(300)), reverse=True)
    assert packing.pack_group(*map(list, zip(*pieces)), 100, 2) == plain_best_fit(pieces, 100, 2)


def test_packs_every_word_within_the_rules(spark, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 100)
    rnd = random.Random(9)
    rows = [(i, " ".join("w" for _ in range(rnd.choice([1, 7, 30, 99, 100, 101, 350]))) + f" x{i % 200}", rnd.choice("aab"), "s") for i in range(500)]
    rows += [(900, None, "a", "s"), (901, " \n", None, "s"), (902, "one two", None, "s"), (902, "one two", None, "s"), (None, "null id", "b", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, sequence string")
    packed = packing.pack_documents(docs, capacity=100, source_quota=3).collect()
    words = Counter()
    for i, text, *_ in rows:
        words[i] += len((text or "").split())
    found, bins = Counter(), defaultdict(list)
    for r in packed:
        found[r.id] += r.n_words
        bins[r.sequence].append(r)
    assert found == +words
    by_id = {r[0]: r for r in rows}
    for members in bins.values():
        assert sum(r.n_words for r in members) == members[0].fill <= 100
        assert len({by_id[r.id][1] for r in members}) == len(members)
        assert max(Counter(by_id[r.id][2] for r in members).values()) <= 3
    assert packing.pack_documents(docs.limit(0)).count() == 0
    clustered = docs.withColumn("c", F.lit("one"))
    assert len({r.sequence for r in packing.pack_documents(clustered.limit(40), cluster_col="c").collect()}) == 40
