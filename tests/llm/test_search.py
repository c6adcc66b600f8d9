"""Ranked search against scoring every document."""

import math
import random
import re
from collections import Counter

import pytest

from stratus.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return Counter(TERM.findall((text or "").translate(UPPER)))


def plain_ranking(docs, queries, top):
    bags = [(i, terms(text)) for i, text in docs]
    held = [b for _, b in bags if b]
    n_docs, n_terms = len(held), sum(sum(b.values()) for b in held)
    df = Counter(t for b in held for t in b)
    out = []
    for query, text in queries:
        scores = []
        for i, bag in bags:
            if bag:
                m = 75 + 25 * sum(bag.values()) * n_docs // n_terms
                weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                score = sum(k * weight(t) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 12 * m)) for t, k in terms(text).items() if t in bag)
                scores += [(-score, i is not None, i)] if score else []
        out += [(query, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("query_terms", [20_000, 30])
def test_equals_scoring_every_document(spark, monkeypatch, query_terms):
    monkeypatch.setattr(search, "QUERY_TERMS", query_terms)
    rnd = random.Random(3)
    word = lambda: rnd.choice(["Éa", "ß1", "x-", "The"]) + str(int(rnd.expovariate(0.02)))
    text = lambda n: " ".join(word() for _ in range(n))
    docs = [(i, text(rnd.choice([1, 5, 40, 40, 300]))) for i in range(900)] + [(5000, text(20_000))]
    docs += [(i, docs[3][1]) for i in range(1000, 1100)] + [(3, docs[4][1]), (None, docs[5][1]), (7000, None), (7001, " .,\n")]
    queries = [(i, text(30)) for i in range(8)] + [(20, docs[3][1]), (21, docs[4][1][:90]), (22, None), (23, "unheard"), (20, docs[5][1])]
    found = search.rank_documents(
        spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(queries, "item_id long, text string"),
    )
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, queries, 20)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "a b")], "doc_id long, item_id long, text string")
    assert search.rank_documents(none, some).count() == 0
    assert search.rank_documents(some, none).count() == 0
    assert [tuple(r) for r in search.rank_documents(some, some).collect()] == plain_ranking([(1, "a b")], [(1, "a b")], 20)
