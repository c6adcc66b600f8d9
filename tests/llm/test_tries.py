"""The prefix trie against one built from nested tuples."""

import hashlib
import random
import re

import numpy as np
import pytest

from stratus.llm import tries

SCHEMA = "conv_id long, turn long, role string, text string, n_convs int"


def plain_trie(conversations):
    """(conv_id, depth) -> figures, from {conv_id: ((role, text), ...)}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    out = {}
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        parents = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(ids) if conversations[c] == prefix)
        out[min(ids), len(prefix)] = (
            min(members[prefix[:-1]]) if prefix else None,
            len(ids),
            sum(len(p) == len(prefix) + 1 for p in below),
            sum(p not in parents for p in below),
            sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p),
            hashlib.sha256(ends.encode()).hexdigest() if ends else None,
        )
    return out


def found_trie(spark, rows, ids):
    more = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    prefixes = tries.conversation_prefixes(spark.createDataFrame(rows, SCHEMA), more)
    nodes = tries.prefix_trie(prefixes).join(tries.ending_digests(prefixes), tries.NODE, "left")
    got = nodes.collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in got}
    assert len(found) == len(got)
    return found


@pytest.mark.parametrize("shard_rows", [200_000, 3])
def test_equals_a_plain_trie(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(tries, "_shard_sums", small_shards(shard_rows))
    rnd = random.Random(5)
    # Made-up chat turns: few different texts, so that many conversations share a beginning.
    conversations = {c: tuple((rnd.choice(["user", "assistant"]), rnd.choice(["a", "b c", "", "d  e\tf"])) for _ in range(rnd.randrange(9))) for c in range(60)}
    conversations |= {c: conversations[1] for c in range(100, 140)}
    conversations[200] = tuple(("user", f"long {i % 3}") for i in range(50))
    conversations[201] = conversations[200][:40] + (("user", "other"),)
    rows = [(c, i or None, r or None, t or None, 7) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    rows.append((None, 0, "user", "belongs to no conversation", 7))
    assert found_trie(spark, rows, list(conversations)) == plain_trie(conversations)


def small_shards(rows):
    """The shard function with shards of ``rows`` rows, fit to be sent to a worker."""
    whole = tries._shard_sums

    def sums(batches):
        tries.SHARD_ROWS = rows
        cut = (batch.slice(at, 2) for batch in batches for at in range(0, len(batch), 2)) if rows < 10 else batches
        yield from whole(cut)

    return sums


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 0, "user", "x", 0), (1, 0, "user", "x", 0), (2, 0, "user", "x", 0)]
    assert found_trie(spark, rows, []) == plain_trie({1: (("user", "x"),) * 2, 2: (("user", "x"),)})
    assert found_trie(spark, [], []) == {}


def test_slots_are_perfect_and_verified():
    rng = np.random.default_rng(1)
    digests = np.unique(rng.integers(0, 2**63, (5000, 2), dtype=np.uint64), axis=0)
    table = tries.SlotTable(digests)
    assert sorted(table.slots(digests)) == list(range(len(digests)))
    assert (table.slots(digests + np.uint64(1)) == -1).all()
    assert len(tries.SlotTable(digests[:0]).digests) == 0
