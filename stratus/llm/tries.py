"""The trie of all conversation prefixes, and what sharing them saves.

A prefix is named by a digest: the exclusive or of a hash of each turn and its
place, so the digest without the last turn names the parent.  Counts per prefix
come from plain grouping.  Sums over subtrees are made in shards of whole or
partial conversations: a shard enumerates its distinct digests, gives each a slot
by a minimal perfect hash, scatters the figures into flat arrays and adds them up
through the parents' slots, deepest first.  The sums are linear, so those of all
shards are simply added, and it does not matter which conversations share a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.shingles import mix
from stratus.llm.tables import store

# Prefixes handled together in one shard.
SHARD_ROWS = 200_000
NODE = ["high", "low"]
SUMS = ["n_children", "n_leaves", "saved_tokens"]


class SlotTable:
    """A minimal perfect hash of distinct two-word digests: each gets a slot from 0 to n - 1.

    Digests alone at their place on a level take the next slots; the others go on
    to the next level.  The digests are kept by slot, so a lookup can be verified.
    """

    def __init__(self, digests: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        self.digests = np.empty((0, 2), np.uint64)
        left = digests
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            settled = alone[place]
            self.levels.append((alone, len(self.digests) + np.cumsum(alone) - 1))
            self.digests = np.concatenate([self.digests, left[settled][np.argsort(place[settled])]])
            left = left[~settled]

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(digests[:, 0] ^ mix(digests[:, 1], level), level) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table was not made of."""
        found = np.full(len(digests), -1)
        open_ = np.arange(len(digests))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._places(digests[open_], level, len(alone))
            hit = alone[place]
            found[open_[hit]] = slot[place[hit]]
            open_ = open_[~hit]
        same = found >= 0
        same[same] = (self.digests[found[same]] == digests[same]).all(axis=1)
        return np.where(same, found, -1)


def _distinct(digests: np.ndarray) -> np.ndarray:
    ordered = digests[np.lexsort(digests.T)]
    return ordered[np.append(True, (ordered[1:] != ordered[:-1]).any(axis=1))] if len(ordered) else ordered


def subtree_sums(nodes: np.ndarray, parents: np.ndarray, depth: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``nodes`` and, for each, its own children and the other ``figures`` summed over its subtree.

    The first figure (1 where a row stands for a new node) counts for the parent alone.
    """
    table = SlotTable(_distinct(nodes))
    slot, parent = table.slots(nodes), table.slots(parents)
    sums = np.zeros((len(table.digests), figures.shape[1]), np.int64)
    np.add.at(sums[:, 1:], slot, figures[:, 1:])
    inside = parent >= 0
    np.add.at(sums[:, 0], parent[inside], figures[inside, 0])
    parent_slot, depth_of = np.full(len(sums), -1), np.zeros(len(sums), np.int64)
    parent_slot[slot], depth_of[slot] = parent, depth
    order = np.argsort(-depth_of, kind="stable")
    for same_depth in np.split(order, np.flatnonzero(np.diff(depth_of[order])) + 1):
        same_depth = same_depth[parent_slot[same_depth] >= 0]
        np.add.at(sums[:, 1:], parent_slot[same_depth], sums[same_depth, 1:])
    return table.digests, sums


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows in shards of whole conversations, or a part of a single one that is longer than a shard."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
        if len(held) < SHARD_ROWS:
            continue
        conv = held.column(0).to_numpy()
        whole = int(np.searchsorted(conv, conv[-1])) or len(held)
        yield held.slice(0, whole)
        held = held.slice(whole)
    if held:
        yield held


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Partial sums per prefix, from rows by conversation, deepest first."""
    last, carried = None, None
    for rows in _shards(batches):
        conv, depth, *others = (rows.column(i).to_numpy() for i in range(rows.num_columns))
        others = np.stack(others, axis=1)
        nodes, parents, figures = others[:, :2].copy().view(np.uint64), others[:, 2:4].copy().view(np.uint64), others[:, 4:]
        goes_on = conv[0] == last
        if goes_on:  # The deeper part of this conversation was a shard of its own.
            figures[0, 1:] += carried[1:]
        digests, sums = subtree_sums(nodes, parents, depth, figures)
        if goes_on:
            sums[(digests == nodes[0]).all(axis=1), 0] += carried[0]
        last, carried = conv[-1], np.append(figures[-1, 0], figures[conv == conv[-1], 1:].sum(axis=0))
        columns = [*digests.view(np.int64).T, *sums.T]
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], names=[*NODE, *SUMS])


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name
    further ``conv_id`` values that have no turns.  Returns ``conv_id``, ``depth``, the
    prefix's digest (``high``, ``low``), its parent's (``parent_high``, ``parent_low``),
    the ``words`` of its last text and ``ends``, true for the whole conversation.
    Turns are ordered by ``turn``, nulls first, those of one number by a hash of role
    and text; a null role or text is empty; rows without a ``conv_id`` belong to no
    conversation.  The texts themselves are not shuffled.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    conv = F.col("conv_id").cast("long").alias("conv_id")
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    rows = turns.where("conv_id is not null").select(
        conv, "turn", F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), words.alias("words")
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "a", "b")
    rows = rows.select("conv_id", "a", "b", "words", F.row_number().over(order).alias("depth"), F.lead("conv_id").over(order).isNull().alias("ends"))
    rows = rows.select("conv_id", "depth", "words", "ends", F.xxhash64("depth", "a").alias("h"), F.xxhash64("b", "depth").alias("l"))
    upto = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("*", F.bit_xor("h").over(upto).alias("high"), F.bit_xor("l").over(upto).alias("low"))
    parent = [F.col("high").bitwiseXOR(F.col("h")).alias("parent_high"), F.col("low").bitwiseXOR(F.col("l")).alias("parent_low")]
    prefixes = rows.select("conv_id", "depth", *NODE, *parent, "words", "ends")
    known = turns.select(conv, F.lit(1).alias("turns"))
    if conversations is not None:
        known = known.union(conversations.select(conv, F.lit(0)))
    none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
    roots = known.where("conv_id is not null").groupBy("conv_id").agg(F.max("turns").alias("turns"))
    return store(prefixes.union(roots.select("conv_id", F.lit(0), zero, zero, none, none, zero, F.col("turns") == 0)), "prefixes")


def prefix_trie(prefixes: DataFrame) -> DataFrame:
    """One row per distinct prefix of :func:`conversation_prefixes`.

    Returns the digest, ``conv_id`` (the smallest that starts with the prefix),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that start with
    it), ``n_ends`` (those that are no longer), ``n_children``, ``n_leaves`` and
    ``saved_tokens``: over the subtree, the words of each last text times the
    conversations that need not repeat it.  No conversations give no rows.
    """
    nodes = prefixes.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        F.min("parent_high").alias("parent_high"),
        F.min("parent_low").alias("parent_low"),
        F.count(F.lit(1)).alias("n_convs"),
        F.count_if("ends").alias("n_ends"),
        F.min("words").alias("words"),
    )
    nodes = store(nodes, "prefix-nodes")
    # Each prefix's own figures go with the conversation that names it, and count once.
    named = nodes.select(
        "conv_id", "depth", F.lit(1).alias("new"), (F.col("n_ends") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    placed = prefixes.join(named, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", *NODE,
        # The root's parent is a digest that no shard finds.
        F.coalesce("parent_high", F.lit(-1)).alias("parent_high"), F.coalesce("parent_low", F.lit(-1)).alias("parent_low"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new", "leaf", "saved")],
    )
    shards = placed.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth"))
    sums = shards.mapInArrow(_shard_sums, ", ".join(f"{c} long" for c in [*NODE, *SUMS]))
    sums = sums.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in SUMS])
    parents = nodes.select(F.col("high").alias("parent_high"), F.col("low").alias("parent_low"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, NODE).join(parents, ["parent_high", "parent_low"], "left").select(
        *NODE, "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_ends", *SUMS
    )


def ending_digests(prefixes: DataFrame) -> DataFrame:
    """For every prefix that is a whole conversation: the digest and ``ends_sha256``.

    That is the SHA-256 of the ids of the conversations equal to it, ascending and
    joined by commas.  The ids are hashed as they stream past in order, so any number
    of equal conversations takes no more memory.
    """
    ends = prefixes.where("ends").select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ends.mapInArrow(_hash_ids, "high long, low long, ends_sha256 string")


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        high, low, conv = (batch.column(i).to_numpy() for i in range(3))
        starts = np.flatnonzero(np.append(True, (np.diff(high) != 0) | (np.diff(low) != 0)))
        done = []
        for ids in np.split(np.arange(len(conv)), starts[1:]):
            text = ",".join(map(str, conv[ids].tolist()))
            here = (int(high[ids[0]]), int(low[ids[0]]))
            if here == node:
                digest.update(f",{text}".encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = here, hashlib.sha256(text.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [(), (), ()]
    types = [pa.int64(), pa.int64(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=[*NODE, "ends_sha256"])
