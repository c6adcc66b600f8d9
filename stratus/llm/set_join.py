"""Similar texts by Jaccard similarity of their word-shingle sets.

Sets whose Jaccard similarity is at least t differ in at most
``smaller size * (1 - t) / t`` shingles.  The shingle universe is therefore
cut, by hash, into at least two segments more than that: two similar sets must
agree on two whole segments.  The cut depends on the size band of the larger set, so a set
near the top of its band is indexed under the next band's cut as well.

A set indexes a subset of its segments: the first non-empty ones until it has
two more than the differences allowed.  Only a set with too few non-empty
segments also indexes empty ones; both sets of a similar pair that agrees on
empty segments alone are of that kind, so none is missed and the empty
segments shared by everyone never form a group.

A segment can instead be indexed with its one-deletion neighbourhood (itself
and every copy lacking one shingle), which tolerates one difference and so
counts twice.  ``allocate`` chooses how many segments are indexed that way: they take more
entries, but leave fewer sets that must index empty segments, which they share with
strangers.  That pays for small sets in a very large corpus.

Candidates are compared by their exact shingle sets, and groups are the
connected components of the links found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.components import connected_components
from stratus.llm.shingles import mix, shingle_sets
from stratus.llm.tables import discard, store

# Ratio of a size band's upper to its lower end.
BAND_RATIO = 1.35
# Cost of comparing one candidate, in index entries.
COMPARE_COST = 1e-3
# Texts whose index entries are handed on together.
INDEXED_TEXTS = 500
# Words of 64 bits in the parity sketch that bounds the difference of two sets.
SKETCH = [f"k{i}" for i in range(4)]


def differences_allowed(size: int, percent: int) -> int:
    """Most shingles in which a set of ``size`` and a larger similar one can differ."""
    return size * (100 - percent) // percent


@dataclass(frozen=True)
class BandPlan:
    """How the universe is cut for sets up to one size."""

    low: int
    high: int
    deletion: int
    exact: int


def allocate(low: int, high: int, percent: int, corpus: int) -> BandPlan:
    """Cheapest split of a band's segments into deletion and exact ones.

    A deletion segment is as wide as two exact ones.  The costs weighed are the
    index entries of a typical set, and the comparisons with those sets of a corpus of
    ``corpus`` that index an empty segment as well.
    """
    cover = differences_allowed(high, percent) + 1
    segments = cover + cover // 7 + 1

    def plan(deletion: int) -> BandPlan:
        return BandPlan(low, high, deletion, max(segments - 2 * deletion, cover - 2 * deletion + 2))

    def cost(deletion: int) -> float:
        exact = plan(deletion).exact
        width = (low + high) / 2 / (2 * deletion + exact)
        need = max(0, cover + 1 - 2 * deletion + (deletion > 0))
        empty = math.exp(-width)
        # The chance of too few filled exact segments, by the normal approximation.
        spare = exact * (1 - empty) - need + 0.5
        stranger = 0.5 * math.erfc(spare / math.sqrt(2 * exact * empty * (1 - empty) + 1e-9)) if need else 0.0
        stranger += deletion * (1 + 2 * width) * math.exp(-2 * width)
        return deletion * (1 + 2 * width) + need + COMPARE_COST * corpus * min(1.0, stranger) ** 2

    # Costs change slowly with the number, so 16 steps are enough to choose from.
    return plan(min(range(0, cover // 2 + 1, 1 + cover // 32), key=cost))


@lru_cache(maxsize=None)
def band_plans(largest: int, percent: int, corpus: int) -> tuple[BandPlan, ...]:
    """Plans of the bands that cover set sizes up to ``largest``."""
    plans, low = [], 1
    while not plans or plans[-1].high < largest:
        high = max(low, int(low * max(BAND_RATIO, 100 / percent)))
        plans.append(allocate(low, high, percent, corpus))
        low = high + 1
    return tuple(plans)


def _band_signatures(tokens: np.ndarray, band: int, plan: BandPlan, allowed: int) -> np.ndarray:
    """Index entries of one set under one band's cut."""
    place = (mix(tokens, 1) >> np.uint64(11)).astype(np.float64) * 2.0**-53
    place = (place * (2 * plan.deletion + plan.exact)).astype(np.int64)
    # Deletion segments span two places each; exact ones follow.
    segment = np.where(place < 2 * plan.deletion, place // 2, place - plan.deletion)
    order = np.argsort(segment, kind="stable")
    segment, codes = segment[order], mix(tokens[order], 2)
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    sums = np.zeros(plan.deletion + plan.exact, np.uint64)
    sums[segment[starts]] = np.add.reduceat(codes, starts)
    salts = mix(np.arange(len(sums), dtype=np.uint64), 3 + band)
    whole = mix(sums + salts, 4)
    filled = segment[starts]
    filled = filled[filled >= plan.deletion]
    # With these, differences in every other segment still leave two that agree.
    need = allowed + 2 - 2 * plan.deletion + (plan.deletion > 0)
    chosen = [whole[: plan.deletion], whole[filled[: max(0, need)]]]
    if len(filled) < need:
        first = np.arange(plan.deletion, plan.deletion + need)
        chosen.append(whole[np.setdiff1d(first, filled)])
    if plan.deletion:
        inner = segment < plan.deletion
        chosen.append(mix(sums[segment[inner]] - codes[inner] + salts[segment[inner]], 4))
    return np.concatenate(chosen)


def signatures(tokens: np.ndarray, percent: int, corpus: int) -> np.ndarray:
    """All index entries of a set; two similar, different sets share at least two."""
    n = len(tokens)
    if not differences_allowed(n, percent):
        return np.empty(0, np.uint64)
    reach = n * 100 // percent
    out = []
    for band, plan in enumerate(band_plans(reach, percent, corpus)):
        if plan.low <= reach and n <= plan.high:
            out.append(_band_signatures(tokens, band, plan, differences_allowed(n, percent)))
    return np.unique(np.concatenate(out))


def _describe(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Size, two digests and parity sketch of each text's set."""
    for batch in batches:
        rows = []
        for tokens in shingle_sets(batch.column(1), size):
            parity = np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256) & 1
            key = [mix(tokens, s).sum(dtype=np.uint64) for s in (5, 6)]
            rows.append([len(tokens), *np.array(key, np.uint64).view(np.int64), *np.packbits(parity).view(np.int64)])
        figures = np.array(rows, np.int64).reshape(len(rows), 3 + len(SKETCH))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c) for c in figures.T.copy())], names=["id", "n", "f0", "f1", *SKETCH])


def _index(batches: Iterator[pa.RecordBatch], size: int, percent: int, corpus: int) -> Iterator[pa.RecordBatch]:
    """A row per index entry of each text's set."""
    for batch in batches:
        for part in (batch.slice(at, INDEXED_TEXTS) for at in range(0, len(batch), INDEXED_TEXTS)):
            entries = [signatures(tokens, percent, corpus).view(np.int64) for tokens in shingle_sets(part.column(1), size)]
            ids = part.column(0).take(pa.array(np.repeat(np.arange(len(part)), [len(e) for e in entries])))
            yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(entries))], names=["id", "entry"])


def _similar_size_and_sketch(percent: int) -> Column:
    """False only for pairs (a, b) that cannot be similar."""
    apart = sum((F.bit_count(F.col(f"a.{k}").bitwiseXOR(F.col(f"b.{k}"))) for k in SKETCH), F.lit(0))
    total = F.col("a.n") + F.col("b.n")
    return (
        (F.col("a.n") * 100 >= F.col("b.n") * percent)
        & (F.col("b.n") * 100 >= F.col("a.n") * percent)
        & (apart * (100 + percent) <= total * (100 - percent))
    )


def _similar(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """The pairs ``a`` and ``b`` whose texts ``ta`` and ``tb`` have similar shingle sets."""
    for batch in batches:
        alike = []
        for x, y in zip(shingle_sets(batch.column("ta"), size), shingle_sets(batch.column("tb"), size)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            alike.append(common * 100 >= (len(x) + len(y) - common) * percent)
        yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose shingle sets, made again from the texts, are similar.

    The texts are brought together, not their sets: hashes take several times the room.
    """
    pairs = store(pairs, "candidates")
    # Written first, so that Spark knows their size before it decides whether to shuffle all texts.
    members = store(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "members")
    own = store(texts.join(members, "id", "left_semi").dropDuplicates(["id"]), "member-texts")
    both = pairs.join(own.select(F.col("id").alias("a"), F.col("text").alias("ta")), "a").join(
        own.select(F.col("id").alias("b"), F.col("text").alias("tb")), "b"
    )
    found = store(both.mapInArrow(lambda batches: _similar(batches, size, percent), "a long, b long"), "similar")
    discard(own)
    discard(members)
    discard(pairs)
    return found


def _headed(members: DataFrame) -> DataFrame:
    """Add to each entry's members its ``head``, the one that shares most entries.

    Edits cost a text the entries that it shares, so this is the least edited copy, to
    which more copies are similar than to any other.
    """
    shares = members.groupBy("id").agg(F.count("*").alias("shares"))
    # Of equals, the smallest id, so that entries of one group agree on their head.
    first = F.max(F.struct("shares", (-F.col("id")).alias("order"), "id"))["id"].alias("head")
    return members.join(members.join(shares, "id").groupBy("entry").agg(first), "entry").select("id", "entry", "head")


def similar_text_groups(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group texts linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per row of ``docs``: ``id``, ``n_shingles`` (distinct
    shingles of ``shingle_words`` words; a shorter text is one shingle) and
    ``component`` (the smallest id that links lead to, itself included).  Null
    and wordless texts have no shingles and link with nothing; equal sets link
    whatever their order.  A repeated id counts as one document; a null id
    keeps a null component.  Other columns are ignored; an empty table gives
    an empty table.

    Equal sets are first reduced to one; chance and true matches in an index
    group are then compared with the group's least edited member alone, and only what
    that leaves apart is compared across.  So a group of n copies makes about n
    comparisons, not n squared, and yet no link between different parts is lost.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    corpus = texts.count()
    figures = ", ".join(f"{c} long" for c in ["n", "f0", "f1", *SKETCH])
    described = store(
        texts.mapInArrow(lambda batches: _describe(batches, shingle_words), f"id long, {figures}"), "sets"
    )
    firsts = store(
        described.where("n > 0").groupBy("n", "f0", "f1").agg(F.min("id").alias("first")), "distinct-sets"
    )
    # Only one text of each different set is indexed, and entries are dealt out once and never stored.
    distinct = texts.join(firsts.select(F.col("first").alias("id")), "id", "left_semi")
    entries = distinct.mapInArrow(lambda batches: _index(batches, shingle_words, percent, corpus), "id long, entry long")
    same = Window.partitionBy("entry")
    entries = entries.select("id", "entry", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"))
    # Few entries are shared, so repeated ids are reduced only here.
    members = store(entries.where("low < high").select("id", "entry").distinct(), "entry-members")
    shared = store(_headed(members), "shared-entries")
    discard(members)
    sketched = store(described.where("id is not null").select("id", "n", *SKETCH).dropDuplicates(["id"]), "sketches")
    keys = store(described.select("id", "n", "f0", "f1"), "keys")
    discard(described)

    close = _similar_size_and_sketch(percent)
    to_head = shared.where("id <> head").groupBy(F.col("head").alias("x"), F.col("id").alias("y")).count().where("count > 1")
    pairs = (
        to_head.join(sketched.alias("a"), F.col("x") == F.col("a.id"))
        .join(sketched.alias("b"), (F.col("y") == F.col("b.id")) & close)
        .select(F.col("x").alias("a"), F.col("y").alias("b"))
    )
    parts = connected_components(_verified(pairs, texts, shingle_words, percent))

    part = F.coalesce("component", "id")
    placed = shared.join(parts, "id", "left").select("id", "entry", "head", part.alias("part"))
    heads = parts.select(F.col("id").alias("head"), F.col("component").alias("head_component"))
    placed = placed.join(heads, "head", "left").withColumn("head_part", F.coalesce("head_component", "head"))
    placed = store(placed.select("id", "entry", "part", "head_part").join(sketched, "id"), "placed-entries")
    discard(shared)
    across = (
        placed.where("part <> head_part").alias("a")
        .join(
            placed.alias("b"),
            (F.col("a.entry") == F.col("b.entry"))
            & (F.col("a.part") != F.col("b.part"))
            & ((F.col("b.part") == F.col("b.head_part")) | (F.col("a.id") < F.col("b.id")))
            & close,
        )
        .groupBy(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b"))
        .count()
        .where("count > 1")
        .select("a", "b")
    )
    more = _verified(across, texts, shingle_words, percent)
    discard(placed)
    same = parts.select(F.col("id").alias("a"), F.col("component").alias("b"))
    parts = connected_components(same.union(more))

    named = firsts.join(parts.withColumnRenamed("id", "first"), "first", "left").select(
        "n", "f0", "f1", F.coalesce("component", "first").alias("component")
    )
    named = store(named, "components")
    return keys.join(named, ["n", "f0", "f1"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component")
    )
