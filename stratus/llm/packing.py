"""Packing of documents into training sequences of fixed length.

Best fit: each document goes, longest first, to the sequence with the least
room that still holds it.  A sequence takes no two documents of one duplicate
cluster and only so many of one source.  It carries bitmaps of the clusters and
sources it holds; if they clash, the search goes on to the next roomier one.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import store

# Documents packed together; packing is by group of about this many.
GROUP_PIECES = 8_000


class _Bins:
    """Open sequences ordered by room left, each with its bitmaps."""

    def __init__(self, capacity: int, source_quota: int):
        self.capacity, self.quota = capacity, source_quota
        self.order: list[tuple[int, int]] = []
        self.clusters: list[int] = []
        # Plane k marks the sources that a sequence holds more than k times.
        self.sources: list[list[int]] = []

    def put(self, size: int, source: int, cluster: int) -> int:
        """Number of the sequence that takes a piece; ``source`` and ``cluster`` are single bits."""
        at = bisect_left(self.order, (size, -1))
        while at < len(self.order):
            room, number = self.order[at]
            if not (self.clusters[number] & cluster or self.sources[number][-1] & source):
                del self.order[at]
                break
            at += 1
        else:
            room, number = self.capacity, len(self.clusters)
            self.clusters.append(0)
            self.sources.append([0] * self.quota)
        self.clusters[number] |= cluster
        planes = self.sources[number]
        planes[next(k for k, p in enumerate(planes) if not p & source)] |= source
        if room > size:
            insort(self.order, (room - size, number))
        return number


def pack_group(sizes: list[int], sources: list, clusters: list, capacity: int, source_quota: int) -> list[int]:
    """Sequence number of each piece, given longest first."""
    bins = _Bins(capacity, source_quota)
    shared = [c for c, n in Counter(clusters).items() if n > 1]
    cluster_bit = {c: 1 << i for i, c in enumerate(shared)}
    source_bit = {s: 1 << i for i, s in enumerate(dict.fromkeys(sources))}
    return [bins.put(n, source_bit[s], cluster_bit.get(c, 0)) for n, s, c in zip(sizes, sources, clusters)]


def pack_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    cluster_col: str | None = None,
    capacity: int = 2048,
    source_quota: int = 4,
) -> DataFrame:
    """Assign every word of every text to a training sequence of ``capacity`` words.

    Returns one row per piece: ``sequence`` (its name), ``id``, ``first_word``
    (the piece's offset in its text, in words), ``n_words`` and ``fill`` (words
    in the whole sequence).  A text longer than a sequence is cut into full ones
    and a rest; nothing is dropped.  Texts of one ``cluster_col`` value (equal
    texts, if it is not given) never share a sequence, nor do more than
    ``source_quota`` of one source, but full sequences hold one piece alone.
    Null and empty texts give no row.  Null sources are one source; a null
    cluster clashes with nothing; repeated rows are separate documents; other
    columns are ignored.

    Pieces are dealt at random over groups of about ``GROUP_PIECES``, which are
    packed one by one: a common source or cluster spreads over all groups.
    """
    text = F.btrim(F.col(text_col), F.lit(" \t\n\x0b\x0c\r"))
    cluster = F.xxhash64(text_col) if cluster_col is None else F.when(F.col(cluster_col).isNotNull(), F.xxhash64(cluster_col))
    sized = docs.select(
        F.col(id_col).alias("id"),
        F.when(text != "", F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]+")) + 1).otherwise(0).alias("words"),
        F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source"),
        cluster.alias("cluster"),
    )
    sized = store(sized.where("words > 0"), "sized")
    cuts = F.explode(F.sequence(F.lit(0), F.col("words") - 1, F.lit(capacity)))
    pieces = sized.select("id", cuts.alias("first_word"), "words", "source", "cluster")
    pieces = pieces.withColumn("n_words", F.least(F.col("words") - F.col("first_word"), F.lit(capacity))).drop("words")

    full = pieces.where(F.col("n_words") == capacity).select(
        F.concat_ws("-", F.lit("full"), F.xxhash64("id", "cluster").cast("string"), "first_word", F.monotonically_increasing_id()).alias("sequence"),
        "id", "first_word", "n_words", F.col("n_words").cast("long").alias("fill"),
    )
    rest = pieces.where(F.col("n_words") < capacity)
    groups = max(1, math.ceil(rest.count() / GROUP_PIECES))
    dealt = rest.withColumn("group", F.pmod(F.xxhash64("id", "cluster", F.lit("deal")), F.lit(groups)))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["n_words", "id", "first_word"], ascending=[False, True, True], kind="stable")
        clusters = [None if missing else c for c, missing in zip(frame["cluster"], frame["cluster"].isna())]
        clusters = [("none", i) if c is None else c for i, c in enumerate(clusters)]
        frame["number"] = pack_group(frame["n_words"].tolist(), frame["source"].tolist(), clusters, capacity, source_quota)
        frame["fill"] = frame.groupby("number")["n_words"].transform("sum")
        frame["sequence"] = frame["group"].astype(str) + "-" + frame["number"].astype(str)
        return frame[["sequence", "id", "first_word", "n_words", "fill"]]

    kind = docs.schema[id_col].dataType.simpleString()
    packed = dealt.groupBy("group").applyInPandas(pack, f"sequence string, id {kind}, first_word int, n_words int, fill long")
    return full.unionByName(packed)
