"""Ranked search: the documents with the highest scores for each query text.

Every document gets a Bloom filter of its terms, and further entries for terms that
occur often.  The filters of documents of like size stand side by side, bit by bit:
one row of bits tells for all of them whether that bit is set.  The rows of a term,
taken together, mark every document that holds it and a few that don't, so
weighted sums of such marks are upper bounds of the scores.

The documents with the highest bounds are scored first; whatever has a bound below the
last place that these reach is excluded, and all the rest is scored exactly.  Terms are
compared by 64-bit hashes, which coincide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.shingles import TERM_CODES, mix, word_hashes
from stratus.llm.tables import store

# A term has one entry in a document's filter for each of these counts that it reaches there.
LEVELS = (1, 2, 3, 5)
BITS_PER_ENTRY = 10
BITS_SET = 5
# Documents whose filters stand side by side.
BLOCK_DOCUMENTS = 1024
# Terms of the queries that are looked up together.
QUERY_TERMS = 20_000


def term_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, its distinct terms as sorted hashes and how often each occurs.

    Terms are runs of ASCII letters and digits and of all other characters from
    U+0080 on; only A-Z are lower-cased.  A null text has none.
    """
    for words, counts in word_hashes(texts, TERM_CODES):
        for own in np.split(words, np.cumsum(counts)[:-1]):
            yield np.unique(own, return_counts=True)


def _bit_rows(terms: np.ndarray, level: int, n_rows: int) -> np.ndarray:
    """The bits that a term sets at a level: one column per term."""
    return np.stack([mix(terms, 16 * level + k) % np.uint64(n_rows) for k in range(BITS_SET)]).astype(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents of like size: ids, lengths, bit rows, and how many documents hold each term."""
    for batch in batches:
        found = list(term_counts(batch.column(1)))
        entries = np.array([sum(int((counts >= n).sum()) for n in LEVELS) for _, counts in found])
        # Sizes in one band differ by less than a third, so few bits are wasted.
        bands = np.ceil(np.log(np.maximum(entries, 1)) / math.log(4 / 3)).astype(int)
        rows = []
        for band in np.unique(bands[entries > 0]):
            members = np.flatnonzero((bands == band) & (entries > 0))
            n_rows = math.ceil((4 / 3) ** int(band) * BITS_PER_ENTRY)
            together = max(8, min(BLOCK_DOCUMENTS, (1 << 26) // n_rows))
            for block in np.split(members, range(together, len(members), together)):
                bits = np.zeros((n_rows, len(block)), bool)
                terms, counts = (np.concatenate([found[doc][i] for doc in block]) for i in range(2))
                column = np.repeat(np.arange(len(block)), [len(found[doc][0]) for doc in block])
                for level, least in enumerate(LEVELS):
                    often = counts >= least
                    bits[_bit_rows(terms[often], level, n_rows), column[often]] = True
                terms, holders = np.unique(terms, return_counts=True)
                rows.append(
                    {
                        "ids": batch.column(0).take(pa.array(block)).to_pylist(),
                        "lengths": [int(found[d][1].sum()) for d in block],
                        "bits": np.packbits(bits, axis=1).tobytes(),
                        "terms": terms.view(np.int64),
                        "holders": holders,
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, _INDEX)


_INDEX = pa.schema(
    [("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("bits", pa.binary()), ("terms", pa.list_(pa.int64())), ("holders", pa.list_(pa.int64()))]
)


@dataclass
class QueryBlock:
    """Some queries and what the whole corpus says about their terms."""

    ids: list[int]
    counts: list[tuple[np.ndarray, np.ndarray]]
    n_docs: int
    n_terms: int

    def __post_init__(self) -> None:
        self.terms = np.unique(np.concatenate([terms for terms, _ in self.counts]))
        self.weights = np.zeros(len(self.terms), np.int64)

    def weigh(self, holders: dict[int, int]) -> None:
        """Set each term's weight from the number of documents that hold it, by the term's place."""
        for place, df in holders.items():
            self.weights[place] = math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * df + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length adds to the divisor of each term's share."""
        return 12 * (75 + 25 * lengths * self.n_docs // self.n_terms)

    def bounds(self, lengths: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Upper bounds of the scores: a row per query, a column per document."""
        matrix = np.zeros((len(self.ids), len(self.terms)), np.float32)
        for row, (terms, times) in enumerate(self.counts):
            at = np.searchsorted(self.terms, terms)
            matrix[row, at] = times * self.weights[at]
        out = np.zeros((len(self.ids), len(lengths)))
        below = np.zeros(len(lengths))
        for level in range(len(LEVELS)):
            present = np.bitwise_and.reduce(bits[_bit_rows(self.terms, level, len(bits))], axis=0)
            present = np.unpackbits(present, axis=1, count=len(lengths)).astype(np.float32)
            most = LEVELS[level + 1] - 1 if level + 1 < len(LEVELS) else None
            share = _share(np.int64(most), self.damping(lengths)) if most else np.full(len(lengths), 1_000_000)
            out += (matrix @ present) * (share - below)
            below = share
        # Makes up for the rounding of single precision.
        return out * 1.0001

    def scores(self, terms: np.ndarray, counts: np.ndarray, queries: np.ndarray) -> np.ndarray:
        """Exact scores of one document for the given queries."""
        share = _share(counts, self.damping(counts.sum()))
        out = np.zeros(len(queries), np.int64)
        for row, query in enumerate(queries):
            wanted, times = self.counts[query]
            _, mine, its = np.intersect1d(wanted, terms, assume_unique=True, return_indices=True)
            weights = self.weights[np.searchsorted(self.terms, wanted[mine])]
            out[row] = (times[mine] * weights * share[its]).sum()
        return out


def _share(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + damping)


def _query_blocks(queries: DataFrame, n_docs: int, n_terms: int) -> Iterator[QueryBlock]:
    """The queries, read one after another, in blocks of about ``QUERY_TERMS`` terms."""
    ids, counts, size = [], [], 0
    for query, text in queries.toLocalIterator():
        found = next(term_counts(pa.array([text], pa.string())))
        if len(found[0]):
            ids.append(query)
            counts.append(found)
            size += len(found[0])
        if size > QUERY_TERMS:
            yield QueryBlock(ids, counts, n_docs, n_terms)
            ids, counts, size = [], [], 0
    if ids:
        yield QueryBlock(ids, counts, n_docs, n_terms)


def _holders(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    total = np.zeros(len(terms), np.int64)
    for batch in batches:
        found, holders = (batch.column(i).flatten().to_numpy() for i in range(2))
        place = np.minimum(np.searchsorted(terms, found.view(np.uint64)), len(terms) - 1)
        known = terms[place] == found.view(np.uint64)
        np.add.at(total, place[known], holders[known])
    place = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "df"])


def _bounded(batches: Iterator[pa.RecordBatch], block: QueryBlock, top: int, least: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(``query``, ``id``, ``bound``) of each index row's ``top`` documents per query, or of all that reach ``least``."""
    for batch in batches:
        for ids, lengths, bits in zip(*(batch.column(i) for i in range(3))):
            lengths, ids = np.array(lengths.as_py()), ids.values
            # At most 64 MB of marks at a time.
            rows = np.frombuffer(bits.as_buffer(), np.uint8).reshape(-1, -(-len(lengths) // 8))
            step = max(1, (1 << 24) // len(block.terms) // 8)
            parts = range(0, rows.shape[1], step)
            bounds = np.concatenate([block.bounds(lengths[8 * p : 8 * (p + step)], rows[:, p : p + step]) for p in parts], axis=1)
            if least is None:
                last = np.partition(bounds, -min(top, len(lengths)), axis=1)[:, -min(top, len(lengths))]
                query, doc = np.nonzero((bounds >= last[:, None]) & (bounds > 0))
            else:
                query, doc = np.nonzero(bounds >= least[:, None])
            yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(doc)), pa.array(bounds[query, doc])], names=["query", "id", "bound"])


def _scored(batches: Iterator[pa.RecordBatch], block: QueryBlock) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [(np.empty(0, np.int64),) * 3]
        for row, (terms, counts) in enumerate(term_counts(batch.column(1))):
            queries = batch.column(2)[row].values.to_numpy()
            out.append((queries, np.full(len(queries), row), block.scores(terms, counts, queries)))
        query, row, score = (np.concatenate(c) for c in zip(*out))
        yield pa.RecordBatch.from_arrays([pa.array(query), batch.column(0).take(pa.array(row)), pa.array(score)], names=["query", "id", "score"])


def _best(rows: DataFrame, by: str, top: int) -> DataFrame:
    """Each query's ``top`` rows; Spark cuts every task's rows to that many before it shuffles them."""
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc(by), "id"))
    return rows.withColumn("rank", place).where(F.col("rank") <= top)


def rank_documents(
    docs: DataFrame, queries: DataFrame, id_col: str = "doc_id", text_col: str = "text", query_col: str = "item_id", top: int = 20
) -> DataFrame:
    """The ``top`` documents of ``docs`` for each text of ``queries`` (``query_col``, ``text``).

    A term's weight w is floor(1000 ln((2 N + 2) / (2 df + 1))) for N documents with
    terms, df of them holding it.  A document in which it occurs tf times gets w *
    (10**9 tf div (1000 tf + 12 m)) for each time the query has it, where m = 75 + 25 n N
    div L for its n of all L terms.

    Returns ``query``, ``rank`` (from 1), ``id`` and ``score``.  Scores of 0 are left out,
    so a query may have fewer rows or none; equal scores go by ascending id, nulls
    first.  Null and empty texts hold no terms.  Rows that repeat an id are documents,
    and rows that repeat a query's id queries, of their own; other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    index = store(texts.mapInArrow(_index, "ids array<long>, lengths array<long>, bits binary, terms array<long>, holders array<long>"), "signatures")
    lengths = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    n_docs, n_terms = index.agg(F.sum(F.size("lengths")), F.sum(lengths)).first()
    ranked = [spark.createDataFrame([], "query long, rank int, id long, score long")]
    for block in _query_blocks(queries.select(F.col(query_col).cast("long"), F.col("text").cast("string")), n_docs or 0, n_terms or 1):
        ranked.append(_ranked(texts, index, block, top))
    out = ranked[0]
    for part in ranked[1:]:
        out = out.union(part)
    return out


def _ranked(texts: DataFrame, index: DataFrame, block: QueryBlock, top: int) -> DataFrame:
    terms = block.terms
    holders = index.select("terms", "holders").mapInArrow(lambda batches: _holders(batches, terms), "place long, df long")
    # One row for each term of the block.
    block.weigh(dict(holders.groupBy("place").agg(F.sum("df")).collect()))
    signatures = index.select("ids", "lengths", "bits")

    def bounded(least: np.ndarray | None) -> DataFrame:
        return signatures.mapInArrow(lambda batches: _bounded(batches, block, top, least), "query long, id long, bound double")

    def scored(candidates: DataFrame) -> DataFrame:
        # Written first, so that Spark knows their size before it decides whether to shuffle all texts.
        wanted = store(candidates.groupBy(F.col("id").alias("of")).agg(F.collect_set("query").alias("queries")), "candidates")
        both = texts.join(wanted, F.col("id").eqNullSafe(F.col("of"))).select("id", "text", "queries")
        return _best(both.mapInArrow(lambda batches: _scored(batches, block), "query long, id long, score long").where("score > 0"), "score", top)

    first = scored(_best(bounded(None), "bound", top))
    least = np.full(len(block.ids), 1.0)
    for query, score in first.where(F.col("rank") == top).select("query", "score").collect():
        least[query] = score
    best = scored(bounded(least))
    names = F.array(*[F.lit(i).cast("long") for i in block.ids])
    return best.select(F.get(names, F.col("query").cast("int")).alias("query"), "rank", "id", "score")
