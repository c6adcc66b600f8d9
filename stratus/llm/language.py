"""Language of a text by word frequencies, backing off to character n-grams.

A word met in training is scored by its log frequency in each language.  Any
other word is scored by its longest character n-grams that training knows,
starting from five characters and falling back to shorter ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.llm.samples import chunks, held_out, sample_per_class
from stratus.llm.tables import store

UNKNOWN = "und"
LONGEST_GRAM = 5
# Words whose scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
_WORDS = re.compile(r"[^\W\d_]+").findall


def _grams(word: str, size: int) -> list[str]:
    padded = f"_{word}_"
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial counts of words (kind 0) and of n-grams (kind: their length) per language."""
    for frame in frames:
        counts: Counter = Counter()
        for lang, texts in frame.groupby("lang")["text"]:
            words = Counter(w.lower() for t in texts for w in _WORDS(t))
            for word, n in words.items():
                counts[lang, 0, word] += n
                for size in range(1, LONGEST_GRAM + 1):
                    for gram in _grams(word, size):
                        counts[lang, size, gram] += n
        yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "kind", "term", "n"])


def learn_languages(docs: DataFrame, per_language: int = 1000, most_terms: int = 60_000) -> dict:
    """Term scores from about ``per_language`` texts of each language in ``docs`` (``id``, ``text``, ``lang``).

    At most ``most_terms`` words and as many n-grams of each length are kept, the
    most frequent ones, so the model's size does not depend on the corpus.
    Returns ``languages`` and ``scores``: per kind, each term's log frequencies.
    """
    known = docs.where("lang is not null and text is not null")
    sample = sample_per_class(known, "id", "lang", per_language).select("lang", "text")
    counts = sample.mapInPandas(_count_terms, "lang string, kind int, term string, n long").groupBy("lang", "kind", "term").agg(F.sum("n").alias("n"))
    per_term = counts.groupBy("kind", "term").agg(F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("by"))
    per_term = store(per_term.where("total > 1"), "language-terms")
    languages, kept = set(), {}
    for kind in range(LONGEST_GRAM + 1):
        kept[kind] = per_term.where(F.col("kind") == kind).orderBy(F.desc("total"), "term").limit(most_terms).select("term", "by").collect()
        languages.update(lang for r in kept[kind] for lang in r["by"])
    languages = sorted(languages)
    scores = {}
    for kind, rows in kept.items():
        table = np.array([[r["by"].get(x, 0) for x in languages] for r in rows], float).reshape(len(rows), len(languages)) + 0.5
        scores[kind] = dict(zip([r["term"] for r in rows], np.log(table / table.sum(0)).astype(np.float32)))
    return {"languages": languages, "scores": scores}


class _WordScores:
    """Per-language scores of words, worked out once for each word that comes up."""

    def __init__(self, model: dict):
        self.rows, tables, at = [], [np.zeros((1, len(model["languages"])), np.float32)], 1
        for kind in range(LONGEST_GRAM + 1):
            terms = model["scores"][kind]
            self.rows.append({term: at + i for i, term in enumerate(terms)})
            tables += [np.stack(list(terms.values()))] if terms else []
            at += len(terms)
        self.terms = np.concatenate(tables)
        self.terms -= self.terms.mean(1, keepdims=True)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.table = self.terms[:0]

    def _term_rows(self, word: str) -> list[int]:
        """The word's own row, or those of its longest known n-grams."""
        words, *grams = self.rows
        if word in words:
            return [words[word]]
        for size in range(LONGEST_GRAM, 0, -1):
            rows = grams[size - 1]
            if found := [rows[g] for g in _grams(word, size) if g in rows]:
                return found
        return [0]

    def totals(self, texts: list[list[str]]) -> np.ndarray:
        """Summed scores of each text's words."""
        if len(self.known) > REMEMBERED_WORDS:
            self.clear()
        new = list(set().union(*texts).difference(self.known))
        if new:
            rows = [self._term_rows(w.lower()) for w in new]
            sizes = np.array([len(r) for r in rows])
            flat = np.fromiter((i for r in rows for i in r), np.int64, sizes.sum())
            means = np.add.reduceat(self.terms[flat], np.cumsum(sizes) - sizes) / sizes[:, None]
            self.known.update(zip(new, range(len(self.table), len(self.table) + len(new))))
            self.table = np.concatenate([self.table, means.astype(np.float32)])
        return np.stack([self.table[np.fromiter(map(self.known.__getitem__, t), np.int64, len(t))].sum(0, dtype=float) for t in texts])


def predict_languages(docs: DataFrame, id_col: str, text_col: str, model: dict) -> DataFrame:
    """Language of every whole text: ``id``, ``lang_pred`` and ``score`` (0 to 1, how sure).

    A null text, one without letters, or any text under a model that has learnt
    nothing gets ``und`` and 0.  Equal scores go to the alphabetically first
    language.  Repeated rows and null ids are kept; other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = shared.value["languages"]
        scores = _WordScores(shared.value) if languages else None
        for batch in batches:
            names, sure = [], []
            for part in chunks([t or "" for t in batch.column(1).to_pylist()]):
                words = [_WORDS(t) for t in part]
                totals = scores.totals(words) if scores else np.zeros((len(part), 1))
                odds = np.exp((totals - totals.max(1, keepdims=True)) / np.sqrt([[max(1, len(w))] for w in words]))
                for w, best, share in zip(words, totals.argmax(1).tolist(), (1 / odds.sum(1)).tolist()):
                    # Words may consist of numerals such as fractions alone.
                    told = bool(languages) and any(c.isalpha() for word in w for c in word)
                    names.append(languages[best] if told else UNKNOWN)
                    sure.append(share if told else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(sure, pa.float64())], names=["id", "lang_pred", "score"])

    return source.mapInArrow(predict, f"id {source.schema['id'].dataType.simpleString()}, lang_pred string, score double")


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Learn from the labelled rows outside the held-out fold, then predict every row."""
    labelled = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"))
    model = learn_languages(labelled.where(~held_out("id")))
    return predict_languages(docs, id_col, text_col, model).withColumn("held_out", held_out("id"))
