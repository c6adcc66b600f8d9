"""Toxic spans by a linear-chain conditional random field, and scores from them.

The field has two states per word, clean and toxic, and runs over sentences.
Its evidence is the word and its first and last letters, so inflected and
joined forms of a toxic word count as well.  Word labels for training come from
document labels: a feature met in many toxic documents and hardly any clean one
marks its words in the toxic documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratus.llm.samples import chunks, held_out, sample_per_class
from stratus.llm.shingles import shingle_sets

# Words whose scores a task remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
# Evidence, in nats, for taking a feature as a toxic one (chance: about e**-12).
LEAST_SURPRISE = 12
_TOKENS = re.compile(r"[^\W\d_]+|[.!?\n]+")


def _features(word: str) -> list[str]:
    word = word.lower()
    return [word, *(f"{word[:n]}-" for n in (4, 5, 6) if len(word) > n), *(f"-{word[-n:]}" for n in (5, 7) if len(word) > n)]


def _ratio(start: np.ndarray, into_toxic: np.ndarray, into_clean: np.ndarray) -> np.ndarray:
    """Log odds carried over one step: paths into toxic against paths into clean."""
    return np.logaddexp(into_toxic[0], start + into_toxic[1]) - np.logaddexp(into_clean[0], start + into_clean[1])


def chain_marginals(evidence: np.ndarray, lengths: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains laid end to end.

    ``evidence`` is each word's log odds of being toxic by itself, ``moves[i, j]``
    the log weight of state j after state i.  Returns the forward log odds
    (own evidence included) and the backward log odds; the sigmoid of their sum
    is the probability of the toxic state.  All chains advance together.
    """
    order = np.argsort(-lengths, kind="stable")
    first = (np.cumsum(lengths) - lengths)[order]
    active = len(lengths) - np.searchsorted(lengths[order][::-1], np.arange(lengths.max(initial=0)), "right")
    ahead, behind = evidence.astype(float), np.zeros(len(evidence))
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        ahead[at] += _ratio(ahead[at - 1], moves[:, 1], moves[:, 0])
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        behind[at - 1] = _ratio(evidence[at] + behind[at], moves[1], moves[0])
    return ahead, behind


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _fit_chain(features: list[list[int]], labels: np.ndarray, lengths: np.ndarray, n_features: int, epochs: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights of the field by gradient ascent with a per-weight step."""
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    flat = np.fromiter((i for f in features for i in f), np.int64)
    weights, moves = np.zeros(n_features), np.zeros((2, 2))
    seen_w, seen_m = np.full(n_features, 1e-3), np.full((2, 2), 1e-3)
    inner = np.ones(len(labels), bool)
    inner[np.cumsum(lengths) - lengths] = False
    inner = np.flatnonzero(inner)
    observed = np.zeros((2, 2))
    np.add.at(observed, (labels[inner - 1], labels[inner]), 1)
    for _ in range(epochs):
        evidence = np.bincount(owner, weights[flat], len(labels))
        ahead, behind = chain_marginals(evidence, lengths, moves)
        gap = labels - _sigmoid(ahead + behind)
        slope = np.bincount(flat, gap[owner], n_features) - 1e-2 * weights
        # Probability of each pair of neighbouring states.
        after = evidence[inner] + behind[inner]
        joint = np.stack([moves[i, j] + i * ahead[inner - 1] + j * after for i in (0, 1) for j in (0, 1)])
        joint = np.exp(joint - joint.max(0))
        turn = observed - (joint / joint.sum(0)).sum(1).reshape(2, 2) - 1e-2 * moves
        seen_w += slope**2
        seen_m += turn**2
        weights += 0.5 * slope / np.sqrt(seen_w)
        moves += 0.5 * turn / np.sqrt(seen_m)
    return weights, moves


class ToxicTagger:
    """A trained field with the rule that turns its marginals into a document score."""

    def __init__(self, weights: dict[str, float], bias: float, moves: np.ndarray, score: np.ndarray):
        self.weights, self.bias, self.moves, self.score = weights, bias, moves, score
        self.known: dict[str, float] = {}

    def _evidence(self, tokens: list[str]) -> np.ndarray:
        """Log odds of each token; sentence ends are not a number."""
        known = self.known
        for token in set(tokens).difference(known):
            if token[0] in ".!?\n":
                known[token] = np.nan
            else:
                known[token] = self.bias + sum(self.weights.get(f, 0.0) for f in _features(token))
        return np.fromiter(map(known.__getitem__, tokens), float, len(tokens))

    def tag(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the toxic probability of each of its tokens (0 at sentence ends)."""
        tokens = [_TOKENS.findall(t) for t in texts]
        ends = np.cumsum([len(t) for t in tokens])
        evidence = np.concatenate([np.empty(0), *map(self._evidence, tokens)])
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        word = ~np.isnan(evidence)
        fresh = word.copy()
        fresh[1:] &= ~word[:-1]
        fresh[ends[ends < len(word)]] |= word[ends[ends < len(word)]]
        starts = np.flatnonzero(fresh[word])
        lengths = np.diff(starts, append=word.sum())
        ahead, behind = chain_marginals(evidence[word], lengths, self.moves)
        out = np.zeros(len(word))
        out[word] = _sigmoid(ahead + behind)
        return iter(np.split(out, ends[:-1]))

    def summary(self, marginals: np.ndarray) -> list[float]:
        """What a document's score is made from: its surest word and its expected toxic words."""
        peak = min(max(marginals.max(initial=0.0), 1e-6), 1 - 1e-6)
        return [1.0, float(np.log(peak / (1 - peak))), float(np.log1p(marginals[marginals > 0.05].sum()))]

    def document_score(self, marginals: np.ndarray) -> float:
        return float(_sigmoid(np.dot(self.score, self.summary(marginals))))


def _surprise(toxic: int, clean: int, texts: np.ndarray) -> float:
    """Log-likelihood gained by giving a feature its own share of toxic texts."""
    total = toxic + clean
    parts = zip((clean, toxic), texts / texts.sum())
    return sum(c * float(np.log(c / total / share)) for c, share in parts if c)


def train_tagger(texts: list[str], toxic: np.ndarray, most_sentences: int = 20_000, epochs: int = 50) -> ToxicTagger | None:
    """Fit the field on labelled texts; ``None`` if either label is missing.

    Near copies of a text share their smallest shingle hash and count as one when
    features are counted, so the words of a much-copied text don't look toxic.
    """
    family = np.array([int(s[0]) if len(s) else 0 for s in shingle_sets(pa.array(texts, pa.string()), 3)], np.uint64)
    _, chosen = np.unique(np.stack([family, toxic.astype(np.uint64)]), axis=1, return_index=True)
    if not 0 < toxic[chosen].sum() < len(chosen):
        return None
    # One string object per different token keeps the sample small in memory.
    same: dict[str, str] = {}
    tokens = [[same.setdefault(w, w) for w in _TOKENS.findall(texts[i])] for i in chosen]
    toxic_kept = toxic[chosen]
    found: tuple[Counter, Counter] = (Counter(), Counter())
    for words, label in zip(tokens, toxic_kept):
        found[label].update({f for w in set(words) if w[0] not in ".!?\n" for f in _features(w)})
    n = np.bincount(toxic_kept, minlength=2)
    cues = {f for f, c in found[1].items() if c / n[1] >= 30 * found[0][f] / n[0] and _surprise(c, found[0][f], n) >= LEAST_SURPRISE}

    del found
    # Sentences with a toxic word, and as many again from all texts.
    rng = np.random.default_rng(1)
    marked, plain = [], []
    for words, label in zip(tokens, toxic_kept):
        sentence: list[str] = []
        for w in [*words, "."]:
            if w[0] not in ".!?\n":
                sentence.append(w)
            elif sentence:
                states = [int(label and not cues.isdisjoint(_features(x))) for x in sentence]
                (marked if any(states) else plain).append((sentence, states))
                sentence = []
    rng.shuffle(marked)
    rng.shuffle(plain)
    marked = marked[: most_sentences // 2]
    sentences = marked + plain[: most_sentences - len(marked)]
    index: dict[str, int] = {"": 0}
    of_word = {w: [0, *(index.setdefault(f, len(index)) for f in _features(w))] for s, _ in sentences for w in s}
    features = [of_word[w] for s, _ in sentences for w in s]
    labels = np.array([x for _, states in sentences for x in states])
    weights, moves = _fit_chain(features, labels, np.array([len(s) for s, _ in sentences]), len(index), epochs)
    strong = {f: float(weights[i]) for f, i in index.items() if f and abs(weights[i]) > 0.01}
    tagger = ToxicTagger(strong, float(weights[0]), moves, np.zeros(3))

    # Newton steps for the logistic rule from marginals to a document score.
    x = np.array([tagger.summary(m) for part in chunks(texts) for m in tagger.tag(part)])
    score = np.zeros(3)
    for _ in range(25):
        p = _sigmoid(x @ score)
        score += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), x.T @ (toxic - p) - 0.1 * score)
    tagger.score = score
    tagger.known.clear()
    return tagger


def passages(text: Column, chars: int, pieces: int = 20) -> Column:
    """``text`` itself up to ``chars`` characters, else as much in ``pieces`` evenly spread over it."""
    size = chars // pieces
    step = (F.length(text) - size) / (pieces - 1)
    some = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda i: F.substring(text, (i * step).cast("int") + 1, F.lit(size)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(some, " "))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    per_class: int = 2000,
    most_chars: int = 20_000,
    with_row: bool = False,
) -> DataFrame:
    """Toxicity of every whole text, learnt from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Training takes about ``per_class`` labelled documents of each class outside
    the held-out fold, of longer ones passages of ``most_chars`` characters in all, so
    that it fits the driver; scoring takes every text whole.  Returns ``id``, ``held_out``,
    ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``spans``, the offsets
    (start, end) of words more likely toxic than not, and the whole input row as
    ``row`` if ``with_row``.  Null and empty texts are
    scored as texts without toxic words.  Without labels of both classes every
    score is 0.  Repeated rows and null ids are kept; contradictory labels of an
    id both count; other columns are ignored.
    """
    row = [F.struct("*").alias("row")] if with_row else []
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), *row)
    usable = labels.select(F.col("doc_id").alias("id"), "toxic").where(~held_out("id") & F.col("toxic").isin(0, 1)).distinct()
    chosen = sample_per_class(usable, "id", "toxic", per_class)
    # At most about two classes of per_class rows, hence safe to broadcast.
    labelled = source.join(F.broadcast(chosen), "id").where("text is not null")
    rows = labelled.select("id", passages(F.col("text"), most_chars).alias("text"), "toxic").toPandas()
    rows = rows.sort_values(["id", "text", "toxic"])
    tagger = train_tagger(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64)) if len(rows) else None
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores, spans = [], []
            for part in chunks([t or "" for t in batch.column(1).to_pylist()]):
                for text, marginals in zip(part, model.tag(part) if model else [np.empty(0)] * len(part)):
                    scores.append(model.document_score(marginals) if model else 0.0)
                    hits = set(np.flatnonzero(marginals >= 0.5).tolist())
                    found = enumerate(_TOKENS.finditer(text)) if hits else ()
                    spans.append([{"start": m.start(), "end": m.end()} for i, m in found if i in hits])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            found = [batch.column(0), pa.array(scores, pa.float64()), pa.array(spans, kind), *batch.columns[2:]]
            yield pa.RecordBatch.from_arrays(found, names=["id", "score", "spans", *batch.schema.names[2:]])

    figures = StructType.fromDDL("score double, spans array<struct<start:int,end:int>>")
    schema = StructType([source.schema["id"], *figures, *source.schema.fields[2:]])
    scored = source.mapInArrow(tag, schema)
    return scored.select("id", held_out("id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans", *source.columns[2:])
