"""Encoding and decoding with a SentencePiece BPE vocabulary.

Texts are cut before every run of word-start marks, which no piece crosses, so
each unit is encoded on its own.  All new units of a batch are merged together:
their symbols lie in one flat array, each round finds the best-ranked
neighbouring pair of every unit and merges its occurrences from the left, and
units without a pair leave the array.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
# Units whose ids a task remembers before it starts afresh.
REMEMBERED_UNITS = 300_000
# Characters encoded together; a longer text is still taken whole.
CHUNK_CHARS = 1_000_000
# Units from this length on are cut wherever no piece holds both neighbours.
LONG_UNIT = 200
# Slots of the table of mergeable pairs.
SLOTS = 1 << 20
_NONE = np.iinfo(np.int32).max
_FREE = np.iinfo(np.int64).min


def _slot(key: np.ndarray) -> np.ndarray:
    return ((key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)).astype(np.int64)


def default_model() -> str:
    """The 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Encodes to and decodes from the ids of one vocabulary."""

    def __init__(self, model: bytes):
        import sentencepiece

        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        if vocabulary.normalize("ﬁ  A") != f"{MARK}ﬁ{MARK}{MARK}A":
            raise ValueError("only models without text normalisation are supported")
        size = vocabulary.get_piece_size()
        names = [vocabulary.id_to_piece(i) for i in range(size)]
        self.end = vocabulary.eos_id()
        special = [vocabulary.is_control(i) or vocabulary.is_unknown(i) for i in range(size)]
        in_bytes = [vocabulary.is_byte(i) for i in range(size)]
        self.bytes_of = {i: int(names[i][3:5], 16) for i in range(size) if in_bytes[i]}
        self.byte_ids = np.zeros(256, np.int32)
        for i, b in self.bytes_of.items():
            self.byte_ids[b] = i
        self.text_of = ["" if special[i] else names[i] for i in range(size)]
        symbols = {p: i for i, p in enumerate(names) if not special[i] and not in_bytes[i]}
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in symbols):
            raise ValueError("a piece crosses a word start")
        pieces = dict(symbols)
        for c in sorted({c for p in pieces for c in p} - symbols.keys()):
            symbols[c] = len(names)
            names.append(c)
        # Characters outside the vocabulary keep their code point below zero.
        self.of_char = -np.arange(1, 0x110001, dtype=np.int32)
        for p, i in symbols.items():
            if len(p) == 1:
                self.of_char[ord(p)] = i
        self.names, self.vocabulary_size = names, size
        scores = np.array([vocabulary.get_score(pieces[p]) for p in pieces], np.float32)
        ranks = dict(zip(pieces, np.unique(-scores, return_inverse=True)[1].tolist()))
        taken = np.bincount(list(ranks.values()))
        # Pieces whose occurrences must be merged one at a time: another piece
        # has the same rank, or a longer piece that holds this one comes first.
        alone = {p for p in pieces if taken[ranks[p]] > 1}
        pairs = []
        for p, i in pieces.items():
            for k in range(1, len(p)):
                left, right = p[:k], p[k:]
                if left in symbols and right in symbols:
                    pairs.append((symbols[left] << 32 | symbols[right], ranks[p], i))
                alone.update(x for x in (left, right) if x in ranks and ranks[x] >= ranks[p])
        self.slot_keys = np.full(SLOTS, _FREE, np.int64)
        self.slot_ranks = np.full(SLOTS, _NONE, np.int32)
        self.slot_ids = np.zeros(SLOTS, np.int32)
        for (key, rank, piece), slot in zip(pairs, _slot(np.array([k for k, _, _ in pairs], np.int64)).tolist()):
            while self.slot_keys[slot] != _FREE:
                slot = (slot + 1) % SLOTS
            self.slot_keys[slot], self.slot_ranks[slot], self.slot_ids[slot] = key, rank, piece
        self.one_at_a_time = np.zeros(len(names), bool)
        self.one_at_a_time[[pieces[p] for p in alone]] = True
        self.neighbours = np.unique([ord(a) << 32 | ord(b) for p in pieces for a, b in zip(p, p[1:])])
        self.units = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+").findall
        self.known: dict[str, bytes] = {}

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of neighbouring symbols; the rank is _NONE where no piece joins them."""
        key = left.astype(np.int64) << 32 | (right.astype(np.int64) & 0xFFFFFFFF)
        slot = _slot(key)
        open_ = np.flatnonzero((self.slot_keys[slot] != key) & (self.slot_keys[slot] != _FREE))
        while len(open_):
            slot[open_] = (slot[open_] + 1) % SLOTS
            there = self.slot_keys[slot[open_]]
            open_ = open_[(there != key[open_]) & (there != _FREE)]
        return np.where(self.slot_keys[slot] == key, self.slot_ranks[slot], _NONE), self.slot_ids[slot]

    def _merge(self, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no pair is left; returns the symbols and the unit of each."""
        done = [(symbols[:0], unit[:0])]
        rank, merged = self._look_up(symbols, np.roll(symbols, -1))
        rank[np.diff(unit, append=-1) != 0] = _NONE
        while len(symbols):
            starts = np.flatnonzero(np.diff(unit, prepend=-1))
            sizes = np.diff(starts, append=len(unit))
            least = np.minimum.reduceat(rank, starts)
            best = np.repeat(least, sizes)
            over = best == _NONE
            done.append((symbols[over], unit[over]))
            hit = np.flatnonzero((rank == best) & ~over)
            # Of touching occurrences every other one is merged, from the left.
            run = np.flatnonzero(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.repeat(run, np.diff(run, append=len(hit)))
            first = np.diff(unit[hit], prepend=-1) != 0
            hit = hit[np.where(self._held_back(merged, hit, unit), first, place % 2 == 0)]
            symbols[hit] = merged[hit]
            keep = ~over
            keep[hit + 1] = False
            touched = np.zeros(len(symbols) + 1, bool)
            touched[hit] = True
            touched[hit - 1] = True
            # The symbol before a merged one may itself follow a removed one.
            touched[hit - 2] |= ~keep[hit - 1]
            symbols, unit, rank, merged, touched = (x[keep] for x in (symbols, unit, rank, merged, touched[:-1]))
            at = np.flatnonzero(touched)
            after = np.minimum(at + 1, len(symbols) - 1)
            rank[at], merged[at] = self._look_up(symbols[at], symbols[after])
            rank[at[(unit[after] != unit[at]) | (after == at)]] = _NONE
        symbols, unit = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(unit, kind="stable")
        return symbols[order], unit[order]

    def _held_back(self, merged: np.ndarray, hit: np.ndarray, unit: np.ndarray) -> np.ndarray:
        """Occurrences in a unit whose leftmost occurrence must be merged alone."""
        first = np.flatnonzero(np.diff(unit[hit], prepend=-1))
        return np.repeat(self.one_at_a_time[merged[hit[first]]], np.diff(first, append=len(hit)))

    def _learn(self, units: list[str]) -> None:
        """Encode units not met before."""
        chars = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        owner = np.repeat(np.arange(len(units)), lengths)
        cut = np.diff(owner, prepend=-1) != 0
        long = np.flatnonzero((lengths >= LONG_UNIT)[owner[1:]]) + 1
        if len(long):
            key = chars[long - 1].astype(np.int64) << 32 | chars[long].astype(np.int64)
            at = np.minimum(np.searchsorted(self.neighbours, key), len(self.neighbours) - 1)
            cut[long] |= self.neighbours[at] != key
        part = np.cumsum(cut) - 1
        symbols, part = self._merge(self.of_char[chars], part)
        owner = owner[np.flatnonzero(cut)][part]
        other = (symbols < 0) | (symbols >= self.vocabulary_size)
        if other.any():
            spelt = {s: self.byte_ids[list((chr(-s - 1) if s < 0 else self.names[s]).encode())] for s in np.unique(symbols[other]).tolist()}
            sizes = np.ones(len(symbols), np.int64)
            where = np.flatnonzero(other)
            spellings = [spelt[s] for s in symbols[where].tolist()]
            sizes[where] = [len(s) for s in spellings]
            owner, filled = np.repeat(owner, sizes), np.repeat(other, sizes)
            symbols = np.repeat(symbols, sizes)
            symbols[filled] = np.concatenate(spellings)
        data = symbols.astype(np.int32).tobytes()
        ends = np.searchsorted(owner, np.arange(len(units)), "right") * 4
        start = 0
        for unit, end in zip(units, ends.tolist()):
            self.known[unit] = data[start:end]
            start = end

    def encode_many(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text and the end id; null is taken as an empty text."""
        at = 0
        while at < len(texts):
            chunk, chars = [], 0
            while at < len(texts) and (not chunk or chars < CHUNK_CHARS):
                text = texts[at] or ""
                chunk.append(self.units(MARK + text.replace(" ", MARK)) if text else [])
                chars += len(text)
                at += 1
            if len(self.known) > REMEMBERED_UNITS:
                self.known.clear()
            new = sorted(set().union(*chunk) - self.known.keys())
            if new:
                self._learn(new)
            for units in chunk:
                yield np.append(np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32), np.int32(self.end))

    def decode(self, ids: list[int]) -> str:
        """The text behind ``ids``: control ids vanish, bytes that are no UTF-8 become U+FFFD each."""
        if self.bytes_of.keys().isdisjoint(ids):
            text = "".join(map(self.text_of.__getitem__, ids))
            return text.removeprefix(MARK).replace(MARK, " ")
        out, run, begun = [], bytearray(), False
        for i in [*ids, None]:
            if i in self.bytes_of:
                run.append(self.bytes_of[i])
                continue
            if run:
                out.append(_utf8(bytes(run)))
                run.clear()
                begun = True
            piece = "" if i is None else self.text_of[i]
            if piece:
                out.append((piece if begun else piece.removeprefix(MARK)).replace(MARK, " "))
                begun = True
        return "".join(out)


def _utf8(data: bytes) -> str:
    out, at = [], 0
    while at < len(data):
        try:
            out.append(data[at:].decode())
            break
        except UnicodeDecodeError as error:
            good = at + error.start
            out.append(data[at:good].decode() + "�")
            at = good + 1
    return "".join(out)


def encode_and_decode(docs: DataFrame, id_col: str, text_col: str, model_path: str | None = None) -> DataFrame:
    """Encode whole texts to piece ids (end id last) and decode the ids again.

    Returns per row ``id``, ``ids`` (array of int) and ``decoded``.  Null and
    empty texts give the end id alone and an empty text.  Ids of any type,
    repeated rows and other columns are left as they are.  The model is read
    once here and sent along, so executors need no copy of the file.
    """
    with open(model_path or default_model(), "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model.value)
        for batch in batches:
            ids = list(codec.encode_many(batch.column(1).to_pylist()))
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            decoded = pa.array([codec.decode(i.tolist()) for i in ids], pa.string())
            values = np.concatenate([np.empty(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, values), decoded], names=["id", "ids", "decoded"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(convert, f"id {kind}, ids array<int>, decoded string")
