"""Which documents may teach a classifier, bounded samples of them, and texts in portions."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5
# Characters handled together; a longer text is still taken whole.
CHUNK_CHARS = 1_000_000


def held_out(id_col: str | Column) -> Column:
    """True for the fifth of all ids that no classifier learns from; null ids are held out too."""
    key = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def sample_per_class(rows: DataFrame, id_col: str, class_col: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class (all, if it has fewer), chosen by a hash of the id.

    Only classes are counted, so a class holding most rows is never gathered.
    """
    shares = {r[0]: min(1.0, per_class / r[1]) for r in rows.groupBy(class_col).count().collect()}
    chosen = F.lit(False)
    for value, share in shares.items():
        if value is not None:
            draw = F.pmod(F.xxhash64(id_col, F.lit("sample")), F.lit(1 << 30))
            chosen = chosen | ((F.col(class_col) == F.lit(value)) & (draw < int(share * (1 << 30))))
    return rows.where(chosen)


def chunks(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about ``CHUNK_CHARS`` characters."""
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text)
        if chars > CHUNK_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part
