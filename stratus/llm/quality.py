"""Quality rules from word and line figures of a text and of the whole corpus.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.tables import discard, store

WHITE_SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"
# A repeated window's position takes the low bits, its hash the high ones.
POSITION_BITS = 28
# Rows of 64 marks each in the table that tells which texts may have lines to remove.
MARK_ROWS = 1 << 17


def normalised_line(line: Column) -> Column:
    """A line in lower case, digits as 0, white space trimmed and single."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "))


def text_figures(docs: DataFrame) -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` for column ``text``.

    Words are runs of characters other than space and 0x09-0x0D; a null text
    has none.  ``n_repeat_words`` counts the words inside three-word windows
    that occur twice or more in their text: windows are sorted by a short hash,
    and those with a neighbour of equal hash are compared word by word.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    out = docs.withColumn("_words", F.when(bare != "", F.split(bare, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>")))
    out = out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "_lines": lines,
        }
    )
    high = F.lit(-(1 << POSITION_BITS)).cast("long")
    window = lambda i: F.struct(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))
    hashes = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    out = out.withColumns({"n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"), "_hashes": hashes})
    keys = F.sort_array(F.transform("_hashes", lambda h, i: h.bitwiseAND(high).bitwiseOR(i.cast("long"))))
    # Most texts repeat no window and are done here.
    some = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    out = out.withColumn("_keys", F.when(some, keys).otherwise(F.slice("_hashes", 1, 0)))

    def like_neighbour(items: str, same):
        return lambda x, i: F.coalesce((i > 0) & same(x, F.get(items, i - 1)), F.lit(False)) | F.coalesce(same(x, F.get(items, i + 1)), F.lit(False))

    same_hash = lambda x, y: x.bitwiseAND(high) == y.bitwiseAND(high)
    at = lambda x: x.bitwiseAND(F.lit((1 << POSITION_BITS) - 1)).cast("int")
    alike = F.filter("_keys", like_neighbour("_keys", same_hash))
    out = out.withColumn("_windows", F.sort_array(F.transform(alike, lambda x: F.struct(window(at(x)).alias("w"), at(x).alias("at")))))
    repeated = F.filter("_windows", like_neighbour("_windows", lambda x, y: x["w"] == y["w"]))
    covered = F.flatten(F.transform(repeated, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    out = out.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long"))
    return out.drop("_words", "_lines", "_hashes", "_keys", "_windows")


def line_hashes(docs: DataFrame) -> DataFrame:
    """A row per non-empty normalised line of ``docs`` (``id``, ``host``, ``copy``, ``text``).

    ``at`` is the line's place in its text, ``line`` its hash, ``line_words`` its words and
    ``text_words`` those of the whole text.
    """
    total = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("text_words")
    texts = docs.select("id", "host", "copy", total, F.transform(F.split("text", "\n", -1), normalised_line).alias("lines"))
    lines = texts.select("id", "host", "copy", "text_words", F.posexplode("lines").alias("at", "bare")).where("bare <> ''")
    words = F.length("bare") - F.length(F.replace("bare", F.lit(" "), F.lit(""))) + 1
    return lines.select("id", "host", "copy", "at", F.xxhash64("bare").alias("line"), words.alias("line_words"), "text_words")


def shared_lines(lines: DataFrame, most_texts: int) -> DataFrame:
    """The rows of ``lines`` whose line is in more than ``most_texts`` different texts of its host; ``n`` counts these."""
    texts = lines.groupBy("host", "line").agg(F.countDistinct("copy").alias("n")).where(F.col("n") > most_texts)
    return lines.join(texts, ["host", "line"])


def frequent_lines(shared: DataFrame, most_documents: int) -> DataFrame:
    """``host`` and ``line`` of the :func:`shared_lines` found in more than ``most_documents`` different documents.

    Exact and edited copies of a text count once, so a much-copied document does not
    turn its own lines into boilerplate.  Texts are taken for edited copies if all but a
    ninth of their words lie in lines that many texts of the host share (two such
    texts are 80 % alike) and the rarest of these lines is the same.
    """
    shared = shared.dropDuplicates(["host", "copy", "at"])
    sums = shared.groupBy("host", "copy").agg(
        (F.max("text_words") - F.sum("line_words")).alias("own_words"), F.max("text_words").alias("text_words"), F.min(F.struct("n", "line")).alias("rarest")
    )
    edited = F.col("own_words") * 9 <= F.col("text_words")
    documents = sums.select("host", "copy", F.when(edited, F.xxhash64("rarest")).otherwise(F.col("copy")).alias("document"))
    counts = shared.join(documents, ["host", "copy"]).groupBy("host", "line").agg(F.countDistinct("document").alias("n"))
    return counts.where(F.col("n") > most_documents).select("host", "line")


def _may_have_removed_lines(docs: DataFrame, removed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows that may occur in ``removed`` and rows that surely don't.

    Each text of ``removed`` sets one of ``64 * MARK_ROWS`` marks, so the table of marks has
    a bounded size, however many texts there are.
    """
    row = lambda copy: F.col(copy).bitwiseAND(F.lit(MARK_ROWS - 1))
    mark = F.expr("shiftleft(1L, int(shiftrightunsigned(_copy, 58)))")
    marks = removed.groupBy(row("_copy").alias("_at")).agg(F.bit_or(mark).alias("_marks"))
    docs = docs.join(F.broadcast(marks), row("copy") == F.col("_at"), "left")
    marked = F.coalesce(F.getbit("_marks", F.shiftrightunsigned("copy", 58).cast("int")) == 1, F.lit(False))
    return docs.where(marked).drop("_at", "_marks"), docs.where(~marked).drop("_at", "_marks")


def quality_verdicts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host_col: str = "source",
    most_documents: int = 100,
    least_left_percent: int = 20,
    with_row: bool = False,
) -> DataFrame:
    """Figures and verdict for every row of ``docs``.

    A text fails the base rules with fewer than 50 words, or when over half of
    its words lie in repeated three-word windows.  Lines that occur in more than
    ``most_documents`` different documents of the same host count as removed; a text
    left with under ``least_left_percent`` of its words is rejected as depleted.

    Returns ``id``, the figures of :func:`text_figures`, ``removed_words``,
    ``removed_lines`` (their hashes), ``base_failed`` and ``kept``, and the whole
    input row as ``row`` if ``with_row``.  Null and empty texts fail; null hosts
    form one host; rows with a null or repeated id are each judged by their own
    text; other columns are ignored.
    """
    text = F.col(text_col).cast("string")
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    row = [F.struct("*").alias("row")] if with_row else []
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"), host.alias("host"), F.xxhash64(text).alias("copy"), *row)
    lines = store(line_hashes(docs), "lines")
    shared = store(shared_lines(lines, most_documents), "shared-lines")
    discard(lines)
    removed = (
        shared.join(frequent_lines(shared, most_documents), ["host", "line"])
        .distinct()
        .groupBy(F.col("id").alias("_id"), F.col("host").alias("_host"), F.col("copy").alias("_copy"))
        .agg(F.sum("line_words").alias("removed_words"), F.collect_set("line").alias("removed_lines"))
    )
    removed = store(removed, "removed-lines")
    discard(shared)
    # Whole rows are only moved to their removed lines if they may have some.
    some, others = _may_have_removed_lines(docs, removed)
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("host") == F.col("_host")) & (F.col("copy") == F.col("_copy"))
    some = text_figures(some).join(removed, same, "left").drop("_id", "_host", "_copy")
    out = some.unionByName(text_figures(others), allowMissingColumns=True)
    out = out.drop("text", "host", "copy").fillna(0, ["removed_words"])
    failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    left = (F.col("n_words") - F.col("removed_words")) * 100 >= F.col("n_words") * least_left_percent
    return out.withColumn("base_failed", failed).withColumn("kept", ~failed & left)


def without_lines(text: Column, lines: Column) -> Column:
    """``text`` without the lines whose normalised hash is in ``lines``; unchanged if that is null."""
    left = F.filter(F.split(text, "\n", -1), lambda x: ~F.array_contains(lines, F.xxhash64(normalised_line(x))))
    return F.when(lines.isNull(), text).otherwise(F.array_join(left, "\n"))
