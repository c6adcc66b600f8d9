"""Quality figures against a plain count, and the line rule on small corpora."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from stratus.llm import quality
from stratus.llm.quality import quality_verdicts, without_lines

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = str.maketrans("0123456789", "abcdefghij")


def figures(text):
    text = text or ""
    words = WORDS.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_figures_equal_a_plain_count(spark):
    rnd = random.Random(1)
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "x x x x", "é # ñ|\n\nq\nq", "  b c"]
    for n in (5, 30, 80, 400, 3000):
        for vocabulary in (2, 8, 60, 5000):
            texts.append("".join(f"w{rnd.randrange(vocabulary)}" + rnd.choice([" ", " ", "  ", "\n", "\t"]) for _ in range(n)))
    docs = spark.createDataFrame([(i, t, "h", 1) for i, t in enumerate(texts)], "doc_id int, text string, source string, n_words int")
    for r in quality_verdicts(docs).collect():
        expected = figures(texts[r.id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, texts[r.id]
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_lines_common_to_a_host_deplete_texts(spark):
    own = lambda i, n: " ".join(f"t{i}x{j}" for j in range(n))
    menu = " ".join(f"menu{j}" for j in range(60))
    rows = [(i, f"{menu.upper()}\n{own(i, 100 if i % 2 else 10)}", "a") for i in range(8)]
    rows += [(i, f"{menu}\n{own(i, 5)}", "b") for i in range(8, 11)]
    rows += [(i, own("copy", 80), "a") for i in range(20, 40)] + [(None, own("q", 60), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = quality_verdicts(docs, most_documents=5)
    kept = {r.id for r in found.where("kept").collect()}
    assert kept == {1, 3, 5, 7, 8, 9, 10, None, *range(20, 40)}
    joined = docs.join(found.withColumnRenamed("id", "doc_id"), "doc_id").where("doc_id in (1, 8)")
    texts = dict(joined.select("doc_id", without_lines(F.col("text"), F.col("removed_lines"))).collect())
    assert texts == {1: own(1, 100), 8: rows[8][1]}


def test_empty_table(spark):
    assert quality_verdicts(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_edited_copies_count_as_one_document(spark):
    # Digits don't tell lines apart, so the words are spelt with letters.
    own = lambda name, n: " ".join(f"{name}x{j}".translate(LETTERS) for j in range(n))
    menu = own("menu", 20)
    lines = [own(f"line{k}", 12) for k in range(12)]
    rows = []
    for i in range(130):
        edited = [f"{own(i, 1)} {line}" if k == i % 12 else line for k, line in enumerate(lines)]
        rows.append((i, "\n".join(edited), "a"))
    rows += [(1000 + i, f"{menu}\n{own(i, 60)}", "a") for i in range(120)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r.kept for r in found)
    assert {r.id for r in found if r.removed_words} == set(range(1000, 1120))


def test_only_rows_that_may_have_removed_lines_are_moved(spark, monkeypatch):
    halves, split = [], quality._may_have_removed_lines
    monkeypatch.setattr(quality, "_may_have_removed_lines", lambda *a: halves.append(split(*a)) or halves[0])
    # Digits don't tell lines apart, so the words are spelt with letters.
    own = lambda i: " ".join(f"t{i}x{j}".translate(LETTERS) for j in range(60))
    menu = " ".join(f"menu{j}" for j in range(20))
    rows = [(i, f"{menu}\n{own(i)}" if i % 40 == 0 else own(i), "a") for i in range(400)] + [(400, None, "a"), (None, own("q"), None)]
    found = quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string, source string"), most_documents=5)
    figures = {r.id: (r.removed_words, r.removed_lines is not None, r.kept) for r in found.collect()}
    assert figures == {i: (20, True, True) if i in range(0, 400, 40) else (0, False, i != 400) for i, _, _ in rows}
    moved, left = ({r.id for r in half.collect()} for half in halves[0])
    assert moved >= set(range(0, 400, 40)) and len(moved) < 20 and len(moved) + len(left) == len(rows)
