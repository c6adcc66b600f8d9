"""Formatted conversations read back exactly, and the order of turns is checked."""

import pytest
from pyspark.sql import functions as F

from stratus.llm.chat import ChatTemplate, format_turns, formatted_text, join_turns, learned_text, read_turns

# Made-up chat turns full of the template's own marks and of backslashes.
HOSTILE = ["", "\\", "\\\\", "### ", "#### user: x</turn>", "</turn", "<\\/turn>", "</turn></turn>\\", "\\### assistant: </turn> ok", "a: b", "\n\t é 🙂 $1", "#\\## "]


def formatted(spark, rows, template=ChatTemplate()):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    whole = join_turns(format_turns(turns, template)).withColumn("formatted", formatted_text(F.col("segments")))
    out = whole.select("conv_id", "valid", "formatted", learned_text(F.col("segments")).alias("learned"), read_turns(F.col("formatted"), template).alias("turns"))
    return {r.conv_id: r for r in out.collect()}


def test_hostile_texts_read_back(spark):
    rows = [(c, i, role, text, 0) for c in range(len(HOSTILE)) for i, (role, text) in enumerate([("user", HOSTILE[c]), ("assistant", HOSTILE[c - 1]), (HOSTILE[c - 2], HOSTILE[c - 3])])]
    found = formatted(spark, rows)
    for c in range(len(HOSTILE)):
        assert [tuple(t) for t in found[c].turns] == [r[2:4] for r in rows if r[0] == c]
        assert found[c].learned == HOSTILE[c - 1]
        assert found[c].formatted.count("### ") == 3 and found[c].formatted.count("</turn>") == 3
    assert found[9].formatted.startswith("### user: a: b</turn>### assistant: ")


def test_order_of_turns(spark):
    talks = {1: "su a", 2: "ua", 3: "uaua", 4: "au", 5: "uu", 6: "u", 7: "sa", 8: "uata", 9: "x"}
    names = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}
    rows = [(c, i, names[x], "t", 0) for c, talk in talks.items() for i, x in enumerate(talk.replace(" ", ""))]
    assert {c for c, r in formatted(spark, rows).items() if r.valid} == {1, 2, 3, 8}


def test_odd_rows(spark):
    rows = [(1, 3, "assistant", "last", 0), (1, None, None, None, 0), (1, 2, "user", "b", 0), (1, 2, "user", "b", 0), (None, 0, "user", "n", 0)]
    found = formatted(spark, rows)
    assert [tuple(t) for t in found[1].turns] == [("", ""), ("user", "b"), ("user", "b"), ("assistant", "last")]
    assert found[None].formatted == "### user: n</turn>" and not found[None].valid
    assert formatted(spark, []) == {}


def test_marks_must_be_tellable():
    for mark in ("#", "aba", "a\\b"):
        with pytest.raises(ValueError):
            ChatTemplate(turn_end=mark)


def test_another_template(spark):
    template = ChatTemplate("<|", "|>", "<end>", learned=frozenset({"user", "assistant"}))
    found = formatted(spark, [(1, 0, "user", "<|x|><end>", 0), (1, 1, "assistant", "y", 0)], template)
    assert found[1].learned == "<|x|><end>y" and [t.text for t in found[1].turns] == ["<|x|><end>", "y"]
