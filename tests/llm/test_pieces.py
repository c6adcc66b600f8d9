"""Piece ids and decoded texts against the sentencepiece library itself."""

import random

import sentencepiece

from stratus.llm.pieces import PieceCodec, default_model, encode_and_decode

ALPHABETS = ["abcdefghinorst", " ▁", "aab ", "日本語中国的一是 ", "é🤖\x00\n\t x<>/s", "=-_*. ", "0123456789 "]


def test_equals_the_library_on_random_and_odd_texts():
    with open(default_model(), "rb") as f:
        model = f.read()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    rnd = random.Random(7)
    texts = ["".join(rnd.choices(rnd.choice(ALPHABETS) + rnd.choice(ALPHABETS), k=rnd.choice([1, 3, 12, 60, 900]))) for _ in range(4000)]
    texts += ["", " ", " " * 50, "a" * 3000, "<s></s><unk><0x41>", "�"]
    for text, ids in zip(texts, codec.encode_many(texts), strict=True):
        assert ids.tolist() == library.encode(text, add_eos=True)
        assert codec.decode(ids.tolist()) == library.decode(ids.tolist()) == text.replace("▁", " ")


def test_decodes_any_ids_like_the_library():
    with open(default_model(), "rb") as f:
        model = f.read()
    library, codec = sentencepiece.SentencePieceProcessor(model_proto=model), PieceCodec(model)
    rnd = random.Random(8)
    for _ in range(3000):
        ids = [rnd.choice([rnd.randrange(1, 32000), rnd.randrange(3, 259), 259]) for _ in range(rnd.randrange(9))]
        assert codec.decode(ids) == library.decode(ids)


def test_table_keeps_rows_and_takes_null_as_empty(spark):
    docs = spark.createDataFrame([(1, None, 5), (1, "a b", 6), (None, "", 7)], "doc_id long, text string, ids long")
    rows = {(r.id, tuple(r.ids), r.decoded) for r in encode_and_decode(docs, "doc_id", "text").collect()}
    assert rows == {(1, (2,), ""), (1, (264, 287, 2), "a b"), (None, (2,), "")}
    assert encode_and_decode(docs.limit(0), "doc_id", "text").count() == 0
