"""The piece encoder against the sentencepiece library, on texts that the tests make up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from panelspark.llm import sentencepieces
from panelspark.llm.vocabulary import piece_model

# Made-up texts: runs of spaces, control strings, signs without a piece, empty and null ones, a repeated and a long one.
TEXTS = ["  two  spaces ", "</s> <0x41> x².\tÇa\r\n\n中文\U0001f600\x00", "▁a ▁", "", None, " ", "1234,5_a_(b)", "same", "same", "ab" * 50_000]


@pytest.fixture(scope="module")
def codec():
    return sentencepieces.PieceCodec(piece_model())


def test_texts_equal_the_library(spark, codec):
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").repartition(3)
    got = sentencepieces.encode(rows, decoded_column="decoded")
    assert got.columns == ["doc_id", "text", "ids", "decoded"]
    back = sentencepieces.decode(got, text_column="again").orderBy("doc_id").collect()
    for row, text in zip(back, TEXTS, strict=True):
        ids = codec.library.encode(text or "")
        assert (row.ids, row.decoded, row.again) == (ids, *[codec.library.decode(ids)] * 2)
    assert sentencepieces.encode(rows.limit(0)).count() == 0
    assert sentencepieces.decode(spark.range(1).select(F.lit(None).cast("array<int>").alias("ids"))).first().text == ""


def test_random_texts_and_ids_equal_the_library(codec):
    pick = random.Random(1)
    letters = " ▁\n\t　\xa0abcé中\U0001f600\x00.'<>s/-1²_́‍" + "".join(map(chr, range(0x20, 0x7F)))
    texts = ["".join(pick.choice(letters) for _ in range(pick.randint(0, 12))) for _ in range(3000)]
    assert codec.encode(texts) == codec.library.encode(texts)
    ids = [[pick.choice((pick.randrange(32_000), pick.randrange(260), 259)) for _ in range(pick.randint(0, 6))] for _ in range(3000)]
    assert [codec.decode(x) for x in ids] == [codec.library.decode(x) for x in ids]
