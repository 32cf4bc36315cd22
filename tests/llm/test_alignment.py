"""Token alignment against comparing the byte ranges of all tokens, on texts that the tests make up."""

from __future__ import annotations

import pytest

from panelspark.llm import alignment
from panelspark.llm.vocabulary import piece_model, tokenizer, tokenizer_json
from tests.llm import plain

# Made-up texts: control strings, a sign that one vocabulary changes, runs of white space, long words, repeated and empty ones.
TEXTS = [
    "Unaligned tokenizers split straightforwardness differently.", "x</s> <|endoftext|>\n\n  Ünï中文\U0001f600 tabs\t\x00", "a▁b", "", None, " ",
    "the same the same", "the same the same", "   spaces   " * 9, "ab" * 300, "1,234.50 don't",
]


@pytest.fixture(scope="module")
def expected():
    both = alignment.Aligner(tokenizer_json(), piece_model())
    encoder = tokenizer(tokenizer_json(), special_as_text=True)
    tokens = []
    for text in TEXTS:
        a = encoder.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = both.library.encode(text or "")
        sides = [[(i, table[i]) for i in ids] for ids, table in ((a, both.bytes_a), (b, both.bytes_b))]
        whole = [b"".join(x for _, x in side) for side in sides]
        tokens.append(sides if text and whole[0] == whole[1] == f" {text}".encode() else None)
    return plain.alignment(tokens)


@pytest.mark.parametrize("frequent", [0, 5, 10**6])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, expected, frequent):
    monkeypatch.setattr(alignment, "frequent_from", lambda pairs: frequent)
    rows = spark.createDataFrame([(i, t, "old") for i, t in enumerate(TEXTS)], "doc_id long, text string, a string").repartition(3)
    got = alignment.align_corpus(rows).orderBy("doc_id")
    assert [tuple(r)[1:] for r in got.select("doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups").collect()] == expected
    assert sum(r[2] > 0 for r in expected) == 8


def test_empty_table_and_digest(spark):
    rows = spark.createDataFrame([(1, "one"), (2, None)], "doc_id long, text string")
    assert alignment.align_corpus(rows.limit(0)).count() == 0
    text, hashed = (alignment.align(rows, digest=d).orderBy("doc_id").collect() for d in (False, True))
    assert [r.groups for r in hashed] == [plain.sha(text[0].groups), ""]
