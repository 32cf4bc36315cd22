"""Proofs of dataset membership against trees built in plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelspark.llm import merkle
from tests.llm import plain


@pytest.mark.parametrize("trees", [1, 20])
def test_proofs_equal_plain_trees(spark, monkeypatch, trees):
    # Made-up leaves: one large group, many small ones and a null one, in blocks that cut through them; one row twice.
    rows = [(None if i % 7 == 0 else f"s{i % 23 % trees}ü" if i % 3 else "big", i, plain.sha(str(i)), "clash") for i in range(700)]
    rows.append(rows[5])
    table = spark.createDataFrame(rows, "source string, doc_id long, leaf string, root string").repartition(5)
    monkeypatch.setattr(merkle, "BLOCK_LEAVES", 64)
    got = merkle.prove(table, "source", ["doc_id"], "leaf")
    assert got.columns == ["source", "doc_id", "leaf", "subroot", "root", "proof"]
    found = got.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256)).collect()
    assert sorted(map(tuple, found)) == plain.merkle([r[:3] for r in rows])
    other = F.when(F.col("doc_id") == 9, F.lit(plain.sha("x"))).otherwise(F.col("leaf"))
    refused = got.where(merkle.folded(other, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in refused.collect()] == [9]


def test_small_tables(spark):
    one = spark.createDataFrame([(None, None, "a" * 64)], "source string, doc_id long, leaf string")
    got = merkle.prove(one, "source", ["doc_id"], "leaf").first()
    assert (got.subroot, got.root, got.proof) == ("a" * 64, "a" * 64, [])
    assert merkle.prove(one.limit(0), "source", ["doc_id"], "leaf").count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(12, "ü", None)], "a long, b string, c string")
    got = row.select(merkle.row_digest(*map(F.col, "abc"))).first()[0]
    assert got == plain.sha("2:122:ü-")
