"""Fill-in-the-middle examples against a plain version, and back to the text."""

from __future__ import annotations

from pyspark.sql import functions as F

from cartwheel.llm import fill_in_middle as fim
from tests.llm import brute


def cut(df) -> dict:
    restored = fim.restore(F.col("output"), F.col("form")).alias("restored")
    return {r.doc_id: tuple(r)[1:] for r in fim.fill_in_middle(df).select("*", restored).collect()}


def test_every_text_is_cut_and_restored(documents, texts, no_documents):
    extra = {1000: "has <M> in it", 1001: "$1 \\ <P", 1002: "a" * 3000, 1003: "<S\n" * 2000, 1005: "😀é. " * 900}
    extra |= {i: "Mi fa, so: <la>\r\n ü" * (i - 1100) for i in range(1100, 1150)}
    rows = documents.select("doc_id", "text", "lang").union(
        documents.sparkSession.createDataFrame([(i, t, None) for i, t in extra.items()], "a long, b string, c string")
    )
    found, want = cut(rows), texts | extra
    assert found.keys() == want.keys()
    assert {form for _, form, *_ in found.values()} == {"plain", "psm", "spm"}
    for doc_id, text in want.items():
        assert found[doc_id] == (*brute.middle_last(doc_id, text), text or "")
    assert fim.fill_in_middle(no_documents).count() == 0


def test_a_text_of_millions_of_characters_and_rows_without_an_id(spark):
    long = "tor Val 12, " * 400_000
    docs = spark.createDataFrame([(2, long), (None, "a b c"), (None, None), (2, long)], "doc_id long, text string")
    rows = fim.fill_in_middle(docs).withColumn("same", fim.restore(F.col("output"), F.col("form")) == long)
    found = {(r.doc_id, r.n, r.same) for r in rows.select("doc_id", "n", "same").collect()}
    assert found == {(2, 8 * 400_000, True), (None, 5, False), (None, 0, False)}
