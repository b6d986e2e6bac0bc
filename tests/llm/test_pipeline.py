"""The corpus pipeline from documents to packed sequences."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from cartwheel.sources import write_table
from tests.llm.conftest import prose


def test_documents_without_an_id_stay_unless_they_hold_a_benchmark_item(spark, scratch_dir):
    rng = random.Random(8)
    copy, item = prose(rng, 200), prose(rng, 20)
    docs = [(1, copy), (2, copy), (3, prose(rng, 200)), (4, f"{prose(rng, 90)} {item} {prose(rng, 90)}")]
    docs += [(None, prose(rng, 200)), (None, "Tor"), (None, "Val"), (5, "Mi")]
    docs += [(None, f"{prose(rng, 90)} {item} {prose(rng, 90)}")]
    rows = [(doc_id, text, "xx") for doc_id, text in docs]
    write_table(spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1), f"{scratch_dir}/documents.parquet")
    write_table(spark.createDataFrame([(1, item)], "item_id long, text string"), f"{scratch_dir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).where("start = 0").collect()
    assert Counter(piece.doc_id for piece in pieces) == {1: 1, 3: 1, 5: 1, None: 3}


def test_unlabelled_documents_with_columns_of_any_name(spark, scratch_dir):
    rng = random.Random(9)
    line, item = prose(rng, 30), prose(rng, 20)
    docs = [(i, f"{prose(rng, 60)}\n{line}\n{prose(rng, 60)}") for i in range(6)]
    docs += [(7, "1 2 3"), (8, f"{prose(rng, 90)} {item} {prose(rng, 90)}"), (9, None)]
    rows = [(doc_id, text, None, 1, 2, 3) for doc_id, text in docs]
    schema = "doc_id long, text string, lang string, _doc int, leaked int, _lines int"
    write_table(spark.createDataFrame(rows, schema).coalesce(1), f"{scratch_dir}/documents.parquet")
    write_table(spark.createDataFrame([(1, item)], "item_id long, text string"), f"{scratch_dir}/benchmark.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).where("start = 0").collect()
    assert sorted(piece.doc_id for piece in pieces) == list(range(6))
