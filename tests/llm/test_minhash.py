"""Near duplicates by overlap of their sets against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np

from cartwheel.llm import minhash
from tests.llm import brute
from tests.llm.conftest import prose


def edited(rng: random.Random, text: str, share: float) -> str:
    return " ".join(prose(rng, 1) if rng.random() < share else word for word in text.split())


def test_groups_equal_those_of_all_pairs(spark, documents, texts, no_documents):
    rng = random.Random(6)
    extra = {}
    for words in (12, 60, 400):
        text = prose(rng, words)
        extra |= {1000 * words + i: edited(rng, text, rng.choice([0.01, 0.03, 0.05])) for i in range(60)}
    want = texts | extra
    rows = documents.select("doc_id", "text").union(
        spark.createDataFrame(list(extra.items()), "doc_id long, text string")
    )
    roots = brute.similar_groups(want)
    assert len(want) - 40 > len(set(roots.values()))
    for slice_shingles in (2_000_000, 3_000):
        found = minhash.near_duplicate_sets(rows, shingle=3, percent=85, slice_shingles=slice_shingles).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
            i: (len(brute.shingles(text)), roots[i], roots[i] == i) for i, text in want.items()
        }
    assert minhash.near_duplicate_sets(no_documents).count() == 0


def test_documents_without_an_id_and_repeated_rows(spark):
    text = prose(random.Random(1), 50)
    rows = [(None, text), (3, text + " end"), (3, text + " end"), (None, None), (None, "a b"), (4, ""), (5, " ")]
    found = minhash.near_duplicate_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in found))) == sorted(
        map(str, [(None, 3, True), (3, 3, True), (3, 3, True), *[(None, None, True)] * 2, (4, 4, True), (5, 5, True)])
    )


def test_bands_meet_at_the_threshold():
    rng = np.random.default_rng(2)
    turn = minhash.factors(85)
    for _ in range(300):
        own = rng.integers(0, 2**64, 200, dtype="u8")
        other = np.concatenate([own[:184], rng.integers(0, 2**64, 16, dtype="u8")])  # 184 of 216 are shared
        assert (minhash.band_keys(own, turn) == minhash.band_keys(other, turn)).any()
