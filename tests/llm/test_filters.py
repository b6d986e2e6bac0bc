"""Quality rules, line dedup, personal data and near duplicates against plain versions."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cartwheel.llm import components, line_dedup, pii, quality, simhash
from tests.llm import brute
from tests.llm.conftest import prose


def by_id(df) -> dict:
    return {row.doc_id: row for row in df.collect()}


def test_quality_ledger_measures_whole_texts(documents, texts, no_documents):
    ledger = by_id(quality.apply_policy(quality.quality_ledger(documents), "v1"))
    assert ledger.keys() == texts.keys()
    base = quality.mask(quality.POLICIES["base"])
    for doc_id, row in ledger.items():
        want = brute.quality(texts[doc_id])
        assert want.pop("base_failed") == bool(row.failed & base)
        assert want == {name: row[name] for name in want}
        assert row.kept == (row.failed == 0)
    assert quality.quality_ledger(no_documents).count() == 0


def test_ablation_counts_documents_that_one_rule_alone_removes(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 3), (4, 2), (5, 2)], "doc_id long, failed long")
    found = {r.rule: (r.n_failed, r.n_only) for r in quality.ablate(ledger, "base").collect()}
    assert found == {"few_words": (2, 1), "repeated_words": (3, 2)}


def test_repeated_lines_stay_in_the_last_document(documents, texts, no_documents):
    want = brute.dedup_lines(texts)
    assert sum(dropped for _, dropped, _ in want.values()) > 5
    result = line_dedup.dedup_lines(documents)
    assert sorted(result.columns) == sorted({*documents.columns, "n_lines", "n_dropped"})
    assert {i: (r.n_lines, r.n_dropped, r.text) for i, r in by_id(result).items()} == want
    assert line_dedup.dedup_lines(no_documents).count() == 0


def test_lines_far_down_a_document_are_dropped_too(spark):
    line = "the same line of well over forty characters in all"
    texts = {i: "\n".join([*map(str, range(60 * i)), line, "end", line]) for i in range(1, 7)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {i: (r.n_lines, r.n_dropped, r.text) for i, r in by_id(line_dedup.dedup_lines(docs)).items()}
    assert found == brute.dedup_lines(texts)


def test_personal_data_keeps_every_valid_match(documents, texts, no_documents):
    found = by_id(pii.find_personal_data(documents))
    assert found.keys() == texts.keys()
    for doc_id, row in found.items():
        spans = [(s.kind, s.start, s.end) for s in row.spans if s.base]
        assert spans == brute.personal_data(texts[doc_id])
    assert pii.find_personal_data(no_documents).count() == 0


def test_trees_add_only_numbers_clear_of_other_spans(spark):
    # Numbers invented for the test; the failing ones miss the check digit.
    rows = [(i, f"call +1 (555) {100 + i} {1000 + i} or 4111 1111 1111 {1000 + i}") for i in range(300)]
    rows += [(1000, "call (555) 123 4567 89 now"), (1001, "nothing here, not even in 2024")]
    found = by_id(pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    for row in found.values():
        ends = [(s.start, s.end) for s in row.spans]
        assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
        assert all(s.kind == "phone" for s in row.spans if not s.base)
    assert not found[1001].spans


def test_trees_find_secrets_that_texts_name_and_others(spark):
    # Keys and the words around them are invented for the test.
    rng = random.Random(7)
    keys = ["".join(rng.choices("0123456789abcdef", k=rng.choice([32, 40]))) for _ in range(300)]
    rows = [(i, f'{prose(rng, 9)} api_key = "{key}" {prose(rng, 5)}') for i, key in enumerate(keys[:270])]
    rows += [(i, f"{prose(rng, 9)} {key} {prose(rng, 5)}") for i, key in enumerate(keys[270:], 270)]
    rows += [(i, f"{prose(rng, 9)} {prose(rng, 12).replace(' ', '')} {prose(rng, 5)}") for i in range(300, 900)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = dict(rows)
    spans = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "secret"] for r in found}
    hits = sum(spans[i] == [key] for i, key in enumerate(keys))
    assert hits >= 0.95 * len(keys) and sum(bool(spans[i]) for i in range(270, 300)) >= 27
    assert sum(bool(spans[i]) for i in range(300, 900)) <= 6


def test_trees_learn_from_every_known_candidate(spark, monkeypatch):
    weights = []

    class Trees(pii.GBTClassifier):
        def fit(self, dataset):
            weights.append(dataset.agg(F.sum("weight")).first()[0])
            return super().fit(dataset)

    monkeypatch.setattr(pii, "GBTClassifier", Trees)
    # Made-up addresses, some of them with parts over 255.
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.expr("'at 10.0.0.' || id % 400").alias("text"))
    assert pii.find_personal_data(docs).where(F.size("spans") > 0).count() == 50 * 256
    known = pii.candidates(docs).where("valid is not null").count()
    assert len(weights) == 1 and 0.79 * known < weights[0] < 0.81 * known


def test_threshold_with_the_highest_gain(spark):
    rng = random.Random(3)
    scores = [(rng.randrange(5000) / 5000, rng.choice([1.0, 1.0, -3.0])) for _ in range(4000)]
    scores = [(s, 1.0 if s > 0.8 and rng.random() < 0.9 else gain) for s, gain in scores]
    values = sorted({s for s, _ in scores}, reverse=True)
    total = {v: sum(gain for s, gain in scores if s >= v) for v in values}
    best = max(values, key=lambda v: (total[v], v))
    after = max(v for v in values if v < best)

    def threshold(rows):
        return pii.best_threshold(spark.createDataFrame(rows, "score double, gain double"))

    assert threshold(scores) == (best + after) / 2
    assert threshold([(0.5, 1.0), (0.5, 1.0)]) == 0.25
    assert threshold([(0.5, 1.0), (0.5, -1.0)]) is None and threshold([]) is None


def test_offsets_of_repeated_rows_and_rows_without_an_id(spark):
    text = "é 10.0.0.1 and 10.0.0.2"  # made-up addresses
    rows = [(1, text), (1, text), (1, "10.0.0.9"), (None, text), (None, "x")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = sorted((str(r.doc_id), [(s.start, s.end) for s in r.spans]) for r in found)
    both = [(2, 10), (15, 23)]
    assert spans == [("1", [(0, 8)]), ("1", both), ("1", both), ("None", []), ("None", both)]


def test_redaction_names_the_kind(spark):
    rows = [(1, "é mail a@b.example now"), (2, None), (3, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = by_id(pii.redact(docs, pii.find_personal_data(docs)))
    assert [clean[i].text for i in (1, 2, 3)] == ["é mail [email] now", None, "clean"]


def test_near_duplicate_groups(documents, texts, no_documents):
    prints = {i: brute.fingerprint(text) for i, text in texts.items()}
    roots = brute.components(prints)
    assert len(set(roots.values())) < len(set(prints.values()))
    found = by_id(simhash.near_duplicate_groups(documents))
    assert {i: (int(r.fingerprint, 16), r.component_id) for i, r in found.items()} == {
        i: (prints[i], roots[i]) for i in texts
    }
    assert simhash.near_duplicate_groups(no_documents).count() == 0


def test_trie_join_connects_what_all_pairs_connect(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 20, dtype="u8")
    flips = [np.uint64(1) << rng.integers(0, 64, 2000, dtype="u8") for _ in range(3)]
    values = np.unique(np.concatenate([rng.choice(centres, 2000) ^ flips[0] ^ flips[1] ^ flips[2], centres]))
    signed = spark.createDataFrame([(int(v),) for v in values.view("i8")], "fingerprint long")
    want = brute.components({int(v): int(v) for v in values})
    for slice_rows in (16_384, 50):
        links = simhash.link_fingerprints(signed, slice_rows=slice_rows)
        roots = {r.node: r.root for r in components.connected_components(links).collect()}
        groups = {}
        for v, s in zip(values.tolist(), values.view("i8").tolist()):
            groups.setdefault(roots.get(s, s), set()).add(want[v])
        assert all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(want.values()))


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 180)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(links, "x long, y long")
    roots = {r.node: r.root for r in components.connected_components(df).collect()}
    assert roots == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 180)}
    assert components.connected_components(df.where(F.lit(False))).count() == 0
