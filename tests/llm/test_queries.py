"""Every column of the corpus queries against plain Python, over the tests' own tables."""

from __future__ import annotations

import base64
import hashlib
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.llm import queries
from cartwheel.llm.tokens import tokenizer_file, word_encoder
from cartwheel.sources import write_table
from tests.llm import brute

HTML = [None, "", "<p>ä</p>", "same", "other", "same", "a\r\n\r\nb", "same"]


@pytest.fixture(scope="module")
def folder(spark, documents, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    source = F.when(F.col("doc_id") % 3 == 0, "web").when(F.col("doc_id") % 3 == 1, "books")
    write_table(documents.select("doc_id", "text", "lang", source.alias("source")), f"{path}/documents.parquet")
    pages = [(i, f"http://h.example/{i}", html) for i, html in enumerate(HTML)]
    write_table(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{path}/pages.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in texts if i % 4]
    write_table(spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def tokens(texts):
    encode = word_encoder(tokenizer_file()).tokenizer.encode_batch
    return {i: e.ids for i, e in zip(texts, encode([t or "" for t in texts.values()], add_special_tokens=False))}


def by_document(df) -> dict:
    rows = df.collect()
    found = {row.doc_id: row for row in rows}
    assert len(found) == len(rows)
    return found


def checksum(ids) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


def test_quality_rules(spark, folder, texts):
    found = by_document(queries.quality_rules(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        want = brute.quality(text)
        assert {name: found[doc_id][name] for name in want} == want
        assert not (want["base_failed"] and found[doc_id].kept)


def test_repeated_lines(spark, folder, texts):
    found = by_document(queries.repeated_lines(spark, folder))
    want = {i: (n, gone, brute.sha256(text)) for i, (n, gone, text) in brute.dedup_lines(texts).items()}
    assert {i: (r.n_lines, r.n_dropped, r.kept_sha256) for i, r in found.items()} == want


def test_byte_shards(spark, folder, texts):
    found = by_document(queries.byte_shards(spark, folder))
    want = {i: (len((t or "").encode()) + 1, crc32((t or "").encode()), "bytes", None) for i, t in texts.items()}
    assert {i: (r["size"], r.text_crc32, r.law, r.grown_shard) for i, r in found.items()} == want
    slots = defaultdict(list)
    for row in found.values():
        slots[row.shard].append(row.slot)
    assert set(slots) <= set(range(16))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_web_archive(spark, folder):
    plain = [(html or "").encode() for html in HTML]
    last = {payload: i for i, payload in enumerate(plain)}
    want = {
        (
            i,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response" if last[payload] == i else "revisit",
            None if last[payload] == i else last[payload],
        )
        for i, payload in enumerate(plain)
    }
    rows = queries.web_archive(spark, folder).collect()
    assert len(rows) == len(HTML) and set(map(tuple, rows)) == want


def test_token_archive(spark, folder, tokens):
    found = by_document(queries.token_archive(spark, folder))
    at, want = 0, {}
    for doc_id in sorted(tokens):
        ids = [*tokens[doc_id], 2]
        want[doc_id] = (doc_id, at, len(ids), checksum(ids))
        at += len(ids)
    assert {i: tuple(r) for i, r in found.items()} == want


def test_packed_sequences(spark, folder, tokens):
    pieces, filled = defaultdict(int), defaultdict(list)
    for row in queries.packed_sequences(spark, folder).collect():
        ids = [*tokens[row.doc_id], 1]
        assert row.doc_tokens == len(ids)
        assert row.ids_crc32 == checksum(ids[row.start : row.start + row.length])
        pieces[row.doc_id] += row.length
        filled[row.sequence_id].append((row.offset, row.length))
    assert pieces == {i: len(ids) + 1 for i, ids in tokens.items()}
    for own in filled.values():
        ends = np.cumsum([0, *(length for _, length in sorted(own))])
        assert [offset for offset, _ in sorted(own)] == ends[:-1].tolist() and ends[-1] <= 2048


def test_personal_data(spark, folder, texts):
    found = by_document(queries.personal_data(spark, folder))
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        base, row = brute.personal_data(text), found[doc_id]
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in base)
        listed = [f"{kind}:{start}:{end}" for kind, start, end in base]
        assert row.base_sha256 == brute.sha256(",".join(listed))
        assert set(listed) <= set(row.spans.split(",")) or not listed


def test_near_duplicates(spark, folder, texts):
    found = by_document(queries.near_duplicates(spark, folder))
    prints = {i: brute.fingerprint(text) for i, text in texts.items()}
    groups = brute.components(prints)
    assert {i: (r.fingerprint, r.component_id) for i, r in found.items()} == {
        i: (f"{value:016x}", groups[i]) for i, value in prints.items()
    }


def test_filter_orders(spark, folder, texts):
    sources = {0: "web", 1: "books", 2: None}
    rows = [(i, sources[i % 3], text) for i, text in texts.items()]
    want = brute.filter_orders(rows, {i: (i % 2, int(i % 5 == 0)) for i in texts if i % 4})
    counts = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = queries.filter_orders(spark, folder).collect()
    assert len(found) == len(want)
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in counts) for r in found} == want


def test_middle_last(spark, folder, texts):
    found = by_document(queries.middle_last(spark, folder))
    for doc_id, text in texts.items():
        *cut, output = brute.middle_last(doc_id, text)
        assert tuple(found[doc_id]) == (doc_id, *cut, brute.sha256(output), brute.sha256(text or ""))


def test_similar_documents(spark, folder, texts):
    found = by_document(queries.similar_documents(spark, folder))
    groups = brute.similar_groups(texts)
    assert {i: tuple(r) for i, r in found.items()} == {
        i: (i, len(brute.shingles(text)), groups[i], groups[i] == i) for i, text in texts.items()
    }
