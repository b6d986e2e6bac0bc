"""Shards, archives, token files and packing: whole round trips."""

from __future__ import annotations

import base64
import hashlib
import io
import os
from collections import defaultdict

import numpy as np
import pytest

from cartwheel.llm import packing, sharding, token_files, warc
from cartwheel.llm.tokens import WordEncoder, tokenizer_file, word_encoder
from cartwheel.sources import write_table


@pytest.fixture(scope="module")
def ids(texts):
    """Token ids of every text, straight from the tokenizer."""
    encode = word_encoder(tokenizer_file()).tokenizer.encode_batch
    return {i: e.ids for i, e in zip(texts, encode([t or "" for t in texts.values()], add_special_tokens=False))}


def test_word_encoder_equals_the_tokenizer(texts, ids):
    odd = ["It's ÉT Σας ΣΑΣ. İ 'tis 've<|endoftext|>x <|endoftext|>. ½ 12,5% ﬁ \x1cfoo!\x1c! \x85ab\xa0cd", "\x00 a\x00b"]
    odd += ["中文 字符。日本語 한국어 ᄒ ᅡ", "é É! Å", None, ""]
    encoder = word_encoder(tokenizer_file())
    plain = encoder.tokenizer.encode_batch([t or "" for t in odd], add_special_tokens=False)
    assert [e.tolist() for e in encoder.encode(odd)] == [e.ids for e in plain]
    assert [e.tolist() for e in encoder.encode(list(texts.values()))] == list(ids.values())


def test_word_memory_that_starts_again(texts, ids):
    encoder = WordEncoder(tokenizer_file(), limit=20_000)
    for _ in range(2):
        for doc_id, text in texts.items():
            assert [e.tolist() for e in encoder.encode([text])] == [ids[doc_id]]


def test_shards_are_even_and_gapless(spark, documents, texts, no_documents):
    rows = sharding.shard_documents(documents, 4, part_rows=5).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in rows:
        assert row.text == texts[row.doc_id] and row.size == len((row.text or "").encode()) + 1
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    largest = max(row.size for row in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 2 * largest
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(no_documents).count() == 0


@pytest.mark.parametrize("keys", [range(1000), [2**62 - i**3 for i in range(1000)], [5] * 10])
def test_splitters_cut_equal_bytes(spark, keys):
    sizes = spark.createDataFrame([(k, 3) for k in keys], "key long, size long")
    cuts = sharding.find_splitters(sizes, 8)
    assert cuts == sorted(cuts)
    if len(set(keys)) > 1:
        counts = np.histogram(np.searchsorted(cuts, list(keys), "right"), bins=range(9))[0]
        assert counts.max() - counts.min() <= 2


def test_archive_round_trip(spark, scratch_dir):
    html = ["<p>ä</p>", None, "", "same", "same", "a\r\n\r\nWARC/1.1\r\nb", "same", "x" * 100_000]
    rows = [(i, None if i == 3 else f"http://h.example/{i}?q#f", text) for i, text in enumerate(html)]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/a")
    records = warc.read_warc(spark, f"{scratch_dir}/a")
    assert records.count() == 3 * len(html)
    found = {r.capture_id: r for r in warc.assemble_captures(records).collect()}
    original = {"": 2, "same": 6}
    for i, text in enumerate(t or "" for t in html):
        row, last = found[f"<urn:capture:{i}:response>"], original.get(text, i)
        digest = base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
        assert row.response.declared_digest == digest
        assert row.metadata.text == f"payload-length: {len(text.encode())}\r\n"
        if i == last:
            assert (row.response.record_type, row.response.payload) == ("response", text)
            assert row.response.payload_digest == digest
        else:
            assert row.response.refers_to == f"<urn:capture:{last}:response>"
        assert row.request.head.startswith("GET /") == (i != 3)


def test_small_payloads_are_never_revisits(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    warc.write_warc(pages, f"{scratch_dir}/a", min_revisit_bytes=3)
    kinds = {r.record_id: r.record_type for r in warc.read_warc(spark, f"{scratch_dir}/a").collect()}
    assert [kinds[f"<urn:capture:{i}:response>"] for i in (1, 2, 3, 4)] == ["response", "response", "revisit", "response"]


def test_pages_without_an_id_are_captures_of_their_own(spark, scratch_dir):
    rows = [(None, "http://a/1", "one"), (None, "http://a/2", "two"), (None, "http://a/3", "two"), (7, "http://a/4", "one")]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/a")
    found = warc.assemble_captures(warc.read_warc(spark, f"{scratch_dir}/a")).collect()
    kinds = {r.response.target_uri: (r.response.record_type, r.response.payload, r.response.refers_to) for r in found}
    assert len(found) == 4 and all(r.request.record_id and r.metadata.record_id for r in found)
    assert kinds == {
        "http://a/1": ("revisit", "", "<urn:capture:7:response>"),
        "http://a/2": ("response", "two", None),
        "http://a/3": ("response", "two", None),
        "http://a/4": ("response", "one", None),
    }


def test_a_page_archived_twice_is_one_of_its_captures(spark, scratch_dir):
    rows = [(1, "http://a/1", "b"), (1, "http://b/2", "a"), (1, "http://b/2", "a")]
    warc.write_warc(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch_dir}/a")
    (row,) = warc.assemble_captures(warc.read_warc(spark, f"{scratch_dir}/a")).collect()
    assert (1, row.response.target_uri, row.response.payload) in rows


def test_cut_archive_is_an_error():
    with pytest.raises(ValueError):
        list(warc.records_in(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")))


@pytest.mark.parametrize("vocabulary", [2, 1000, 49_408, 100_000])
def test_token_file_random_access(vocabulary):
    rng = np.random.default_rng(1)
    docs = [rng.integers(0, vocabulary, n, dtype="u4") for n in (0, 5, 300, 1, 0, 64, 77)]
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, token_files.bits_for(vocabulary), block=64)
    for i, each in enumerate(docs):
        writer.add(i, each)
    writer.close()
    reader = token_files.TokenFileReader(out, len(out.getvalue()))
    flat = np.concatenate(docs)
    for start, stop in [(0, 1), (63, 65), (100, 400), (0, len(flat)), (9, 9)]:
        assert (reader.ids(start, stop) == flat[start:stop]).all()
    assert [each.tolist() for _, _, each in reader.documents()] == [d.tolist() for d in docs]


def test_an_id_beyond_the_vocabulary_is_an_error():
    with pytest.raises(ValueError):
        token_files.pack_bits(np.array([1, 8], "u4"), 3)


def test_token_files_hold_all_documents_in_order(spark, documents, ids, no_documents, scratch_dir):
    for name, docs, want in (("all", documents, ids), ("none", no_documents, {})):
        folder = os.path.join(scratch_dir, name)
        manifest = token_files.write_token_files(docs, f"{folder}/files", tokenizer_file())
        manifest = write_table(manifest, f"{folder}/manifest")
        rows = token_files.read_token_files(spark, manifest, f"{folder}/files").collect()
        at = 0
        for row in sorted(rows, key=lambda r: r.doc_id):
            tokens = [*want[row.doc_id], 2]
            assert (row.start, row.n_tokens) == (at, len(tokens))
            assert np.frombuffer(row.ids, "<u4").tolist() == tokens
            at += len(tokens)
        assert len(rows) == len(want)


def test_packing_places_every_token_once(documents, ids, no_documents):
    pieces = packing.pack_documents(documents, tokenizer_file(), capacity=256).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for piece in pieces:
        docs[piece.doc_id].append(piece)
        sequences[piece.sequence_id].append(piece)
    for doc_id, own in docs.items():
        own.sort(key=lambda p: p.start)
        tokens = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert tokens == [*ids[doc_id], 1] and {p.doc_tokens for p in own} == {len(tokens)}
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        ends = np.cumsum([0, *(p.length for p in own)])
        assert [p.offset for p in own] == ends[:-1].tolist() and ends[-1] <= 256
    assert docs.keys() == ids.keys()
    assert packing.pack_documents(no_documents, tokenizer_file()).count() == 0


def test_packing_wastes_little():
    rng = np.random.default_rng(2)
    docs = [(i, bytes(4 * int(n))) for i, n in enumerate(rng.lognormal(5, 1.5, 4000).astype(int) + 1)]
    bins = list(packing.harmonic_bins(iter(docs), 2048))
    assert sum(len(ids) for _, ids in docs) / (4 * 2048 * len(bins)) > 0.97
