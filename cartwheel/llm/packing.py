"""Packing of tokenised documents into sequences of fixed capacity."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cartwheel.llm.tokens import word_encoder

PIECE = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def cut(length: int, capacity: int, slack: float = 1 / 16) -> Iterator[int]:
    """Cut a document's length so that each piece nearly fills its class's share.

    A piece of ``n`` tokens belongs to class ``k = capacity // n``: ``k`` such
    pieces share a sequence, each with room for ``capacity // k``.  When more
    than ``slack`` of a piece would be left empty there, the piece is cut at
    the next smaller share, which it fills.
    """
    while length > 0:
        if length >= capacity:
            n = capacity
        else:
            k = capacity // length
            n = length if capacity // k - length <= max(2, slack * length) else capacity // (k + 1)
        yield n
        length -= n


def first_fit(pieces: list[tuple], capacity: int) -> list[list[tuple]]:
    """First-fit decreasing over the few pieces left in unfinished bins."""
    bins: list[list] = []
    room: list[int] = []
    for piece in sorted(pieces, key=lambda p: (-len(p[2]), p[0] is None, p[0] or 0, p[1])):
        n = len(piece[2]) // 4
        at = next((i for i, free in enumerate(room) if free >= n), None)
        if at is None:
            at = len(bins)
            bins.append([])
            room.append(capacity)
        bins[at].append(piece)
        room[at] -= n
    return bins


def harmonic_bins(
    documents: Iterator[tuple[int, bytes]], capacity: int
) -> Iterator[list[tuple[int, int, bytes, int]]]:
    """Fill bins class by class; yields lists of (doc_id, start, ids, doc_tokens).

    Only the unfinished bin of each class is held, fewer than 2 * sqrt(capacity)
    bins.  What these hold at the end is packed first-fit.
    """
    waiting = defaultdict(list)
    for doc_id, ids in documents:
        total, start = len(ids) // 4, 0
        for n in cut(total, capacity):
            k = capacity // n
            waiting[k].append((doc_id, start, ids[4 * start : 4 * (start + n)], total))
            start += n
            if len(waiting[k]) == k:
                yield waiting.pop(k)
    yield from first_fit([p for pieces in waiting.values() for p in pieces], capacity)


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 2048
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Harmonic packing: lengths fall into reciprocal classes of the capacity and
    each class fills its sequences with a fixed number of pieces.  Every task
    packs what it reads, so nothing is shuffled and memory is bounded by one
    batch of texts plus one open sequence per class.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens`` (with ``end_id``), ``sequence_id`` and ``offset`` in it.
    A null or empty text is a document of ``end_id`` alone; repeated rows are
    packed as often as they occur; other columns are ignored; an empty table
    gives no rows.  ``sequence_id`` is unique but not gapless.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        encode = word_encoder(tokenizer).encode
        base = TaskContext.get().partitionId() << 40

        def encoded():
            for batch in batches:
                doc_ids, texts = (column.to_pylist() for column in batch.columns)
                for doc_id, ids in zip(doc_ids, encode(texts)):
                    yield doc_id, ids.tobytes() + end

        rows: list[tuple] = []
        size = 0
        for number, pieces in enumerate(harmonic_bins(encoded(), capacity)):
            offset = 0
            for doc_id, start, ids, total in pieces:
                n = len(ids) // 4
                rows.append((doc_id, start, n, ids, total, base + number, offset))
                offset += n
            size += offset
            if size > 1_000_000:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [column.split()[0] for column in PIECE.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)], names
    )
