"""Token files of fixed-width ids, with an index for random access.

A file holds the ids of many documents in a row.  Each id takes the fewest bits
that hold the vocabulary.  Ids are packed in blocks, lowest bit first::

    block 0 | block 1 | ... | footer | footer length (8 bytes) | magic (8 bytes)

The footer is a numpy archive with ``bits``, ``block`` (ids in a block),
``offsets`` (first byte of each block and the end of the last), ``doc_ids`` and
``starts`` (first id of each document and the end of the last).
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwheel.llm.tokens import word_encoder

MAGIC = b"FWTOKEN1"
BLOCK = 65_536


def bits_for(vocabulary: int) -> int:
    """Fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` in ``bits`` bits each, lowest bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"id {ids.max()} needs more than {bits} bits")
    if bits == 16:
        return ids.astype("<u2").tobytes()
    each = (ids[:, None] >> np.arange(bits, dtype="u4")) & 1
    return np.packbits(each.astype("u1"), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, n: int) -> np.ndarray:
    """The ``n`` ids that :func:`pack_bits` stored in ``data``."""
    if bits == 16:
        return np.frombuffer(data, "<u2", n).astype("u4")
    each = np.unpackbits(np.frombuffer(data, "u1"), count=n * bits, bitorder="little")
    return each.reshape(n, bits) @ (np.uint32(1) << np.arange(bits, dtype="u4"))


def qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with its store, which for a plain path is the cluster's default one."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()


def filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """The store and path behind a folder's URI or plain path."""
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


class TokenFileWriter:
    """Writes documents one after another; holds one block and the index."""

    def __init__(self, out, bits: int, block: int = BLOCK):
        self.out, self.bits, self.block = out, bits, block
        self.pending: list[np.ndarray] = []
        self.waiting = self.total = 0
        self.offsets, self.doc_ids, self.starts = [0], [], [0]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.total += len(ids)
        self.starts.append(self.total)
        self.pending.append(ids)
        self.waiting += len(ids)
        if self.waiting >= self.block:
            self._flush(False)

    def _flush(self, last: bool) -> None:
        ids = np.concatenate(self.pending) if self.pending else np.empty(0, "u4")
        stop = len(ids) if last else len(ids) // self.block * self.block
        for i in range(0, stop, self.block):
            data = pack_bits(ids[i : min(i + self.block, stop)], self.bits)
            self.out.write(data)
            self.offsets.append(self.offsets[-1] + len(data))
        self.pending, self.waiting = [ids[stop:]], len(ids) - stop

    def close(self) -> None:
        self._flush(True)
        footer = io.BytesIO()
        np.savez(
            footer,
            bits=self.bits,
            block=self.block,
            offsets=np.array(self.offsets, "i8"),
            doc_ids=np.array(self.doc_ids, "i8"),
            starts=np.array(self.starts, "i8"),
        )
        self.out.write(footer.getvalue() + len(footer.getvalue()).to_bytes(8, "little") + MAGIC)


class TokenFileReader:
    """Random access to the ids of a token file through its block offsets."""

    def __init__(self, file, size: int):
        self.file = file
        file.seek(size - 16)
        tail = file.read(16)
        if tail[8:] != MAGIC:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:8], "little")
        file.seek(size - 16 - length)
        index = np.load(io.BytesIO(file.read(length)))
        self.bits, self.block = int(index["bits"]), int(index["block"])
        self.offsets, self.doc_ids, self.starts = (
            index["offsets"],
            index["doc_ids"],
            index["starts"],
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file; reads only the blocks that hold them."""
        if stop <= start:
            return np.empty(0, "u4")
        first, last = start // self.block, (stop - 1) // self.block
        self.file.seek(int(self.offsets[first]))
        data = self.file.read(int(self.offsets[last + 1] - self.offsets[first]))
        n = min(int(self.starts[-1]), (last + 1) * self.block) - first * self.block
        # A full block ends at a byte's end, so neighbouring blocks unpack as one.
        return unpack_bits(data, self.bits, n)[start - first * self.block : stop - first * self.block]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, start, ids) of each document, about a block at a time."""
        i = 0
        while i < len(self.doc_ids):
            j = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + self.block)) - 1)
            base = int(self.starts[i])
            ids = self.ids(base, int(self.starts[j]))
            for k in range(i, j):
                start, stop = int(self.starts[k]), int(self.starts[k + 1])
                yield int(self.doc_ids[k]), start, ids[start - base : stop - base]
            i = j


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Tokenise all documents and write them in ascending ``doc_id`` order.

    Documents are range-partitioned by id; each task writes one file into
    ``folder`` under a name of its own, so a repeated task never touches an
    earlier file.  Returns one row per file: ``file``, ``bytes``,
    ``first_doc``, ``n_tokens``.  Write or checkpoint this manifest before
    using it: only the files that it names count.

    A null or empty text is a document of ``end_id`` alone.  Rows without
    ``doc_id`` come first, as id -1.  Repeated ids keep all their rows.  Other
    columns are ignored; an empty table gives no files.
    """
    folder = qualified(documents.sparkSession, folder)

    def write(batches):
        encoder = word_encoder(tokenizer)
        bits = bits_for(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        writer = None
        for batch in batches:
            doc_ids, texts = (column.to_pylist() for column in batch.columns)
            for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                if writer is None:
                    store, path = filesystem(folder)
                    store.create_dir(path)
                    path = f"{path}/{uuid.uuid4().hex}.tokens"
                    out = store.open_output_stream(path)
                    writer = TokenFileWriter(out, bits)
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer:
            writer.close()
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict(
                {
                    "file": [path.rsplit("/", 1)[1]],
                    "bytes": [size],
                    "first_doc": [writer.doc_ids[0]],
                    "n_tokens": [writer.total],
                }
            )

    ordered = (
        documents.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    return ordered.mapInArrow(write, "file string, bytes long, first_doc long, n_tokens long")


def read_token_files(spark: SparkSession, manifest: DataFrame, folder: str) -> DataFrame:
    """Documents of the token files that ``manifest`` names.

    Returns ``doc_id``, ``start`` (ids of all documents before it, over all
    files), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).
    """
    folder = qualified(spark, folder)

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = filesystem(folder)
                with store.open_input_file(f"{path}/{row['file']}") as file:
                    rows, size = [], 0
                    for doc_id, start, ids in TokenFileReader(file, row["bytes"]).documents():
                        rows.append((doc_id, row["before"] + start, len(ids), ids.tobytes()))
                        size += len(ids)
                        if size > 1_000_000:
                            yield _documents(rows)
                            rows, size = [], 0
                    if rows:
                        yield _documents(rows)

    # One row per file: the running total needs a single small window.
    order = W.orderBy("first_doc", "file").rowsBetween(W.unboundedPreceding, -1)
    placed = manifest.withColumn("before", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)))
    files = placed.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows)
    kinds = {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, kinds.values())], list(kinds)
    )
