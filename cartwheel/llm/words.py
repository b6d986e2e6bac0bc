"""Words of many texts at once, found and hashed with array operations."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, modulo 2**64."""
    def row(base):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return row(BASE), row(pow(BASE, -1, 2**64))


class Words:
    """The words of a list of texts: runs of bytes that ``fold`` doesn't map to 0.

    ``starts`` and ``ends`` are offsets into ``data``, ``hashes`` depend on the
    folded bytes alone, and the words of text ``i`` are ``bounds[i]`` to
    ``bounds[i + 1]``.
    """

    def __init__(self, texts: list[str | None], fold: np.ndarray):
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        self.data = b"\n".join(encoded) + b"\n"
        folded = fold[np.frombuffer(self.data, "u1")]
        edges = np.flatnonzero(np.diff(folded != 0, prepend=False))
        self.starts, self.ends = edges[::2], edges[1::2]
        powers, inverse = _powers(1 << max(21, len(folded).bit_length()))
        total = np.zeros(len(folded) + 1, dtype=np.uint64)
        np.cumsum(folded * powers[: len(folded)], out=total[1:])
        self.hashes = (total[self.ends] - total[self.starts]) * inverse[self.starts]
        sizes = np.array([len(e) + 1 for e in encoded], dtype="i8")
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        self.bounds = np.searchsorted(self.starts, offsets)

    def checks(self, which: np.ndarray) -> np.ndarray:
        """Length, first, middle and last byte of the words at positions ``which``, as one number.

        Together with the hash it tells words apart even among very many.
        """
        data, start, stop = np.frombuffer(self.data, "u1"), self.starts[which], self.ends[which]
        each = [stop - start, data[start], data[(start + stop) // 2], data[stop - 1]]
        return np.stack([part.astype("u1") for part in each], axis=1).view("<u4").ravel()

    def take(self, which: np.ndarray) -> list[bytes]:
        """The bytes of the words at positions ``which``."""
        spans = zip(self.starts[which].tolist(), self.ends[which].tolist())
        return [self.data[i:j] for i, j in spans]


def slices(texts: list[str | None], chars: int = 1_000_000) -> Iterator[list[str | None]]:
    """Parts of ``texts`` of about ``chars`` characters, one text at least."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text or "")
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
