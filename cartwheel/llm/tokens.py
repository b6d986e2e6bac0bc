"""Token ids of whole texts; each distinct word goes through the tokenizer once."""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from cartwheel.llm.words import Words, slices

# Punctuation that a word may end with and that never joins the letters before it.
TAIL = '.,;:!?%&$*#|()"'
FOLD = np.arange(256, dtype=np.uint64)
FOLD[[0x20, *range(0x09, 0x0E)]] = 0
FOLD[0] = 256


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions of runs of ``lengths`` that begin at ``starts``, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


class WordMemory:
    """Token ids by word, in flat arrays: a word takes 24 bytes and its ids.

    A word is known by its hash and a few of its bytes.  Entries lie in sorted
    parts; a part joins the one before it when it has grown to half its size.
    """

    def __init__(self, limit: int):
        self.limit, self.size = limit, 0
        self.parts: list[tuple[np.ndarray, ...]] = []

    def find(self, hashes: np.ndarray, checks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, -1 if it isn't known, and the ids of the known ones in order."""
        lengths = np.full(len(hashes), -1, "i8")
        held = []
        for known, check, start, size, ids in self.parts:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = np.flatnonzero((known[at] == hashes) & (check[at] == checks) & (lengths < 0))
            lengths[hit] = size[at[hit]]
            held.append((hit, start[at[hit]], ids))
        sizes = np.maximum(lengths, 0)
        begin, found = np.cumsum(sizes) - sizes, np.empty(int(sizes.sum()), "u4")
        for hit, start, ids in held:
            found[_spans(begin[hit], sizes[hit])] = ids[_spans(start, sizes[hit])]
        return lengths, found

    def add(self, hashes: np.ndarray, checks: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Remember words; beyond the limit the memory starts again."""
        if self.size > self.limit:
            self.parts, self.size = [], 0
        part = hashes, checks, np.cumsum(lengths) - lengths, lengths, ids
        while self.parts and 2 * len(part[0]) >= len(self.parts[-1][0]):
            known, check, start, size, before = self.parts.pop()
            part = (
                np.concatenate([known, part[0]]),
                np.concatenate([check, part[1]]),
                np.concatenate([start, part[2] + len(before)]),
                np.concatenate([size, part[3]]),
                np.concatenate([before, part[4]]),
            )
        _, order = np.unique(part[0], return_index=True)
        self.parts.append((*(column[order] for column in part[:4]), part[4]))
        self.size = sum(24 * len(known) + 4 * len(ids) for known, *_, ids in self.parts)


class WordEncoder:
    """Encodes texts word by word and remembers the ids of words it has seen.

    It suits BPE tokenizers that lower-case, drop white space and mark a word's
    last token with ``</w>``: the ids of a text are those of its words in
    order.  What is remembered takes about ``limit`` bytes, some 2,500,000 words.
    """

    def __init__(self, path: str, limit: int = 100_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # For words of lower-case letters, cutting at spaces is all that is needed.
        plain = json.loads(self.tokenizer.to_str()) | {"normalizer": None}
        steps = [step for step in plain["pre_tokenizer"]["pretokenizers"] if step["type"] == "ByteLevel"]
        plain["pre_tokenizer"]["pretokenizers"] = [{"type": "WhitespaceSplit"}, *steps]
        self.plain = Tokenizer.from_str(json.dumps(plain))
        vocabulary = self.tokenizer.get_vocab()
        self.closes = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.closes[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.memory = WordMemory(limit)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; none for null."""
        for part in slices(texts):
            found = Words(part, FOLD)
            lengths, ids, which = self._encode(found, self._learn)
            at = (np.cumsum(lengths) - lengths)[which]
            ends = np.concatenate([[0], np.cumsum(lengths[which])])
            ids = ids[_spans(at, lengths[which])]
            bounds = ends[found.bounds]
            for start, stop in zip(bounds, bounds[1:]):
                yield ids[start:stop]

    def _encode(self, found: Words, learn) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Lengths and ids of the distinct words, and which of them each word is."""
        hashes, first, which = np.unique(found.hashes, return_index=True, return_inverse=True)
        checks = found.checks(first)
        lengths, ids = self.memory.find(hashes, checks)
        new = np.flatnonzero(lengths < 0)
        if len(new):
            learnt = learn(found.take(first[new]))
            sizes = np.array([len(word) // 4 for word in learnt], dtype="i8")
            fresh = np.frombuffer(b"".join(learnt), "<u4")
            self.memory.add(hashes[new], checks[new], sizes, fresh)
            old = np.flatnonzero(lengths >= 0)
            known, lengths[new] = lengths[old], sizes
            begin, both = np.cumsum(lengths) - lengths, np.empty(int(lengths.sum()), "u4")
            both[_spans(begin[old], known)] = ids
            both[_spans(begin[new], sizes)] = fresh
            ids = both
        return lengths, ids, which

    def _learn(self, words: list[bytes]) -> list[bytes]:
        """The ids of new words; the part before closing punctuation may be known already."""
        split = [self._split(word.decode()) for word in words]
        cores = list({core for core, _ in split})
        lengths, ids, which = self._encode(Words([" ".join(cores)], FOLD), self._tokenize)
        ends = np.cumsum(lengths)
        data = ids.tobytes()
        starts, stops = (4 * (ends - lengths))[which].tolist(), (4 * ends)[which].tolist()
        known = {core: data[i:j] for core, i, j in zip(cores, starts, stops, strict=True)}
        tails = list({tail for _, tail in split if tail})
        known_tails = {"": b""} | dict(zip(tails, self._tokenize([tail.encode() for tail in tails])))
        return [known[core] + known_tails[tail] for core, tail in split]

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """The ids of words by the tokenizer itself."""
        parts = [word.decode() for word in words]
        found: dict[str, bytes] = {}
        letters = [p for p in parts if p.isalpha() and p == p.lower() and unicodedata.is_normalized("NFC", p)]
        if letters:
            ids = np.array(self.plain.encode_batch_fast([" ".join(letters)])[0].ids, dtype="<u4")
            stops = np.flatnonzero(self.closes[ids]) + 1
            data, start = ids.tobytes(), 0
            for part, stop in zip(letters, (4 * stops).tolist(), strict=True):
                found[part] = data[start:stop]
                start = stop
        rest = [part for part in parts if part not in found]
        for part, encoding in zip(
            rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        ):
            found[part] = np.array(encoding.ids, dtype="<u4").tobytes()
        return [found[part] for part in parts]

    @staticmethod
    def _split(word: str) -> tuple[str, str]:
        core = word.rstrip(TAIL)
        if not core or not core[-1].isalnum():
            return word, ""
        tail = word[len(core) :]
        # The tokenizer lower-cases letter by letter; a capital sigma is the
        # one letter that str.lower() treats by its place in the word.
        return (core.lower() if core.isalpha() and "Σ" not in core else core), tail


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker process for the tokenizer file at ``path``."""
    return WordEncoder(path)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """Path of a tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
