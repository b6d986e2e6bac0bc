"""Language identification by cross-parsing with suffix automata."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.llm.words import slices

PAD, GAP = 0, 1  # codes: after a text's end; everything that is not a known letter
LENGTH_BITS = 3  # phrases are mostly a few letters long


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the automaton that accepts exactly the substrings of ``codes``."""
    go, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(go)
        go.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in go[p]:
            go[p][c] = new
            p = link[p]
        if p >= 0:
            q = go[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(go)
                go.append(dict(go[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = copy
                while p >= 0 and go[p].get(c) == q:
                    go[p][c] = copy
                    p = link[p]
        last = new
    return go


class CrossParser:
    """Counts, for each language, the phrases that a text falls into.

    A phrase is the longest match with the language's training text; a letter
    that this text lacks ends the phrase before it.  Texts are parsed in windows of ``window`` characters, many windows at a time;
    a window's edge ends a phrase in every language alike.

    Longer training texts have longer matches, so phrases are weighed before
    languages are compared: naming one takes its place in the training text, the
    logarithm of that text's length in bits, and about ``LENGTH_BITS`` for how
    long it is.  Weights are relative to the longest training text.
    """

    def __init__(self, samples: tuple[tuple[str, str], ...], window: int = 512):
        self.languages = [language for language, _ in samples]
        self.window = window
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        self.table = np.full(0x10000, GAP, dtype=np.int32)
        for code, letter in enumerate(letters, GAP + 1):
            for form in {letter, letter.upper()}:
                if len(form) == 1 and ord(form) < 0x10000:
                    self.table[ord(form)] = code
        self.width = len(letters) + 2
        self.steps = [self._steps(text) for _, text in samples]
        bits = LENGTH_BITS + np.log2([len(text) + 1 for _, text in samples])
        self.weights = bits / bits.max()

    def codes(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        return self.table[np.minimum(points, 0xFFFF)]

    def _steps(self, text: str) -> np.ndarray:
        """Next state and whether a phrase ended, for each state and code, in one number."""
        go = suffix_automaton(self.codes(text).tolist())
        steps = np.zeros((len(go), self.width), dtype=np.int32)
        for c, state in go[0].items():
            steps[0, c] = state * self.width * 2
        steps[1:] = steps[0] | 1  # no match goes on: a new phrase begins here
        steps[0, [c for c in range(1, self.width) if c not in go[0]]] = 1
        for state, edges in enumerate(go[1:], 1):
            for c, target in edges.items():
                steps[state, c] = target * self.width * 2
        steps[:, PAD] = 1  # the end closes an open phrase
        steps[0, PAD] = 0
        return steps.ravel()

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        codes = [self.codes(text) for text in texts]
        windows = np.array([-(-len(c) // self.window) for c in codes])
        grid = np.zeros(int(windows.sum()) * self.window, dtype=np.int32)
        at = 0
        for c, n in zip(codes, windows):
            grid[at : at + len(c)] = c
            at += int(n) * self.window
        grid = np.ascontiguousarray(grid.reshape(-1, self.window).T)
        owner = np.repeat(np.arange(len(texts)), windows)
        out = np.zeros((len(texts), len(self.steps)))
        for k, steps in enumerate(self.steps):
            state = np.zeros(grid.shape[1], dtype=np.int32)
            ended = np.zeros(grid.shape[1], dtype=np.int32)
            for column in grid:
                move = steps.take(state + column)
                ended += move & 1
                state = move >> 1
            out[:, k] = np.bincount(owner, ended + (state > 0), minlength=len(texts))
        return out

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """(language, score) of each text; ``und`` and 0 where it has no letter."""
        counts = self.phrases([text or "" for text in texts]) * self.weights
        for text, phrases in zip(texts, counts):
            if not text or not any(map(str.isalpha, text)):
                yield "und", 0.0
            else:
                weights = np.exp2(np.maximum(phrases.min() - phrases, -60))
                yield self.languages[int(phrases.argmin())], float(weights.max() / weights.sum())


@lru_cache(maxsize=2)
def cross_parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    """The parser of this worker process for the given training texts."""
    return CrossParser(samples)


def training_samples(
    labelled: DataFrame, sample_chars: int = 20_000, sample_docs: int = 64
) -> tuple[tuple[str, str], ...]:
    """A bounded training text per language from rows of ``doc_id``, ``text``, ``lang``.

    For each language, the ``sample_docs`` documents with the smallest hashed
    ids give an equal share each, ``sample_chars`` characters at most in all.
    A language with less text has a shorter sample and leaves the others whole.
    """
    share = -(-2 * sample_chars // sample_docs)
    order = W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = (
        labelled.where("lang is not null and text rlike '[\\\\p{L}]'")
        .select("lang", "doc_id", F.left("text", F.lit(share)).alias("text"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= sample_docs)
        .orderBy("lang", "place")
        .collect()
    )
    texts: dict[str, str] = {}
    for row in rows:
        texts[row.lang] = texts.get(row.lang, "") + row.text + "\n"
    return tuple((lang, text[:sample_chars]) for lang, text in sorted(texts.items()))


def identify_language(documents: DataFrame, labelled: DataFrame, **sample) -> DataFrame:
    """Predict the language of every whole text from its characters alone.

    One suffix automaton per language is learnt from a bounded sample of
    ``labelled`` (see :func:`training_samples`, which takes ``sample``).  A
    text is cut greedily into longest matches with each language's sample; the
    language that needs the fewest phrases, weighed by the length of its sample,
    wins, the first by name on a tie.

    Returns all columns of ``documents`` with ``lang_pred`` and ``score`` added
    or replaced.  ``score`` weighs each extra phrase by a half and runs from
    0 to 1.  Texts that are null or have no letter get ``und`` and 0; so does
    every text when there is no labelled row.
    """
    samples = training_samples(labelled, **sample)
    kept = [c for c in documents.columns if c not in ("lang_pred", "score")]
    source = documents.select(*[F.col(f"`{c}`") for c in kept])
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType([*source.schema.fields, *added])

    def predict(batches):
        parser = cross_parser(samples) if samples else None
        for batch in batches:
            texts = batch.column(kept.index("text")).to_pylist()
            found: list[tuple[str, float]] = []
            for part in slices(texts):
                found += parser.predict(part) if parser else [("und", 0.0)] * len(part)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns,
                    pa.array([language for language, _ in found], pa.string()),
                    pa.array([score for _, score in found], pa.float64()),
                ],
                [*kept, "lang_pred", "score"],
            )

    return source.mapInArrow(predict, schema)

