"""Benchmark leaks in training text: BM25 retrieval with block maxima, then overlap."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import run_dir
from cartwheel.sources import write_table

# Chinese and Japanese, Thai, Lao, Burmese and Khmer letters with their marks: no spaces between words.
UNSPACED = (
    "\u3005-\u3007\u3041-\u3096\u3099\u309a\u309d-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\uff66-\uff9f"
    "\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
    "\u0e01-\u0e3a\u0e40-\u0e4e\u0e81-\u0ece\u0edc-\u0edf"
    "\u1000-\u103f\u1050-\u108f\u109a-\u109d\u1780-\u17d3\u17d7\u17dc\u17dd"
)
WORD = re.compile(r"\w+")
WORD_OR_LETTER = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
ANY_UNSPACED = re.compile(f"[{UNSPACED}]")
LEAK = "question_overlap double, answer_overlap double, overlap double, score double"
K1, B = 1.2, 0.75  # the usual BM25 constants


def words_of(text: str | None) -> list[str]:
    """Lower-case words; in scripts without spaces every letter is one."""
    text = (text or "").lower()
    return (WORD_OR_LETTER if ANY_UNSPACED.search(text) else WORD).findall(text)


def shingles(words: list[str], n: int) -> set[tuple[str, ...]]:
    """Runs of ``n`` words; a shorter text is one run."""
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def answer_start(text: str) -> int:
    """Where an item's answer begins: its last sentence, or the end if it has only one."""
    breaks = [m.end() for m in re.finditer(r"[.?!:]\s+|[。？！：](?=\W*\w)|\n", text.rstrip())]
    return breaks[-1] if breaks else len(text)


class BlockMaxIndex:
    """BM25 inverted index of test items, scores scaled so that an item scores itself 1.

    Items lie in at most ``blocks`` blocks.  For each term the index keeps its
    largest score in each block; a passage whose terms can't reach the
    threshold with these maxima is never scored against the block's items.
    ``usual`` holds the number of items, their mean and greatest length and the
    items with each term over the whole benchmark, of which ``items`` may be a part.
    """

    def __init__(self, items: list[tuple], shingle: int, usual: tuple, blocks: int = 64):
        self.ids = [item_id for item_id, _ in items]
        parts = [(text[: answer_start(text)], text[answer_start(text) :]) for _, text in items]
        self.words = [words_of(text) for _, text in items]
        self.runs = [min(shingle, len(words)) for words in self.words]
        self.grams = [shingles(words, n) for words, n in zip(self.words, self.runs)]
        self.parts = [[words_of(part) for part in pair] for pair in parts]
        counts = [Counter(words) for words in self.words]
        self.terms = {t: k for k, t in enumerate(sorted(set().union(*counts)))}
        n_items, mean, longest, found = usual
        self.per_block = -(-len(items) // blocks)
        self.highest = np.zeros((len(self.terms) + 1, -(-len(items) // self.per_block)), "f4")
        self.postings: dict[int, dict[int, list]] = defaultdict(lambda: defaultdict(list))
        for item, c in enumerate(counts):
            norm = K1 * (1 - B + B * len(self.words[item]) / mean)
            weight = {
                t: np.log1p((n_items - found[t] + 0.5) / (found[t] + 0.5)) * n / (n + norm)
                for t, n in c.items()
            }
            total = sum(weight.values())
            for t, w in weight.items():
                term, block = self.terms[t], item // self.per_block
                self.postings[term][block].append((item, w / total))
                self.highest[term, block] = max(self.highest[term, block], w / total)
        self.postings = {t: dict(p) for t, p in self.postings.items()}
        common, self.slack = self._common(counts, found)
        self.rare = np.where(common, 0, self.highest.max(axis=1))
        self.window = 2 * longest

    def _common(self, counts: list[Counter], found: dict[str, int], share: float = 0.25):
        """Mark the most frequent terms that give no item more than ``share`` of its score.

        Whatever a passage has of them adds at most the returned slack.
        """
        common = np.zeros(len(self.terms) + 1, bool)
        common[-1] = True
        given, slack = np.zeros(len(counts)), 0.0
        for t in sorted(self.terms, key=found.get, reverse=True):
            for postings in self.postings[self.terms[t]].values():
                for item, weight in postings:
                    given[item] += weight
            if given.max() > share:
                break
            common[self.terms[t]], slack = True, float(given.max())
        return common, slack

    def search(self, words: list[str], threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """(start, stop, item, score) of each passage of ``words`` and item at ``threshold`` or above.

        Passages are twice as long as the longest item and overlap by half, so
        that every copy of an item lies whole in one of them.
        """
        unknown = len(self.terms)
        terms = np.fromiter((self.terms.get(w, unknown) for w in words), "i8", len(words))
        step = self.window // 2
        total = np.concatenate([[0], np.cumsum(self.rare[terms], dtype="f8")])
        starts = np.arange(0, max(1, len(words) - step), step)
        stops = np.minimum(starts + self.window, len(words))
        for k in np.flatnonzero(total[stops] - total[starts] + self.slack >= threshold):
            start, stop = int(starts[k]), int(stops[k])
            own = np.unique(terms[start:stop])
            for block in np.flatnonzero(self.highest[own].sum(axis=0) >= threshold).tolist():
                scores: dict[int, float] = defaultdict(float)
                for term in own.tolist():
                    for item, weight in self.postings.get(term, {}).get(block, ()):
                        scores[item] += weight
                for item, score in scores.items():
                    if score >= threshold:
                        yield start, stop, item, score

    def leaks(self, text: str | None, threshold: float, overlap: float, shingle: int) -> list[tuple]:
        """(item, question overlap, answer overlap, overlap, score) of each item that leaked."""
        words = words_of(text)
        best: dict[int, tuple] = {}
        grams: dict[tuple[int, int], set] = {}
        for start, stop, item, score in self.search(words, threshold) if words else ():
            key = start, self.runs[item]
            if key not in grams:
                grams = {k: runs for k, runs in grams.items() if k[0] == start}
                grams[key] = shingles(words[start:stop], key[1])
            both = _share(self.grams[item], grams[key])
            if both >= overlap:
                question, answer = (
                    _covered(part, words[start:stop], shingle) for part in self.parts[item]
                )
                best[item] = max(best.get(item, (0,)), (both, score, question, answer), key=lambda b: b[:2])
        return [(item, q, a, both, score) for item, (both, score, q, a) in sorted(best.items())]


def _share(of: set, found: set) -> float:
    return len(of & found) / len(of)


def _covered(part: list[str], passage: list[str], shingle: int) -> float | None:
    """Share of a part's runs of words that the passage has; short parts are one run."""
    n = min(shingle, len(part))
    return _share(shingles(part, n), shingles(passage, n)) if part else None


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    overlap: float = 0.8,
    shingle: int = 5,
    threshold: float = 0.5,
    items_at_once: int = 4096,
) -> DataFrame:
    """Benchmark items that occur in training documents.

    Every passage of every document queries a BM25 index of the items; all
    items that reach ``threshold`` of their own best score are kept, and those
    with at least ``overlap`` of their runs of ``shingle`` words in the
    passage have leaked.  An item of fewer words is one run, which the passage
    must have whole.  Case and punctuation don't count.  Chinese, Japanese, Thai,
    Lao, Burmese and Khmer have no spaces between words, so each letter counts as
    a word.

    Tasks hold the index of at most ``items_at_once`` items.  A larger
    benchmark is searched block after block, each with a pass over the
    documents; words weigh the same in all of them.

    Returns ``doc_id``, ``item_id``, the overlap of the item's question (all
    but its last sentence), of its answer (the last sentence) and of both
    together, and the BM25 ``score``.  Overlap is null for a part without
    words.  Items and texts that are null or have no word never match; an
    item repeated in the benchmark is found as often; repeated document rows
    give repeated results.
    """
    spark = documents.sparkSession
    items = benchmark.select("item_id", "text").where(r"text rlike '[\\p{L}\\p{N}_]'")
    blocks = max(1, -(-items.count() // items_at_once))
    kinds = {name: documents.schema[name].dataType.simpleString() for name in ["doc_id"]}
    item_kind = benchmark.schema["item_id"].dataType
    schema = f"doc_id {kinds['doc_id']}, item_id {item_kind.simpleString()}, {LEAK}"
    found = None
    # Hashed on the whole row, a block holds items_at_once rows on average.
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)))
    terms = write_table(_item_terms(items), f"{run_dir(spark, 'decontamination')}/terms")
    sizes = terms.where("term is null").agg(F.count("*"), F.avg("n"), F.max("n")).first()
    found_in = terms.where("term is not null").groupBy("term").agg(F.count("*").alias("items"))
    for block in range(blocks):
        part = items.where(F.col("block") == block).drop("block")
        rows = sorted((tuple(r) for r in part.collect()), key=str)
        if not rows:
            continue
        own = terms.where(F.col("block") == block).select("term").distinct()
        usual = *sizes, dict(map(tuple, found_in.join(own, "term").collect()))
        index = spark.sparkContext.broadcast(_Lazy(rows, shingle, usual))
        leaks = documents.select("doc_id", "text").mapInArrow(
            _search(index, threshold, overlap, shingle), schema
        )
        found = leaks if found is None else found.unionByName(leaks)
    return spark.createDataFrame([], schema) if found is None else found


def _item_terms(items: DataFrame) -> DataFrame:
    """A row per item and distinct word, and one without a word that has the item's length."""

    def split(batches):
        for batch in batches:
            rows = []
            for block, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                rows += [(block, None, len(words)), *((block, word, 1) for word in set(words))]
            if rows:
                blocks, terms, sizes = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(blocks, pa.int64()), pa.array(terms, pa.string()), pa.array(sizes, pa.int64())],
                    ["block", "term", "n"],
                )

    return items.select("block", "text").mapInArrow(split, "block long, term string, n long")


class _Lazy:
    """Items whose index each worker process builds when it first needs it."""

    def __init__(self, rows: list[tuple], shingle: int, usual: tuple):
        self.rows, self.shingle, self.usual, self.index = rows, shingle, usual, None

    def get(self) -> BlockMaxIndex:
        if self.index is None:
            self.index = BlockMaxIndex(self.rows, self.shingle, self.usual)
        return self.index


def _search(index, threshold, overlap, shingle):
    def search(batches):
        items = index.value.get()
        for batch in batches:
            rows = [
                (doc_id, items.ids[item], *rest)
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))
                for item, *rest in items.leaks(text.as_py(), threshold, overlap, shingle)
            ]
            if rows:
                names = ["doc_id", "item_id", *(c.split()[0] for c in LEAK.split(", "))]
                columns = [pa.array(values) for values in zip(*rows)]
                columns[2:] = [c.cast(pa.float64()) for c in columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, names)

    return search
