"""Plain single-machine versions of the corpus operators, for comparison in tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import xxhash

BLANKS = " \t\n\x0b\f\r"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def quality(text: str | None) -> dict:
    text = text or ""
    words = WORDS.findall(text)
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
    n = len(words)
    return {
        "n_words": n,
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(c in "#*$%&|<>" for c in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": n < 20 or 100 * len(repeated) > 30 * n,
    }


def dedup_lines(docs: dict, min_chars: int = 40, min_docs: int = 5) -> dict:
    """doc_id -> (n_lines, n_dropped, text that stays)."""
    holders = defaultdict(set)
    for doc_id, text in docs.items():
        for line in (text or "").split("\n"):
            key = line.strip(BLANKS).translate(LOWER)
            if len(key) >= min_chars:
                holders[key].add(doc_id)
    out = {}
    for doc_id, text in docs.items():
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            held = holders.get(line.strip(BLANKS).translate(LOWER), ())
            if len(held) < min_docs or doc_id == max(held):
                kept.append(line)
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def fingerprint(text: str | None, shingle: int = 3) -> int:
    words = WORDS.findall((text or "").translate(LOWER))
    if not words:
        return 0
    runs = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(run.encode(), seed=42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints: dict, max_bits: int = 3) -> dict:
    """doc_id -> smallest doc_id reachable over fingerprints that nearly agree."""
    first = {}
    for doc_id, value in sorted(prints.items()):
        first.setdefault(value, doc_id)
    values = list(first)
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)), key=first.get)
                root[y] = x
    return {doc_id: first[find(value)] for doc_id, value in prints.items()}


EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        n = int(c) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the matches that pass their check, in order."""
    text = text or ""
    found = [(m.start(), 0, "email", m.end()) for m in EMAIL.finditer(text)]
    for m in IP.finditer(text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, "ip", m.end()))
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, "card", m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((m.start(), 3, "phone", m.end()))
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text: str | None, size: int = 3) -> set[tuple]:
    words = WORDS.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def similar_groups(texts: dict, size: int = 3, percent: int = 85) -> dict:
    """doc_id -> smallest doc_id reachable over pairs of sets that overlap enough."""
    sets = {i: shingles(text, size) for i, text in texts.items()}
    ids, root = sorted(sets), {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: find(i) for i in ids}


def middle_last(doc_id: int, text: str | None) -> tuple:
    """(n, form, prefix_chars, middle_chars, output) of one document."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{doc_id}")
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def filter_orders(rows: list[tuple], labels: dict) -> dict:
    """(part, order, step) -> counts, from (doc_id, source, text) and doc_id -> (quality, toxic)."""
    first: dict = {}
    for doc_id, _, text in rows:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = defaultdict(list)
    for doc_id, source, text in rows:
        text = text or ""
        words = WORDS.findall(text)
        fails = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 5 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": doc_id is not None and first[text] < doc_id,
        }
        quality, toxic = labels.get(doc_id, (0, 0))
        parts[source or ""].append(({f for f in fails if fails[f]}, quality == 1, toxic == 1))
    out, shapley = {}, Counter()
    for part, docs in parts.items():
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shapley[part, f] += len(gone)
                out[part, order, step] = [
                    len(left),
                    len(gone),
                    sum(f in d[0] for d in docs) - len(gone),
                    sum(d[0] == {f} for d in docs),
                    sum(d[1] for d in gone),
                    sum(d[2] for d in gone),
                ]
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}
