"""Quality rules as a ledger: measure once, then decide by bit masks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.text import strip, words

WINDOW = 8

# Name and condition of each rule; a rule's place is its bit in the ledger, so
# new rules go to the end and old ones keep their place.
RULES = [
    ("few_words", "n_words < 20"),
    ("repeated_words", "100 * n_repeat_words > 30 * n_words"),
    ("repeated_lines", "100 * n_dup_lines > 60 * n_lines"),
    ("symbols", "10 * n_symbols > n_words"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 20 * n_words"),
    ("capitals", "10 * n_capitals > 5 * word_chars"),
]

# Rules that each version of the policy applies.
POLICIES = {
    "base": ["few_words", "repeated_words"],
    "v1": [name for name, _ in RULES],
}


def mask(policy: list[str]) -> int:
    """The ledger bits of a policy's rules."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in policy)


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the figures that the rules look at, from every whole text.

    Each step names an array that the next one uses several times, so that it
    is computed once.
    """
    text = F.coalesce("text", F.lit(""))

    def only(characters: str) -> Column:
        return F.char_length(F.regexp_replace("text", f"[^{characters}]+", "")).cast("long")

    lines = documents.select("doc_id", text.alias("text")).select(
        "doc_id",
        "text",
        words(F.col("text")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: strip(line) != "").alias("lines"),
    )
    counted = lines.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        only("#*$%&|<>").alias("n_symbols"),
        only("A-Z").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    ahead = ", ".join(f"get(hashes, i + {k})" for k in range(1, WINDOW))
    windows = F.expr(f"transform(hashes, (h, i) -> xxhash64(h, {ahead}))")
    whole = F.slice(windows, 1, F.greatest(F.col("n_words") - (WINDOW - 1), F.lit(0)).cast("int"))
    windowed = counted.withColumn("windows", whole).drop("hashes")
    # Only a text with a repeated window sorts its windows to find which repeat.
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    ordered = F.when(
        repeats, F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    )
    again = F.expr(
        "array_sort(transform(filter(transform(ordered, (w, k) -> if("
        "w.h = get(ordered, k - 1).h or w.h = get(ordered, k + 1).h, w.i, null)), i -> i is not null), i -> i))"
    )
    covered = F.expr(
        f"aggregate(transform(again, (i, k) -> least({WINDOW}, coalesce(get(again, k + 1) - i, {WINDOW}))),"
        " 0L, (total, n) -> total + n)"
    )
    return (
        windowed.withColumn("ordered", ordered)
        .drop("windows")
        .withColumn("again", again)
        .drop("ordered")
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .drop("again")
    )


def quality_ledger(documents: DataFrame) -> DataFrame:
    """Evaluate every rule once per document.

    Returns ``doc_id``, the measurements and ``failed``, which has a bit for
    each failed rule of ``RULES``.  A null text counts as empty.  Repeated
    rows and an empty table come back as they are; other columns are ignored.
    """
    bits = [
        F.when(F.expr(condition), F.lit(1 << k)).otherwise(0).cast("long")
        for k, (_, condition) in enumerate(RULES)
    ]
    return measure(documents).withColumn("failed", sum(bits[1:], bits[0]))


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Add ``kept``: whether a document passes every rule of the named policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(mask(POLICIES[policy])) == 0)


def ablate(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does, from the bits alone.

    Returns per ``rule`` how many documents fail it (``n_failed``) and how many
    fail no other rule of the policy and would return without it (``n_only``).
    """
    rules = POLICIES[policy]
    failed = ledger.groupBy(F.col("failed").bitwiseAND(mask(rules)).alias("failed")).count()
    each = F.explode(
        F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in rules])
    )
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    only = F.col("failed") == F.col("r.bit")
    return (
        failed.select("failed", "count", each.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(only, F.col("count")).otherwise(0)).alias("n_only"),
        )
    )
