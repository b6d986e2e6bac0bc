"""Text expressions shared by the operators that run on Spark's built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def free_names(taken: list[str], *names: str) -> list[str]:
    """``names`` with as many underscores in front as it takes to differ from those ``taken``."""
    lowered = {name.lower() for name in taken}
    while lowered & set(names):
        names = tuple(f"_{name}" for name in names)
    return list(names)


def strip(text: Column) -> Column:
    """``text`` without ASCII white space at both ends."""
    return F.btrim(text, F.lit(BLANKS))


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and all other characters as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space, in order."""
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def fingerprint128(text: Column) -> list[Column]:
    """Two independent 64-bit hashes; together they don't collide in any real corpus."""
    return [F.xxhash64(text), F.xxhash64(F.lit(1), text)]
