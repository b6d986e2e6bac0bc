"""Turn documents into fill-in-the-middle examples with one counted pattern per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNIT = "(?:[A-Za-z]+|[^A-Za-z])"  # a word or any other single character
BLOCK = 1024
MARKS = {"prefix": "<P>", "suffix": "<S>", "middle": "<M>"}


def count_units(text: Column) -> Column:
    """Number of units in ``text``.

    ``regexp_count`` holds every match at once, so whole blocks of units are
    counted first and single units only in what is left.
    """
    block = f"{UNIT}{{{BLOCK}}}+"
    rest = F.regexp_replace(text, f"^(?:{block})*+", "")
    return F.regexp_count(text, F.lit(rf"\G{block}")).cast("long") * BLOCK + F.regexp_count(rest, F.lit(UNIT))


def draws(doc_id: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2**32 that depend on the document and the seed alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    digest = F.sha2(name.cast("binary"), 256)
    return [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]


def fill_in_middle(
    documents: DataFrame, plain_percent: int = 10, suffix_first_percent: int = 20, seed: int = 1
) -> DataFrame:
    """Cut each text at two random units and put the middle last.

    Returns ``doc_id``, ``n`` (units in the text), ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.  The form is ``psm`` (prefix, suffix,
    middle), ``spm`` (suffix first) or ``plain``: the text as it is, with no
    lengths, for the given share of documents and for texts that are null,
    empty or already hold a mark.  The cuts depend on ``doc_id`` and the seed
    alone; documents without an id all draw the same numbers.  Repeated rows
    stay repeated, an empty table gives no rows and other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    h = draws(F.col("doc_id"), seed)
    marked = F.rlike("text", F.lit("|".join(MARKS.values())))
    plain = (F.col("text") == "") | marked | (h[2] % 100 >= 100 - plain_percent)
    cut = (
        documents.select("doc_id", text.alias("text"))
        .withColumn("n", count_units(F.col("text")))
        .withColumn(
            "form",
            F.when(plain, "plain").when(h[3] % 100 < suffix_first_percent, "spm").otherwise("psm"),
        )
        .withColumn("a", F.least(h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1)))
        .withColumn("b", F.greatest(h[0] % (F.col("n") + 1), h[1] % (F.col("n") + 1)))
    )
    pattern = F.concat(
        F.lit(f"(?s)^({UNIT}{{"), F.col("a"), F.lit(f"}}+)({UNIT}{{"), F.col("b") - F.col("a"), F.lit("}+)(.*)")
    )
    p, s, m = MARKS.values()
    order = F.when(F.col("form") == "psm", f"{p}$1{s}$3{m}$2").otherwise(f"{s}$3{p}$1{m}$2")
    moved = F.when(F.col("form") == "plain", F.col("text")).otherwise(
        F.regexp_replace("text", pattern, order)
    )
    middle = F.instr("output", m)
    after_prefix = F.when(F.col("form") == "psm", F.instr("output", s)).otherwise(middle)
    cut_up = F.col("form") != "plain"
    return cut.select("doc_id", "n", "form", moved.alias("output")).select(
        "doc_id",
        "n",
        "form",
        F.when(cut_up, after_prefix - F.instr("output", p) - len(p)).cast("long").alias("prefix_chars"),
        F.when(cut_up, F.char_length("output") - middle - len(m) + 1).cast("long").alias("middle_chars"),
        "output",
    )


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    p, s, m = MARKS.values()
    return (
        F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*){s}(.*){m}(.*)$", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*){p}(.*){m}(.*)$", "$2$3$1"))
        .otherwise(output)
    )
