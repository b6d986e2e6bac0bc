"""Personal data in texts: pattern matches, plus candidates that boosted trees accept."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cartwheel.session import run_dir
from cartwheel.sources import write_table

KINDS = ["email", "ip", "card", "phone", "secret"]
CHECKED = KINDS[:4]  # kinds that a pattern and its check find without the trees

# Each pattern is tried once per run of its characters: the look-behinds (or
# \G, the end of the last match) and possessive repeats keep time linear.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Proposes numbers written without a country code; trees decide on them.
    "national": r"(?<![\p{L}0-9+.(-])\(?[0-9][ ().0-9-]{5,}[0-9](?![\p{L}0-9])",
    # Proposes any long run that a key, token or password could be, long words included.
    "secret": r"(?<![\p{L}0-9+/_-])(?=[0-9+/_-]*+[A-Za-z])[A-Za-z0-9+/_-]{16,}+(?!\p{L})",
}

# How a secret is announced, and text that gives a long run no reason to be one.
NAMED = r"(?i)(key|token|secret|passwo?r?d|pwd|credentials?|bearer|auth)[a-z_]*['\"]?\s*[:=]?\s*['\"]?$"
PLAIN = r"(^|[\p{L}.,;!?)])\s*$"

FEATURES = {
    "n_digits": "char_length(digits)",
    "groups": "size(split(match, '[^0-9]+'))",
    "longest": "array_max(transform(split(match, '[^0-9]+'), g -> char_length(g)))",
    "dots": "char_length(match) - char_length(replace(match, '.', ''))",
    "hyphens": "char_length(match) - char_length(replace(match, '-', ''))",
    "spaces": "char_length(match) - char_length(replace(match, ' ', ''))",
    "brackets": "char_length(match) - char_length(replace(match, '(', ''))",
    "checksum": "cast(luhn_check(digits) as int)",
    "octets": "cast(forall(split(match, '[^0-9]+'), g -> char_length(g) <= 3) as int)",
    "glued": "cast(before rlike '[\\\\p{L}\"=_]$' or after rlike '^[\\\\p{L}\"=_]' as int)",
}


# A secret is known by its letters and digits alone, so that the words around it can teach the trees.
LOOKS = {
    "digit_share": "char_length(digits) / char_length(match)",
    "capital_share": "char_length(regexp_replace(match, '[^A-Z]', '')) / char_length(match)",
    "vowel_share": "char_length(regexp_replace(match, '[^aeiouAEIOU]', '')) / char_length(match)",
    "switches": "size(regexp_extract_all(match, '[0-9][A-Za-z]', 0)) / char_length(match)",
    "different": "size(array_distinct(split(match, ''))) / char_length(match)",
}


# Of the runs that count as false some are secrets that nothing announces, so they weigh less.
NUMBER_CAUTION, SECRET_CAUTION = 99, 1


def _matches(kind: str) -> tuple[Column, Column]:
    """The texts between the matches of a pattern, and the matches."""
    pattern = PATTERNS[kind]
    first = {"email": "@", "secret": "[A-Za-z0-9+/_-]{16}"}.get(kind, "[0-9]")
    needed = F.rlike("text", F.lit(first))
    return (
        F.when(needed, F.split("text", pattern, -1)).alias(f"gaps_{kind}"),
        F.when(needed, F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias(f"hits_{kind}"),
    )


def _is_valid() -> Column:
    """Whether a match meets its kind's check; null where only the trees can tell."""
    octets = "forall(split(match, '[.]'), p -> char_length(ltrim('0', p)) <= 3 and int('0' || right(p, 3)) <= 255)"
    return (
        F.when(F.col("kind") == "email", F.lit(True))
        .when(F.col("kind") == "ip", F.expr(octets))
        .when(
            F.col("kind") == "card",
            F.expr("char_length(digits) between 12 and 19 and luhn_check(digits)"),
        )
        .when(F.col("kind") == "phone", F.expr("char_length(digits) between 9 and 15"))
    )


def candidates(documents: DataFrame) -> DataFrame:
    """All proposed spans, with offsets in characters (end exclusive) and features.

    ``valid`` tells whether a span passes its pattern's check and is null for
    patterns without one; ``named`` whether the text before a long run calls it
    a secret, null where that can't be told.  ``row`` numbers the rows of
    ``documents``; one without candidates has one row of nulls.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    found = numbered.select(
        "row", "doc_id", *[column for kind in PATTERNS for column in _matches(kind)]
    )
    spans = [
        F.expr(
            f"transform(hits_{kind}, (m, i) -> struct('{kind}' as kind, i as i, "
            f"char_length(get(gaps_{kind}, i)) as gap, m as match, "
            f"right(get(gaps_{kind}, i), {24 if kind == 'secret' else 1}) as before, left(get(gaps_{kind}, i + 1), 1) as after))"
        )
        for kind in PATTERNS
    ]
    every = F.concat(*[F.coalesce(s, F.array()) for s in spans])
    rows = found.select("row", "doc_id", F.explode_outer(every).alias("s")).select("row", "doc_id", "s.*")
    # Offsets: all gaps up to a match and all matches before it.
    upto = W.partitionBy("row", "kind").orderBy("i").rowsBetween(W.unboundedPreceding, 0)
    length = F.char_length("match")
    placed = rows.withColumn("end", F.sum(F.col("gap") + length).over(upto)).withColumn(
        "start", F.col("end") - length
    )
    digits = placed.withColumn("digits", F.regexp_replace("match", "[^0-9]", ""))
    named = F.when(F.rlike("before", F.lit(NAMED)), True).when(F.rlike("before", F.lit(PLAIN)), False)
    return digits.withColumn("valid", _is_valid()).select(
        "row",
        "doc_id",
        "kind",
        "start",
        "end",
        "valid",
        "digits",
        F.when(F.col("kind") == "secret", named).alias("named"),
        *[F.expr(e).cast("double").alias(name) for name, e in (FEATURES | LOOKS).items()],
    )


def best_threshold(scores: DataFrame) -> float | None:
    """The score from which on accepting everything gains most; None if nothing gains.

    ``scores`` has ``score`` (0 to 1) and ``gain``.  Equal scores stand or fall
    together; the threshold lies halfway to the next lower one.  Gains are summed
    within steps of a thousandth and over the steps, so no task needs all scores.
    """
    step = F.floor(F.col("score") * 1000).alias("step")
    gains = scores.groupBy(step, "score").agg(F.sum("gain").alias("gain"))
    gains = write_table(gains, f"{run_dir(scores.sparkSession, 'pii')}/gains")
    higher = W.orderBy(F.desc("step")).rowsBetween(W.unboundedPreceding, -1)
    steps = gains.groupBy("step").agg(F.sum("gain").alias("gain"))
    steps = steps.select("step", F.coalesce(F.sum("gain").over(higher), F.lit(0.0)).alias("before"))
    within = F.sum("gain").over(W.partitionBy("step").orderBy(F.desc("score")))
    totals = gains.withColumn("within", within).join(steps, "step")
    best = totals.agg(F.max(F.struct((F.col("before") + F.col("within")).alias("total"), "score"))).first()[0]
    if best is None or best.total <= 0:
        return None
    lower = gains.where(F.col("score") < best.score).agg(F.max("score")).first()[0]
    return (best.score + (lower or 0.0)) / 2


def _score(found: DataFrame, label: str, features: dict[str, str], caution: float) -> DataFrame:
    """Add ``accepted`` by boosted trees, learnt from all candidates whose ``label`` is known.

    Candidates with equal features and labels are one row that weighs as much as
    they do.  A fifth of the candidates is held out to set the threshold: one
    false candidate above it weighs as much as ``caution`` true ones.  Without
    both labels nothing is accepted.
    """
    nothing = found.withColumn("accepted", F.lit(False))
    held_out = F.pmod(F.xxhash64("row", "start", "kind"), F.lit(5)) == 0
    known = (
        found.where(F.col(label).isNotNull())
        .groupBy(held_out.alias("held_out"), F.col(label).cast("double").alias("label"), *features)
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    known = write_table(known, f"{run_dir(found.sparkSession, 'pii')}/known")
    learnt = known.where("not held_out")
    if learnt.select("label").distinct().count() < 2:
        return nothing
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    trees = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="weight")
    model = trees.fit(assembler.transform(learnt))
    score = vector_to_array("probability")[1]
    gain = F.when(F.col("label") == 1, F.col("weight")).otherwise(-caution * F.col("weight"))
    tested = model.transform(assembler.transform(known.where("held_out")))
    threshold = best_threshold(tested.select(score.alias("score"), gain.alias("gain")))
    if threshold is None:
        return nothing
    scored = model.transform(assembler.transform(found.fillna(0.0, list(features))))
    return scored.withColumn("accepted", score >= threshold).select(*nothing.columns)


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every whole text: emails, IP addresses, card and phone numbers, secrets.

    Matches that pass their kind's check are always reported.  Boosted trees add
    what no such match overlaps: phone numbers without a country code that look
    like checked ones, and keys, tokens and passwords.  For these the trees learn
    the look of long runs that texts call a secret against that of other long
    runs, so they also find secrets that nothing announces.

    Returns per document ``doc_id`` and ``spans``, an array of structs with
    ``start``, ``rank`` (place in ``KINDS``), ``kind``, ``end`` and ``base``
    (false if the trees added it), in order.  Null and empty texts have no
    spans.  Repeated rows give repeated results; other columns are ignored; an
    empty table gives no rows.
    """
    spark = documents.sparkSession
    found = write_table(candidates(documents), f"{run_dir(spark, 'pii')}/candidates")
    plain = found.where("kind is null or kind not in ('national', 'secret')")
    numbers = _score(found.where("kind not in ('email', 'secret')"), "valid", FEATURES, NUMBER_CAUTION)
    national = numbers.where("kind = 'national'").withColumn(
        "accepted", F.expr("accepted and char_length(digits) between 9 and 15")
    )
    secrets = _score(found.where("kind = 'secret'"), "named", LOOKS, SECRET_CAUTION)
    scored = plain.withColumn("accepted", F.lit(False)).unionByName(national).unionByName(secrets)
    base = F.coalesce("valid", F.lit(False))
    by_start = W.partitionBy("row").orderBy("start", "end")
    before = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(W.unboundedPreceding, -1))
    after = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(1, W.unboundedFollowing))
    clear = (F.coalesce(before, F.lit(0)) <= F.col("start")) & (
        F.coalesce(after, F.col("end")) >= F.col("end")
    )
    kind = F.when(F.col("kind") == "national", "phone").otherwise(F.col("kind"))
    span = F.struct(
        "start", F.array_position(F.lit(KINDS), kind).alias("rank"), kind.alias("kind"), "end", "base"
    )
    return (
        scored.select("row", "doc_id", "kind", "start", "end", "accepted", base.alias("base"), clear.alias("clear"))
        .withColumn("span", F.when(F.col("base") | (F.col("accepted") & F.col("clear")), span))
        .groupBy("row", "doc_id")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .drop("row")
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Replace every span by its kind in square brackets.

    ``spans`` comes from :func:`find_personal_data`; of overlapping spans the
    first one counts.  Each ``doc_id`` must stand for one text.  Texts without spans, null ones included, stay as they are.
    """
    found = spans.where(F.size("spans") > 0).toDF("_doc", "_spans").dropDuplicates(["_doc"])
    pieces = F.expr(
        "aggregate(_spans, struct('' as done, 0 as at), (a, s) -> if(s.start < a.at, a, struct("
        "a.done || substring(text, a.at + 1, int(s.start) - a.at) || '[' || s.kind || ']' as done, "
        "int(s.end) as at)), a -> a.done || substring(text, a.at + 1))"
    )
    return (
        documents.join(found, documents["doc_id"] == F.col("_doc"), "left")
        .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(pieces))
        .drop("_doc", "_spans")
    )
