"""Per-user profiles: the current one, and the history of versions.

The current profile is a per-user maximum of ``(timestamp, purchase text,
profile...)`` plus a row count.  Both are associative, so the same aggregate
merges a new batch into an existing profile table, and a user with very many
rows costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.functions.digest import row_digest
from cartwheel.session import checkpointed
from cartwheel.sources.tables import PROFILE_COLUMNS

PROFILE_TABLE_COLUMNS = ["id", "last_timestamp", *PROFILE_COLUMNS, "n_records"]

# Hidden tie-break column kept in a stored profile table so later merges
# choose between equally recent records exactly as one run would.
TIE_COLUMN = "_last_purchase_history"


def _choose(df: DataFrame, ts: str, tie: str, count: F.Column) -> DataFrame:
    best = F.max(F.struct(F.col(ts).alias("t"), F.col(tie).alias("h"), *PROFILE_COLUMNS))
    return df.groupBy("id").agg(best.alias("_b"), count.alias("n_records")).select(
        "id",
        F.col("_b.t").alias("last_timestamp"),
        *[F.col(f"_b.{c}").alias(c) for c in PROFILE_COLUMNS],
        "n_records",
        F.col("_b.h").alias(TIE_COLUMN),
    )


def profile_state(records: DataFrame) -> DataFrame:
    """Profile table rows (with the hidden tie-break column) from raw records.

    The chosen record is the latest by timestamp (NULL earliest), then the
    greatest purchase text (NULL lowest).
    """
    return _choose(records, "timestamp", "purchase_history", F.count(F.lit(1)))


def merge_profiles(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert the records of ``batch`` into a profile ``table``.

    Users seen again are updated (their row count grows, their profile moves
    only to a later record), new users are inserted, none are removed.
    Merging portions one after another equals one run over all of them.
    """
    incoming = profile_state(batch)
    if table is None:
        return incoming
    both = table.select(*PROFILE_TABLE_COLUMNS, TIE_COLUMN).unionByName(incoming)
    return _choose(both, "last_timestamp", TIE_COLUMN, F.sum("n_records"))


def public_profiles(state: DataFrame) -> DataFrame:
    """The profile table without its hidden column."""
    return state.select(*PROFILE_TABLE_COLUMNS)


def latest_user_profiles(records: DataFrame) -> DataFrame:
    """One current profile per user."""
    return public_profiles(profile_state(records))


HISTORY_COLUMNS = ["id", "valid_from", "valid_to", *PROFILE_COLUMNS, "n_records"]

# Width of the time buckets that split a user's rows (one hour, in microseconds).
HOUR_MICROS = 3_600_000_000


def profile_history(records: DataFrame, bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """One row per version: a maximal run of rows with equal profile fields.

    Rows with a timestamp are ordered per user by timestamp, then purchase
    text (NULL first), then the profile fields.  ``valid_to`` is the next
    version's ``valid_from``; ``n_records`` counts the run's rows, repeats
    included.  Identical repeated rows are merged before ordering, so they
    never start a version.

    No window spans all rows of a user: rows are ordered within (user, time
    bucket) groups, and only per-bucket summaries, whose number is bounded by
    the calendar rather than by the rows, are ordered per user to carry the
    previous profile and the row offsets across buckets.  A user with a large
    share of all rows is therefore spread over many tasks.
    """
    rows = (
        records.where(F.col("timestamp").isNotNull())
        .groupBy("id", "timestamp", "purchase_history", *PROFILE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .withColumn("_b", F.floor(F.unix_micros("timestamp") / F.lit(bucket_micros)))
        .withColumn("_look", row_digest(*PROFILE_COLUMNS))
    )
    in_bucket = Window.partitionBy("id", "_b").orderBy("timestamp", "purchase_history", *PROFILE_COLUMNS)
    # Once ranked, rows need neither the purchase text nor a second profile.
    ranked = checkpointed(
        rows.select(
            "id",
            "_b",
            "timestamp",
            *PROFILE_COLUMNS,
            "_look",
            "_copies",
            F.row_number().over(in_bucket).alias("_n"),
            F.lag("_look").over(in_bucket).alias("_prev_in"),
            F.sum("_copies").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        )
    )
    per_user = Window.partitionBy("id").orderBy("_b")
    buckets = ranked.groupBy("id", "_b").agg(
        F.max_by("_look", "_n").alias("_last"), F.sum("_copies").alias("_bc")
    )
    buckets = buckets.select(
        "id",
        "_b",
        F.lag("_last").over(per_user).alias("_prev_last"),
        F.coalesce(
            F.sum("_bc").over(per_user.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.sum("_bc").over(Window.partitionBy("id")).alias("_total"),
    )
    # The first row of a bucket has no previous one there.
    maybe = ranked.where(F.col("_prev_in").isNull() | (F.col("_prev_in") != F.col("_look")))
    joined = maybe.join(buckets, ["id", "_b"])
    prev = F.coalesce("_prev_in", "_prev_last")
    starts = checkpointed(joined.where(prev.isNull() | (prev != F.col("_look"))).select(
        "id",
        "_b",
        "_n",
        *PROFILE_COLUMNS,
        "_total",
        F.col("timestamp").alias("valid_from"),
        (F.col("_offset") + F.coalesce("_before", F.lit(0))).alias("_start"),
    ))
    next_in = Window.partitionBy("id", "_b").orderBy("_n")
    with_next = starts.select(
        "*",
        F.lead("_start").over(next_in).alias("_next_start"),
        F.lead("valid_from").over(next_in).alias("_next_from"),
    )
    firsts = starts.groupBy("id", "_b").agg(
        F.min(F.struct("_n", "_start", "valid_from")).alias("_first")
    )
    firsts = firsts.select(
        "id", "_b", F.lead("_first").over(Window.partitionBy("id").orderBy("_b")).alias("_later")
    )
    done = with_next.join(firsts, ["id", "_b"])
    next_start = F.coalesce(F.col("_next_start"), F.col("_later._start"))
    return done.select(
        "id",
        "valid_from",
        F.coalesce(F.col("_next_from"), F.col("_later.valid_from")).alias("valid_to"),
        *PROFILE_COLUMNS,
        (F.coalesce(next_start, F.col("_total")) - F.col("_start")).cast("long").alias("n_records"),
    )


def merge_history(history: DataFrame | None, earlier: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Bring a history table up to date with a batch of records.

    ``earlier`` holds the records merged before.  A record may arrive late and
    fall into the middle of an old version, so the versions of every user in
    the batch are found anew from all of that user's records; other users keep
    theirs.  Merging portions in any order equals one run over all of them.
    """
    if history is None or earlier is None:
        return profile_history(batch)
    users = batch.select("id").distinct()
    columns = ["id", "timestamp", "purchase_history", *PROFILE_COLUMNS]
    theirs = earlier.select(*columns).join(users, "id", "left_semi")
    found = profile_history(theirs.unionByName(batch.select(*columns)))
    return history.join(users, "id", "left_anti").select(*HISTORY_COLUMNS).unionByName(found)
