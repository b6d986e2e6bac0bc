"""Jobs over the user records: quality, cleaning, segments and profiles.

Each ``*_job(spark, base_dir)`` reads the tables stored as
``<base_dir>/<table>.parquet`` and returns a DataFrame.  Jobs that keep a
table write it under the session's shared folder (see
:mod:`cartwheel.session`).  The ``*_SQL`` constants state the same result in
DuckDB SQL over views named like the tables, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.purchase import extract_number
from cartwheel.operators import quality
from cartwheel.operators.clustering import kmeans_segments
from cartwheel.operators.histogram import histogram
from cartwheel.operators.quantiles import approx_quantile_table
from cartwheel.plans import sql_macros as M
from cartwheel.plans import users
from cartwheel.plans.inputs import load_records
from cartwheel.plans.profiles import (
    latest_user_profiles,
    merge_history,
    merge_profiles,
    profile_history,
    public_profiles,
)
from cartwheel.sources.versions import merge_into, next_version, versions
from cartwheel.session import checkpointed, ensure_checkpoint_dir, run_dir, run_together
from cartwheel.sources.sinks import write_table
from cartwheel.sources.tables import USER_RECORDS_SCHEMA

AS_OF = users.DEFAULT_AS_OF


# ------------------------------------------------------------------ counts


def record_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of user records over all files."""
    return load_records(spark, base_dir).agg(F.count(F.lit(1)).alias("n"))


RECORD_COUNT_SQL = "SELECT count(*) AS n FROM user_records"


def missing_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column (NULL, or '' in text columns)."""
    return quality.missing_profile(load_records(spark, base_dir))


def _missing_sql() -> str:
    parts = []
    for f in USER_RECORDS_SCHEMA.fields:
        cond = f'"{f.name}" IS NULL'
        if f.dataType.simpleString() == "string":
            cond += f" OR \"{f.name}\" = ''"
        parts.append(f"SELECT '{f.name}' AS column_name, CAST(count_if({cond}) AS BIGINT) AS n FROM user_records")
    return " UNION ALL ".join(parts)


MISSING_PROFILE_SQL = _missing_sql()


def outlier_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Out-of-range ages, low credit scores and negative incomes."""
    return quality.outlier_counts(load_records(spark, base_dir))


OUTLIER_COUNTS_SQL = (
    "SELECT CAST(count_if(age < 18 OR age > 100) AS BIGINT) AS age_outliers, "
    "CAST(count_if(credit_score < 300) AS BIGINT) AS low_credit, "
    "CAST(count_if(income < 0) AS BIGINT) AS negative_income FROM user_records"
)

_BOOL_WORDS = "('true','false','t','f','yes','no','y','n','1','0')"
_INVALID_BOOL = f"(is_active IS NOT NULL AND lower(trim(is_active)) NOT IN {_BOOL_WORDS})"
_INVALID_DATE = f"({M.date_of('registration_date')} IS NULL)"


def type_validity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity flags that are not booleans and dates that are not dates."""
    return quality.type_validity(load_records(spark, base_dir))


TYPE_VALIDITY_SQL = (
    f"SELECT CAST(count_if({_INVALID_BOOL}) AS BIGINT) AS invalid_boolean, "
    f"CAST(count_if({_INVALID_DATE}) AS BIGINT) AS invalid_date FROM user_records"
)


def user_quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All quality checks in one scan, written as a table and returned."""
    report = quality.quality_report(load_records(spark, base_dir))
    return write_table(report, f"{run_dir(spark, 'user_quality_report')}/report")


USER_QUALITY_REPORT_SQL = (
    "SELECT 'count' AS \"check\", 'rows' AS name, count(*) AS n FROM user_records UNION ALL "
    + f"SELECT 'missing', column_name, n FROM ({MISSING_PROFILE_SQL}) UNION ALL "
    + "SELECT 'outlier', 'age_outliers', CAST(count_if(age < 18 OR age > 100) AS BIGINT) FROM user_records UNION ALL "
    + "SELECT 'outlier', 'low_credit', CAST(count_if(credit_score < 300) AS BIGINT) FROM user_records UNION ALL "
    + "SELECT 'outlier', 'negative_income', CAST(count_if(income < 0) AS BIGINT) FROM user_records UNION ALL "
    + f"SELECT 'type', 'invalid_boolean', CAST(count_if({_INVALID_BOOL}) AS BIGINT) FROM user_records UNION ALL "
    + f"SELECT 'type', 'invalid_date', CAST(count_if({_INVALID_DATE}) AS BIGINT) FROM user_records"
)


def province_quality_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality counters per province of the raw address."""
    from cartwheel.functions.text import extract_province

    return quality.grouped_quality(
        load_records(spark, base_dir), extract_province("chinese_address"), "province"
    )


PROVINCE_QUALITY_BREAKDOWN_SQL = (
    f"SELECT {M.PROVINCE} AS province, count(*) AS n_rows, "
    "CAST(count_if(age < 18 OR age > 100) AS BIGINT) AS age_outliers, "
    "CAST(count_if(credit_score < 300) AS BIGINT) AS low_credit, "
    "CAST(count_if(income < 0) AS BIGINT) AS negative_income, "
    f"CAST(count_if({_INVALID_DATE}) AS BIGINT) AS invalid_date "
    "FROM user_records GROUP BY 1"
)


def duplicate_record_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records received more than once (all columns equal), with their copies."""
    return users.repeated_records(load_records(spark, base_dir))


DUPLICATE_RECORD_REPORT_SQL = (
    "SELECT id, timestamp, purchase_history, count(*) AS copies FROM user_records "
    "GROUP BY ALL HAVING count(*) >= 2"
).replace(
    "GROUP BY ALL",
    "GROUP BY " + ", ".join(f'"{f.name}"' for f in USER_RECORDS_SCHEMA.fields),
)


def top_users_by_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten users with the most records."""
    return users.top_groups(load_records(spark, base_dir), "id", 10)


TOP_USERS_BY_RECORDS_SQL = (
    "SELECT id, n, CAST(row_number() OVER (ORDER BY n DESC, id) AS INTEGER) AS rank FROM "
    "(SELECT id, count(*) AS n FROM user_records GROUP BY id) ORDER BY n DESC, id LIMIT 10"
)


def credit_score_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """15-bin histogram of all credit scores."""
    h = histogram(load_records(spark, base_dir), ["credit_score"], 15)
    return h.select("bin", "bin_lo", "bin_hi", "n")


def _histogram_sql(relation: str, column: str, bins: int = 15) -> str:
    return (
        "WITH v AS (SELECT CAST(" + column + " AS DOUBLE) AS v FROM " + relation + " WHERE " + column + " IS NOT NULL), "
        "s AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo, "
        "CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v HAVING count(*) > 0), "
        f"b AS (SELECT CAST(least(greatest(floor((v - lo) / ((hi - lo) / {bins})) + 1, 1), {bins}) AS INTEGER) AS bin FROM v, s), "
        f"spine AS (SELECT CAST(g.i AS INTEGER) AS bin, lo + (g.i - 1) * ((hi - lo) / {bins}) AS bin_lo, "
        f"lo + g.i * ((hi - lo) / {bins}) AS bin_hi FROM s, range(1, {bins + 1}) g(i)) "
        "SELECT '" + column + "' AS column_name, spine.bin, bin_lo, bin_hi, "
        "CAST(count(b.bin) AS BIGINT) AS n FROM spine LEFT JOIN b ON b.bin = spine.bin "
        "GROUP BY ALL"
    )


CREDIT_SCORE_HISTOGRAM_SQL = (
    "SELECT bin, bin_lo, bin_hi, n FROM (" + _histogram_sql("user_records", "credit_score") + ")"
)


def daily_active_buyers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records and distinct users per UTC day."""
    from cartwheel.plans.purchases import daily_active_buyers

    return daily_active_buyers(load_records(spark, base_dir))


DAILY_ACTIVE_BUYERS_SQL = (
    f"SELECT {M.utc_date('timestamp')} AS day, count(*) AS n_records, count(DISTINCT id) AS n_users "
    "FROM user_records GROUP BY 1"
)


# ------------------------------------------------------------ text fields


def extract_average_price_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The digits after ``"average_price":`` in the raw purchase text."""
    records = load_records(spark, base_dir)
    return records.select(
        "id", "timestamp", extract_number("purchase_history", "average_price").alias("avg_price_digits")
    )


EXTRACT_AVERAGE_PRICE_SQL = (
    "SELECT id, timestamp, CASE WHEN strpos(purchase_history, '\"average_price\":') > 0 THEN "
    "TRY_CAST(NULLIF(regexp_extract(substr(purchase_history, strpos(purchase_history, '\"average_price\":') + 16), "
    "'^([0-9]+)', 1), '') AS DOUBLE) END AS avg_price_digits FROM user_records"
)


def extract_province_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Province prefix of each distinct address."""
    return users.address_provinces(load_records(spark, base_dir))


EXTRACT_PROVINCE_SQL = (
    f"SELECT chinese_address, {M.PROVINCE} AS province FROM "
    "(SELECT DISTINCT chinese_address FROM user_records WHERE chinese_address IS NOT NULL)"
)


def registration_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date and days to 2025-01-01 of each distinct registration text."""
    return users.registration_days(load_records(spark, base_dir), AS_OF)


REGISTRATION_DAYS_SQL = (
    f"SELECT registration_date, {M.date_of('registration_date')} AS reg_date, "
    f"CAST(DATE '{AS_OF}' - {M.date_of('registration_date')} AS INTEGER) AS reg_days "
    "FROM (SELECT DISTINCT registration_date FROM user_records)"
)


# ---------------------------------------------------------------- cleaning

CLEAN_USERS_SQL = (
    "SELECT id, timestamp, user_name, email, gender, "
    "CASE WHEN age < 18 OR age > 100 THEN NULL ELSE age END AS age, "
    "CASE WHEN income < 0 THEN 0.0 ELSE income END AS income, credit_score, is_active, "
    "registration_date, chinese_address, purchase_history, "
    f"{M.json_double('j', '$.average_price')} AS avg_purchase, "
    f"{M.json_int('j', '$.purchase_frequency', 'INTEGER')} AS purchase_freq, "
    f"{M.PROVINCE} AS province, "
    f"CAST(DATE '{AS_OF}' - {M.date_of('registration_date')} AS INTEGER) AS reg_days "
    f"FROM {M.PARSED_RECORDS}"
)


def clean_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned user records, written as a table and returned."""
    clean = users.clean_users(load_records(spark, base_dir), AS_OF)
    return write_table(clean, f"{run_dir(spark, 'clean_users')}/users")


def _segment_sql(exact: bool = True) -> str:
    pop = f"(SELECT * FROM ({CLEAN_USERS_SQL}) WHERE income > 0)"
    return (
        f"WITH p AS {pop}, t AS (SELECT quantile_disc(income, 0.8) AS ti, "
        "quantile_disc(credit_score, 0.8) AS tc, quantile_disc(reg_days, 0.2) AS td FROM p) "
        "SELECT id, timestamp, age, income, credit_score, reg_days, province FROM p, t "
        "WHERE income >= ti AND credit_score >= tc AND reg_days <= td"
    )


def high_value_users_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The high-value segment with sketched thresholds."""
    return users.high_value_records(load_records(spark, base_dir), AS_OF, exact=False)


def high_value_users_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The high-value segment with exact thresholds."""
    return users.high_value_records(load_records(spark, base_dir), AS_OF, exact=True)


HIGH_VALUE_USERS_EXACT_SQL = _segment_sql(exact=True)


def _exact_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    return high_value_users_exact_job(spark, base_dir)


def segment_scatter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (income, credit score) points of the exact segment."""
    return users.segment_scatter(_exact_segment(spark, base_dir))


SEGMENT_SCATTER_SQL = (
    f"SELECT income, credit_score, count(*) AS n FROM ({HIGH_VALUE_USERS_EXACT_SQL}) GROUP BY 1, 2"
)


def segment_histograms_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histograms of income, credit score and reg_days in the exact segment.

    The histogram reads its input twice (range, then bin counts); the segment
    is checkpointed first so the records are filtered once.
    """
    return users.segment_histograms(checkpointed(_exact_segment(spark, base_dir)))


SEGMENT_HISTOGRAMS_SQL = " UNION ALL ".join(
    "SELECT * FROM (" + _histogram_sql(f"({HIGH_VALUE_USERS_EXACT_SQL})", c) + ")"
    for c in users.SEGMENT_HISTOGRAM_COLUMNS
)


def top_provinces_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten provinces with the most exact-segment rows."""
    return users.top_provinces(_exact_segment(spark, base_dir))


TOP_PROVINCES_SQL = (
    "SELECT province, n, CAST(row_number() OVER (ORDER BY n DESC, province NULLS LAST) AS INTEGER) AS rank "
    f"FROM (SELECT province, count(*) AS n FROM ({HIGH_VALUE_USERS_EXACT_SQL}) GROUP BY 1) "
    "ORDER BY n DESC, province NULLS LAST LIMIT 10"
)


def province_user_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct users per province of the cleaned records."""
    return users.province_user_counts(users.clean_users(load_records(spark, base_dir), AS_OF))


PROVINCE_USER_COUNTS_SQL = (
    f"SELECT {M.PROVINCE} AS province, count(*) AS n_rows, count(DISTINCT id) AS n_users "
    "FROM user_records GROUP BY 1"
)


def profile_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketched 20/50/80th percentiles of income, credit score and reg_days."""
    clean = users.clean_users(load_records(spark, base_dir), AS_OF)
    return approx_quantile_table(clean, ["income", "credit_score", "reg_days"], [0.2, 0.5, 0.8])


def user_profile_analysis_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profiling job end to end; returns the segment rows.

    Every table goes to a fresh run folder: the quality report and the
    cleaned users are written side by side; the segment is selected from the written cleaned table with
    sketched thresholds and written too; the three chart tables are computed
    from the written segment, side by side.
    """
    records = load_records(spark, base_dir)
    run = run_dir(spark, "user_profile_analysis")
    ensure_checkpoint_dir(spark)
    tables = run_together(
        {
            "quality_report": lambda: write_table(
                quality.quality_report(records), f"{run}/quality_report"
            ),
            "clean_users": lambda: write_table(
                users.clean_users(records, AS_OF), f"{run}/clean_users"
            ),
        }
    )
    segment = write_table(users.high_value_users(tables["clean_users"]), f"{run}/segment")
    run_together(
        {
            name: (lambda name=name, make=make: write_table(make(segment), f"{run}/{name}"))
            for name, make in [
                ("segment_scatter", users.segment_scatter),
                ("segment_histograms", users.segment_histograms),
                ("top_provinces", users.top_provinces),
            ]
        }
    )
    return segment


# ---------------------------------------------------------------- profiles


def latest_user_profiles_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Current profile per user, merged into the profile table in ``folder``.

    Without a folder the job starts a new table.
    """
    records = load_records(spark, base_dir)
    folder = folder or f"{run_dir(spark, 'latest_user_profiles')}/profiles"
    return public_profiles(merge_into(spark, folder, lambda table: merge_profiles(table, records)))


_PROFILE_FIELDS = [
    "user_name",
    "email",
    "gender",
    "age",
    "income",
    "credit_score",
    "is_active",
    "registration_date",
    "chinese_address",
]

LATEST_USER_PROFILES_SQL = (
    "SELECT id, s.t AS last_timestamp, "
    + ", ".join(f"s.{c} AS {c}" for c in _PROFILE_FIELDS)
    + ", n_records FROM (SELECT id, arg_max({'t': timestamp, "
    + ", ".join(f"'{c}': {c}" for c in _PROFILE_FIELDS)
    + "}, k) AS s, count(*) AS n_records FROM (SELECT *, "
    "(coalesce(epoch_us(timestamp), -9223372036854775807), purchase_history IS NOT NULL, purchase_history, "
    + ", ".join(f"{c} IS NOT NULL, {c}" for c in _PROFILE_FIELDS)
    + ") AS k FROM user_records) GROUP BY id)"
)


def profile_history_job(
    spark: SparkSession, base_dir: str, folder: str | None = None
) -> DataFrame:
    """Versioned profile history, merged into the history table in ``folder``.

    The folder also keeps the records merged so far.  They are added after the
    history is written, so a run that failed in between can be repeated.
    Without a folder the job writes a new history alone.
    """
    records = load_records(spark, base_dir)
    if folder is None:
        return write_table(profile_history(records), f"{run_dir(spark, 'profile_history')}/history")
    kept = f"{folder}/records"
    paths = [f"{kept}/v={n}" for n in versions(spark, kept)]
    earlier = spark.read.parquet(*paths) if paths else None
    history = merge_into(
        spark, f"{folder}/history", lambda table: merge_history(table, earlier, records)
    )
    records.write.parquet(next_version(spark, kept))
    return history


def _history_sql() -> str:
    cols = _PROFILE_FIELDS
    prof = "{" + ", ".join(f"'{c}': {c}" for c in cols) + "}"
    order = "timestamp, purchase_history NULLS FIRST, " + ", ".join(f"{c} NULLS FIRST" for c in cols)
    return (
        "WITH r AS (SELECT id, timestamp, purchase_history, " + ", ".join(cols) + ", count(*) AS copies "
        "FROM user_records WHERE timestamp IS NOT NULL GROUP BY ALL), "
        f"o AS (SELECT *, {prof} AS prof, lag({prof}) OVER w AS prev, "
        "sum(copies) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - copies AS start, "
        f"sum(copies) OVER (PARTITION BY id) AS total FROM r WINDOW w AS (PARTITION BY id ORDER BY {order})), "
        "c AS (SELECT * FROM o WHERE prev IS NULL OR prev IS DISTINCT FROM prof) "
        "SELECT id, timestamp AS valid_from, lead(timestamp) OVER v AS valid_to, "
        + ", ".join(cols)
        + ", CAST(coalesce(lead(start) OVER v, total) - start AS BIGINT) AS n_records "
        "FROM c WINDOW v AS (PARTITION BY id ORDER BY start)"
    )


PROFILE_HISTORY_SQL = _history_sql()


def user_kmeans_segments_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five k-means clusters of current profiles on standardised features."""
    profiles = latest_user_profiles(load_records(spark, base_dir))
    feats = users.clean_users(
        profiles.withColumn("purchase_history", F.lit(None).cast("string")), AS_OF
    ).where(
        (F.col("income") > 0) & F.col("credit_score").isNotNull() & F.col("reg_days").isNotNull()
    )
    return kmeans_segments(feats, "id", ["income", "credit_score", "reg_days"], k=5)
