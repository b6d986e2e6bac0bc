"""Customer data in a form that can be given to others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.operators.anonymity import with_ranges
from cartwheel.plans.inputs import load_records
from cartwheel.plans.profiles import latest_user_profiles
from cartwheel.plans.users import clean_users


def anonymous_profiles(profiles: DataFrame, k: int = 10) -> DataFrame:
    """One row per user without an identifier, alike at least ``k`` - 1 others.

    Age and days since registration become ranges that at least ``k`` users of the
    same province share; income and credit score are the user's own.  Users whose
    age or registration date is unknown are left out, as are provinces with fewer
    than ``k`` users.
    """
    clean = clean_users(profiles.withColumn("purchase_history", F.lit(None).cast("string")))
    known = clean.select("province", "age", "reg_days", "income", "credit_score")
    return with_ranges(known, "province", ["age", "reg_days"], k).select(
        "province",
        "age_from",
        "age_to",
        F.col("reg_days_from").alias("reg_from"),
        F.col("reg_days_to").alias("reg_to"),
        "income",
        "credit_score",
    )


def anonymous_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current customer profiles in which nobody can be told from nine others."""
    return anonymous_profiles(latest_user_profiles(load_records(spark, base_dir)))
