"""Ingestion of raw user-record files into accepted and quarantined tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.purchase import with_purchase
from cartwheel.plans.inputs import USER_RECORDS
from cartwheel.session import run_dir
from cartwheel.sources.tables import USER_RECORDS_SCHEMA, read_user_records, table_path

RECORD_COLUMNS = [f.name for f in USER_RECORDS_SCHEMA.fields]
ACCEPTED_COLUMNS = [c for c in RECORD_COLUMNS if c != "purchase_history"] + [
    "average_price",
    "purchase_frequency",
    "category",
    "item_ids",
]
OUTCOME = "_outcome"


def classify_records(records: DataFrame) -> DataFrame:
    """Records with their parsed purchase fields and a rejection reason.

    ``reason`` is 'null', 'empty' or 'malformed' for a purchase text that is
    NULL, '' or not one JSON object, and NULL for an accepted record.
    """
    text, p = F.col("purchase_history"), F.col("_p")
    reason = (
        F.when(text.isNull(), F.lit("null"))
        .when(text == "", F.lit("empty"))
        .when(p.isNull(), F.lit("malformed"))
    )
    return with_purchase(records, *RECORD_COLUMNS).select(
        *RECORD_COLUMNS,
        p["average_price"].alias("average_price"),
        p["purchase_frequency"].alias("purchase_frequency"),
        p["category"].alias("category"),
        F.transform(p["items"], lambda x: x["id"]).alias("item_ids"),
        reason.alias("reason"),
    ).withColumn(OUTCOME, F.when(F.col("reason").isNull(), "accepted").otherwise("rejected"))


def ingest_records(records: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse once and write accepted and quarantined rows in one pass.

    The output is one Parquet dataset partitioned by outcome: the
    ``_outcome=accepted`` folder is the records table and
    ``_outcome=rejected`` the quarantine.  ``out_dir`` must not exist yet.
    Returns both tables read back.
    """
    spark = records.sparkSession
    classified = classify_records(records)
    classified.write.partitionBy(OUTCOME).parquet(out_dir)
    schema = classified.drop(OUTCOME).schema

    def part(outcome: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(f"{out_dir}/{OUTCOME}={outcome}")
        except AnalysisException:
            # No row had this outcome, so the writer made no folder for it.
            return spark.createDataFrame([], schema)

    return part("accepted").select(*ACCEPTED_COLUMNS), part("rejected").select(*RECORD_COLUMNS, "reason")


def ingest_user_records_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the user records; returns the accepted rows.

    The declared schema is checked before anything is written.
    """
    records = read_user_records(spark, table_path(base_dir, USER_RECORDS))
    accepted, _ = ingest_records(records, f"{run_dir(spark, 'ingest_user_records')}/records")
    return accepted


def _ingest_sql() -> str:
    from cartwheel.plans import sql_macros as M

    keep = ", ".join(c for c in RECORD_COLUMNS if c != "purchase_history")
    return (
        f"SELECT {keep}, {M.json_double('j', '$.average_price')} AS average_price, "
        f"{M.json_int('j', '$.purchase_frequency', 'INTEGER')} AS purchase_frequency, "
        f"{M.json_text('j', '$.category')} AS category, "
        "CASE WHEN json_type(j, '$.items') = 'ARRAY' THEN "
        f"list_transform(CAST(json_extract(j, '$.items') AS JSON[]), lambda e: {M.json_int('e', '$.id')}) END AS item_ids "
        f"FROM {M.PARSED_RECORDS} WHERE j IS NOT NULL"
    )


INGEST_USER_RECORDS_SQL = _ingest_sql()
