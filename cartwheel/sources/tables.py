"""Declared schemas and schema-checked Parquet readers.

Every reader checks the footer schema against the declared one before any job
runs, so a missing or retyped column fails fast instead of silently reading
NULLs.  Only the declared columns are selected, which lets the Parquet scan
prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

USER_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("income", T.DoubleType()),
        T.StructField("credit_score", T.IntegerType()),
        T.StructField("is_active", T.StringType()),
        T.StructField("registration_date", T.StringType()),
        T.StructField("chinese_address", T.StringType()),
        T.StructField("purchase_history", T.StringType()),
    ]
)

# Profile fields of a user record: everything but the key, time and purchase.
PROFILE_COLUMNS = [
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

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("exported_at", T.TimestampType()),
        T.StructField("products", T.ArrayType(PRODUCT_SCHEMA)),
    ]
)

CATEGORY_MAP_SCHEMA = T.StructType(
    [
        T.StructField("leaf_category", T.StringType()),
        T.StructField("main_category", T.StringType()),
    ]
)


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _strip_nullability(dt: T.DataType) -> T.DataType:
    """The type with every nullability flag set, for shape-only comparison."""
    if isinstance(dt, T.StructType):
        return T.StructType(
            [T.StructField(f.name, _strip_nullability(f.dataType), True) for f in dt.fields]
        )
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_strip_nullability(dt.elementType), True)
    if isinstance(dt, T.MapType):
        return T.MapType(
            _strip_nullability(dt.keyType), _strip_nullability(dt.valueType), True
        )
    return dt


def check_schema(actual: T.StructType, declared: T.StructType, what: str) -> None:
    """Raise ``ValueError`` when a declared column is missing or of another type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name!r}")
        elif _strip_nullability(have[field.name]) != _strip_nullability(field.dataType):
            problems.append(
                f"column {field.name!r} is {have[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise ValueError(f"{what}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet at ``path`` (a file, folder or glob) under a declared schema."""
    df = spark.read.parquet(path)
    check_schema(df.schema, schema, what)
    return df.select(*[f.name for f in schema.fields])


def read_user_records(spark: SparkSession, path: str) -> DataFrame:
    """All user-record files at ``path`` as one table of the declared columns."""
    return read_table(spark, path, USER_RECORDS_SCHEMA, "user_records")


def read_catalog_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw catalog lines; fails when ``products`` is not an array of products."""
    return read_table(spark, path, CATALOG_SCHEMA, "product_catalog")


def scan_parquet(spark: SparkSession, path_glob: str) -> DataFrame:
    """All Parquet files matching ``path_glob`` as one table, schema from the footers."""
    return spark.read.parquet(path_glob)


def read_catalog_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Catalog lines from JSON files, ready for every job that takes the catalog.

    Lines that carry only ``products`` have a NULL batch and export time.

    By default each line holds one JSON object; ``multi_line`` reads files
    holding pretty-printed objects.  Malformed input fails the read instead
    of silently giving no products (read line by line, a pretty-printed file
    would otherwise yield only empty rows).
    """
    return (
        spark.read.schema(CATALOG_SCHEMA)
        .option("multiLine", "true" if multi_line else "false")
        .option("mode", "FAILFAST")
        .json(path)
    )


def read_category_map(spark: SparkSession, path: str) -> DataFrame:
    """The leaf-to-main category table."""
    return read_table(spark, path, CATEGORY_MAP_SCHEMA, "category_map")
