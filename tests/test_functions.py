"""Column functions on dirty input (ANSI mode stays on)."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from cartwheel.functions import (
    extract_number,
    hash_unit,
    parse_date,
    parse_purchase,
    payment_label,
    refund_label,
)
from cartwheel.functions.labels import PAYMENT_METHODS
from cartwheel.functions.purchase import is_json_object


def _one(spark, values, expr, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_date(spark):
    values = ["2021-03-05", " 2021-03-05 ", "2021-3-5", "2021", "2021-03", "2021-02-30",
              "2021/03/05", "2021年3月5日", "2021-03-05 08:15:00", "2021-03-05T1", "", None,
              "unknown", "12021-01-01", "+2021-01-01"]
    got = _one(spark, values, parse_date("s").cast("string"))
    assert got == ["2021-03-05", "2021-03-05", "2021-03-05", "2021-01-01", "2021-03-01", None,
                   None, None, "2021-03-05", "2021-03-05", None, None, None, None, None]


def test_extract_number(spark):
    values = ['{"average_price":12.75}', '{"average_price": 40}', '{"average_price":"7"}', None,
              '{bad "average_price":99', '{"x":1}']
    assert _one(spark, values, extract_number("s")) == [12.0, None, None, None, 99.0, None]


def test_parse_purchase_fields(spark):
    values = ['{"average_price":"456","purchase_frequency":10,"category":"\\u98df\\u54c1","items":[{"id":"5"},{"id":7},{}]}',
              '{"average_price":7', "", "{}", '{"average_price":12}', "{'average_price': 3}"]
    rows = _one(spark, values, parse_purchase("s"))
    assert rows[0]["average_price"] is None and rows[0]["purchase_frequency"] == 10
    assert rows[0]["category"] == "食品"
    assert [x["id"] for x in rows[0]["items"]] == [None, 7, None]
    assert rows[1] is None and rows[4]["average_price"] == 12.0
    assert rows[5] is None
    assert _one(spark, values, is_json_object("s")) == [True, False, False, True, True, False]


def test_parse_purchase_wants_one_object(spark):
    bad = ['{"average_price":1} junk', "{}{}", "{},{}", "[{}]", "7", "null", '"x"', "{}]"]
    assert _one(spark, bad, parse_purchase("s")) == [None] * len(bad)
    values = ['{"category":7}', '{"items":[{"id":1},5,null,{"id":2.5}]}', '{"items":5,"category":"a"}', " {} "]
    rows = _one(spark, values, parse_purchase("s"))
    assert rows[0]["category"] is None
    assert [x["id"] for x in rows[1]["items"]] == [1, None, None, None]
    assert rows[2]["items"] is None and rows[2]["category"] == "a"
    assert rows[3] is not None


def test_leaf_listed_twice_keeps_one_row(spark):
    from cartwheel.functions import map_taxonomy

    leaves = spark.createDataFrame([("x", "B"), ("x", "A"), (None, "C")], "leaf_category string, main_category string")
    df = spark.createDataFrame([("x",), ("y",), (None,)], "category string")
    assert sorted(map_taxonomy(df, leaves).collect(), key=str) == sorted(
        [("x", "A"), ("y", "其他"), (None, "其他")], key=str
    )


def test_labels_match_md5(spark):
    df = spark.createDataFrame([(5, None, 0), (1000000007, None, 3)], "id long, ts timestamp, pos int")
    got = [r[0] for r in df.select(hash_unit(42, "payment_method", "id", "ts", "pos")).collect()]
    for (key, pos), h in zip([(5, 0), (1000000007, 3)], got):
        text = f"42|payment_method|{key}|null|{pos}".encode()
        assert h == int(hashlib.md5(text).hexdigest()[:8], 16) / 2**32


def test_label_shares(spark):
    df = spark.range(20000).select(F.col("id"), F.lit(None).cast("timestamp").alias("ts"), F.lit(0).alias("pos"))
    pay = df.groupBy(payment_label("id", "ts", "pos").alias("m")).count().collect()
    assert {r.m for r in pay} == set(PAYMENT_METHODS)
    assert all(abs(r["count"] / 20000 - 0.2) < 0.02 for r in pay)
    st = {r.s: r["count"] for r in df.groupBy(refund_label("id", "ts", "pos").alias("s")).count().collect()}
    assert abs(st["已退款"] / 20000 - 0.1) < 0.015 and abs(st["未退款"] / 20000 - 0.8) < 0.02
    again = df.repartition(7).select("id", payment_label("id", "ts", "pos").alias("m"))
    first = dict(df.select("id", payment_label("id", "ts", "pos").alias("m")).collect())
    assert dict(again.collect()) == first


def test_catalog_json_round_trip(spark, scratch_dir):
    from cartwheel.sources.tables import CATALOG_SCHEMA, read_catalog_json

    # Made-up catalog lines, one with a NULL product list and one empty.
    lines = spark.createDataFrame(
        [(1, None, [(7, "耳机", 5000.0), (8, None, None)]), (2, None, None), (3, None, [])],
        CATALOG_SCHEMA,
    ).select("products")
    lines.write.option("ignoreNullFields", "false").json(f"{scratch_dir}/catalog")
    back = read_catalog_json(spark, f"{scratch_dir}/catalog")
    got = sorted(
        (tuple(tuple(p) for p in r.products) if r.products is not None else None)
        for r in back.collect()
        if r.products
    )
    assert got == [((7, "耳机", 5000.0), (8, None, None))]


def test_catalog_json_pretty_printed_needs_multi_line(spark, scratch_dir):
    import pytest
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    from cartwheel.sources.tables import read_catalog_json

    path = f"{scratch_dir}/pretty.json"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('{\n  "products": [\n    {"id": 1, "category": "上衣", "price": 200.0}\n  ]\n}\n')
    rows = read_catalog_json(spark, path, multi_line=True).collect()
    assert [p.id for p in rows[0].products] == [1]
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_catalog_json(spark, path).collect()


def test_calendar_parts(spark):
    from cartwheel.functions import calendar_parts

    df = spark.createDataFrame([("2024-03-03",), (None,)], "s string")
    got = [r[0] for r in df.select(calendar_parts(F.col("s").cast("date"))).collect()]
    assert tuple(got[0]) == (3, 1, 1)
    assert tuple(got[1]) == (None, None, None)


def test_generic_labels_match_item_labels(spark):
    from cartwheel.functions.labels import (
        PAYMENT_METHODS,
        REFUND_STATES,
        assign_uniform_label,
        assign_weighted_label,
    )

    df = spark.createDataFrame(
        [(1, None, 0), (1000000007, None, 2), (42, None, 7)], "id long, timestamp timestamp, item_pos int"
    ).withColumn("timestamp", F.to_timestamp(F.lit("2024-05-01 10:00:00")))
    keys = ["id", "timestamp", "item_pos"]
    a = assign_uniform_label(df, "payment_method", PAYMENT_METHODS, keys)
    a = assign_weighted_label(a, "purchase_status", REFUND_STATES, keys)
    b = df.select(
        "*",
        payment_label("id", "timestamp", "item_pos").alias("p"),
        refund_label("id", "timestamp", "item_pos").alias("s"),
    )
    left = sorted((r.id, r.payment_method, r.purchase_status) for r in a.collect())
    right = sorted((r.id, r.p, r.s) for r in b.collect())
    assert left == right
