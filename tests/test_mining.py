"""Rules and sequential patterns against hand counts and brute force."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.operators.rules import association_rules, frequent_itemsets
from cartwheel.operators.sequences import frequent_sequences, needed_steps
from cartwheel.plans import mining
from cartwheel.plans import purchases as P
from cartwheel.sources.tables import CATALOG_SCHEMA, CATEGORY_MAP_SCHEMA, USER_RECORDS_SCHEMA

E, C, Fd, O = "电子产品", "服装", "食品", "其他"


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)


# Made-up purchases: (id, day, JSON category, item ids or None for malformed
# text, payment method, refund status).
PURCHASES = [
    (1, "2024-01-07", E, [1, 3], "Alipay", "已退款"),
    (1, "2024-04-01", C, [3], "cash", "未退款"),
    (2, "2024-01-08", E, [2], "Alipay", "部分退款"),
    (2, "2024-07-01", C, [3, 99], "cash", "已退款"),
    (3, "2024-10-01", Fd, [4, 5], "WeChat", "部分退款"),
    (4, "2024-10-02", Fd, [], "cash", "未退款"),
    (5, "2024-10-03", None, None, "cash", "未退款"),
]


@pytest.fixture()
def tables(spark):
    rows = []
    for uid, day, cat, items, _, _ in PURCHASES:
        if items is None:
            text = '{"category": "x", "items": [{"id": 1'
        else:
            body = ",".join(f'{{"id":{i}}}' for i in items)
            text = f'{{"category":"{cat}","items":[{body}]}}'
        rows.append((uid, _ts(day), "u", "e", "男", 30, 1.0, 700, "true", "2020-01-01", "addr", text))
    records = spark.createDataFrame(rows, USER_RECORDS_SCHEMA)
    products = [(1, "智能手机", 6000.0), (2, "耳机", 5000.0), (3, "上衣", 200.0), (4, "零食", 10.0), (5, "未知", 7000.0)]
    catalog = spark.createDataFrame([(1, _ts("2025-01-01"), products)], CATALOG_SCHEMA)
    taxonomy = spark.createDataFrame(
        [("智能手机", E), ("耳机", E), ("上衣", C), ("零食", Fd)], CATEGORY_MAP_SCHEMA
    )
    labels = {_ts(day): (pay, st) for _, day, _, _, pay, st in PURCHASES}
    facts = P.flatten_purchases(records, catalog, taxonomy)
    pay = F.create_map(*[x for t, (p, _) in labels.items() for x in (F.lit(t.isoformat()[:10]), F.lit(p))])
    st = F.create_map(*[x for t, (_, s) in labels.items() for x in (F.lit(t.isoformat()[:10]), F.lit(s))])
    day = F.col("purchase_date").cast("string")
    facts = facts.withColumn("payment_method", pay[day]).withColumn("purchase_status", st[day])
    return records, facts


def _rules(df):
    return {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support) for r in df.collect()}


def test_flatten_rows(tables):
    _, facts = tables
    rows = facts.collect()
    assert len(rows) == 8
    assert {r.id for r in rows} == {1, 2, 3}
    other = {r.item_id for r in rows if r.main_category == O}
    assert other == {5, 99}


def test_category_rules(tables):
    records, _ = tables
    got = _rules(mining.category_rules(records))
    assert got.keys() == {((E,), (C,)), ((C,), (E,))}
    for conf, lift, sup in got.values():
        assert conf == 1.0 and lift == pytest.approx(1.5) and sup == pytest.approx(2 / 3)


def test_payment_category_rules(tables):
    _, facts = tables
    got = _rules(mining.payment_category_rules(facts))
    assert got.keys() == {((E,), (C,)), ((Fd,), (O,))}
    assert all(v[0] == 1.0 and v[1] == pytest.approx(1.5) for v in got.values())


def test_high_value_payments_excludes_5000(tables):
    _, facts = tables
    got = {r.payment_method: r.n for r in P.high_value_payments(facts).collect()}
    assert got == {"Alipay": 1, "WeChat": 1}


def test_seasonality(tables):
    _, facts = tables
    got = {(r.quarter, r.main_category): r.n for r in P.seasonality(facts).collect()}
    assert got == {(1, E): 2, (1, C): 1, (2, C): 1, (3, C): 1, (3, O): 1, (4, Fd): 1, (4, O): 1}


def test_purchase_sequences(tables):
    _, facts = tables
    got = {tuple(s[0] for s in r.sequence): r.freq for r in mining.purchase_sequences(facts).collect()}
    assert got == {
        (E,): 2, (C,): 2, (O,): 2, (E, C): 2, (Fd,): 1, (C, C): 1, (C, O): 1,
        (E, O): 1, (Fd, O): 1, (E, C, C): 1, (E, C, O): 1,
    }


def test_refund_rules(tables):
    _, facts = tables
    got = _rules(mining.refund_rules(facts))
    assert len(got) == 11
    conf, lift, sup = got[((O,), (C,))]
    assert conf == 0.5 and lift == pytest.approx(0.75) and sup == pytest.approx(1 / 3)


# ------------------------------------------------------------- brute force


def _brute_rules(baskets, min_support, min_conf):
    n = len(baskets)
    need = math.ceil(min_support * n)
    items = sorted({i for b in baskets for i in b})
    freq = {}
    for k in range(1, len(items) + 1):
        for s in itertools.combinations(items, k):
            f = sum(1 for b in baskets if set(s) <= b)
            if f >= need:
                freq[s] = f
    rules = {}
    for s, f in freq.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(i for i in s if i != y)
            conf = f / freq[x]
            if conf >= min_conf:
                rules[(x, (y,))] = (conf, conf / (freq[(y,)] / n), f / n)
    return freq, rules


def test_rules_equal_brute_force(spark):
    rng = random.Random(7)
    alphabet = list("abcdefg")
    baskets = [set(rng.sample(alphabet, rng.randint(0, 5))) for _ in range(300)]
    df = spark.createDataFrame([(sorted(b),) for b in baskets], "items array<string>")
    freq, rules = _brute_rules(baskets, 0.07, 0.6)
    got = _rules(association_rules(df, "items", 0.07, 0.6))
    assert got.keys() == rules.keys()
    for k, v in rules.items():
        assert got[k] == pytest.approx(v)
    sets = {tuple(r.items): r.freq for r in frequent_itemsets(df, "items", 0.07).collect()}
    assert sets == freq


def _contains(seq, pat):
    it = iter(seq)
    return all(any(x == p for x in it) for p in pat)


def _brute_sequences(seqs, min_support, max_len):
    n = len(seqs)
    need = math.ceil(min_support * n)
    items = sorted({x for s in seqs.values() for x in s})
    out = {}
    for k in range(1, max_len + 1):
        for pat in itertools.product(items, repeat=k):
            f = sum(1 for s in seqs.values() if _contains(s, pat))
            if f >= need:
                out[pat] = f
    return out


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_sequences_equal_brute_force_with_a_heavy_key(spark, parts):
    rng = random.Random(parts)
    alphabet = ["x", "y", "z", "w"]
    rows, seqs = [], {}
    for key in range(40):
        length = 400 if key == 0 else rng.randint(1, 6)
        seq = [rng.choice(alphabet) for _ in range(length)]
        if key == 1:
            seq = ["x"] * 9  # a long run of one item
        seqs[key] = seq
        rows += [(key, pos, item) for pos, item in enumerate(seq)]
    df = spark.createDataFrame(rows, "k long, pos int, item string")
    got = frequent_sequences(df, "k", [F.col("pos")], "item", 0.1, 3, num_partitions=parts)
    got = {tuple(s[0] for s in r.sequence): r.freq for r in got.collect()}
    assert got == _brute_sequences(seqs, 0.1, 3)


def test_sequences_of_many_items_equal_brute_force(spark):
    rng = random.Random(30)
    alphabet = [f"i{n:02d}" for n in range(30)]
    seqs = {key: rng.choices(alphabet, range(1, 31), k=rng.randint(1, 25)) for key in range(30)}
    seqs[7] = rng.choices(alphabet, k=3000)  # one user with most of all rows
    rows = [(str(key), pos, item) for key, seq in seqs.items() for pos, item in enumerate(seq)]
    df = spark.createDataFrame(rows, "k string, pos int, item string")
    got = frequent_sequences(df, "k", [F.col("pos")], "item", 0.1, 3, num_partitions=5)
    got = {tuple(s[0] for s in r.sequence): r.freq for r in got.collect()}
    assert got == _brute_sequences(seqs, 0.1, 3)


def test_shortened_sequences_hold_the_same_patterns():
    rng = random.Random(3)
    for _ in range(50):
        seqs = [[rng.randrange(4) for _ in range(rng.randint(1, 40))] for _ in range(3)]
        owner = np.repeat(np.arange(3), [len(s) for s in seqs])
        codes = np.concatenate(seqs)
        used = needed_steps(owner, codes, 3)
        for n, seq in enumerate(seqs):
            short = codes[used & (owner == n)].tolist()
            for pattern in itertools.product(range(4), repeat=3):
                assert _contains(short, pattern) == _contains(seq, pattern)


def test_recommendations_equal_rule_matching(spark):
    from cartwheel.operators.rules import fit_fpgrowth, recommend

    rng = random.Random(11)
    alphabet = list("abcdef")
    baskets = [(i, sorted(set(rng.sample(alphabet, rng.randint(1, 4))))) for i in range(200)]
    df = spark.createDataFrame(baskets, "id long, items array<string>")
    model = fit_fpgrowth(df, "items", 0.1, 0.5)
    rules = [(set(r.antecedent), r.consequent[0]) for r in model.associationRules.collect()]
    got = {r.id: r.recommended for r in recommend(model, df).collect()}
    for i, items in baskets:
        want = sorted({y for x, y in rules if x <= set(items)} - set(items))
        assert got[i] == want
