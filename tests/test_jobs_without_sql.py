"""Jobs whose answers are approximate or not stated in SQL, checked exactly.

Sketches are compared with exact answers within their stated tolerance;
clustering is checked for convergence; product rules against a small
Apriori; exports by reading them back; end-to-end jobs against their parts.
"""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartwheel.plans import mining, mining_jobs, purchase_jobs, user_jobs, users
from cartwheel.plans.inputs import load_facts, load_records
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip("missing tables")
    return path


def _positions(sorted_vals, v):
    lo = np.searchsorted(sorted_vals, v, side="left") + 1
    hi = np.searchsorted(sorted_vals, v, side="right")
    return lo, hi


def _within_rank(vals, p, v, tol=0.01):
    vals = np.sort(np.asarray(vals, dtype=float))
    n = len(vals)
    k = max(1, math.ceil(p * n))
    lo, hi = _positions(vals, v)
    return lo <= hi and (hi >= k - tol * n) and (lo <= k + tol * n)


def test_profile_quantiles_within_rank_error(spark, base):
    clean = users.clean_users(load_records(spark, base)).toPandas()
    for r in user_jobs.profile_quantiles_job(spark, base).collect():
        vals = clean[r.column_name].dropna()
        assert _within_rank(vals, r.p, r.value)


def test_sketched_segment_thresholds_within_rank_error(spark, base):
    clean = users.clean_users(load_records(spark, base))
    t = users.segment_thresholds(clean, exact=False)
    pop = clean.where("income > 0").toPandas()
    assert _within_rank(pop["income"].dropna(), 0.8, t.income)
    assert _within_rank(pop["credit_score"].dropna(), 0.8, t.credit_score)
    assert _within_rank(pop["reg_days"].dropna(), 0.2, t.reg_days)
    seg = user_jobs.high_value_users_job(spark, base).toPandas()
    assert (seg["income"] >= t.income).all() and (seg["reg_days"] <= t.reg_days).all()


def test_top_products_and_distinct_buyers(spark, base):
    from cartwheel.plans.purchases import record_items

    items = record_items(load_records(spark, base), keep=[]).where("item_id IS NOT NULL")
    counts = Counter(r.item_id for r in items.collect())
    total = sum(counts.values())
    got = {r.item_id: r.n_approx for r in purchase_jobs.approx_top_products_job(spark, base).collect()}
    for pid, n in counts.items():
        if n >= 0.01 * total:
            assert pid in got
    for pid, n in got.items():
        assert counts[pid] >= 0.009 * total and abs(n - counts[pid]) <= 0.001 * total

    facts = load_facts(spark, base)
    exact = {r.main_category: r.n for r in facts.groupBy("main_category").agg(F.countDistinct("id").alias("n")).collect()}
    approx = {r.main_category: r.n_users_approx for r in purchase_jobs.approx_distinct_buyers_job(spark, base).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.15 * exact[k] for k in exact)


def test_price_quantiles_within_rank_error(spark, base):
    facts = load_facts(spark, base).where("price IS NOT NULL").select("main_category", "price").toPandas()
    for r in purchase_jobs.approx_price_quantiles_job(spark, base).collect():
        vals = facts.loc[facts.main_category == r.main_category, "price"]
        assert _within_rank(vals, 0.5, r.p50) and _within_rank(vals, 0.9, r.p90)


def test_kmeans_assignment_is_converged(spark, base):
    got = user_jobs.user_kmeans_segments_job(spark, base).toPandas()
    assert got["cluster"].between(0, 4).all() and (got["distance"] >= 0).all()
    # Recompute the standardised features and check nearest-center + mean.
    from cartwheel.operators.clustering import standardize
    from cartwheel.plans.profiles import latest_user_profiles

    prof = latest_user_profiles(load_records(spark, base)).withColumn("purchase_history", F.lit(None).cast("string"))
    feats = users.clean_users(prof).where("income > 0 AND credit_score IS NOT NULL AND reg_days IS NOT NULL")
    z = standardize(feats.select("id", "income", "credit_score", "reg_days"), ["income", "credit_score", "reg_days"]).toPandas()
    z = z.merge(got, on="id")
    x = z[["income", "credit_score", "reg_days"]].to_numpy()
    centers = np.stack([x[z.cluster == c].mean(axis=0) for c in sorted(z.cluster.unique())])
    labels = sorted(z.cluster.unique())
    d = np.linalg.norm(x[:, None, :] - centers[None, :, :], axis=2)
    nearest = np.array(labels)[d.argmin(axis=1)]
    own = d[np.arange(len(z)), [labels.index(c) for c in z.cluster]]
    assert (np.isclose(own, d.min(axis=1), rtol=1e-6, atol=1e-9)).all()
    assert (nearest == z.cluster.to_numpy()).mean() > 0.999
    assert np.allclose(own, z.distance.to_numpy(), rtol=1e-6, atol=1e-9)


def _apriori(baskets, min_count):
    freq = {}
    level = {frozenset([i]) for b in baskets for i in b}
    while level:
        counted = {s: sum(1 for b in baskets if s <= b) for s in level}
        keep = {s: f for s, f in counted.items() if f >= min_count}
        freq.update(keep)
        items = sorted({i for s in keep for i in s})
        level = {s | {i} for s in keep for i in items if i not in s}
        level = {s for s in level if all(frozenset(t) in keep for t in itertools.combinations(s, len(s) - 1))}
    return freq


def test_product_rules_equal_apriori(spark, base):
    baskets = [frozenset(r.items) for r in mining.product_baskets(load_records(spark, base)).collect()]
    n = len(baskets)
    freq = _apriori(baskets, math.ceil(0.005 * n))
    want = {}
    for s, f in freq.items():
        for y in s:
            x = s - {y}
            if x and f / freq[x] >= 0.1:
                want[(tuple(sorted(x)), (y,))] = (f / freq[x], (f / freq[x]) / (freq[frozenset([y])] / n), f / n)
    got = {(tuple(r.antecedent), tuple(r.consequent)): (r.confidence, r.lift, r.support)
           for r in mining_jobs.product_rules_job(spark, base).collect()}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_export_reads_back_the_rules(spark, base):
    rules = {(",".join(sorted(r.antecedent)), ",".join(sorted(r.consequent))): (r.confidence, r.lift, r.support)
             for r in mining_jobs.refund_rules_job(spark, base).collect()}
    back = {(r.antecedent, r.consequent): (r.confidence, r.lift, r.support)
            for r in mining_jobs.export_refund_rules_jsonl_job(spark, base).collect()}
    assert back == rules


def test_mining_report_counts_equal_the_analyses(spark, base):
    report = {r.result: r.n for r in mining_jobs.purchase_mining_report_job(spark, base).collect()}
    assert report == {
        "payment_category_association_rules": mining_jobs.payment_category_rules_job(spark, base).count(),
        "high_value_payment_method": purchase_jobs.high_value_payments_job(spark, base).count(),
        "seasonality_analysis": purchase_jobs.seasonality_job(spark, base).count(),
        "seasonal_patterns": mining_jobs.purchase_sequences_job(spark, base).count(),
        "refund_patterns": mining_jobs.refund_rules_job(spark, base).count(),
    }


def test_profile_analysis_writes_its_parts(spark, base):
    seg = user_jobs.user_profile_analysis_job(spark, base)
    rows = seg.collect()
    # The job's tables sit beside the segment in its run folder.
    files = seg.inputFiles()
    if not files:
        pytest.skip("empty segment wrote no files")
    run = files[0].split("/segment/")[0]
    report = spark.read.parquet(f"{run}/quality_report")
    assert report.where("check = 'count'").first().n == load_records(spark, base).count()
    clean = spark.read.parquet(f"{run}/clean_users")
    assert clean.count() == load_records(spark, base).count()
    hist = spark.read.parquet(f"{run}/segment_histograms")
    if rows:
        assert hist.where("column_name = 'income'").agg(F.sum("n")).first()[0] == len(rows)
    scatter = spark.read.parquet(f"{run}/segment_scatter")
    assert scatter.agg(F.sum("n")).first()[0] == (len(rows) or None)
