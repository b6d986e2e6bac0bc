"""Physical plans: native expressions, pruned scans, broadcast dimensions."""

from __future__ import annotations

from cartwheel.plans.inputs import load_catalog, load_category_map, load_records
from cartwheel.plans.purchases import flatten_purchases


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_facts_plan_has_no_python_and_broadcasts_the_catalog(spark, small_dir):
    facts = flatten_purchases(
        load_records(spark, small_dir), load_catalog(spark, small_dir), load_category_map(spark, small_dir)
    )
    plan = _plan(facts)
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert plan.count("from_json") == 1


def test_narrow_query_reads_only_its_columns(spark, small_dir):
    from cartwheel.plans.purchases import daily_active_buyers

    plan = _plan(daily_active_buyers(load_records(spark, small_dir)))
    assert "ReadSchema: struct<id:bigint,timestamp:timestamp>" in plan


def test_each_job_parses_a_record_once(spark, small_dir):
    from cartwheel.plans import ingest, mining, purchases

    records = load_records(spark, small_dir)
    plans = [
        mining.product_baskets(records),
        mining.record_category_baskets(records),
        ingest.classify_records(records),
        purchases.record_items(records),
    ]
    assert [_plan(df).count("from_json") for df in plans] == [1] * len(plans)


def test_basket_audit_flattens_once(spark, small_dir):
    from cartwheel.plans.inputs import load_facts
    from cartwheel.plans.purchases import audit_basket_inputs

    assert _plan(audit_basket_inputs(load_facts(spark, small_dir))).count("from_json") == 1


def test_catalog_from_json_gives_the_same_facts(spark, small_dir, scratch_dir):
    from cartwheel.sources.tables import read_catalog_json
    from tests.conftest import as_bag

    records, leaves = load_records(spark, small_dir), load_category_map(spark, small_dir)
    catalog = load_catalog(spark, small_dir)
    catalog.select("products").write.option("ignoreNullFields", "false").json(f"{scratch_dir}/catalog")
    again = read_catalog_json(spark, f"{scratch_dir}/catalog")
    facts = [flatten_purchases(records, c, leaves).collect() for c in (catalog, again)]
    assert as_bag(facts[0]) == as_bag(facts[1])
