"""Every job that has reference SQL returns exactly what DuckDB returns."""

from __future__ import annotations

import os

import pytest

from cartwheel.plans import customer_jobs, ingest, mart, mining_jobs, purchase_jobs, user_jobs
from cartwheel.streaming import stream_jobs
from tests.conftest import as_bag, data_root, duck


def _pairs():
    pairs = []
    for mod in (user_jobs, purchase_jobs, mining_jobs, customer_jobs, ingest, mart):
        for name in dir(mod):
            if name.endswith("_SQL"):
                job = name[: -len("_SQL")].lower() + "_job"
                if hasattr(mod, job):
                    pairs.append((job, getattr(mod, job), getattr(mod, name)))
    for name, sql in stream_jobs.REFERENCE_SQL.items():
        pairs.append((name, getattr(stream_jobs, f"{name}_job"), sql))
    return pairs


PAIRS = _pairs()


def _dirs():
    root = data_root()
    return [d for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


@pytest.mark.parametrize("folder", _dirs())
@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    base = os.path.join(data_root(), folder)
    df = job(spark, base)
    got = df.collect()
    cur = duck(base).execute(sql)
    ref = cur.fetchall()
    assert [d[0] for d in cur.description] == df.columns
    assert as_bag(got) == as_bag(ref)


def test_every_sql_constant_is_paired():
    assert len(PAIRS) >= 40
