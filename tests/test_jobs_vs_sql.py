"""Every job with a reference SQL statement returns exactly the same bag of rows as
that statement run by DuckDB over the same stored tables (small scale and the
odd-rows copy with NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import inspect
import os

import pytest

from mobiflux.plans import jobs, steps
from tests.conftest import as_bag, duck_over

JOB_SQL = {
    (module.__name__, name): getattr(module, f"{name.upper()}_SQL")
    for module in (jobs, steps)
    for name, fn in inspect.getmembers(module, inspect.isfunction)
    if fn.__module__ == module.__name__ and hasattr(module, f"{name.upper()}_SQL")
}
MODULES = {jobs.__name__: jobs, steps.__name__: steps}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck_over(folder)


def test_every_job_with_sql_is_covered():
    assert len(JOB_SQL) >= 75
    assert (jobs.__name__, "movement_daily_probabilities") in JOB_SQL


@pytest.mark.parametrize("key", sorted(JOB_SQL), ids=lambda k: k[1])
def test_job_matches_sql(spark, folder, con, key, scratch):
    module, name = key
    fn = getattr(MODULES[module], name)
    kwargs = {"warehouse_root": os.path.join(scratch, "wh")} if "warehouse_root" in inspect.signature(fn).parameters else {}
    df = fn(spark, folder, **kwargs)
    res = con.execute(JOB_SQL[key])
    assert df.columns == [d[0] for d in res.description]
    assert as_bag(tuple(r) for r in df.collect()) == as_bag(res.fetchall())
