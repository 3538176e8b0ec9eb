"""Every question that carries SQL gives the same rows as that SQL run in DuckDB."""

import importlib
import inspect

import pytest

from compare import assert_same

PLAN_MODULES = ["monthly", "recipients", "blocks", "contracts", "quality", "addresses",
                "deliveries", "receipts"]


def _cases():
    out = []
    for name in PLAN_MODULES:
        try:
            mod = importlib.import_module(f"ledgerlens.plans.{name}")
        except ModuleNotFoundError:
            continue
        for fname, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{fname.upper()}_SQL", None)
            if sql is not None and fn.__module__ == mod.__name__:
                out.append(pytest.param(fn, sql, id=fname))
    return out


@pytest.mark.parametrize("fn,sql", _cases())
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_query_matches_sql(spark, fn, sql, sf):
    import os
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(fn(spark, root), root, sql)
