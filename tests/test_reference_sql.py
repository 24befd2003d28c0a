"""Each query with reference SQL equals that SQL run by DuckDB on the same Parquet tables.

Runs on sf0.01 and on the odd copy (NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from clinicflow.operators import (
    analytics,
    approx,
    billing,
    curated,
    pairs,
    patients,
    prescribing,
    quality,
    reports,
    visits,
)
from clinicflow.plans import queries as runs
from clinicflow.sources.tables import read_sources
from clinicflow.streaming import jobs as streams
from conftest import assert_same_bag, data_root, rows_of_duck, rows_of_spark

MODULES = [curated, analytics, reports, quality, billing, visits, patients, approx, pairs, prescribing, runs, streams]


def reference_pairs():
    """(name, runner, sql): the runnable query, or else the module's transform over `Sources`."""
    found = []
    for module in MODULES:
        for const in dir(module):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[: -len("_SQL")].lower()
                if hasattr(runs, name):
                    found.append((name, getattr(runs, name), getattr(module, const)))
                elif hasattr(module, name):
                    transform = getattr(module, name)
                    found.append((name, lambda spark, root, f=transform: f(read_sources(spark, root)), getattr(module, const)))
    return sorted(found, key=lambda p: p[0])


PAIRS = reference_pairs()


def test_reference_sql_covers_most_queries():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,runner,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_query_equals_reference_sql(spark, duck, folder, name, runner, sql):
    root = f"{data_root()}/{folder}"
    actual = rows_of_spark(runner(spark, root))
    expected = rows_of_duck(duck(root), sql)
    assert_same_bag(actual, expected)
