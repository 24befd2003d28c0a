"""Views kept by the catalog give the rows of the transforms of the same names, from any session."""

from __future__ import annotations

import uuid

import pytest

from clinicflow.operators import curated, reports
from clinicflow.plans import sql_views
from clinicflow.sources.tables import read_sources
from conftest import assert_same_bag, data_root, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, spark):
    database = f"views_{uuid.uuid4().hex[:12]}"
    sources = read_sources(spark, f"{data_root()}/{request.param}")
    sql_views.store_tables(sources, database)
    sql_views.define_views(spark, database)
    sql_views.define_views(spark, database)  # again: replaces
    return sources, sql_views.session_in(spark, database)


def test_there_are_twenty_one():
    assert len(sql_views.VIEWS) == 21


@pytest.mark.parametrize("name", sql_views.VIEWS)
def test_view_equals_transform(stored, name):
    sources, session = stored
    build = getattr(curated, name, None) or getattr(reports, name)
    expected, found = build(sources), session.table(name)
    assert [(f.name, f.dataType) for f in found.schema] == [(f.name, f.dataType) for f in expected.schema]
    assert_same_bag(rows_of_spark(found), rows_of_spark(expected))


def test_views_show_tables_as_they_are_now(stored):
    _, session = stored
    before = session.table("total_billed").filter("PatientID = -5").count()
    session.sql("INSERT INTO billing VALUES (-1, -5, -1, 12.50, DATE '2024-01-01')")
    assert (before, session.table("total_billed").filter("PatientID = -5").count()) == (0, 1)
    counts = {r.ViewName: r.RowCount for r in sql_views.count_view_rows(session, ["total_billed"]).collect()}
    assert counts == {"total_billed": session.table("total_billed").count()}
