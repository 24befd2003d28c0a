"""Readers and schema conformance: declared types, casing, missing columns and bad values."""

from __future__ import annotations

import tempfile

import pytest

import fixture
from clinicflow.sources.schemas import TABLES, canonical_name, canonical_schema, raw_schema
from clinicflow.sources.tables import conform, read_sources, read_table, sources_from
from conftest import data_root


def test_every_table_reads_with_its_declared_schema(spark):
    s = read_sources(spark, f"{data_root()}/sf0.001")
    for t in TABLES:
        assert s.table(t).schema == raw_schema(t)


def test_folder_layout_reads_the_same_rows(spark):
    folder = tempfile.mkdtemp(prefix="clinicflow-src-")
    original = read_table(spark, f"{data_root()}/sf0.001", "billing")
    original.write.parquet(f"{folder}/billing")
    assert read_table(spark, folder, "billing", suffix="").count() == original.count()


def test_missing_required_column_is_an_error(spark):
    raw = spark.createDataFrame([(1, "x")], "BillingID long, Note string")
    with pytest.raises(ValueError, match="billing lacks declared column PatientID"):
        conform(raw, "billing")


def test_uncastable_value_is_an_error_not_null(spark):
    # A made-up malformed date text.
    raw = spark.createDataFrame([("1", "2", "3", "1.00", "not a date")], "billingid string, patientid string, appointmentid string, amount string, billingdate string")
    with pytest.raises(Exception):
        conform(raw, "billing").collect()


def test_partitioned_jdbc_read_needs_bounds(spark):
    from clinicflow.sources.tables import jdbc_scan

    # A made-up address: the call must fail on its arguments before any connection is tried.
    with pytest.raises(ValueError, match="needs lower_bound"):
        jdbc_scan(spark, "jdbc:postgresql://example.invalid/db", "billing", {}, partition_column="billingid")


def test_conformed_tables_wrap_as_sources(spark):
    frames = {t: df.toDF(*[canonical_name(t, c) for c in df.columns]) for t, df in fixture.build(spark).items()}
    s = sources_from(frames)
    assert s.billing.schema == raw_schema("billing")
    assert conform(frames["billing"], "billing").schema == canonical_schema("billing")
