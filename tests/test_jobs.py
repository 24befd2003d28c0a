"""Snapshots, warehouse, exports, refresh, typed appends, merges and quarantine: round trips and reruns."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import fixture
from clinicflow.operators import curated, quality, reports
from clinicflow.plans import jobs
from clinicflow.sources.schemas import TABLES, canonical_schema, raw_schema
from clinicflow.sources.sinks import CSV_NULL, csv_sink, read_csv, snapshot_sink
from clinicflow.sources.tables import read_sources
from conftest import assert_same_bag, data_root, rows_of_spark


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="clinicflow-jobs-")


def manifest_of(df):
    return {r.Dataset: (r.Status, r.RowCount) for r in df.collect()}


def test_extract_snapshot_round_trip_and_rerun(spark, scratch):
    src = read_sources(spark, f"{data_root()}/sf0.001")
    first = manifest_of(jobs.extract_snapshot(src, scratch))
    assert set(first) == set(TABLES)
    snap = jobs.read_snapshot(spark, scratch)
    for t in TABLES:
        assert first[t] == ("written", src.table(t).count())
        assert_same_bag(rows_of_spark(snap.table(t)), rows_of_spark(src.table(t)))
    assert manifest_of(jobs.extract_snapshot(src, scratch)) == first
    assert jobs.read_snapshot(spark, scratch).billing.count() == src.billing.count()


def test_extract_snapshot_skips_empty_and_keeps_old_folder(spark, scratch):
    jobs.extract_snapshot(fixture.build(spark), scratch)
    emptied = fixture.build(spark, treatments=[])
    result = manifest_of(jobs.extract_snapshot(emptied, scratch))
    assert result["treatments"] == ("skipped_empty", 0)
    assert jobs.read_snapshot(spark, scratch).treatments.count() == len(fixture.ROWS["treatments"])
    replaced = manifest_of(jobs.extract_snapshot(emptied, scratch, skip_empty=False))
    assert replaced["treatments"] == ("written", 0)
    assert jobs.read_snapshot(spark, scratch).treatments.count() == 0


def test_csv_round_trip_keeps_spaces_empty_and_null(spark, scratch):
    # Made-up text values that stress CSV quoting.
    data = [(" padded ", 1), ("", 2), (None, 3), ('quote " and, comma\nnewline', 4), (CSV_NULL + "x", 5)]
    df = spark.createDataFrame(data, "t string, n int")
    assert csv_sink(df, f"{scratch}/out", "x").rows == 5
    back = read_csv(spark, f"{scratch}/out", df.schema).collect()
    assert sorted(back, key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_export_reports_round_trip_and_skip(spark, scratch):
    s = fixture.build(spark)
    names = ["patient_appointment_summary", "patients_with_multiple_conditions", "high_billing_patients"]
    first = manifest_of(jobs.export_reports(s, scratch, names))
    assert first["patient_appointment_summary"] == ("written", 3)
    builders = {**jobs.CURATED_VIEWS, **jobs.ANALYTIC_VIEWS, **jobs.REPORT_VIEWS}
    for n in names:
        expected = builders[n](s)
        back = read_csv(spark, f"{scratch}/{n}", expected.schema)
        assert_same_bag(rows_of_spark(back), rows_of_spark(expected))
    no_history = fixture.build(spark, medical_history=[])
    second = manifest_of(jobs.export_reports(no_history, scratch, ["patients_with_multiple_conditions"]))
    assert second["patients_with_multiple_conditions"] == ("skipped_empty", 0)
    kept = read_csv(spark, f"{scratch}/patients_with_multiple_conditions", builders["patients_with_multiple_conditions"](s).schema)
    assert kept.count() == 1


def test_export_from_catalog_views(spark, scratch):
    s = fixture.build(spark)
    jobs.register_views(s, as_of="2025-01-01")
    result = manifest_of(jobs.export_catalog_reports(spark, scratch, ["treatment_summary_report", "condition_distribution_report"]))
    assert result == {"treatment_summary_report": ("written", 4), "condition_distribution_report": ("written", 3)}
    expected = jobs.REPORT_VIEWS["treatment_summary_report"](s)
    back = read_csv(spark, f"{scratch}/treatment_summary_report", expected.schema)
    assert_same_bag(rows_of_spark(back), rows_of_spark(expected))


def test_warehouse_tables_equal_datasets(spark, scratch):
    root = f"{data_root()}/sf0.001"
    db = f"wh_{uuid.uuid4().hex[:8]}"
    result = manifest_of(jobs.build_warehouse(spark, root, db, f"{scratch}/db", suffix=".parquet"))
    assert set(result) == set(curated.WAREHOUSE_DATASETS)
    s = read_sources(spark, root)
    for name, build in curated.WAREHOUSE_DATASETS.items():
        stored = spark.table(f"{db}.{name}")
        assert result[name] == ("written", stored.count())
        assert_same_bag(rows_of_spark(stored), rows_of_spark(build(s)))


def test_full_refresh_twice_gives_same_outputs(spark, scratch):
    s = fixture.build(spark)
    db = f"rf_{uuid.uuid4().hex[:8]}"
    args = (f"{scratch}/snap", db, f"{scratch}/reports", f"{scratch}/db")
    first = sorted(map(tuple, jobs.full_refresh(s, *args).collect()))
    tables_first = {n: rows_of_spark(spark.table(f"{db}.{n}")) for n in curated.WAREHOUSE_DATASETS}
    second = sorted(map(tuple, jobs.full_refresh(s, *args).collect()))
    assert first == second
    assert {r[0] for r in first} == {"extract", "warehouse", "reports"}
    for n, rows in tables_first.items():
        assert_same_bag(rows_of_spark(spark.table(f"{db}.{n}")), rows)


def test_full_refresh_on_empty_tables_replaces_everything(spark, scratch):
    empty = fixture.build(spark, **{t: [] for t in TABLES})
    db = f"em_{uuid.uuid4().hex[:8]}"
    rows = jobs.full_refresh(empty, f"{scratch}/snap", db, f"{scratch}/reports", f"{scratch}/db").collect()
    assert len(rows) == 8 + 12 + 10
    assert {(r.Status, r.RowCount) for r in rows} == {("written", 0)}


def test_append_is_typed_and_all_or_nothing(spark, scratch):
    db = f"ap_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    target = f"{db}.billing"
    jobs.create_empty_table(spark, "billing", target)
    batch = spark.createDataFrame(
        [("401", "1", "101", "10.50", "2024-03-04"), ("401", "1", "101", "10.50", "2024-03-04")],
        "BillingID string, PatientID string, AppointmentID string, Amount string, BillingDate string",
    )
    out = jobs.append_typed_batch(spark, "billing", target, batch)
    assert out.schema == raw_schema("billing")
    assert out.count() == 2
    # A made-up malformed amount: the whole batch must fail and nothing may be appended.
    bad = spark.createDataFrame(
        [("402", "1", "101", "7.00", "2024-03-04"), ("403", "1", "101", "not a number", "2024-03-04")],
        batch.schema,
    )
    with pytest.raises(Exception):
        jobs.append_typed_batch(spark, "billing", target, bad)
    assert spark.table(target).count() == 2


def test_upsert_replaces_inserts_and_is_idempotent(spark, scratch):
    db = f"up_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    target = f"{db}.billing"
    s = fixture.build(spark)
    s.billing.filter("billingid <= 403").write.format("parquet").saveAsTable(target)
    batch = s.billing.filter("billingid >= 402").withColumn("amount", -F.col("amount"))
    once = rows_of_spark(jobs.upsert_table(spark, target, batch, "billingid"))
    twice = rows_of_spark(jobs.upsert_table(spark, target, batch, "billingid"))
    assert_same_bag(once, twice)
    amounts = {r[0]: r[3] for r in once}
    assert amounts == {401.0: 100.0, 402.0: -100.01, 403.0: -800.0, 404.0: -600.0, 405.0: -400.0}


def test_month_partitions_prune(spark, scratch):
    s = fixture.build(spark, billing=fixture.ROWS["billing"] + [(406, 3, 105, Decimal("5.00"), fixture.dt.date(2024, 4, 1))])
    written = jobs.snapshot_partitioned_by_month(s.billing, f"{scratch}/billing")
    assert written.count() == 6
    march = written.filter(F.col("BillingMonth") == "2024-03")
    plan = march._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "BillingMonth" in plan
    assert march.count() == 5
    assert spark.read.parquet(f"{scratch}/billing/BillingMonth=2024-04").count() == 1


def test_deduplicate_billing_snapshot(spark, scratch):
    s = fixture.build(spark, billing=fixture.ROWS["billing"] + fixture.ROWS["billing"][:2])
    s.billing.write.parquet(f"{scratch}/billing")
    out = jobs.deduplicate_billing_snapshot(spark, scratch)
    assert out.count() == 5
    assert spark.read.parquet(f"{scratch}/billing").count() == 5


def test_validation_quarantines_every_bad_row_once(spark, scratch):
    odd_patients = fixture.ROWS["patients"] + [
        (4, "Dee", None, fixture.dt.date(1970, 1, 1), "female", "+1 555 0100 ext 99", None),
        (4, "Dee", "Roe", fixture.dt.date(1970, 1, 1), "Female", None, None),
    ]
    odd_billing = fixture.ROWS["billing"] + [fixture.ROWS["billing"][0]]
    s = fixture.build(spark, patients=odd_patients, billing=odd_billing)
    checks = {(r.TableName, r.Rule, r.ColumnName): r.Violations for r in quality.validate_source_tables(s, scratch).collect()}
    assert checks[("patients", "primary_key", "patientid")] == 2
    assert checks[("patients", "not_null", "lastname")] == 1
    assert checks[("patients", "allowed_values", "gender")] == 1
    assert checks[("patients", "max_length", "phone")] == 1
    assert checks[("billing", "primary_key", "billingid")] == 2
    parts = spark.read.parquet(f"{scratch}/patients")
    assert parts.count() == len(odd_patients)
    assert parts.filter("Part = 'quarantine'").count() == 2
    assert parts.filter("Part = 'valid'").count() == 3
    broken = {r.BrokenRules[0] for r in parts.filter("Part = 'quarantine'").collect()}
    assert broken == {"primary_key:patientid"}


def test_register_views_names_every_dataset(spark):
    s = fixture.build(spark)
    listed = {r.Name: (r.Kind, r.RowCount) for r in jobs.register_views(s, as_of="2025-01-01").collect()}
    assert len(listed) == 8 + 16 + 10 + 5
    assert listed["patients"] == ("table", 3)
    assert listed["patient_appointment_summary"] == ("view", 3)
    assert spark.sql("SELECT count(*) FROM appointments_with_names").first()[0] == 4


def test_catalog_helpers(spark, scratch):
    from clinicflow.sources.sinks import create_table_as, ensure_database, preview, replace_view, table_sink
    from clinicflow.sources.tables import catalog_scan

    db = ensure_database(spark, f"cat_{uuid.uuid4().hex[:8]}", f"{scratch}/db")
    s = fixture.build(spark)
    table_sink(curated.total_billed(s), f"{db}.total_billed")
    replace_view(spark, f"{db}.big_spenders", f"SELECT * FROM {db}.total_billed WHERE TotalBilled > 1000", persistent=True)
    assert catalog_scan(spark, f"{db}.big_spenders").count() == 1
    replace_view(spark, "billed_tmp", curated.total_billed(s))
    assert catalog_scan(spark, "SELECT count(*) AS n FROM billed_tmp").first().n == 2
    create_table_as(spark, f"{db}.frozen", f"SELECT * FROM {db}.total_billed")
    create_table_as(spark, f"{db}.frozen", f"SELECT * FROM {db}.total_billed WHERE PatientID = 1")
    assert spark.table(f"{db}.frozen").count() == 2
    top = preview(curated.total_billed(s), [F.col("TotalBilled").desc()], n=1).collect()
    assert [r.PatientID for r in top] == [1]


def test_failed_write_raises(spark, scratch):
    blocker = f"{scratch}/not_a_folder"
    with open(blocker, "w") as handle:
        handle.write("x")
    s = fixture.build(spark)
    with pytest.raises(Exception):
        jobs.extract_snapshot(s, blocker)
    with pytest.raises(Exception):
        jobs.export_reports(s, blocker, ["patient_appointment_summary"])


def test_command_line_query(spark, scratch, capsys):
    from clinicflow.__main__ import main, query_names

    assert "patient_appointment_summary" in query_names()
    assert main(["query", "total_billed", "--root", f"{data_root()}/sf0.001", "--out", f"{scratch}/tb", "--format", "csv"]) == 0
    dataset, status, rows = capsys.readouterr().out.strip().split("\t")
    expected = curated.total_billed(read_sources(spark, f"{data_root()}/sf0.001"))
    assert (dataset, status, int(rows)) == ("total_billed", "written", expected.count())
    assert_same_bag(rows_of_spark(read_csv(spark, f"{scratch}/tb", expected.schema)), rows_of_spark(expected))


def test_emptiness_gate(spark):
    s = fixture.build(spark, billing=[])
    assert quality.check_not_empty(s.patients, "patients")
    assert not quality.check_not_empty(s.billing, "billing")
    with pytest.raises(ValueError):
        quality.check_not_empty(s.billing, "billing", required=True)


def test_declared_schemas_have_canonical_names():
    assert [f.name for f in canonical_schema("medical_history").fields] == [
        "HistoryID", "PatientID", "Condition", "DiagnosisDate", "Treatment"
    ]


def test_reports_come_from_the_stored_warehouse_alone(spark, scratch):
    s = fixture.build(spark)
    db = f"wr_{uuid.uuid4().hex[:8]}"
    jobs.extract_snapshot(s, f"{scratch}/snap")
    jobs.build_warehouse(spark, f"{scratch}/snap", db, f"{scratch}/db")
    written = manifest_of(jobs.export_warehouse_reports(spark, db, f"{scratch}/reports"))
    assert list(written) == jobs.WAREHOUSE_EXPORTS
    for name in jobs.WAREHOUSE_EXPORTS:
        report = jobs._builders()[name](s)
        assert_same_bag(rows_of_spark(read_csv(spark, f"{scratch}/reports/{name}", report.schema)), rows_of_spark(report))
    with pytest.raises(ValueError, match="warehouse alone"):
        jobs.export_warehouse_reports(spark, db, f"{scratch}/reports", ["patients_with_multiple_conditions"])


def test_tables_are_written_with_zstd(spark, scratch):
    snapshot_sink(spark.createDataFrame([("a",)], "reason string"), f"{scratch}/visits", "visits")
    parts = [p.name for p in Path(scratch, "visits").glob("*.parquet")]
    assert parts and all(p.endswith(".zstd.parquet") for p in parts)


def test_row_digests_tell_rows_apart(spark):
    rows = [(None, 5, "a"), (5, None, "a"), (5, 5, "a"), (None, None, "a"), (5, 5, None), (5, 5, "")]
    table = spark.createDataFrame([*rows, rows[0]], "a long, b long, c string")
    digests = table.select(*jobs.row_digests(table.columns))
    assert digests.distinct().count() == len(rows)


def test_rows_are_compared_by_few_bytes(spark):
    narrow = spark.createDataFrame([(1, 2), (1, None), (None, 1)], "a long, b long")
    assert rows_of_spark(narrow.select(*jobs.row_digests(narrow.columns))) == rows_of_spark(narrow)
    wide = spark.createDataFrame([(1, "a", "b")], "a long, b string, c string")
    assert [kind for _, kind in wide.select(*jobs.row_digests(wide.columns)).dtypes] == ["bigint", "bigint"]
    assert wide.select(*jobs.row_digests(wide.columns)).first()[0] == 1


def test_refresh_stages_only_datasets_that_take_a_shuffle(spark, scratch, monkeypatch):
    s = fixture.build(spark)
    db = f"rf_{uuid.uuid4().hex[:8]}"
    jobs.extract_snapshot(s, f"{scratch}/snap")
    jobs.build_warehouse(spark, f"{scratch}/snap", db, f"{scratch}/db")
    fewer = replace(s, appointments=s.appointments.filter("appointmentid <> 101"))
    staged, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, path, *a, **b: (staged.append(path), write(self, path, *a, **b))[1])
    changed = {r.Dataset: r for r in jobs.refresh_datasets(fewer, db).collect()}
    assert any("refresh_appointments_with_names" in p for p in staged)
    assert not any(f"refresh_{name}" in p for name in jobs.ROW_BY_ROW for p in staged)
    assert (changed["appointments_with_period"].RowsAdded, changed["appointments_with_period"].RowsRemoved) == (0, 1)
    for name, build in curated.WAREHOUSE_DATASETS.items():
        stored = spark.table(f"{db}.{name}")
        assert_same_bag(rows_of_spark(stored), rows_of_spark(build(fewer)))
        assert changed[name].RowCount == stored.count()


def written_to(monkeypatch):
    """The folders that Parquet rows are written to from now on."""
    paths, parquet = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda w, path, *a, **k: (paths.append(path), parquet(w, path, *a, **k))[1])
    return paths


def test_a_first_report_is_written_once(spark, scratch, monkeypatch):
    copies = written_to(monkeypatch)
    few = spark.range(40).selectExpr("id", "concat('line', chr(10), id) AS t").repartition(3)
    assert csv_sink(few, f"{scratch}/out", "x") == csv_sink(few, f"{scratch}/plain", "x", header=False)
    assert not copies
    for name, header in (("out", True), ("plain", False)):
        assert_same_bag(rows_of_spark(read_csv(spark, f"{scratch}/{name}", few.schema, header)), rows_of_spark(few))
    assert csv_sink(few.limit(0), f"{scratch}/none", "x").status == "skipped_empty"
    assert csv_sink(few.limit(0), f"{scratch}/out", "x").status == "skipped_empty"
    assert sorted(p.name for p in Path(scratch).iterdir()) == ["out", "plain"]
    assert csv_sink(few.limit(5), f"{scratch}/out", "x").rows == 5
    assert read_csv(spark, f"{scratch}/out", few.schema).count() == 5


def test_stored_visits_meet_their_patients_without_a_shuffle(spark, capsys):
    root, database = f"{data_root()}/sf0.001", f"visits_{uuid.uuid4().hex[:8]}"
    jobs.build_warehouse(spark, root, database, suffix=".parquet")
    s = read_sources(spark, root)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = f"{database}.appointments_with_names"
    assert jobs.stored_buckets(spark, table) == buckets
    assert len(spark.table(table).inputFiles()) <= buckets
    expected = rows_of_spark(reports.patient_appointment_summary(s))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = reports.patient_appointment_summary(jobs.warehouse_sources(s, database))
        assert_same_bag(rows_of_spark(report), expected)
        capsys.readouterr()
        report.explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part]
    assert exchanges and not any("PatientName" in part for part in exchanges)
