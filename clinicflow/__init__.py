"""clinicflow: Spark batch and streaming analytics over a clinic's patient, care and billing records.

The package reads the eight source tables (patients, doctors, appointments, treatments, medications,
prescriptions, billing, medical_history), checks them against their declared schemas and constraints,
derives curated datasets and reports as lazy DataFrame plans, and publishes them to catalog tables,
SQL views, JDBC targets, Parquet snapshots or CSV folders.

Layout:
    sources/    declared schemas, readers and sinks
    functions/  shared Column expressions (names, periods, exact rounding, durations, ages)
    operators/  the datasets, analytics, reports, checks and graph/ML jobs as DataFrame transforms
    plans/      end-to-end jobs (snapshot, warehouse, exports, refresh) and runnable queries
    streaming/  Structured Streaming jobs over arriving bills and bookings
"""

from clinicflow.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
