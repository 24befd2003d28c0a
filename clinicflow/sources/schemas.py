"""Declared schemas and constraints of the eight source tables.

The operational database declares these tables; Spark's file tables cannot enforce primary keys, CHECK
clauses or NOT NULL, so the constraints are kept here as data and checked by `operators.quality`.
Ids are 64-bit integers. Timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

TABLES = (
    "patients",
    "doctors",
    "appointments",
    "treatments",
    "medications",
    "prescriptions",
    "billing",
    "medical_history",
)

# Declared columns in order and canonical casing: (name, Spark SQL type).
DECLARED_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "patients": [
        ("PatientID", "bigint"),
        ("FirstName", "string"),
        ("LastName", "string"),
        ("DateOfBirth", "date"),
        ("Gender", "string"),
        ("Phone", "string"),
        ("Email", "string"),
    ],
    "doctors": [
        ("DoctorID", "bigint"),
        ("FirstName", "string"),
        ("LastName", "string"),
        ("Specialty", "string"),
        ("Phone", "string"),
        ("Email", "string"),
    ],
    "appointments": [
        ("AppointmentID", "bigint"),
        ("PatientID", "bigint"),
        ("DoctorID", "bigint"),
        ("AppointmentDate", "timestamp_ntz"),
        ("Reason", "string"),
        ("EndDate", "timestamp_ntz"),
    ],
    "treatments": [
        ("TreatmentID", "bigint"),
        ("AppointmentID", "bigint"),
        ("TreatmentDescription", "string"),
        ("TreatmentDate", "date"),
    ],
    "medications": [
        ("MedicationID", "bigint"),
        ("MedicationName", "string"),
        ("Dosage", "string"),
        ("SideEffects", "string"),
    ],
    "prescriptions": [
        ("PrescriptionID", "bigint"),
        ("PatientID", "bigint"),
        ("DoctorID", "bigint"),
        ("MedicationID", "bigint"),
        ("PrescriptionDate", "date"),
        ("DosageInstructions", "string"),
    ],
    "billing": [
        ("BillingID", "bigint"),
        ("PatientID", "bigint"),
        ("AppointmentID", "bigint"),
        ("Amount", "decimal(10,2)"),
        ("BillingDate", "date"),
    ],
    "medical_history": [
        ("HistoryID", "bigint"),
        ("PatientID", "bigint"),
        ("Condition", "string"),
        ("DiagnosisDate", "date"),
        ("Treatment", "string"),
    ],
}

# Columns a raw extract may lack; they are NULL-filled on load.
OPTIONAL_COLUMNS = {"appointments": {"EndDate"}}

# Primary key column per table (raw lower-case name).
PRIMARY_KEYS = {
    "patients": "patientid",
    "doctors": "doctorid",
    "appointments": "appointmentid",
    "treatments": "treatmentid",
    "medications": "medicationid",
    "prescriptions": "prescriptionid",
    "billing": "billingid",
    "medical_history": "historyid",
}

# Columns declared NOT NULL, apart from the keys.
NOT_NULL_COLUMNS = {
    "patients": ["firstname", "lastname", "dateofbirth", "gender"],
    "doctors": ["firstname", "lastname", "specialty"],
    "appointments": ["appointmentdate"],
    "treatments": ["treatmentdescription", "treatmentdate"],
    "medications": ["medicationname", "dosage"],
    "prescriptions": ["prescriptiondate"],
    "billing": ["amount", "billingdate"],
    "medical_history": ["condition", "diagnosisdate"],
}

# Declared VARCHAR lengths, in characters.
MAX_LENGTHS = {
    "patients": {"firstname": 50, "lastname": 50, "gender": 10, "phone": 15, "email": 100},
    "doctors": {"firstname": 50, "lastname": 50, "specialty": 100, "phone": 15, "email": 100},
    "appointments": {"reason": 255},
    "treatments": {"treatmentdescription": 255},
    "medications": {"medicationname": 100, "dosage": 50, "sideeffects": 255},
    "prescriptions": {"dosageinstructions": 255},
    "medical_history": {"condition": 255, "treatment": 255},
}

# Declared DECIMAL(precision, scale) columns.
DECIMAL_BOUNDS = {"billing": {"amount": (10, 2)}}

# The allowed values of patients.gender.
ALLOWED_GENDERS = ("Male", "Female", "Other")

# The nine many-to-one links: (table, column, referenced table, referenced key).
REFERENCES = [
    ("appointments", "patientid", "patients", "patientid"),
    ("appointments", "doctorid", "doctors", "doctorid"),
    ("treatments", "appointmentid", "appointments", "appointmentid"),
    ("prescriptions", "patientid", "patients", "patientid"),
    ("prescriptions", "doctorid", "doctors", "doctorid"),
    ("prescriptions", "medicationid", "medications", "medicationid"),
    ("billing", "patientid", "patients", "patientid"),
    ("billing", "appointmentid", "appointments", "appointmentid"),
    ("medical_history", "patientid", "patients", "patientid"),
]


_SPARK_TYPES = {
    "bigint": T.LongType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(10,2)": T.DecimalType(10, 2),
}


def spark_type(dtype: str) -> T.DataType:
    """The Spark type of a declared SQL type name."""
    return _SPARK_TYPES[dtype]


def raw_schema(table: str) -> T.StructType:
    """The declared schema with the lower-case names the source database delivers."""
    return T.StructType([T.StructField(n.lower(), spark_type(t)) for n, t in DECLARED_COLUMNS[table]])


def canonical_schema(table: str) -> T.StructType:
    """The declared schema with canonical column casing."""
    return T.StructType([T.StructField(n, spark_type(t)) for n, t in DECLARED_COLUMNS[table]])


def canonical_name(table: str, column: str) -> str:
    """Canonical casing of a declared column, looked up case-insensitively."""
    for name, _ in DECLARED_COLUMNS[table]:
        if name.lower() == column.lower():
            return name
    raise KeyError(f"{table} has no declared column {column}")
