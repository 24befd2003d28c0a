"""Learned models over the clinic data: bill amounts, hypertension risk, patient segments and a
daily visit forecast.

Features are built with DataFrame aggregates; models are fitted with Spark ML, whose estimators make
distributed passes over the training rows. Categorical text (visit reason, specialty) is hashed into a
fixed-width vector, so the feature space does not grow with the data and no vocabulary is gathered on
the Spark driver. Train/test splits hash a stable id, so a rerun makes the same split and a lost executor
recomputes the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, SQLTransformer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date, completed_years
from clinicflow.sources.tables import Sources

HASH_FEATURES = 1 << 10


def held_out(key: str, test_share: float = 0.2, seed: int = 7) -> Column:
    """True for the stable `test_share` of rows whose hashed key falls in the test slice."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1000)) < int(test_share * 1000)


def _label_text(c: Column) -> Column:
    """Text normalized for use as a category: outer space removed, lower case, empty as unknown."""
    t = F.lower(F.trim(c))
    return F.when((t.isNull()) | (t == ""), F.lit("unknown")).otherwise(t)


def bill_features(s: Sources, as_of: dt.date | str | None = None) -> DataFrame:
    """One row per distinct bill with a known visit: reason, doctor specialty, start hour, patient age."""
    b = s.bills().select("billingid", "appointmentid", "amount")
    a = s.appointments.select(
        F.col("appointmentid").alias("a_id"), "patientid", "doctorid", F.hour("appointmentdate").alias("hour"), "reason"
    )
    d = s.doctors.select(F.col("doctorid").alias("d_id"), "specialty")
    p = s.patients.select(F.col("patientid").alias("p_id"), completed_years("dateofbirth", as_date(as_of)).alias("age"))
    return (
        b.join(a, F.col("appointmentid") == F.col("a_id"))
        .join(d, F.col("doctorid") == F.col("d_id"), "left")
        .join(p, F.col("patientid") == F.col("p_id"), "left")
        .select(
            "billingid",
            F.col("amount").cast("double").alias("amount"),
            _label_text(F.col("reason")).alias("reason_key"),
            _label_text(F.col("specialty")).alias("specialty_key"),
            F.col("hour").cast("string").alias("hour_key"),
            F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age"),
        )
    )


def _keep(model: PipelineModel, path: str | None) -> PipelineModel:
    """Save the fitted pipeline to `path` (replacing an earlier one) so scoring jobs can load it."""
    if path:
        model.write().overwrite().save(path)
    return model


def bill_amount_model(s: Sources, as_of: dt.date | str | None = None, model_path: str | None = None) -> DataFrame:
    """Fit a robust (Huber) linear model of bill amount on hashed reason, specialty and hour plus age,
    on the 80% of bills outside the held-out slice; return every distinct bill with a known visit with
    BillingID, Amount, PredictedAmount and HeldOut (true for the bills the fit never saw, on which
    accuracy is judged). With `model_path` the fitted pipeline is saved there.
    """
    rows = bill_features(s, as_of).withColumn("is_test", held_out("billingid"))
    hasher = FeatureHasher(
        inputCols=["reason_key", "specialty_key", "hour_key", "age"],
        categoricalCols=["hour_key"],
        outputCol="features",
        numFeatures=HASH_FEATURES,
    )
    model = Pipeline(
        stages=[hasher, LinearRegression(labelCol="amount", loss="huber", regParam=0.01, maxIter=25)]
    ).fit(rows.filter(~F.col("is_test")))
    _keep(model, model_path)
    return model.transform(rows).select(
        F.col("billingid").alias("BillingID"),
        F.col("amount").alias("Amount"),
        F.col("prediction").alias("PredictedAmount"),
        F.col("is_test").alias("HeldOut"),
    )


def patient_risk_features(s: Sources, as_of: dt.date | str | None = None, condition: str = "Hypertension") -> DataFrame:
    """Per patient: age, gender, visits, prescriptions, distinct medications; label = has a record of
    `condition` (exact text)."""
    visits = s.appointments.groupBy(F.col("patientid").alias("v_id")).agg(F.count(F.lit(1)).alias("visits"))
    rx = (
        s.prescriptions.groupBy("patientid", "medicationid")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.col("patientid").alias("r_id"))
        .agg(F.sum("n").alias("prescriptions"), F.count("medicationid").alias("medications"))
    )
    flagged = (
        s.medical_history.filter(F.col("condition") == F.lit(condition))
        .select(F.col("patientid").alias("h_id"))
        .distinct()
    )
    p = s.patients.select(
        "patientid",
        completed_years("dateofbirth", as_date(as_of)).cast("double").alias("age"),
        _label_text(F.col("gender")).alias("gender_key"),
    )
    return (
        p.join(visits, p.patientid == F.col("v_id"), "left")
        .join(rx, p.patientid == F.col("r_id"), "left")
        .join(flagged, p.patientid == F.col("h_id"), "left")
        .select(
            "patientid",
            "age",
            "gender_key",
            F.coalesce("visits", F.lit(0)).cast("double").alias("visits"),
            F.coalesce("prescriptions", F.lit(0)).cast("double").alias("prescriptions"),
            F.coalesce("medications", F.lit(0)).cast("double").alias("medications"),
            F.col("h_id").isNotNull().cast("double").alias("label"),
        )
    )


def hypertension_risk_model(
    s: Sources, as_of: dt.date | str | None = None, model_path: str | None = None
) -> DataFrame:
    """Fit a logistic model of having a Hypertension record on the 80% of patients outside the held-out
    slice; return every patient with PatientID, Label, RiskProbability and HeldOut (true for patients
    the fit never saw). With `model_path` the pipeline is saved there."""
    rows = patient_risk_features(s, as_of).withColumn("is_test", held_out("patientid"))
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=["age", "gender_key", "visits", "prescriptions", "medications"],
                outputCol="raw",
                numFeatures=64,
            ),
            StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True),
            LogisticRegression(labelCol="label", regParam=0.01, maxIter=100),
        ]
    )
    model = _keep(pipeline.fit(rows.filter(~F.col("is_test"))), model_path)
    return model.transform(rows).select(
        F.col("patientid").alias("PatientID"),
        F.col("label").cast("int").alias("Label"),
        vector_to_array("probability")[1].alias("RiskProbability"),
        F.col("is_test").alias("HeldOut"),
    )


SEGMENT_COLUMNS = ["visits", "log_billed", "conditions", "bills"]
# Counts are log-scaled, so that one very busy account doesn't form a segment of its own.
SEGMENT_FEATURES = ["log_visits", "log_billed", "conditions", "log_bills"]


def patient_segments(s: Sources, k: int = 4, seed: int = 11, model_path: str | None = None) -> DataFrame:
    """Cluster patients into `k` care-utilization segments with k-means on the standardized logarithms of
    visits, billed total and bills, and on distinct conditions. Returns PatientID, Segment and what they
    had, the billed total as a logarithm.
    With `model_path` the fitted pipeline is saved there."""
    visits = s.appointments.groupBy(F.col("patientid").alias("v_id")).agg(F.count(F.lit(1)).alias("visits"))
    bills = s.bills().groupBy(F.col("patientid").alias("b_id")).agg(
        F.sum("amount").alias("billed"), F.count(F.lit(1)).alias("bills")
    )
    conditions = (
        s.medical_history.groupBy("patientid", "condition")
        .agg(F.lit(1).alias("_one"))
        .groupBy(F.col("patientid").alias("c_id"))
        .agg(F.count(F.lit(1)).alias("conditions"))
    )
    p = s.patients.select("patientid").distinct()
    rows = (
        p.join(visits, p.patientid == F.col("v_id"), "left")
        .join(bills, p.patientid == F.col("b_id"), "left")
        .join(conditions, p.patientid == F.col("c_id"), "left")
        .select(
            "patientid",
            F.coalesce("visits", F.lit(0)).cast("double").alias("visits"),
            F.log1p(F.greatest(F.coalesce(F.col("billed").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_billed"),
            F.coalesce("conditions", F.lit(0)).cast("double").alias("conditions"),
            F.coalesce("bills", F.lit(0)).cast("double").alias("bills"),
        )
    )
    model = Pipeline(
        stages=[
            SQLTransformer(statement="SELECT *, log1p(visits) AS log_visits, log1p(bills) AS log_bills FROM __THIS__"),
            VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
        ]
    ).fit(rows)
    _keep(model, model_path)
    return model.transform(rows).select(
        F.col("patientid").alias("PatientID"), F.col("segment").cast("int").alias("Segment"), *SEGMENT_COLUMNS
    )


def daily_visits_by_specialty(s: Sources) -> DataFrame:
    """Appointments per (normalized specialty, calendar day), with zero-visit days filled in from
    each specialty's first day to the last day of the whole history (bounded by the time span)."""
    a = s.appointments.select(F.to_date("appointmentdate").alias("day"), "doctorid")
    d = s.doctors.select(F.col("doctorid").alias("d_id"), F.initcap(_label_text(F.col("specialty"))).alias("Specialty"))
    counts = (
        a.join(d, F.col("doctorid") == F.col("d_id"))
        .groupBy("Specialty", "day")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    end = counts.agg(F.max("day").alias("last"))
    spans = counts.groupBy("Specialty").agg(F.min("day").alias("first")).withColumn("last", end.scalar())
    calendar = spans.select("Specialty", F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(counts, ["Specialty", "day"], "left").select(
        "Specialty", "day", F.coalesce("visits", F.lit(0)).alias("visits")
    )


def forecast_daily_visits(daily: DataFrame, horizon: int = 30, weeks: int = 8, history_end=None) -> DataFrame:
    """Seasonal forecast per specialty: for each of the next `horizon` days, the mean count of the same
    weekday over the last `weeks` weeks, scaled by the ratio of the last four weeks to those weeks
    (a level adjustment). `history_end` cuts the history (for backtests)."""
    if history_end is not None:
        daily = daily.filter(F.col("day") <= F.lit(history_end).cast("date"))
    last = daily.groupBy("Specialty").agg(F.max("day").alias("last"))
    recent = daily.join(last, "Specialty").filter(F.col("day") > F.date_sub("last", weeks * 7))
    by_weekday = recent.groupBy("Specialty", F.dayofweek("day").alias("dow")).agg(F.avg("visits").alias("dow_mean"))
    level = recent.groupBy("Specialty").agg(
        F.avg(F.when(F.col("day") > F.date_sub("last", 28), F.col("visits"))).alias("recent"),
        F.avg("visits").alias("overall"),
    )
    future = last.select("Specialty", F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("ForecastDate"))
    scale = F.when(F.col("overall") > 0, F.col("recent") / F.col("overall")).otherwise(F.lit(1.0))
    return (
        future.join(by_weekday, (future.Specialty == by_weekday.Specialty) & (F.dayofweek("ForecastDate") == F.col("dow")), "left")
        .drop(by_weekday.Specialty)
        .join(level, "Specialty", "left")
        .select(
            "Specialty",
            "ForecastDate",
            F.greatest(F.coalesce(F.col("dow_mean") * scale, F.lit(0.0)), F.lit(0.0)).alias("PredictedAppointments"),
        )
    )


def appointment_volume_forecast(s: Sources, horizon: int = 30) -> DataFrame:
    """Forecast daily appointments per specialty for the `horizon` days after the history ends."""
    return forecast_daily_visits(daily_visits_by_specialty(s), horizon=horizon)
