"""Silver layer: cleaning the raw extracts into analysable tables.

Cleaning drops rows without their identifying ids and collapses exact
repeats. It is deliberately *not* key de-duplication: rows that share an id
but differ in any kept column all survive, so downstream joins see every
conflicting version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from icuflow.functions.scoring import component_label, sofa_item_ids
from icuflow.sources.bronze import LABEVENTS_COLUMNS

PATIENT_COLUMNS = ["subject_id", "gender", "anchor_age", "anchor_year", "anchor_year_group", "dod"]

ADMISSION_COLUMNS = [
    "subject_id",
    "hadm_id",
    "admittime",
    "dischtime",
    "deathtime",
    "admission_type",
    "admission_location",
    "discharge_location",
    "insurance",
    "language",
    "marital_status",
    "race",
]

STAY_COLUMNS = [
    "subject_id",
    "hadm_id",
    "stay_id",
    "first_careunit",
    "last_careunit",
    "intime",
    "outtime",
    "los",
]

DIAGNOSIS_COLUMNS = ["subject_id", "hadm_id", "seq_num", "icd_code", "icd_version", "diagnosis_title"]

INFECTION_COLUMNS = ["subject_id", "hadm_id", "icd_code", "icd_version", "diagnosis_title"]

# Lower-cased substrings that mark a diagnosis title as an infection.
INFECTION_KEYWORDS = ("sepsis", "infection", "pneumonia", "bacter", "urosepsis")

COHORT_COLUMNS = [
    "subject_id",
    "hadm_id",
    "stay_id",
    "gender",
    "anchor_age",
    "anchor_year",
    "anchor_year_group",
    "dod",
    "admittime",
    "dischtime",
    "deathtime",
    "admission_type",
    "admission_location",
    "discharge_location",
    "insurance",
    "language",
    "marital_status",
    "race",
    "first_careunit",
    "last_careunit",
    "intime",
    "outtime",
    "los",
]


def _not_null(*cols: str):
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return cond


def clean_patients(patients: DataFrame) -> DataFrame:
    """Patients with a subject_id, one copy of each distinct row."""
    return patients.where(_not_null("subject_id")).select(*PATIENT_COLUMNS).distinct()


def clean_admissions(admissions: DataFrame) -> DataFrame:
    """Admissions with both ids, twelve columns kept, then one copy of each distinct row."""
    return admissions.where(_not_null("subject_id", "hadm_id")).select(*ADMISSION_COLUMNS).distinct()


def clean_icustays(icustays: DataFrame) -> DataFrame:
    """ICU stays with all three ids, one copy of each distinct row."""
    return icustays.where(_not_null("subject_id", "hadm_id", "stay_id")).select(*STAY_COLUMNS).distinct()


def clean_diagnoses(diagnoses: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Diagnosis rows with both ids and the dictionary title of their exact (code, version).

    A left join: rows without a dictionary entry keep a null title, and a
    dictionary listing a key twice would repeat the row. The dictionary is
    small and fixed, so the planner broadcasts it when it is under the
    broadcast threshold and falls back to a shuffled join otherwise.
    """
    titles = dictionary.select(
        F.col("icd_code").alias("_code"),
        F.col("icd_version").alias("_version"),
        F.col("long_title").alias("diagnosis_title"),
    )
    dx = diagnoses.where(_not_null("subject_id", "hadm_id"))
    joined = dx.join(
        titles,
        (dx["icd_code"] == titles["_code"]) & (dx["icd_version"] == titles["_version"]),
        "left",
    )
    return joined.select(*DIAGNOSIS_COLUMNS)


def infection_title(title, keywords=INFECTION_KEYWORDS):
    """True when the lower-cased title contains one of the keywords; null titles never match."""
    lowered = F.lower(title)
    cond = None
    for word in keywords:
        hit = lowered.contains(word)
        cond = hit if cond is None else cond | hit
    return F.coalesce(cond, F.lit(False))


def infection_diagnoses(diagnoses_clean: DataFrame, keywords=INFECTION_KEYWORDS) -> DataFrame:
    """Clean diagnosis rows whose title names an infection; repeats kept."""
    return diagnoses_clean.where(infection_title(F.col("diagnosis_title"), keywords)).select(*INFECTION_COLUMNS)


def clean_sofa_labs(
    labevents: DataFrame, carry: tuple[str, ...] = (), ids: tuple[str, ...] = ("subject_id", "hadm_id")
) -> DataFrame:
    """The eight organ-score lab items with ids, time and value present, labelled by component.

    The item filter and the null checks are plain column predicates, so they
    reach the Parquet scan as pushed filters. NaN is a value and is kept.
    ``carry`` names extra columns (such as a record's origin) passed through;
    ``ids`` says which ids a lab needs, as many were taken outside any admission.
    """
    kept = labevents.where(F.col("itemid").isin(*sofa_item_ids()) & _not_null(*ids, "charttime", "valuenum"))
    return kept.select(*LABEVENTS_COLUMNS, component_label(F.col("itemid")).alias("sofa_component"), *carry)


def icu_cohort(stays_clean: DataFrame, admissions_clean: DataFrame, patients_clean: DataFrame) -> DataFrame:
    """Each clean stay with every matching admission and patient row (left joins).

    Conflicting duplicates multiply rows: one output row per (stay row,
    matching admission row or none, matching patient row or none).
    """
    adm = admissions_clean.withColumnRenamed("subject_id", "_a_subject").withColumnRenamed("hadm_id", "_a_hadm")
    pat = patients_clean.withColumnRenamed("subject_id", "_p_subject")
    joined = stays_clean.join(
        adm,
        (stays_clean["subject_id"] == adm["_a_subject"]) & (stays_clean["hadm_id"] == adm["_a_hadm"]),
        "left",
    )
    joined = joined.join(pat, joined["subject_id"] == pat["_p_subject"], "left")
    return joined.select(*COHORT_COLUMNS)
