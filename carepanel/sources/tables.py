"""Declared schemas of the input tables and a lazy loader.

Tables are read with an explicit schema, never inferred. Measurements are cleaned on read:
NaN becomes NULL, so that no later comparison sees NaN as larger than every number.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepanel.functions.values import clean_double

_L, _I, _D, _S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()
_TS, _DATE, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "infection_onsets": _schema(
        ("stay_id", _L), ("subject_id", _L), ("antibiotic_time", _TS), ("culture_time", _TS),
        ("suspected_infection_time", _TS), ("sofa_time", _TS), ("sofa_score", _I),
        ("sepsis3", _B)),
    "icu_stays": _schema(
        ("stay_id", _L), ("subject_id", _L), ("hadm_id", _L), ("first_careunit", _S),
        ("last_careunit", _S), ("intime", _TS), ("outtime", _TS), ("los", _D)),
    "stay_hours": _schema(("stay_id", _L), ("hr", _I), ("endtime", _TS)),
    "admission_ages": _schema(
        ("hadm_id", _L), ("subject_id", _L), ("admittime", _TS), ("anchor_age", _I),
        ("anchor_year", _I), ("age", _D)),
    "patient_info": _schema(
        ("subject_id", _L), ("gender", _S), ("anchor_age", _I), ("anchor_year", _I),
        ("anchor_year_group", _S), ("dod", _DATE)),
    "chart_readings": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("caregiver_id", _L),
        ("charttime", _TS), ("storetime", _TS), ("itemid", _L), ("value", _S),
        ("valuenum", _D), ("valueuom", _S), ("warning", _I)),
    "infusions": _schema(
        ("subject_id", _L), ("hadm_id", _L), ("stay_id", _L), ("caregiver_id", _L),
        ("starttime", _TS), ("endtime", _TS), ("storetime", _TS), ("itemid", _L),
        ("amount", _D), ("amountuom", _S), ("rate", _D), ("rateuom", _S), ("orderid", _L),
        ("linkorderid", _L), ("ordercategoryname", _S), ("statusdescription", _S),
        ("patientweight", _D)),
    "pressor_doses": _schema(
        ("stay_id", _L), ("starttime", _TS), ("endtime", _TS),
        ("norepinephrine_equivalent_dose", _D)),
    "item_catalog": _schema(
        ("itemid", _L), ("label", _S), ("abbreviation", _S), ("linksto", _S), ("category", _S),
        ("unitname", _S), ("param_type", _S), ("lownormalvalue", _D), ("highnormalvalue", _D)),
    "item_labels": _schema(("itemid", _L), ("list_name", _S), ("ordinal", _I), ("abbr", _S)),
}

# Measurement columns whose NaN values are turned into NULL on read.
_MEASURES = {
    "chart_readings": ("valuenum",),
    "infusions": ("amount", "rate", "patientweight"),
    "pressor_doses": ("norepinephrine_equivalent_dose",),
    "admission_ages": ("age",),
    "icu_stays": ("los",),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema; NaN measures become NULL."""
    return cleaned(spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir.rstrip('/')}/{name}.parquet"), name)


def cleaned(df: DataFrame, name: str) -> DataFrame:
    """Input table ``name`` with NULL for NaN measures."""
    cols = _MEASURES.get(name)
    if cols:
        df = df.withColumns({c: clean_double(F.col(c)) for c in cols})
    return df


class Inputs:
    """Lazily read input tables of one folder; each table is read at most once per object."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def infection_onsets(self) -> DataFrame:
        return self.table("infection_onsets")

    @cached_property
    def icu_stays(self) -> DataFrame:
        return self.table("icu_stays")

    @cached_property
    def stay_hours(self) -> DataFrame:
        return self.table("stay_hours")

    @cached_property
    def admission_ages(self) -> DataFrame:
        return self.table("admission_ages")

    @cached_property
    def patient_info(self) -> DataFrame:
        return self.table("patient_info")

    @cached_property
    def chart_readings(self) -> DataFrame:
        return self.table("chart_readings")

    @cached_property
    def infusions(self) -> DataFrame:
        return self.table("infusions")

    @cached_property
    def pressor_doses(self) -> DataFrame:
        return self.table("pressor_doses")

    @cached_property
    def item_catalog(self) -> DataFrame:
        return self.table("item_catalog")

    @cached_property
    def item_labels(self) -> DataFrame:
        return self.table("item_labels")
