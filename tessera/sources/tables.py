"""Declared schemas of the raw inputs and a reader for their Parquet copies.

Every input is read with its declared schema rather than an inferred one:
inference costs an extra scan and can change types between files.  Column
names keep the case of the source exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The 21 indicator columns of the health survey, in export order, after the
# class column Diabetes_012.
HEALTH_INDICATORS = [
    "HighBP", "HighChol", "CholCheck", "BMI", "Smoker", "Stroke",
    "HeartDiseaseorAttack", "PhysActivity", "Fruits", "Veggies",
    "HvyAlcoholConsump", "AnyHealthcare", "NoDocbcCost", "GenHlth",
    "MentHlth", "PhysHlth", "DiffWalk", "Sex", "Age", "Education", "Income",
]

SCHEMAS: dict[str, T.StructType] = {
    "departure_lines": _struct(("value", _S)),
    "courses": _struct(("id", _L), ("title", _S), ("rating", _D),
                       ("created", T.TimestampType()), ("instructors_id", _L)),
    "instructors": _struct(("id", _L), ("display_name", _S), ("job_title", _S)),
    "card_customers": _struct(("CustomerID", _L), ("Segment", _S), ("Currency", _S)),
    "yearmonth": _struct(("CustomerID", _L), ("Date", _S), ("Consumption", _D)),
    "health_indicators": _struct(("Diabetes_012", _D), *[(c, _D) for c in HEALTH_INDICATORS]),
    "telco_customers": _struct(
        ("customerID", _S), ("gender", _S), ("SeniorCitizen", _I), ("Partner", _S),
        ("Dependents", _S), ("tenure", _I), ("PhoneService", _S), ("MultipleLines", _S),
        ("InternetService", _S), ("OnlineSecurity", _S), ("OnlineBackup", _S),
        ("DeviceProtection", _S), ("TechSupport", _S), ("StreamingTV", _S),
        ("StreamingMovies", _S), ("Contract", _S), ("PaperlessBilling", _S),
        ("PaymentMethod", _S), ("MonthlyCharges", _D), ("TotalCharges", _S), ("Churn", _S)),
    "retail_orders": _struct(
        ("InvoiceNo", _S), ("StockCode", _S), ("Description", _S), ("Quantity", _I),
        ("InvoiceDate", T.TimestampNTZType()), ("UnitPrice", _D), ("CustomerID", _L),
        ("Country", _S)),
    "gene_calls": _struct(
        ("sequence_id", _S), ("repertoire_id", _S), ("locus", _S), ("v_call", _S),
        ("d_call", _S), ("j_call", _S), ("productive", _B), ("junction_aa", _S),
        ("duplicate_count", _I)),
}

# The raw inputs in the order the profile reports them.
RAW_TABLES = list(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw input from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
