"""Static lookups: airports and airlines, from Parquet or a headed CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from aerolake.schemas import AIRLINE_SCHEMA, AIRPORT_SCHEMA


def read_lookup(spark: SparkSession, path: str, schema, missing_ok: bool = False) -> DataFrame:
    """Read a lookup with a fixed schema; CSV files must have a header row.

    With ``missing_ok`` an absent file, and only that, is an empty lookup (no airports means
    no airport traffic and every low position counts as far from airports).
    """
    try:
        if path.endswith(".csv"):
            df = spark.read.csv(path, header=True, schema=schema)
        else:
            df = spark.read.parquet(path)
            df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return df
    except AnalysisException as error:
        if not missing_ok or error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_airports(spark: SparkSession, path: str, missing_ok: bool = True) -> DataFrame:
    return read_lookup(spark, path, AIRPORT_SCHEMA, missing_ok)


def read_airlines(spark: SparkSession, path: str) -> DataFrame:
    return read_lookup(spark, path, AIRLINE_SCHEMA)
