"""Reading the input tables of a lake folder by name.

A lake folder holds one Parquet table per name (``<root>/<name>.parquet``):
the landed ``poll_payloads`` and ``feed_messages``, ``staged_states``, the
stored detail layer (``aircraft_versions``, ``position_facts``) and the
``airports`` and ``airlines`` lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolake.schemas import FACT_SCHEMA, HISTORY_SCHEMA, MESSAGE_SCHEMA, PAYLOAD_SCHEMA
from aerolake.sources.lookups import read_airlines, read_airports
from aerolake.sources.staging import scan_staging


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _typed(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def payloads(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, table_path(root, "poll_payloads"), PAYLOAD_SCHEMA)


def messages(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, table_path(root, "feed_messages"), MESSAGE_SCHEMA)


def staged(spark: SparkSession, root: str) -> DataFrame:
    return scan_staging(spark, table_path(root, "staged_states"))


def history(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, table_path(root, "aircraft_versions"), HISTORY_SCHEMA)


def facts(spark: SparkSession, root: str) -> DataFrame:
    return _typed(spark, table_path(root, "position_facts"), FACT_SCHEMA)


def airports(spark: SparkSession, root: str) -> DataFrame:
    return read_airports(spark, table_path(root, "airports"))


def airlines(spark: SparkSession, root: str) -> DataFrame:
    return read_airlines(spark, table_path(root, "airlines"))
