"""From a raw corpus to training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes ``(spark, docs, root)`` and works on all rows that the stage before it kept; its
result is written as Parquet and read again for the next one.  All stages but the last hand on the
columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.common import DOCUMENT_COLUMNS, read_table, stored, stored_order
from aerolake.llm.line_quality import judge_quality, train_line_model
from aerolake.llm.mixing import in_mixed_order, mix_sources
from aerolake.llm.near_dedup import drop_near_duplicates
from aerolake.llm.packing import pack_documents
from aerolake.llm.secrets import find_secrets, redact_secrets, train_secret_model


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the base rules or are mostly boilerplate."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = train_line_model(docs, read_table(spark, root, "labels"))
    return judge_quality(docs, model).where("quality.kept").drop("quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts, and count their characters anew."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    clean = redact_secrets(find_secrets(docs, train_secret_model(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay documents out so that sources follow their target weights all along."""
    return in_mixed_order(mix_sources(docs.select(*DOCUMENT_COLUMNS)), DOCUMENT_COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack documents into sequences of one length, in the order in which they are stored."""
    return pack_documents(docs, order=stored_order())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("secrets", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; the packed sequences."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name.replace(' ', '-')}")
    return docs
