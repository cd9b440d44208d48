"""Helpers shared by the corpus operators: tables, row keys, work tables, training samples."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.session import new_work_folder

# The columns every filtering or rewriting stage hands on.
DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, which cuts its lineage.

    The copy survives the loss of any executor, and what it feeds is not computed twice.
    """
    path = new_work_folder(df.sparkSession, purpose)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_order() -> Column:
    """The place of each row in a table read from files: by file, then by row within it."""
    name = F.col("_metadata.file_name")  # numbered; numbers that outgrow their padding make it longer
    return F.struct(F.length(name).alias("length"), name.alias("name"), F.col("_metadata.row_index").alias("row"))


def finite_vector(vector: Column, below: float = float("inf")) -> Column:
    """True where a vector has components, and all are numbers smaller in size than ``below``."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < below))
    return F.coalesce((F.size(vector) > 0) & good, F.lit(False))


def vector_matrix(column: pa.Array, dtype) -> np.ndarray:
    """Vectors of one length in an Arrow list column as the rows of a matrix."""
    return column.flatten().to_numpy().astype(dtype).reshape(len(column), -1)


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is never trained on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, target: str, bound: int,
                    max_total: int = 24_000_000) -> DataFrame:
    """Up to ``bound`` labelled texts outside the held-out fifth: ``text``, ``label``.

    Ids are drawn in the order of their hash, so the draw is the same on every run.  A text is passed over if
    it would bring all characters drawn above ``max_total``, which bounds what a driver-side fit receives;
    long texts take part as others do.  An id labelled twice counts once, with its larger label; null labels
    and null texts are left out.
    """
    drawn = (labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max(target).cast("int").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(bound))
    texts = documents.select("doc_id", "text").where(F.col("text").isNotNull())
    # At most `bound` rows of a few numbers, whatever the size of the corpus.
    sizes = texts.join(F.broadcast(drawn), "doc_id").groupBy("doc_id", "label").agg(F.sum(F.length("text")).alias("size"))
    chosen, total = [], 0
    for r in sizes.orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if total + r.size <= max_total:
            chosen.append((r.doc_id, r.label))
            total += r.size
    kept = documents.sparkSession.createDataFrame(chosen, sizes.select("doc_id", "label").schema)
    return texts.join(F.broadcast(kept), "doc_id").select("text", "label")
