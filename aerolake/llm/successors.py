"""Each row beside the one that follows it, without sorting a table in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS_PER_PARTITION = 4
_LAST = (1 << 63) - 1


def _bucket_of(key: Column, starts: list[int]) -> Column:
    """The number of the last start that is not above ``key``, searched in two steps."""
    width = max(1, int(len(starts) ** 0.5))
    groups = [starts[i:i + width] for i in range(0, len(starts), width)]
    not_above = lambda values: F.greatest(F.size(F.filter(values, lambda s: s <= key)), F.lit(1)) - 1
    literal = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    group = not_above(literal([g[0] for g in groups]))
    return group * width + not_above(F.get(F.array(*map(literal, groups)), group))


def with_next_row(rows: DataFrame, key: str, tie: str) -> DataFrame:
    """``rows`` with a column ``next``: the row that follows by ``key`` (an integer), then by ``tie``.

    The last row is followed by the first, so a single row follows itself.  Null keys come last.
    Rows are dealt into ranges of about equal size, and the first row of each range is also sent to
    the range before it.  Only the starts of the ranges reach the driver, a few per shuffle partition.
    """
    spark = rows.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key).cast("long"), F.lit(_LAST))
    shares = [i / buckets for i in range(1, buckets)]
    least, cuts = rows.select(place.alias("place")).agg(
        F.min("place"), F.percentile_approx("place", shares, 20 * buckets)).first()
    starts = sorted({least, *(cuts or [])} - {None}) or [0]

    columns = rows.columns
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), place.alias("place"), F.col(tie).alias("tie"))
    at = packed.withColumn("bucket", _bucket_of(F.col("place"), starts))
    # A range's first row is a guest at the end of the range before it; the very first one, of the last range.
    stands = lambda bucket, guest: F.struct(bucket.cast("int").alias("bucket"), F.lit(guest).alias("guest"))
    opens = F.col("place") == F.get(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("bucket"))
    before = F.pmod(F.col("bucket") - 1, F.lit(len(starts)))
    spots = F.when(opens, F.array(stands(F.col("bucket"), False), stands(before, True))).otherwise(
        F.array(stands(F.col("bucket"), False)))
    order = Window.partitionBy("bucket").orderBy("guest", "place", "tie")
    return (at.withColumn("spot", F.explode(spots)).select("row", "place", "tie", "spot.*")
            .withColumn("next", F.lead("row").over(order)).where("not guest").select("row.*", "next"))
