"""Audit of a topic's delivery: what each producer sent against what arrived.

Producers stamp a record with two headers, ``producer_id`` and ``sequence``, and count the sequence
from 0 in each partition.  Gaps, repeats and changed values therefore show without a second source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STREAM = ["topic", "topic_partition", "producer_id"]


def last_header(name: str) -> Column:
    """Value of the last header called ``name``, null when there is none."""
    named = F.filter("headers", lambda h: h["key"] == F.lit(name))
    return F.try_element_at(named, F.lit(-1))["value"]


def audit_topic_delivery(records: DataFrame) -> DataFrame:
    """Per producer and topic partition, how many messages are missing, repeated or altered.

    ``records`` has the columns of a Kafka source read with its headers.  Records whose headers are
    absent or malformed share one row per partition, with a null producer and only ``records`` filled.
    Copies meet first on their sequence and carry a digest, not the value, so neither a busy producer
    nor long messages gather in one task.
    """
    producer, sequence = last_header("producer_id").cast("string"), last_header("sequence").cast("string")
    stamped = (F.is_valid_utf8(producer) & (producer != "") & sequence.rlike(r"^[0-9]{1,18}\z"))
    sent = records.select(
        "topic", F.col("partition").alias("topic_partition"),
        F.when(stamped, producer).alias("producer_id"),
        F.when(stamped, sequence.try_cast("bigint")).alias("sequence"),
        F.sha2("value", 256).alias("digest"))
    copies = sent.groupBy(*STREAM, "sequence").agg(
        F.count("*").alias("copies"), (F.min("digest") != F.max("digest")).alias("differs"))
    known = F.col("producer_id").isNotNull()
    return (copies.groupBy(*STREAM)
            .agg(F.sum("copies").alias("records"), (F.max("sequence") + 1).alias("sent"),
                 F.count("sequence").alias("arrived"), F.count_if("differs").alias("altered"))
            .select(*STREAM, "records", "sent",
                    F.when(known, F.col("sent") - F.col("arrived")).alias("missing"),
                    F.when(known, F.col("records") - F.col("arrived")).alias("repeated"),
                    F.when(known, F.col("altered")).alias("altered")))


# Reference SQL (DuckDB).
AUDIT_TOPIC_DELIVERY_SQL = r"""
WITH named AS (
  SELECT topic, "partition" AS topic_partition, value,
         list_filter(headers, lambda h: h.key = 'producer_id')[-1].value AS p,
         list_filter(headers, lambda h: h.key = 'sequence')[-1].value AS s
  FROM topic_records),
decoded AS (SELECT *, TRY(decode(p)) AS pt, TRY(decode(s)) AS st FROM named),
sent AS (
  SELECT topic, topic_partition, value,
         CASE WHEN pt <> '' AND regexp_full_match(st, '[0-9]{1,18}') THEN pt END AS producer_id,
         CASE WHEN pt <> '' AND regexp_full_match(st, '[0-9]{1,18}') THEN CAST(st AS BIGINT) END AS seq
  FROM decoded),
changed AS (
  SELECT topic, topic_partition, producer_id, count(*) AS altered FROM (
    SELECT topic, topic_partition, producer_id, seq FROM sent WHERE seq IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT value) > 1) GROUP BY ALL)
SELECT s.topic, s.topic_partition, s.producer_id, count(*) AS records, max(seq) + 1 AS sent,
       CASE WHEN s.producer_id IS NOT NULL THEN max(seq) + 1 - count(DISTINCT seq) END AS missing,
       CASE WHEN s.producer_id IS NOT NULL THEN count(*) - count(DISTINCT seq) END AS repeated,
       CASE WHEN s.producer_id IS NOT NULL THEN coalesce(any_value(c.altered), 0) END AS altered
FROM sent s LEFT JOIN changed c USING (topic, topic_partition, producer_id)
GROUP BY s.topic, s.topic_partition, s.producer_id
"""
