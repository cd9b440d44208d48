"""Each query with reference SQL returns the same rows as DuckDB on the sample tables."""

import pytest

from aerolake import jobs
from aerolake.oracle import oracle_sql
from tests.conftest import SAMPLE_AS_OF, data_dir
from tests.helpers import assert_same_rows, duck

ORDERED = {"hourly_traffic", "top_airports", "region_ranking", "top_airlines", "top_five_airlines"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(oracle_sql(SAMPLE_AS_OF)))
def test_query_matches_sql(spark, scale, name):
    root = data_dir(scale)
    spark.conf.set("spark.aerolake.asOf", SAMPLE_AS_OF)
    try:
        df = getattr(jobs, name)(spark, root)
        want = duck(root).execute(oracle_sql(SAMPLE_AS_OF)[name]).fetchall()
        assert_same_rows(df, want, ordered=name in ORDERED)
    finally:
        spark.conf.unset("spark.aerolake.asOf")
