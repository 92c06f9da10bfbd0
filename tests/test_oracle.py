"""Every job with reference SQL returns exactly what DuckDB computes from it."""

import pytest

from postpulse.plans import jobs
from postpulse.plans.oracle import sql_files

from .compare import diff_summary, duckdb_rows, normalise
from .conftest import data_path

TABLES = ("posts", "post_messages", "positive_words", "negative_words", "topic_terms", "watch_keywords",
          "term_subscriptions")
SQL = sql_files()


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, name, sf):
    root = data_path(sf)
    df = getattr(jobs, name)(spark, root)
    got = normalise(df.collect())
    cols, rows = duckdb_rows(SQL[name], root, TABLES)
    assert [c.lower() for c in cols] == [c.lower() for c in df.columns]
    want = normalise(rows)
    assert got == want, diff_summary(got, want)
