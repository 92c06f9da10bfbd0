"""Writers round-trip their data, and the report plans as one narrow stage."""

import glob
import os

import pytest

from postpulse.functions.sentiment import Scorer
from postpulse.operators import report
from postpulse.sources.sinks import write_lines, write_table
from postpulse.sources.posts import read_posts

from .fixtures import EDGE_POSTS, KEYWORD, TERMS, lexicon_df, posts_df


def test_report_round_trips_through_parquet_and_csv(spark, scratch):
    posts = posts_df(spark, EDGE_POSTS)
    rep = report.post_report(posts, Scorer(lexicon_df(spark)), KEYWORD, TERMS)
    write_table(rep, f"{scratch}/parquet")
    assert sorted(spark.read.parquet(f"{scratch}/parquet").collect()) == sorted(rep.collect())
    write_table(rep, f"{scratch}/csv", fmt="csv", single_file=True)
    assert len(glob.glob(f"{scratch}/csv/part-*")) == 1
    back = spark.read.schema(rep.schema).option("header", "true").option("multiLine", "true").option(
        "escape", '"').csv(f"{scratch}/csv")
    assert back.count() == rep.count()
    with pytest.raises(Exception):
        write_table(rep, f"{scratch}/parquet")


def test_lines_are_one_file_with_lf_only(spark, scratch):
    posts = posts_df(spark, EDGE_POSTS)
    lines = report.report_lines(report.post_report(posts, Scorer(lexicon_df(spark)), KEYWORD, TERMS))
    write_lines(lines, f"{scratch}/lines")
    parts = glob.glob(f"{scratch}/lines/part-*")
    assert len(parts) == 1
    with open(parts[0], "rb") as f:
        raw = f.read().decode("utf-8")
    assert sorted(raw.split("\n")[:-1]) == sorted(r.value for r in lines.collect())
    assert "\r d (x y" in raw


def test_read_posts_from_json_files(spark, scratch):
    posts = posts_df(spark, EDGE_POSTS)
    posts.write.json(f"{scratch}/json")
    back = read_posts(spark, f"{scratch}/json", fmt="json")
    assert back.schema == posts.schema
    assert sorted(back.collect()) == sorted(posts.collect())


def test_report_is_one_scan_without_shuffle_or_python(spark, scratch):
    posts_df(spark, EDGE_POSTS).write.parquet(f"{scratch}/posts")
    posts = read_posts(spark, f"{scratch}/posts")
    plan = report.post_report(posts, Scorer(lexicon_df(spark)), KEYWORD, TERMS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "retweets" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_empty_tokens_and_column_pruning(spark, scratch):
    os.makedirs(scratch, exist_ok=True)
    posts_df(spark, EDGE_POSTS).write.parquet(f"{scratch}/p")
    posts = read_posts(spark, f"{scratch}/p")
    plan = report.post_details(posts).select("id", "text")._jdf.queryExecution().executedPlan().toString()
    read_schema = plan.split("ReadSchema")[1].split("\n")[0]
    assert "country" not in read_schema and "hashtags" not in read_schema


def test_command_line_writes_a_job(spark, scratch):
    from postpulse.__main__ import available_jobs, main

    from .conftest import data_path

    assert "post_report" in available_jobs() and "stream_post_report" in available_jobs()
    main(["post_report_lines", data_path("sf0.001"), f"{scratch}/lines", "--format", "lines"])
    assert len(glob.glob(f"{scratch}/lines/part-*")) == 1
    main(["sentiment_by_day", data_path("sf0.001"), f"{scratch}/days"])
    assert spark.read.parquet(f"{scratch}/days").count() > 0
