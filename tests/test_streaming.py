"""Streams give the batch answer whatever the batch sizes, and restarts
neither lose nor repeat output."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from postpulse.operators import report
from postpulse.operators.summaries import topic_daily_counts
from postpulse.plans import jobs
from postpulse.plans.catalog import TableSet
from postpulse.sources.messages import good_posts, latest_post_versions
from postpulse.sources.posts import POST_COLUMNS
from postpulse.streaming import jobs as stream

from .compare import normalise
from .conftest import data_path

PARTS = 5


@pytest.fixture(scope="module")
def tables(spark):
    return TableSet(spark, data_path("sf0.01"))


@pytest.fixture(scope="module")
def message_parts(spark, tables, tmp_path_factory):
    """The message log split into time-ordered files, staged one by one."""
    src = str(tmp_path_factory.mktemp("parts")) + "/log"
    tables.messages().repartitionByRange(PARTS, "timestamp", "offset").write.parquet(src)
    return sorted(glob.glob(f"{src}/part-*.parquet"))


def stage(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, folder)


def run_in_two_steps(spark, message_parts, scratch, run):
    """Run a stream over the first files, then restart it after the rest arrive."""
    inbox = f"{scratch}/inbox"
    stage(message_parts[:2], inbox)
    run(stream.read_message_stream(spark, inbox, max_files_per_trigger=1))
    stage(message_parts[2:], inbox)
    return run(stream.read_message_stream(spark, inbox, max_files_per_trigger=1))


def test_stream_report_equals_batch_report(spark, tables, message_parts, scratch):
    scorer, terms = tables.scorer(), tables.terms("football")

    def run(msgs):
        return stream.stream_post_report(spark, msgs, f"{scratch}/report", f"{scratch}/quarantine",
                                         f"{scratch}/ck", scorer, "manchester", terms)

    got = run_in_two_steps(spark, message_parts, scratch, run)
    batch = report.post_report(good_posts(tables.decoded_messages()), scorer, "manchester", terms)
    assert normalise(got.collect()) == normalise(batch.collect())
    bad = spark.read.parquet(f"{scratch}/quarantine").count()
    assert bad == tables.decoded_messages().where(~F.col("valid")).count()


def test_stream_report_with_a_term_table(spark, tables, message_parts, scratch):
    joined = TableSet(spark, data_path("sf0.01"), max_literal_terms=2)
    scorer, terms = tables.scorer(), joined.terms("football")

    def run(msgs):
        return stream.stream_post_report(spark, msgs, f"{scratch}/report", f"{scratch}/quarantine",
                                         f"{scratch}/ck", scorer, "manchester", terms)

    got = run_in_two_steps(spark, message_parts, scratch, run)
    batch = report.post_report(good_posts(tables.decoded_messages()), scorer, "manchester", tables.terms("football"))
    assert normalise(got.collect()) == normalise(batch.collect())


def test_running_counts_with_long_lists(spark, tables, message_parts, scratch):
    # Both lists count as too long for the plan, so every batch matches them with joins.
    joined = TableSet(spark, data_path("sf0.01"), max_literal_terms=2, max_literal_words=0)
    stage(message_parts, f"{scratch}/inbox")

    def both(name, run):
        return [
            normalise(run(stream.read_message_stream(spark, f"{scratch}/inbox"), t, f"{scratch}/{name}{k}").collect())
            for k, t in enumerate((tables, joined))
        ]

    want, got = both("match", lambda m, t, at: stream.stream_match_summary(m, "manchester", t.terms("football"), f"{at}/out", f"{at}/ck"))
    assert got == want
    want, got = both("day", lambda m, t, at: stream.stream_sentiment_by_day(m, t.scorer(), f"{at}/out", f"{at}/ck"))
    assert got == want


def test_stream_decode_and_dedupe(spark, tables, message_parts, scratch):
    decoded = run_in_two_steps(
        spark, message_parts, scratch,
        lambda m: stream.stream_decode_posts(spark, m, f"{scratch}/posts", f"{scratch}/ck"),
    )
    batch = good_posts(tables.decoded_messages()).select("partition", "offset", *POST_COLUMNS)
    assert normalise(decoded.collect()) == normalise(batch.collect())

    deduped = stream.stream_dedupe_messages(
        spark, stream.read_message_stream(spark, f"{scratch}/inbox", max_files_per_trigger=2),
        f"{scratch}/distinct", f"{scratch}/ck2",
    )
    assert normalise(deduped.collect()) == normalise(batch.select(*POST_COLUMNS).distinct().collect())


def test_stream_upsert_equals_latest_versions(spark, tables, message_parts, scratch):
    got = run_in_two_steps(
        spark, message_parts, scratch,
        lambda m: stream.stream_upsert_posts(spark, m, f"{scratch}/changes", f"{scratch}/ck"),
    )
    want = latest_post_versions(tables.decoded_messages()).select(*POST_COLUMNS)
    assert normalise(got.collect()) == normalise(want.collect())


def test_running_counts_equal_batch(spark, tables, message_parts, scratch):
    topics = tables.topics()
    got = run_in_two_steps(
        spark, message_parts, scratch,
        lambda m: stream.stream_topic_counts(m, topics, f"{scratch}/days", f"{scratch}/ck"),
    )
    posts = good_posts(tables.decoded_messages()).where(F.col("date").isNotNull())
    want = topic_daily_counts(posts, topics).drop("share")
    assert normalise(got.collect()) == normalise(want.collect())

    summary = stream.stream_match_summary(
        stream.read_message_stream(spark, f"{scratch}/inbox", max_files_per_trigger=2), "manchester",
        tables.terms("football"), f"{scratch}/totals", f"{scratch}/ck2",
    ).collect()[0]
    assert summary.messages == tables.messages().count()
    assert summary.good_posts == tables.decoded_messages().where("valid").count()


@pytest.mark.parametrize("job", [jobs.stream_decode_posts, jobs.stream_match_summary, jobs.stream_upsert_posts])
def test_jobs_resume_on_a_growing_log(spark, message_parts, scratch, job):
    log, run = f"{scratch}/post_messages.parquet", f"{scratch}/run"
    shutil.copy(data_path("sf0.01/topic_terms.parquet"), scratch)
    stage(message_parts[:2], log)
    first = job(spark, scratch, run_folder=run).collect()
    stage(message_parts[2:], log)
    second = job(spark, scratch, run_folder=run)
    assert normalise(second.collect()) == normalise(job(spark, scratch).collect()) != normalise(first)
    assert normalise(job(spark, scratch, run_folder=run).collect()) == normalise(second.collect())


def test_incremental_report_appends_only_new_files(spark, tables, scratch):
    scorer, terms = tables.scorer(), tables.terms("football")
    first, second = tables.posts().randomSplit([0.5, 0.5], seed=7)
    inbox = f"{scratch}/posts"

    def run():
        return stream.incremental_post_report(spark, inbox, f"{scratch}/report", f"{scratch}/ck",
                                              scorer, "manchester", terms)

    first.write.mode("append").parquet(inbox)
    after_first = run().count()
    assert after_first == report.post_report(first, scorer, "manchester", terms).count()
    second.write.mode("append").parquet(inbox)
    got = run()
    assert normalise(got.collect()) == normalise(
        report.post_report(tables.posts(), scorer, "manchester", terms).collect()
    )
    assert run().count() == got.count()


def test_update_mode_with_a_lateness_bound(spark, tables, message_parts, scratch):
    # A bound longer than any lateness in the data keeps every post, so the
    # update log reduces to the batch answer while state can expire.
    def run(msgs):
        return stream.run_updates(
            spark, stream.keyword_window_counts(msgs, "manchester", lateness="3650 days"),
            f"{scratch}/updates", f"{scratch}/ck", ["window_start"],
        )

    got = run_in_two_steps(spark, message_parts, scratch, run)
    posts = good_posts(tables.decoded_messages()).where(F.col("date").isNotNull())
    want = posts.groupBy(F.window("date", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.lower("text").contains("manchester") | F.lower("hashtags").contains("manchester")).alias("kw"),
    ).select(F.col("w.start"), F.col("w.end"), "posts", "kw")
    assert normalise(got.collect()) == normalise(want.collect())


def test_dedupe_with_a_key_expiry_bound(spark, tables, message_parts, scratch):
    stage(message_parts, f"{scratch}/inbox")
    got = stream.stream_dedupe_messages(
        spark, stream.read_message_stream(spark, f"{scratch}/inbox", max_files_per_trigger=1),
        f"{scratch}/distinct", f"{scratch}/ck", within="3650 days",
    )
    batch = good_posts(tables.decoded_messages()).select(*POST_COLUMNS).distinct()
    assert normalise(got.collect()) == normalise(batch.collect())
