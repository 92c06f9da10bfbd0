"""Stored tables: the same result in one run or several, in any order of arrival."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from postpulse.operators import post_store, report, upsert
from postpulse.plans.catalog import TableSet
from postpulse.sources.messages import latest_post_versions, with_decoded_post
from postpulse.sources.posts import POST_COLUMNS
from postpulse.streaming import jobs as stream
from postpulse.streaming import tables as streamed

from .compare import normalise
from .conftest import data_path


@pytest.fixture(scope="module")
def tables(spark):
    return TableSet(spark, data_path("odd"))


def files(table):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{table.path}/**", recursive=True)}


def rows(df):
    return normalise(df.collect())


def versions_by_hand(messages):
    """The history of a list of good messages, one id at a time."""
    found, copies = [], {(m.topic, m.partition, m.offset): m for m in messages}.values()
    by_id = {}
    for m in sorted(copies, key=lambda m: (m.seen_at, m.offset, m.partition, m.topic)):
        posts = by_id.setdefault(m.id, [])
        post = tuple(m[c] for c in POST_COLUMNS)
        if not posts or posts[-1][0] != post:
            posts.append((post, m.seen_at))
    for posts in by_id.values():
        for k, (post, start) in enumerate(posts):
            found.append((post[0], k + 1, *post[1:], start, posts[k + 1][1] if k + 1 < len(posts) else None))
    return normalise(found)


def test_history_in_one_run_or_several(spark, tables, scratch):
    seen = post_store.seen_posts(tables.decoded_messages())
    want = versions_by_hand(seen.collect())
    once = post_store.history_table(spark, f"{scratch}/once")
    assert post_store.merge_history(once, seen)
    assert rows(post_store.history(once)) == want
    before = files(once)
    assert not post_store.merge_history(once, seen)
    assert {f: t for f, t in files(once).items() if "/staged/" not in f and "staged" not in os.path.basename(f) and os.path.isfile(f)} == {
        f: t for f, t in before.items() if "/staged/" not in f and os.path.isfile(f)}
    # Three runs; which message comes in which has nothing to do with its time.
    several = post_store.history_table(spark, f"{scratch}/several", buckets=3)
    for k in (2, 0, 1):
        post_store.merge_history(several, seen.where(F.pmod(F.xxhash64("offset"), F.lit(3)) == k))
    assert rows(post_store.history(several)) == want


def test_late_message_splits_a_version(spark, scratch):
    """Made-up messages of one post: A at 1 and 5 o'clock, then a late B from 3 o'clock, over two days."""
    def seen(*events):
        data = [(7, None, "n", text, 1, None, None, None, offset, 0, "t") for offset, text in events]
        df = spark.createDataFrame(data, post_store.STORED_POST)
        return df.withColumn("seen_at", F.timestamp_seconds(F.col("offset") * 3600 * 9))

    table = post_store.history_table(spark, f"{scratch}/t")
    post_store.merge_history(table, seen((1, "A"), (5, "A"), (6, "C")))
    assert [(r.version, r.text) for r in post_store.history(table).orderBy("version").collect()] == [(1, "A"), (2, "C")]
    post_store.merge_history(table, seen((3, "B")))
    found = post_store.history(table).orderBy("version").collect()
    assert [(r.version, r.text) for r in found] == [(1, "A"), (2, "B"), (3, "A"), (4, "C")]
    assert all(a.valid_to == b.valid_from for a, b in zip(found, found[1:])) and found[-1].valid_to is None


def test_merged_posts_and_report_follow_changes(spark, tables, scratch):
    scorer, terms = tables.scorer(), tables.terms()
    made = []

    def make(posts):
        made.append(posts.count())
        return report.post_report(posts, scorer, "manchester", terms)

    posts = post_store.post_table(spark, f"{scratch}/posts", buckets=40)
    reports = post_store.VersionedTable(spark, f"{scratch}/report", stream.REPORT_SCHEMA, posts.part)
    decoded = tables.decoded_messages()
    seen = post_store.seen_posts(decoded)
    assert post_store.merge_latest(posts, post_store.unseen_posts(tables.posts()))
    post_store.update_report(reports, posts, make)
    for part in (F.col("offset") % 2 == 1, F.lit(True)):
        assert post_store.merge_latest(posts, seen.where(part))
    post_store.update_report(reports, posts, make)
    merged = upsert.merge_posts(tables.posts(), decoded)
    assert posts.read().count() == merged.count()
    logged = seen.select("id").distinct()
    assert rows(posts.read().select(*POST_COLUMNS).join(logged, "id", "left_semi")) == rows(merged.join(logged, "id", "left_semi"))
    assert rows(reports.read()) == rows(report.post_report(posts.read(), scorer, "manchester", terms))
    assert made[1] == logged.count()  # only changed posts are reported anew
    before = posts.state(), reports.state()
    assert not post_store.merge_latest(posts, seen.unionByName(post_store.unseen_posts(tables.posts())))
    assert post_store.update_report(reports, posts, make) == 0
    assert (posts.state(), reports.state()) == before
    # One changed post touches one bucket; the folders of the others stay.
    newest = seen.orderBy(F.desc("seen_at")).limit(1).withColumn("seen_at", F.col("seen_at") + F.expr("interval 1 day"))
    assert post_store.merge_latest(posts, newest)
    old, new = before[0]["parts"], posts.state()["parts"]
    assert sum(old[p] != new[p] for p in old) == 1


def test_interrupted_write_leaves_the_table_readable(spark, scratch):
    table = post_store.post_table(spark, f"{scratch}/t")
    one = spark.createDataFrame([(1, None, "n", "first", 1, None, None)], "id long, date timestamp, name string, text string, retweets int, country string, hashtags string")
    post_store.merge_latest(table, post_store.unseen_posts(one))
    switch, table._switch = table._switch, lambda state: 1 / 0
    newer = post_store.unseen_posts(one.withColumns({"retweets": F.lit(5), "text": F.lit("second")}))
    with pytest.raises(ZeroDivisionError):
        post_store.merge_latest(table, newer)
    os.makedirs(f"{table.path}/versions/9")  # a version that was never finished
    assert [r.text for r in table.read().collect()] == ["first"]
    table._switch = switch
    assert post_store.merge_latest(table, newer)
    assert [r.text for r in table.read().collect()] == ["second"]
    assert len(table.unused_folders()) == 2


@pytest.fixture(scope="module")
def log_parts(spark, tables, tmp_path_factory):
    """The message log in files that have nothing to do with its order."""
    folder = str(tmp_path_factory.mktemp("parts")) + "/log"
    tables.messages().repartition(5, F.xxhash64("offset", "topic")).write.parquet(folder)
    return sorted(glob.glob(f"{folder}/part-*.parquet"))


def stream_in_runs(spark, parts, inbox, run):
    """Two runs over new files, and one over a replay of the first."""
    os.makedirs(inbox)
    for k, names in enumerate((parts[:3], parts[3:], parts[:1])):
        for name in names:
            shutil.copy(name, f"{inbox}/{k}-{os.path.basename(name)}")
        result = run(stream.read_message_stream(spark, inbox, max_files_per_trigger=1))
    return result


def test_archive_over_several_runs(spark, tables, log_parts, scratch):
    def run(messages):
        return streamed.stream_archive(messages, streamed.archive_table(spark, f"{scratch}/archive"), f"{scratch}/ck")

    found = stream_in_runs(spark, log_parts, f"{scratch}/inbox", run)
    want = tables.messages().dropDuplicates(streamed.MESSAGE_KEY)
    assert rows(found.select(*want.columns)) == rows(want)
    assert found.where(~F.col("day").eqNullSafe(F.to_date("timestamp"))).count() == 0
    parts = streamed.archive_table(spark, f"{scratch}/archive").state()["parts"]
    assert all(len(parts[day]) == 1 for day in sorted(parts)[:-1])


@pytest.mark.parametrize("fold_every", [2, 100])
def test_streamed_posts_with_any_folds(spark, tables, log_parts, scratch, fold_every):
    def run(messages):
        posts = streamed.StreamedPosts(spark, f"{scratch}/posts", fold_every)
        found = streamed.stream_post_table(messages, posts, f"{scratch}/ck")
        posts.write_batch(tables.messages(), 0)  # a batch repeated after its fold
        return found

    found = stream_in_runs(spark, log_parts, f"{scratch}/inbox", run)
    want = latest_post_versions(tables.decoded_messages()).drop("messages")
    assert rows(found.select(*want.columns)) == rows(want)


def test_readers_find_each_id_once_before_a_fold(spark, tables, scratch):
    posts = streamed.StreamedPosts(spark, f"{scratch}/posts")
    for k in range(3):
        posts.write_batch(tables.messages().where(F.col("offset") % 3 == k), k)
    want = latest_post_versions(with_decoded_post(tables.messages())).drop("messages")
    assert rows(posts.read().select(*want.columns)) == rows(want)
    posts.fold()
    assert rows(posts.read().select(*want.columns)) == rows(want)
