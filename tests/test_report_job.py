"""The end-to-end report job over files, as a scheduled run would use it."""

import glob

import pytest

from postpulse.functions.sentiment import Scorer
from postpulse.operators import report
from postpulse.plans.report_job import report_of_written_table, run_report_job

from .compare import normalise
from .fixtures import EDGE_POSTS, KEYWORD, NEGATIVE, POSITIVE, TERMS, lexicon_df, posts_df


def write_list(path, words):
    with open(path, "w", encoding="utf-8") as f:
        f.write("".join(w + "\n" for w in words))


def test_job_writes_report_lines_and_counts(spark, scratch):
    posts_df(spark, EDGE_POSTS).write.json(f"{scratch}/posts")
    write_list(f"{scratch}/pos.txt", POSITIVE)
    write_list(f"{scratch}/neg.txt", NEGATIVE)
    counts = run_report_job(
        spark, f"{scratch}/posts", f"{scratch}/report", f"{scratch}/pos.txt", f"{scratch}/neg.txt", TERMS,
        keyword=KEYWORD, posts_format="json", lines_path=f"{scratch}/lines",
    )
    assert counts == {"total_posts": 15, "report_rows": 13}
    want = report.post_report(posts_df(spark, EDGE_POSTS), Scorer(lexicon_df(spark)), KEYWORD, TERMS)
    assert normalise(report_of_written_table(spark, f"{scratch}/report").collect()) == normalise(want.collect())
    assert len(glob.glob(f"{scratch}/lines/part-*")) == 1
    with pytest.raises(Exception):
        run_report_job(spark, f"{scratch}/posts", f"{scratch}/report", f"{scratch}/pos.txt", f"{scratch}/neg.txt",
                       TERMS, posts_format="json")


def test_missing_negative_list(spark, scratch):
    posts_df(spark, EDGE_POSTS).write.parquet(f"{scratch}/posts")
    write_list(f"{scratch}/pos.txt", POSITIVE)
    with pytest.raises(Exception):
        run_report_job(spark, f"{scratch}/posts", f"{scratch}/r1", f"{scratch}/pos.txt", f"{scratch}/none.txt", TERMS)
    run_report_job(spark, f"{scratch}/posts", f"{scratch}/r2", f"{scratch}/pos.txt", f"{scratch}/none.txt", TERMS,
                   missing_lists_ok=True, single_file=True)
    rows = {r.id: r.score for r in report_of_written_table(spark, f"{scratch}/r2").collect()}
    assert rows[2] == 0.0 and rows[15] == 0.0
    assert len(glob.glob(f"{scratch}/r2/part-*")) == 1
