"""Sessions of accounts, with messages in any order, in one run or several."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from postpulse.plans import jobs
from postpulse.streaming import sessions

from .compare import normalise
from .conftest import data_path

START = dt.datetime(2024, 2, 28, 22, tzinfo=dt.timezone.utc)


def sessions_by_hand(posts, pause):
    by_name, found = defaultdict(list), []
    for id_, name, date in posts:
        if name is not None and date is not None:
            by_name[name].append((date, id_))
    for name, events in by_name.items():
        runs = []
        for date, id_ in sorted(events):
            if not runs or date - runs[-1][-1][0] > pause:
                runs.append([])
            runs[-1].append((date, id_))
        found += [(name, run[0][0], run[-1][0], len({i for _, i in run})) for run in runs]
    return found


@pytest.mark.parametrize("minutes", [30, 7])
def test_sessions_whatever_the_order(spark, scratch, minutes):
    rng = random.Random(minutes)
    # Made-up posts: pauses of exactly the limit and a microsecond more, repeated ids and dates, before and after 1970.
    steps = [dt.timedelta(0), dt.timedelta(minutes=1), dt.timedelta(minutes=minutes), dt.timedelta(minutes=minutes, microseconds=1), dt.timedelta(hours=9)]
    posts, date = [(1, None, START), (2, "a", None), (3, "old", dt.datetime(1969, 12, 31, 23, 50, tzinfo=dt.timezone.utc)), (4, "old", dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))], START
    for _ in range(120):
        date += rng.choice(steps)
        posts.append((rng.randrange(60), rng.choice(["a", "a", "A", " a", ""]), date))
    want = normalise(sessions_by_hand(posts, dt.timedelta(minutes=minutes)))
    table = sessions.slot_table(spark, f"{scratch}/slots")
    rng.shuffle(posts)
    for part in (posts[:70], posts[50:], posts[:10], []):  # some arrive twice
        sessions.add_posts(table, spark.createDataFrame(part, "id long, name string, date timestamp"), minutes)
    assert normalise(sessions.sessions(table.read(), minutes).collect()) == want


def test_stored_sessions_stay_when_run_again(spark, scratch):
    first = normalise(jobs.stream_account_sessions(spark, data_path("sf0.001"), scratch).collect())
    assert first and normalise(jobs.stream_account_sessions(spark, data_path("sf0.001"), scratch).collect()) == first
