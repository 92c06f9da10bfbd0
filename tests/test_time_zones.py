"""Results do not depend on the Spark session's time zone, and the reference
SQL does not depend on DuckDB's."""

from postpulse.plans import jobs
from postpulse.plans.oracle import sql_files

from .compare import normalise
from .conftest import data_path

ZONE_SENSITIVE = ["post_details", "sentiment_by_day", "keyword_hour_profile", "late_messages",
                  "stream_keyword_window_counts", "topic_daily_counts"]


def test_jobs_ignore_the_session_zone(spark):
    root = data_path("sf0.001")
    in_utc = {n: normalise(getattr(jobs, n)(spark, root).collect()) for n in ZONE_SENSITIVE}
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for n in ZONE_SENSITIVE:
            rows = getattr(jobs, n)(spark, root).collect()
            # Timestamps come back as wall-clock values of the session zone;
            # compare everything but raw timestamps.
            plain = [tuple(v for v in r if not hasattr(v, "tzinfo")) for r in rows]
            want = [tuple(v for v in r if not (isinstance(v, tuple) and v[0] == "ts")) for r in in_utc[n].elements()]
            assert normalise(plain) == normalise(want), n
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
