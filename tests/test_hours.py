"""Hours are those of UTC, also in a session whose time zone is off by half an hour."""

import datetime as dt

from trigrove.operators import lookup


def test_latency_by_utc_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    at = dt.datetime(2026, 3, 1, 10, 45, tzinfo=dt.timezone.utc)
    rows = [(i, 1, at + dt.timedelta(minutes=10 * i), at + dt.timedelta(minutes=10 * i, seconds=61 * i), "of the ", 3, None)
            for i in range(3)]
    requests = spark.createDataFrame(
        rows, "request_id long, session_id long, typed_at timestamp, received_at timestamp, typed string, k int, chosen string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = lookup.request_latency_profile(requests).selectExpr("unix_seconds(hour)", "requests", "late", "max_delay_s").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    ten = int(at.timestamp()) - 45 * 60
    assert sorted(map(tuple, got)) == [(ten, 2, 1, 61.0), (ten + 3600, 1, 1, 122.0)]
