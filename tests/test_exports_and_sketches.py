"""JSON exports round-trip exactly; approximate reports stay within their error bounds."""

import datetime as dt
import json
import os

import duckdb
import pandas as pd

from seatline.plans import bookings as booking_jobs
from seatline.plans import delivery as delivery_jobs
from seatline.plans import flights as flight_jobs


def _iso(v):
    if v is None:
        return None
    return v.replace(tzinfo=None).isoformat()


def _parse_time(s):
    if s is None:
        return None
    return dt.datetime.fromisoformat(s.replace("Z", "+00:00")).replace(tzinfo=None).isoformat()


def test_flights_json_round_trip(spark, odd):
    got = {r.id: json.loads(r.json) for r in flight_jobs.export_flights_json(spark, odd).collect()}
    view = {r.id: r for r in flight_jobs.flight_view(spark, odd).collect()}
    assert set(got) == set(view)
    for k, obj in got.items():
        v = view[k]
        assert obj["id"] == v.id and obj["flight_number"] == v.flight_number and obj["airline"] == v.airline
        assert obj["route"] == {"origin": v.route.origin, "destination": v.route.destination}
        assert _parse_time(obj["departure_time"]) == _iso(v.departure_time)
        assert obj["total_seats"] == v.total_seats and obj["price"] == v.price and obj["status"] == v.status


def test_bookings_json_by_email_keeps_order(spark, odd):
    got = {r.passenger_email: (r.bookings, json.loads(r.json)) for r in booking_jobs.export_bookings_by_email(spark, odd).collect()}
    b = pd.read_parquet(os.path.join(odd, "bookings.parquet"))
    for email, grp in b.groupby("passenger_email"):
        n, arr = got[email]
        assert n == len(grp) == len(arr)
        assert [int(o["id"]) for o in arr] == sorted(grp["id"].tolist(), reverse=True)


def test_subject_export_counts(spark, sf01):
    got = {}
    for r in delivery_jobs.export_subject_data(spark, sf01).collect():
        got[(r.request_id, r.source)] = got.get((r.request_id, r.source), 0) + 1
        json.loads(r.record)
    con = duckdb.connect()
    want = dict(((rid, src), n) for rid, src, n in con.sql(f"""
      WITH r AS (SELECT * FROM '{sf01}/subject_requests.parquet'),
      n AS (SELECT DISTINCT * FROM '{sf01}/notifications.parquet'),
      a AS (SELECT DISTINCT * FROM '{sf01}/delivery_attempts.parquet')
      SELECT r.request_id, 'notifications', count(*) FROM r JOIN n USING (user_id) GROUP BY 1
      UNION ALL SELECT r.request_id, 'preferences', count(*) FROM r JOIN '{sf01}/preferences.parquet' p USING (user_id) GROUP BY 1
      UNION ALL SELECT r.request_id, 'delivery_attempts', count(*) FROM r
        JOIN (SELECT DISTINCT user_id, notification_id FROM n) k USING (user_id) JOIN a USING (notification_id) GROUP BY 1
    """).fetchall())
    assert got == want


def test_heavy_flights_within_bounds(spark, sf01):
    got = {r.flight_id: r.share for r in booking_jobs.approx_heavy_flights(spark, sf01).collect()}
    rows = duckdb.sql(f"""
      WITH c AS (SELECT DISTINCT ON (seq) * FROM '{sf01}/booking_commands.parquet' WHERE op = 'CREATE'),
      k AS (SELECT CASE WHEN regexp_full_match(trim(flight_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(flight_id) AS BIGINT) END AS f FROM c)
      SELECT f, count(*) / sum(count(*)) OVER () FROM k WHERE f IS NOT NULL GROUP BY f""").fetchall()
    true = dict(rows)
    assert all(f in got for f, s in true.items() if s >= 0.01)
    assert all(true[f] >= 0.009 for f in got)
    assert all(abs(got[f] - true[f]) <= 0.0005 for f in got)


def test_approx_latency_ranks_within_bounds(spark, sf01):
    exact = {r.kind: r for r in delivery_jobs.latency_report(spark, sf01).collect()}
    approx = {r.kind: r for r in delivery_jobs.approx_latency_report(spark, sf01).collect()}
    assert set(exact) == set(approx)
    lat = duckdb.sql(f"""
      WITH n AS (SELECT DISTINCT ON (notification_id) * FROM '{sf01}/notifications.parquet')
      SELECT kind, (epoch_us(enqueued_at) - epoch_us(accepted_at)) / 1000.0 FROM n WHERE enqueued_at IS NOT NULL""").fetchall()
    by_kind = {}
    for k, v in lat:
        by_kind.setdefault(k, []).append(v)
        by_kind.setdefault("ALL", []).append(v)
    for k, vals in by_kind.items():
        vals.sort()
        n = len(vals)
        for p, got in [(0.95, approx[k].enqueue_p95_ms), (0.99, approx[k].enqueue_p99_ms)]:
            lo = vals[max(0, int((p - 0.005) * (n - 1)))]
            hi = vals[min(n - 1, int((p + 0.005) * (n - 1)) + 1)]
            assert lo <= got <= hi


def test_approx_load_profile_within_three_percent(spark, sf01):
    exact = {r.day: r for r in delivery_jobs.load_profile(spark, sf01).collect()}
    approx = {r.day: r for r in delivery_jobs.approx_load_profile(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for d, e in exact.items():
        a = approx[d]
        assert a.notifications == e.notifications and a.peak_per_second == e.peak_per_second
        assert abs(a.users - e.users) <= 0.03 * e.users
        assert abs(a.month_users - e.month_users) <= 0.03 * e.month_users
