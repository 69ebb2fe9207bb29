"""Sending decisions against a queue worked off one notification at a time."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from seatline.operators.delivery import dispatch_notifications
from seatline.operators.ordering import running_max
from seatline.plans import delivery as jobs
from tests.compare import duck


def strip(x):
    return x.strip(" \t\n\r\f\v")


def slow_dispatch(notifications, preferences, limit):
    wishes = {p["user_id"]: p for p in preferences}
    once = {n["notification_id"]: n for n in notifications}
    had, sent, out = set(), {}, {}
    for n in sorted(once.values(), key=lambda n: (n["accepted_at"], n["notification_id"])):
        p, user, kind = wishes.get(n["user_id"], {}), n["user_id"], n["kind"]
        off = {strip(c).lower() for c in p.get("disabled_channels") or [] if c}
        plan = [c for c in ("push", "email", "sms") if c not in off]
        first = strip(p.get("preferred_channel") or "").lower()
        if first in plan and first != "sms":
            plan = [first] + [c for c in plan if c != first]
        plan = plan or (["push"] if kind == "TRANSACTIONAL" else [])
        day = n["accepted_at"].astimezone(dt.timezone.utc).date()
        if kind != "TRANSACTIONAL" and kind in {strip(k).upper() for k in p.get("muted_kinds") or [] if k}:
            out[n["notification_id"]] = ("MUTED", None, None)
        elif not plan:
            out[n["notification_id"]] = ("NO_CHANNEL", None, None)
        elif kind == "MARKETING" and n["campaign_id"] is not None and (user, n["campaign_id"]) in had:
            out[n["notification_id"]] = ("REPEATED", None, None)
        else:
            if kind == "MARKETING":
                had.add((user, n["campaign_id"]))
            while kind != "TRANSACTIONAL" and sent.get((user, day), 0) >= limit:
                day += dt.timedelta(days=1)
            if kind != "TRANSACTIONAL":
                sent[user, day] = sent.get((user, day), 0) + 1
            out[n["notification_id"]] = ("SEND", plan[0], day)
    return out


def decisions(df):
    return {r.notification_id: (r.decision, r.channel, r.send_day) for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_job_matches_a_serial_queue(spark, request, folder):
    location = request.getfixturevalue(folder)
    notes, wishes = (duck(location, f"SELECT * FROM {t}") for t in ("notifications", "preferences"))
    assert decisions(jobs.dispatch_notifications(spark, location)) == slow_dispatch(notes, wishes, 1)


def test_busy_users_wait_their_turn(spark):
    pick, start = random.Random(1), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    fields = "notification_id bigint, user_id bigint, kind string, campaign_id bigint, accepted_at timestamp"
    kinds = ["SERVICE", "SERVICE", "MARKETING", "TRANSACTIONAL"]
    rows = []
    for i in range(900):
        kind, user = pick.choice(kinds), pick.choice([1, 1, 1, 2, 3, i])
        rows.append((i, user, kind, pick.choice([None, 1, 2, 3]) if kind == "MARKETING" else None, start + dt.timedelta(hours=pick.choice([1, 1, 30, 500, pick.randint(0, 900)]))))
    notes = spark.createDataFrame(rows + rows[:20], fields)
    wishes = [{"user_id": 2, "preferred_channel": "\temail ", "disabled_channels": None, "muted_kinds": ["marketing\t", None]}]
    wishes += [{"user_id": 3, "preferred_channel": None, "disabled_channels": ["PUSH", "sms ", "email"], "muted_kinds": None}]
    prefs = spark.createDataFrame([tuple(w.values()) for w in wishes], "user_id bigint, preferred_channel string, disabled_channels array<string>, muted_kinds array<string>")
    names = [f.split()[0] for f in fields.split(", ")]
    for limit in (1, 3):
        assert decisions(dispatch_notifications(notes, prefs, limit)) == slow_dispatch([dict(zip(names, r)) for r in rows], wishes, limit)


def test_running_max_over_split_keys(spark):
    pick = random.Random(2)
    rows = [(pick.choice(["a", "a", "b", None]), i, pick.randint(-50, 50)) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    got = {r.i: r.m for r in running_max(df, ["k"], ["i"], F.col("v"), "m").collect()}
    most = {}
    for k, i, v in rows:
        most[k] = max(v, most.get(k, v))
        assert got[i] == most[k]
