"""Delivery commands from streams against a plain loop, whatever way the streams are cut and mixed."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq

from seatline.operators import delivery
from seatline.schemas import TABLES
from seatline.streaming.orchestration import Delivery, orchestrate_deliveries, orchestrate_deliveries_to
from tests.compare import duck

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def expected(notifications, plans, attempts):
    """(notification, channel, attempt) -> time of the row that asked first, one notification at a time."""
    first, results, out = {}, {}, {}
    for n in notifications:
        first.setdefault(n["notification_id"], n["accepted_at"])
    for a in attempts:
        results.setdefault(a["notification_id"], {}).setdefault((a["channel"], a["attempt_num"]), a)
    for n, plan in plans.items():
        out[n, plan[0], 1] = first[n]
        bad, final = {}, set()
        for (channel, attempt), a in results.get(n, {}).items():
            if a["result"] == "SUCCESS":
                break
            bad[channel] = bad.get(channel, 0) + 1
            if not a["retryable"] or bad[channel] >= 3:
                final.add(channel)
            open_channels = [c for c in plan if c not in final]
            if channel in open_channels:
                out.setdefault((n, channel, attempt + 1), a["ts"])
            elif open_channels:
                out.setdefault((n, open_channels[0], 1), a["ts"])
    return out


def commands(df):
    rows = df.collect()
    got = {(r.notification_id, r.channel, r.attempt_num): r.asked_at.astimezone(dt.timezone.utc) for r in rows}
    assert len(got) == len(rows), "a command was given twice"
    return got


def test_all_commands_of_the_tables(spark, sf001):
    tables = [duck(sf001, f"SELECT * FROM {t}") for t in ("notifications", "delivery_attempts")]
    plans = delivery.plan_channels(*[spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("notifications", "preferences")])
    want = expected(tables[0], {r.notification_id: r.channels for r in plans.collect()}, tables[1])
    got = commands(orchestrate_deliveries(spark, sf001))
    assert got == {k: v.astimezone(dt.timezone.utc) for k, v in want.items()}


def _write(spark, folder, name, part, rows):
    schema = spark.createDataFrame([], TABLES[name]).toArrow().schema
    path = folder / f"{name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    full = [{c: r.get(c) for c in schema.names} for r in rows]
    pq.write_table(pa.Table.from_pylist(full, schema), path / f"part-{part}.parquet")


def test_runs_go_on_where_the_last_one_ended(spark, tmp_path):
    pick = random.Random(4)
    notes = [{"notification_id": i, "correlation_id": str(i), "user_id": i % 9, "kind": pick.choice(["SERVICE", "TRANSACTIONAL"]),
              "accepted_at": T0 + dt.timedelta(seconds=i)} for i in range(60)]
    tries = [{"notification_id": pick.randint(0, 65), "channel": pick.choice(["push", "push", "email", "sms"]), "attempt_num": pick.randint(1, 4),
              "sent_at": T0, "ts": T0 + dt.timedelta(minutes=m), "result": pick.choice(["FAIL", "TIMEOUT", "FAIL", "SUCCESS"]),
              "retryable": pick.random() < 0.8} for m in range(500)]
    notes += notes[:5]
    wishes = [{"user_id": 1, "preferred_channel": "email\t", "updated_at": T0}, {"user_id": 2, "muted_kinds": [" service\n"], "updated_at": T0},
              {"user_id": 3, "disabled_channels": ["push", "sms", "email"], "updated_at": T0}]
    parts = [notes[:20], notes[20:40], notes[40:]], [tries[:200], tries[200:350], tries[350:]]
    results = []
    for name, order in (("results-first", "aabban"), ("notifications-first", "nnbnbb"), ("mixed", "nbanbn")):
        folder, at = tmp_path / name, [0, 0]
        _write(spark, folder, "preferences", 0, wishes)
        for table in ("notifications", "delivery_attempts"):
            _write(spark, folder, table, "0", [])
        steps = [c == "n" for c in order]
        while sum(at) < 6:
            is_note = steps.pop(0) if steps else at[0] < 3
            which = 0 if (is_note and at[0] < 3) or at[1] == 3 else 1
            _write(spark, folder, ("notifications", "delivery_attempts")[which], f"{at[which] + 1}", parts[which][at[which]])
            at[which] += 1
            if at[0] + at[1] in (2, 5, 6):  # some runs find several new files
                got = commands(orchestrate_deliveries_to(spark, str(folder), str(tmp_path / f"{name}-out"), max_files_per_trigger=pick.choice([None, 1])))
        assert {p.name for p in (tmp_path / f"{name}-out" / "commands").glob("channel=*")} == {"channel=push", "channel=email", "channel=sms"}
        results.append(got)
    tables = [spark.read.parquet(str(folder / f"{t}.parquet")) for t in ("notifications", "preferences")]
    plans = {r.notification_id: r.channels for r in delivery.plan_channels(*tables).collect()}
    assert plans[1][0] == "email" and {n["user_id"] for n in notes if n["notification_id"] not in plans} == {2, 3}
    assert results[0] == results[1] == results[2] == expected(notes, plans, tries)


def test_failures_lead_from_retries_to_the_next_channel():
    one = Delivery()
    assert list(one.hear("push", 1, "FAIL", True, 5)) == []  # waits for its notification
    assert list(one.accept(["push", "email"], 1)) == [("push", 1, 1), ("push", 2, 5)]
    assert list(one.hear("push", 1, "FAIL", False, 6)) == []  # a repeated report
    assert list(one.hear("push", 2, "FAIL", False, 7)) == [("email", 1, 7)]
    assert list(one.hear("sms", 1, "FAIL", True, 8)) == []  # off the plan: email was asked for already
    assert list(one.hear("email", 1, "SUCCESS", True, 9)) == [] and one.to_json() == '{"over": true}'
    assert list(one.hear("email", 2, "FAIL", True, 10)) == []


def _states(spark, run, tmp_path):
    """How many states a stream keeps for 3000 notifications."""
    notes = [{"notification_id": i, "correlation_id": str(i), "user_id": i, "kind": "SERVICE", "accepted_at": T0} for i in range(3000)]
    for name, rows in (("notifications", notes), ("delivery_attempts", []), ("preferences", [])):
        _write(spark, tmp_path / "in", name, 0, rows)
    run(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    return spark.read.format("statestore").load(str(tmp_path / "out" / "checkpoint")).count()


def test_commands_keep_the_states_of_many_notifications_together(spark, tmp_path):
    assert 0 < _states(spark, orchestrate_deliveries_to, tmp_path) <= 1024
