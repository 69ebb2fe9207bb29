"""Hand-worked cases on small rows built here (names and addresses are made up for the test)."""

import datetime as dt

from seatline.operators import delivery as d
from seatline.operators import inventory as inv

FLIGHTS = (
    "id bigint, flight_number string, airline string, origin string, destination string, "
    "departure_time timestamp_ntz, arrival_time timestamp_ntz, departure_date date, total_seats int, "
    "available_seats int, price bigint, status string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
HOLDS = "id bigint, flight_id string, booking_id string, seat_count int, status string, created_at timestamp_ntz, expires_at timestamp_ntz"
BOOKINGS = (
    "id bigint, flight_id string, passenger_name string, passenger_email string, seats int, total_price bigint, "
    "status string, created_at timestamp_ntz, updated_at timestamp_ntz"
)
COMMANDS = (
    "seq bigint, ts timestamp, op string, booking_id bigint, flight_id string, passenger_name string, "
    "passenger_email string, seat_count int"
)


def _seed_flights(spark):
    t = dt.datetime(2026, 2, 1)
    rows = [
        (1, "SU100", "Aeroflot", "LED", "MSQ", dt.datetime(2026, 3, 17, 10), dt.datetime(2026, 3, 17, 11, 30),
         dt.date(2026, 3, 17), 180, 180, 12000, "SCHEDULED", t, t),
        (2, "SU101", "Aeroflot", "LED", "MSQ", dt.datetime(2026, 3, 17, 18), dt.datetime(2026, 3, 17, 19, 30),
         dt.date(2026, 3, 17), 180, 50, 11000, "SCHEDULED", t, t),
        (3, "B2100", "Belavia", "MSQ", "LED", dt.datetime(2026, 3, 18, 9), dt.datetime(2026, 3, 18, 10, 30),
         dt.date(2026, 3, 18), 120, 120, 9000, "SCHEDULED", t, t),
    ]
    return spark.createDataFrame(rows, FLIGHTS)


def _persist(spark, tmp_path):
    def persist(df, name):
        path = str(tmp_path / f"{name}.parquet")
        df.write.parquet(path)
        return spark.read.parquet(path)

    return persist


def test_command_log_replay(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    name, mail = "Ivan Petrov", "ivan@example.com"

    def create(seq, b, flight, seats):
        return (seq, t0 + dt.timedelta(seconds=seq), "CREATE", b, flight, name, mail, seats)

    def cancel(seq, b):
        return (seq, t0 + dt.timedelta(seconds=seq), "CANCEL", b, None, None, None, None)

    log = [
        create(1, 1, "1", 2), create(2, 2, "2", 30), create(3, 3, "2", 30), create(4, 4, "2", 20),
        cancel(5, 2), cancel(6, 2), create(7, 5, "02", 30), cancel(8, 3), create(9, 6, "99", 1),
        create(10, 7, "abc", 1), create(11, 8, "1", 0),
        # odd rows: a null seat count, an address without '@', a repeated booking id on another flight
        create(12, 9, "3", None), (13, t0, "CREATE", 10, "3", name, "no-at-sign", 1), create(14, 1, "3", 1),
    ]
    commands = spark.createDataFrame(log, COMMANDS)
    holds = spark.createDataFrame([], HOLDS)
    bookings = spark.createDataFrame([], BOOKINGS)
    res = inv.apply_requests(commands, _seed_flights(spark), holds, bookings, inv.BOOKING_API,
                             _persist(spark, tmp_path))
    got = {r.seq: (r.outcome, r.total_price, r.seats_left) for r in res.requests.collect()}
    assert got == {
        1: ("CONFIRMED", 24000, 178), 2: ("CONFIRMED", 330000, 20), 3: ("SOLD_OUT", None, 20),
        4: ("CONFIRMED", 220000, 0), 5: ("CANCELLED", None, 30), 6: ("NO_ACTIVE_RESERVATION", None, None),
        7: ("CONFIRMED", 330000, 0), 8: ("BOOKING_NOT_FOUND", None, None), 9: ("FLIGHT_NOT_FOUND", None, None),
        10: ("INVALID_FLIGHT_ID", None, None), 11: ("INVALID_ROW", None, 178), 12: ("MALFORMED", None, None),
        13: ("MALFORMED", None, None), 14: ("ALREADY_EXISTS", None, 120),
    }
    seats = {r.id: r.available_seats for r in res.flights.collect()}
    assert seats == {1: 178, 2: 0, 3: 120}
    status = {r.id: r.status for r in res.bookings.collect()}
    assert status == {1: "CONFIRMED", 2: "CANCELLED", 4: "CONFIRMED", 5: "CONFIRMED"}
    holds_after = sorted((r.booking_id, r.status) for r in res.holds.collect())
    assert holds_after == [("1", "ACTIVE"), ("2", "RELEASED"), ("4", "ACTIVE"), ("5", "ACTIVE")]


def test_allocation_is_not_a_running_sum(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    log = [(i, t0, "CREATE", 100 + i, "2", "A", "a@b", n) for i, n in [(1, 30), (2, 30), (3, 20)]]
    res = inv.apply_requests(spark.createDataFrame(log, COMMANDS), _seed_flights(spark),
                             spark.createDataFrame([], HOLDS), spark.createDataFrame([], BOOKINGS),
                             inv.BOOKING_API, _persist(spark, tmp_path))
    assert [r.outcome for r in res.requests.orderBy("seq").collect()] == ["CONFIRMED", "SOLD_OUT", "CONFIRMED"]


def _plans(spark, rows):
    return spark.createDataFrame(rows, "notification_id bigint, kind string, channels array<string>")


def _attempts(spark, rows):
    t = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    full = [(n, ch, k, "p", t + dt.timedelta(seconds=s), t + dt.timedelta(seconds=s + 1), res, 200, retry)
            for n, ch, k, s, res, retry in rows]
    return spark.createDataFrame(
        full, "notification_id bigint, channel string, attempt_num int, provider string, sent_at timestamp, "
              "ts timestamp, result string, return_code int, retryable boolean")


def test_delivery_state_cases(spark):
    default = ["push", "email", "sms"]
    plans = _plans(spark, [(1, "TRANSACTIONAL", default), (2, "TRANSACTIONAL", default),
                           (3, "TRANSACTIONAL", default), (4, "TRANSACTIONAL", default),
                           (5, "TRANSACTIONAL", ["push", "sms"]), (6, "TRANSACTIONAL", default),
                           (7, "TRANSACTIONAL", default), (8, "TRANSACTIONAL", default)])
    attempts = _attempts(spark, [
        (2, "push", 1, 0, "SUCCESS", False),
        (3, "push", 1, 0, "FAIL", False),
        (4, "push", 1, 0, "FAIL", False), (4, "email", 1, 10, "SUCCESS", False),
        (5, "push", 1, 0, "FAIL", False), (5, "sms", 1, 10, "SUCCESS", False),
        (6, "push", 1, 0, "SUCCESS", False), (6, "email", 1, 5, "SUCCESS", False),
        (7, "push", 1, 0, "FAIL", False), (7, "email", 1, 5, "FAIL", False), (7, "sms", 1, 9, "TIMEOUT", False),
        # retryable failures exhaust a channel only after three attempts
        (8, "push", 1, 0, "TIMEOUT", True), (8, "push", 2, 3, "TIMEOUT", True),
    ])
    got = {r.notification_id: (r.state, r.channel) for r in d.delivery_state(plans, attempts).collect()}
    assert got == {
        1: ("PENDING", "push"), 2: ("DELIVERED", "push"), 3: ("PUSH_FAILED", "email"),
        4: ("DELIVERED", "email"), 5: ("DELIVERED", "sms"), 6: ("DELIVERED", "push"),
        7: ("EXHAUSTED", None), 8: ("PENDING", "push"),
    }
    flags = {r.notification_id: (r.second_success, r.off_plan, r.early_sms)
             for r in d.audit_deliveries(plans, attempts).collect()}
    assert flags[6] == (True, False, False)
    assert 5 not in flags
    assert 7 not in flags


def test_plan_rules(spark):
    n = spark.createDataFrame(
        [(1, "c1", 10, "TRANSACTIONAL", None, dt.datetime(2026, 3, 1), None),
         (2, "c2", 11, "MARKETING", 5, dt.datetime(2026, 3, 1), None),
         (3, "c3", 12, "MARKETING", 5, dt.datetime(2026, 3, 1), None),
         (4, "c4", 13, "SERVICE", None, dt.datetime(2026, 3, 1), None),
         (4, "c4", 13, "SERVICE", None, dt.datetime(2026, 3, 1), None),
         (5, "c5", 99, "SERVICE", None, dt.datetime(2026, 3, 1), None)],
        "notification_id bigint, correlation_id string, user_id bigint, kind string, campaign_id bigint, "
        "accepted_at timestamp, enqueued_at timestamp")
    p = spark.createDataFrame(
        [(10, " SMS ", ["push", "email", "sms"], ["transactional"], dt.datetime(2026, 3, 1)),
         (11, "Email", [" PUSH"], None, dt.datetime(2026, 3, 1)),
         (12, None, None, [" marketing "], dt.datetime(2026, 3, 1)),
         (13, "email", ["email", None, "fax"], [], dt.datetime(2026, 3, 1))],
        "user_id bigint, preferred_channel string, disabled_channels array<string>, muted_kinds array<string>, "
        "updated_at timestamp")
    plans = {r.notification_id: r.channels for r in d.plan_channels(n, p).collect()}
    assert plans == {1: ["push", "email"], 2: ["email", "sms"], 4: ["push", "sms"], 5: ["push", "email", "sms"]}


def test_quota_and_campaign(spark):
    t = dt.datetime(2026, 3, 1, 8, tzinfo=dt.timezone.utc)
    rows = [(i, f"c{i}", 1, "MARKETING" if i % 2 else "SERVICE", 7 if i % 2 else None,
             t + dt.timedelta(minutes=i), None) for i in range(1, 7)]
    rows.append((99, "c99", 1, "TRANSACTIONAL", None, t, None))
    n = spark.createDataFrame(rows, "notification_id bigint, correlation_id string, user_id bigint, kind string, "
                                    "campaign_id bigint, accepted_at timestamp, enqueued_at timestamp")
    q = {r.notification_id: r.decision for r in d.apply_quota(n).collect()}
    assert [q[i] for i in range(1, 7)] == ["ADMITTED"] * 3 + ["DEFERRED"] * 3 and q[99] == "ADMITTED"
    once = d.dedupe_campaign(n).collect()
    assert [(r.notification_id, r.campaign_id) for r in once] == [(1, 7)]
    sent = spark.createDataFrame([(1, 7)], "user_id bigint, campaign_id bigint")
    assert d.dedupe_campaign(n, sent).count() == 0
    hourly = {r.notification_id: r.decision for r in d.apply_quota(n, limit=1, period="hour").collect()}
    assert sum(v == "ADMITTED" for v in hourly.values()) == 2


def test_audit_against_opening_snapshot(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    t = dt.datetime(2026, 2, 1)
    flights = _seed_flights(spark)
    # booking 50 holds two ACTIVE holds of 5 seats on flight 1 (drift already in the snapshot)
    holds = spark.createDataFrame(
        [(1, "1", "50", 5, "ACTIVE", t, t), (2, "1", "50", 5, "ACTIVE", t, t)], HOLDS
    )
    bookings = spark.createDataFrame(
        [(50, "1", "Anna Sidorova", "anna@example.com", 5, 60000, "CONFIRMED", t, t)], BOOKINGS
    )
    log = [
        (1, t0, "CREATE", 1, "1", "Ivan Petrov", "ivan@example.com", 2),
        (2, t0, "CANCEL", 50, None, None, None, None),
    ]
    res = inv.apply_requests(spark.createDataFrame(log, COMMANDS), flights, holds, bookings, inv.BOOKING_API,
                             _persist(spark, tmp_path))
    against_opening = {
        r.flight_id: (r.available_seats, r.held_seats, r.expected, r.drift)
        for r in inv.audit_inventory(res.flights, res.holds, opening=(flights, holds)).collect()
    }
    # the cancel releases both holds but returns the seats of one: 5 seats vanish from flight 1
    assert against_opening == {1: (183, 2, 190, -5), 2: (50, 0, 50, 0), 3: (120, 0, 120, 0)}
    against_capacity = {r.flight_id: r.drift for r in inv.audit_inventory(res.flights, res.holds).collect()}
    assert against_capacity == {1: 5, 2: -130, 3: 0}


def test_failover_funnel_cases(spark):
    default = ["push", "email", "sms"]
    plans = _plans(spark, [(1, "SERVICE", default), (2, "SERVICE", default), (3, "SERVICE", ["email", "sms"]),
                           (4, "MARKETING", ["push", "email"]), (5, "SERVICE", default)])
    attempts = _attempts(spark, [
        (1, "push", 1, 0, "SUCCESS", False),                                          # delivered first time
        (2, "push", 1, 0, "TIMEOUT", True), (2, "push", 2, 3, "FAIL", False),         # push retried, then failover
        (2, "email", 1, 9, "SUCCESS", False),
        (3, "push", 1, 0, "SUCCESS", False),                                          # push is not in its plan
        (4, "push", 1, 0, "FAIL", False), (4, "email", 1, 5, "FAIL", False),          # exhausted
        # notification 5 has no attempt; notification 6 has attempts but no plan
        (6, "push", 1, 0, "SUCCESS", False),
    ])
    got = {(r.kind, r.position, r.channel): (r.planned, r.attempted, r.delivered, r.attempts)
           for r in d.failover_funnel(plans, attempts).collect()}
    assert got == {
        ("SERVICE", 1, "push"): (3, 2, 1, 3),
        ("SERVICE", 2, "email"): (3, 1, 1, 1),
        ("SERVICE", 3, "sms"): (3, 0, 0, 0),
        ("SERVICE", 1, "email"): (1, 0, 0, 0),
        ("SERVICE", 2, "sms"): (1, 0, 0, 0),
        ("SERVICE", None, "push"): (0, 1, 1, 1),
        ("MARKETING", 1, "push"): (1, 1, 0, 1),
        ("MARKETING", 2, "email"): (1, 1, 0, 1),
    }


def test_a_rejected_flight_blocks_no_later_one(spark, tmp_path):
    from seatline.plans.ingest import load_new_flights

    def flight(i, number, day, price=10):
        at = dt.datetime(2026, 5, day)
        return (i, number, "A", "LED", "MSQ", at, at, at.date(), 9, 9, price, "SCHEDULED", None, None)

    loaded = flight(5, "OLD", 1)
    loaded = (*loaded[:7], dt.date(2026, 4, 30), *loaded[8:])
    rows = [loaded, flight(10, "A1", 2, price=0), flight(11, "A1", 2), flight(12, "A1", 2), flight(13, "A1", 2, price=-1), flight(14, "A1", 3)]
    spark.createDataFrame(rows, FLIGHTS).write.parquet(str(tmp_path / "flights.parquet"))
    got = {r.former_id: (r.outcome, r.id) for r in load_new_flights(spark, str(tmp_path)).collect()}
    assert got == {10: ("REJECTED", None), 11: ("INSERTED", 6), 12: ("REJECTED", None), 13: ("REJECTED", None), 14: ("INSERTED", 7)}


def test_any_white_space_around_preferences_is_ignored(spark):
    notes = spark.createDataFrame([(1, 1, "MARKETING"), (2, 2, "SERVICE"), (3, 3, "SERVICE")], "notification_id bigint, user_id bigint, kind string")
    prefs = spark.createDataFrame(
        [(1, None, None, ["MARKETING\t"]), (2, "\nemail ", None, None), (3, None, ["\fpush\r\n"], ["\x0bnone"])],
        "user_id bigint, preferred_channel string, disabled_channels array<string>, muted_kinds array<string>",
    )
    assert {r.notification_id: r.channels for r in d.plan_channels(notes, prefs).collect()} == {2: ["email", "push", "sms"], 3: ["email", "sms"]}
