"""Seat inventory: reserve, release, create, cancel and replay, applied to whole tables of
requests with the result of serial execution in ``seq`` order.

Allocation is an ordered fold, not a running sum: a request that does not fit
takes nothing, so a later, smaller request can still fit. What can be decided
row by row (id parsing, flight lookup, status and row checks) is decided with
column expressions and joins; only requests whose outcome depends on earlier
ones reach the fold.

The fold's state is the free seats of each flight and, per booking id, whether
it holds an ACTIVE hold and on which flight. A booking id can tie flights
together (a create retried on another flight, a cancel refunding a hold on
another flight), so flights linked through such bookings form a component
(``min_label_components``); components are disjoint, so each is folded
independently. Cancels alone need no fold (``apply_cancels``). Rows are hash-partitioned by component and sorted by
(component, seq); ``mapInPandas`` walks each partition's Arrow batches in order
and keeps only the state of the current component in memory. A booking is
remembered only once a request has changed it and until its last request, so memory
follows the seats that were granted, not every booking that has asked.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatline.functions.columns import ascii_int, decimal_text_key, email_ok, same_id, text_len, utc_literal
from seatline.operators.components import min_label_components
from seatline.operators.ordering import ordered_position, running_sum

# Event kinds reaching the fold.
CANDIDATE = 0  # a create whose outcome depends on earlier requests
PROBE = 1  # a create rejected on its own row whose flight exists: reports the flight's free seats
CANCEL = 2  # a cancel or release of a booking id
STATIC = -1  # decided without the fold

NO_ID = -(2**63)
HOLD_LIFETIME = "INTERVAL 1 HOUR"
UNSIGNED_32 = 2**32


@dataclass(frozen=True)
class Rules:
    """Which call's checks apply.

    The booking API checks the request and the flight status before the hold
    exists test and needs a booking row to cancel; the reservation call tests
    for an existing hold first, reads the seat count as unsigned, checks a zero
    count after capacity and ignores flight status and booking rows.
    """

    reserve_call: bool
    require_booking: bool
    granted: str
    released: str


BOOKING_API = Rules(reserve_call=False, require_booking=True, granted="CONFIRMED", released="CANCELLED")
RESERVATION_CALL = Rules(reserve_call=True, require_booking=False, granted="RESERVED", released="RELEASED")


@dataclass
class Outcome:
    """Result of applying requests: one row per request plus the three new tables."""

    requests: DataFrame
    flights: DataFrame
    holds: DataFrame
    bookings: DataFrame | None


def _flights_keyed(flights: DataFrame) -> DataFrame:
    return flights.select(
        F.col("id").alias("fid"),
        F.col("status").alias("fstatus"),
        F.col("available_seats").cast("bigint").alias("fopen"),
        F.col("price").alias("fprice"),
    )


def _classify_creates(requests: DataFrame, flights: DataFrame, rules: Rules) -> DataFrame:
    """Requests with the flight of each create and the outcome a create's own row decides,
    if any; only rows whose op is CREATE look up a flight, the other columns of other
    rows are replaced by the caller. Names and addresses are judged before the lookup and left behind."""
    flight_text = F.col("flight_id")
    malformed = too_long = F.lit(False)
    if rules.reserve_call:
        flight_text = F.coalesce(flight_text, F.lit(""))
    else:
        malformed = (
            F.col("flight_id").isNull() | F.col("passenger_name").isNull() | F.col("passenger_email").isNull()
            | F.col("seat_count").isNull() | ~F.coalesce(email_ok("passenger_email"), F.lit(False))
        )
        if "_malformed" in requests.columns:
            malformed = malformed | F.col("_malformed")
        too_long = (text_len("passenger_name") > 100) | (text_len("passenger_email") > 100)
    c = requests.select(
        "seq", "op", F.col("booking_id").alias("b"), "seat_count", F.when(F.col("op") == "CREATE", ascii_int(flight_text)).alias("fk"),
        malformed.alias("malformed"), too_long.alias("too_long"),
    )
    j = c.join(_flights_keyed(flights), F.col("fk") == F.col("fid"), "left")
    seats = F.col("seat_count")
    if rules.reserve_call:
        static = F.when(F.col("fk").isNull(), "INVALID_FLIGHT_ID").when(F.col("fid").isNull(), "FLIGHT_NOT_FOUND")
        kind = F.when(F.col("fid").isNotNull(), F.lit(CANDIDATE)).otherwise(F.lit(STATIC))
        need = F.when(seats.isNull(), F.lit(0)).when(seats < 0, F.lit(UNSIGNED_32) + seats).otherwise(seats)
        zero = seats.isNull() | (seats == 0)
    else:
        total = F.try_multiply(F.col("fprice"), seats.cast("bigint"))
        static = (
            F.when(F.col("malformed"), "MALFORMED")
            .when(F.col("fk").isNull(), "INVALID_FLIGHT_ID")
            .when(F.col("fid").isNull(), "FLIGHT_NOT_FOUND")
            .when(F.col("fstatus") != "SCHEDULED", "NOT_SCHEDULED")
            .when((seats <= 0) | F.col("too_long") | total.isNull(), "INVALID_ROW")
        )
        kind = (
            F.when(static.isNull(), F.lit(CANDIDATE))
            .when(static.isin("NOT_SCHEDULED", "INVALID_ROW"), F.lit(PROBE))
            .otherwise(F.lit(STATIC))
        )
        need = seats
        zero = F.lit(False)
    return j.select(
        "*",
        static.alias("static"),
        kind.alias("kind"),
        need.cast("bigint").alias("need"),
        zero.alias("zero"),
    )


def _booking_snapshot(holds: DataFrame, bookings: DataFrame | None, flights: DataFrame) -> DataFrame:
    """Per booking id of the hold and booking tables: an ACTIVE hold exists, the lowest-id
    ACTIVE hold's flight (when that flight exists), seats and the flight's opening seats,
    and whether a booking row exists. Built from the two tables alone, so the request log
    is joined to it once instead of being scanned again for its keys."""
    act = (
        holds.filter(F.col("status") == "ACTIVE")
        .withColumn("bkey", decimal_text_key("booking_id"))
        .filter(F.col("bkey").isNotNull())
        .groupBy("bkey")
        .agg(F.min_by(F.struct("flight_id", "seat_count"), F.col("id")).alias("h"))
    )
    fk = _flights_keyed(flights).select("fid", "fopen")
    act = act.withColumn("_hk", ascii_int(F.col("h.flight_id"))).join(fk, F.col("_hk") == F.col("fid"), "left")
    act = act.select(
        F.col("bkey").alias("b"),
        F.lit(True).alias("active0"),
        F.col("fid").alias("hf"),
        F.col("h.seat_count").cast("bigint").alias("hs"),
        F.col("fopen").alias("hopen"),
    )
    if bookings is None:
        return act.withColumn("has0", F.lit(False))
    ids = bookings.select(F.col("id").alias("b")).filter(F.col("b").isNotNull()).distinct()
    ids = ids.withColumn("has0", F.lit(True))
    return act.join(ids, "b", "full_outer")


def _with_snapshot(ev: DataFrame, snap: DataFrame) -> DataFrame:
    """Requests with the snapshot of their booking id; ids absent from it hold nothing."""
    j = ev.join(snap, "b", "left")
    return j.select(
        *[c for c in ev.columns],
        F.coalesce("active0", F.lit(False)).alias("active0"),
        "hf",
        F.coalesce("hs", F.lit(0)).cast("bigint").alias("hs"),
        F.coalesce("hopen", F.lit(0)).cast("bigint").alias("hopen"),
        F.coalesce("has0", F.lit(False)).alias("has0"),
    )


def _touched() -> Column:
    """The flight whose free seats a request may change."""
    return F.when(F.col("kind") == CANDIDATE, F.col("fid")).when(F.col("kind") == CANCEL, F.col("hf"))


def with_booking_marks(events: DataFrame) -> DataFrame:
    """Requests with what the others of their booking id tell, so that later steps need not bring them together again.

    ``repeated``: the booking has other requests. ``tied``: they touch several flights. ``last``: this is its
    last create or cancel. ``home``, for a cancel: the lowest flight that its booking touches. ``first``: the
    first create of the booking for these seats on this flight that could be granted by its own row.
    """
    booking, same = Window.partitionBy("b"), Window.partitionBy("b", "fid", "need")
    hopeful = (F.col("kind") == CANDIDATE) & ~F.col("active0") & (F.col("need") > 0) & (F.col("need") <= F.col("fopen"))
    changing = F.when(F.col("kind").isin(CANDIDATE, CANCEL), F.col("seq"))
    low, high = F.min(_touched()).over(booking), F.max(_touched()).over(booking)
    return events.select(
        "*",
        (F.count(F.lit(1)).over(booking) > 1).alias("repeated"),
        F.coalesce(low != high, F.lit(False)).alias("tied"),
        F.coalesce(F.col("seq") == F.max(changing).over(booking), F.lit(False)).alias("last"),
        F.when(F.col("kind") == CANCEL, low).alias("home"),
        F.coalesce(hopeful & (F.col("seq") == F.min(F.when(hopeful, F.col("seq"))).over(same)), F.lit(False)).alias("first"),
    )


def _linked_flights(events: DataFrame, persist) -> DataFrame | None:
    """(node, label): the component of every flight that a booking ties to another, or None if there is none.

    Written, so that Spark knows its size and need not shuffle the requests to join it when it is small.
    """
    tied = events.filter("tied").select("b", _touched().alias("src")).filter("src IS NOT NULL").distinct()
    lowest = tied.groupBy("b").agg(F.min("src").alias("dst"))
    links = tied.join(lowest, "b").filter("src != dst").select("src", "dst").distinct().checkpoint(eager=True)
    return None if links.isEmpty() else persist(min_label_components(links), "linked_flights")


def _fold_function(rules: Rules):
    granted, released = rules.granted, rules.released
    reserve_call, require_booking = rules.reserve_call, rules.require_booking

    def fold(batches):
        seats: dict[int, int] = {}
        books: dict[int, list] = {}
        current = None
        for pdf in batches:
            comp = pdf["comp"].tolist()
            seq = pdf["seq"].tolist()
            kind = pdf["kind"].tolist()
            bk = pdf["b"].tolist()
            fl = pdf["f"].tolist()
            need = pdf["need"].tolist()
            zero = pdf["zero"].tolist()
            fopen = pdf["fopen"].tolist()
            active0 = pdf["active0"].tolist()
            has0 = pdf["has0"].tolist()
            hf = pdf["hf"].tolist()
            hs = pdf["hs"].tolist()
            hopen = pdf["hopen"].tolist()
            last = pdf["last_seq"].tolist()
            n = len(seq)
            outcome = [None] * n
            left = [None] * n
            flight = [None] * n
            delta = [0] * n
            ends = [None] * n
            for i in range(n):
                if comp[i] != current:
                    current = comp[i]
                    seats.clear()
                    books.clear()
                k = kind[i]
                if k == PROBE:
                    f = fl[i]
                    left[i] = seats.get(f, fopen[i])
                    continue
                b = bk[i]
                st = books.get(b)
                if st is None:
                    h = hf[i]
                    st = [active0[i], has0[i], h, hs[i], None]
                    if h != NO_ID and h not in seats:
                        seats[h] = hopen[i]
                if k == CANDIDATE:
                    f = fl[i]
                    free = seats.get(f, fopen[i])
                    if st[0]:
                        outcome[i] = "ALREADY_EXISTS"
                        left[i] = None if reserve_call else free
                    elif free < need[i]:
                        outcome[i] = "SOLD_OUT"
                        left[i] = free
                    elif reserve_call and zero[i]:
                        outcome[i] = "INVALID_ROW"
                        left[i] = free
                    else:
                        free -= need[i]
                        st[0] = True
                        st[1] = True
                        st[2] = f
                        st[3] = need[i]
                        ends[i] = st[4]
                        st[4] = seq[i]
                        books[b] = st
                        outcome[i] = granted
                        left[i] = free
                        flight[i] = f
                        delta[i] = -need[i]
                    seats[f] = free
                else:
                    if require_booking and not st[1]:
                        outcome[i] = "BOOKING_NOT_FOUND"
                    elif st[0]:
                        st[0] = False
                        ends[i] = st[4]
                        books[b] = st
                        outcome[i] = released
                        delta[i] = st[3]
                        if st[2] != NO_ID:
                            f = st[2]
                            seats[f] = seats[f] + st[3]
                            left[i] = seats[f]
                            flight[i] = f
                    else:
                        outcome[i] = "NO_ACTIVE_RESERVATION"
                if seq[i] == last[i]:
                    # the booking has no later request: its state is never read again
                    books.pop(b, None)
            yield pd.DataFrame(
                {
                    "seq": seq,
                    "fold_outcome": pd.array(outcome, dtype="string"),
                    "seats_left": pd.array(left, dtype="Int64"),
                    "flight": pd.array(flight, dtype="Int64"),
                    "delta": delta,
                    "ends": pd.array(ends, dtype="Int64"),
                }
            )

    return fold


FOLD_SCHEMA = "seq bigint, fold_outcome string, seats_left bigint, flight bigint, delta bigint, ends bigint"


def fold_requests(events: DataFrame, rules: Rules, persist, num_partitions: int | None = None) -> DataFrame:
    """Run the ordered fold over the requests that need it.

    ``events`` has seq, kind, b, fid, need, zero, fopen, the booking snapshot
    columns and those of ``with_booking_marks``. Returns one row per folded request: its outcome (null for probes),
    the free seats it leaves, the seat change (negative taken, positive
    returned) on ``flight``, and in ``ends`` the seq of the booking's granted create whose hold it
    releases or whose booking row it replaces. A flight that no booking ties to another is its own component, and a booking
    without a flight gets a spread-out negative one. ``persist`` as in ``apply_requests``.
    """
    labels = _linked_flights(events, persist)
    folded_in = events.filter((F.col("kind") != STATIC) & F.col("b").isNotNull())
    folded_in = folded_in.withColumn("comp", F.when(F.col("kind") == CANCEL, F.col("home")).otherwise(F.col("fid")))
    if labels is not None:
        folded_in = folded_in.join(labels, F.col("comp") == F.col("node"), "left").withColumn("comp", F.coalesce("label", "comp"))
    folded_in = folded_in.select(
        F.coalesce("comp", F.lit(-1) - F.pmod(F.xxhash64("b"), F.lit(1 << 20))).alias("comp"),
        "seq",
        "kind",
        "b",
        F.coalesce(F.col("fid"), F.lit(NO_ID)).alias("f"),
        F.coalesce(F.col("need"), F.lit(0)).alias("need"),
        F.coalesce(F.col("zero"), F.lit(False)).alias("zero"),
        F.coalesce(F.col("fopen"), F.lit(0)).alias("fopen"),
        "active0",
        "has0",
        F.coalesce(F.col("hf"), F.lit(NO_ID)).alias("hf"),
        "hs",
        "hopen",
        F.when(F.col("last"), F.col("seq")).otherwise(F.lit(NO_ID)).alias("last_seq"),
    )
    # without a fixed number, Spark merges the partitions of a short log and starts few Python tasks
    ordered = folded_in.repartition(*filter(None, [num_partitions]), "comp").sortWithinPartitions("comp", "seq")
    return ordered.mapInPandas(_fold_function(rules), FOLD_SCHEMA)


def _requests_that_can_fit(events: DataFrame, persist) -> DataFrame:
    """The creates that may be granted, when no seat is ever returned.

    Free seats only fall, so once a request for n seats is turned away on a flight,
    so are all later ones for n or more. A flight that opens with F free seats grants at
    most F bookings. Of its requests for n seats by different bookings, at most F
    are granted and at most F find their booking granted already, so one of the
    first 2F + 1 is turned away and nothing after them can fit. What is left for a
    flight thus depends on its seats, not on how many ask for them. A booking
    that asks on several flights may have been granted elsewhere and is not counted.
    """
    firsts, enough = events.filter("first"), 2 * F.col("fopen") + 1
    counted = firsts.filter("NOT tied").select("fid", "need", "seq", "fopen")
    busy = counted.groupBy("fid", "need").agg(F.count(F.lit(1)).alias("_asked"), F.min("fopen").alias("fopen")).filter(F.col("_asked") >= enough)
    numbered = ordered_position(counted.join(busy.select("fid", "need"), ["fid", "need"], "left_semi"), ["fid", "need"], ["seq"], "_n")
    last = persist(numbered.filter(F.col("_n") == enough).select("fid", "need", F.col("seq").alias("_last")), "last_requests_that_can_fit")
    return persist(firsts.join(last, ["fid", "need"], "left").filter("_last IS NULL OR seq <= _last").drop("_last"), "requests_that_can_fit")


def grant_creates(events: DataFrame, rules: Rules, persist) -> DataFrame:
    """(seq, flight, delta) of the creates that get their seats, when no seat is ever returned; ``events`` as for
    ``fold_requests``, ``persist`` as in ``apply_requests``.

    Only requests that can still fit go through the ordered fold, a number bounded by the
    seats of each flight.
    """
    folded = fold_requests(_requests_that_can_fit(events, persist), rules, persist)
    return persist(folded.filter(F.col("delta") < 0).select("seq", "flight", "delta"), "grants")


def _granted_earlier(events: DataFrame, granted: DataFrame) -> DataFrame:
    """(seq, earlier): the requests whose booking id an earlier one of the requests ``granted`` (seq) got seats for."""
    repeated = events.filter("repeated").select("seq", "b")
    first = repeated.join(granted.select("seq"), "seq").groupBy("b").agg(F.min("seq").alias("_granted"))
    return repeated.join(first, "b").filter("_granted < seq").select("seq", F.lit(True).alias("earlier"))


def _answered_creates(events: DataFrame, grants: DataFrame, rules: Rules) -> DataFrame:
    """``events``, all creates, with the answers that follow from ``grants``: the columns of ``fold_requests`` and ``earlier``.

    A running sum of the seats granted, split across tasks for a busy flight, gives the free seats at each request.
    """
    asked = events.filter(F.col("kind") != STATIC).select("fid", "seq", F.lit(0).cast("bigint").alias("delta"))
    seats = asked.unionByName(grants.select(F.col("flight").alias("fid"), "seq", "delta"))
    # a request comes before its own grant
    taken = running_sum(seats, ["fid"], ["seq", F.col("delta").desc()], F.col("delta"), "_taken").filter("delta = 0").select("seq", "_taken")
    rows = events.join(taken, "seq", "left").join(_granted_earlier(events, grants), "seq", "left")
    free, create = F.col("fopen") + F.col("_taken"), F.col("kind") == CANDIDATE
    exists = F.col("active0") | F.coalesce("earlier", F.lit(False))
    outcome = F.when(exists, "ALREADY_EXISTS").when(free < F.col("need"), "SOLD_OUT").when(F.col("zero"), "INVALID_ROW").otherwise(rules.granted)
    rows = rows.withColumn("fold_outcome", F.when(create, outcome))
    delta = F.when(F.col("fold_outcome") == rules.granted, -F.col("need")).otherwise(F.lit(0))
    unseen = create & exists & F.lit(rules.reserve_call)  # the call answers before it reads the flight
    return rows.withColumn("delta", delta).withColumn("seats_left", F.when(~unseen, free + F.col("delta")))


def _ntz(c: Column) -> Column:
    return c.cast("timestamp_ntz")


def flights_after(flights: DataFrame, changes: DataFrame) -> DataFrame:
    """Flights with the seat changes (flight, delta) added to their free seats."""
    change = changes.filter(F.col("flight").isNotNull()).groupBy("flight").agg(F.sum("delta").alias("_delta"))
    return flights.join(change, flights["id"] == change["flight"], "left").select(
        *[
            (F.col("available_seats") + F.coalesce(F.col("_delta"), F.lit(0))).cast("int").alias(c)
            if c == "available_seats" else F.col(c)
            for c in flights.columns
        ]
    )


def numbered_holds(granted: DataFrame, holds: DataFrame, as_of: dt.datetime) -> DataFrame:
    """ACTIVE holds from ``as_of`` on for ``granted`` (booking_id, flight_id, seat_count), numbered on from ``holds``
    in the order of their bookings."""
    last, now = holds.agg(F.coalesce(F.max("id"), F.lit(0))).scalar(), utc_literal(as_of)
    values = {"id": last + F.col("_n"), "status": F.lit("ACTIVE"), "created_at": now, "expires_at": now + F.expr(HOLD_LIFETIME)}
    numbered = ordered_position(granted, [], ["booking_id"], "_n")
    return numbered.select(*[values.get(c, F.col(c)).cast(holds.schema[c].dataType).alias(c) for c in holds.columns])


def _holds_after(holds: DataFrame, released: DataFrame) -> DataFrame:
    """Holds, with every hold of the released bookings (booking_id, each once) marked RELEASED."""
    keys = released.select(F.col("booking_id").alias("_rk"))
    marked = holds.withColumn("_k", decimal_text_key("booking_id")).join(keys, F.col("_k") == F.col("_rk"), "left")
    return marked.select(
        *[F.when(F.col("_rk").isNotNull(), F.lit("RELEASED")).otherwise(F.col("status")).alias("status")
          if c == "status" else F.col(c) for c in holds.columns]
    )


def apply_cancels(
    cancels: DataFrame,
    flights: DataFrame,
    holds: DataFrame,
    bookings: DataFrame | None,
    rules: Rules,
    persist,
) -> Outcome:
    """Apply cancel or release requests (seq, ts, op, booking_id) alone and derive the new tables.

    Returning seats never tests capacity, so without creates between them the first
    request of each booking releases its holds and later ones find none: an
    aggregation and a join, whatever flights the bookings tie together.
    """
    first = cancels.groupBy(F.col("booking_id").alias("b")).agg(F.min("seq").alias("_first"))
    decided = _with_snapshot(first, _booking_snapshot(holds, bookings, flights))
    j = cancels.join(decided, F.col("booking_id") == F.col("b"), "left")
    releases = F.coalesce(F.col("active0") & (F.col("seq") == F.col("_first")), F.lit(False))
    if rules.require_booking:
        found = F.coalesce(F.col("has0"), F.lit(False))
    else:
        found = F.lit(True)
    outcome = (
        F.when(~found, "BOOKING_NOT_FOUND").when(releases, rules.released).otherwise("NO_ACTIVE_RESERVATION")
    )
    returned = F.when(found & releases, F.col("hs")).otherwise(F.lit(0))
    result = persist(
        j.select("seq", "ts", "op", "booking_id", outcome.alias("outcome"), returned.cast("int").alias("seats_returned"),
                 F.when(found & releases, F.col("hf")).alias("flight")),
        "outcomes",
    )
    new_flights = flights_after(flights, result.select("flight", F.col("seats_returned").alias("delta")))
    new_holds = _holds_after(holds, result.filter(F.col("outcome") == rules.released))
    new_bookings = None
    if bookings is not None:
        cancelled = result.filter(F.col("outcome") != "BOOKING_NOT_FOUND").select(F.col("booking_id").alias("_cid")).distinct()
        new_bookings = bookings.join(cancelled, F.col("id") == F.col("_cid"), "left").select(
            *[F.when(F.col("_cid").isNotNull(), F.lit("CANCELLED")).otherwise(F.col("status")).alias("status")
              if c == "status" else F.col(c) for c in bookings.columns]
        )
    return Outcome(result, new_flights, new_holds, new_bookings)


def _only(table: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows of ``table`` whose ``key`` is in the one column of ``keys``."""
    wanted = keys.toDF("_wanted")
    return table.withColumn("_key", key).join(wanted, F.col("_key") == F.col("_wanted"), "left_semi").drop("_key")


def apply_requests(
    requests: DataFrame,
    flights: DataFrame,
    holds: DataFrame,
    bookings: DataFrame | None,
    rules: Rules,
    persist,
    hold_snapshot: DataFrame | None = None,
    creates_only: bool = False,
    changes_only: bool = False,
) -> Outcome:
    """Apply CREATE and CANCEL requests (seq, ts, op, booking_id, flight_id, passenger_name,
    passenger_email, seat_count) in seq order and derive the new tables.

    ``persist(df, name)`` writes a DataFrame and returns it read back; the fold's
    result feeds several tables, so it is written once. ``hold_snapshot``, when
    given, is the hold table to extend instead of ``holds`` (``holds`` then only
    answers whether a hold exists). Requests that are equal in seq are copies and count once. ``creates_only`` says that no request is a
    CANCEL, which lets a busy flight's requests spread over tasks. With ``changes_only`` the
    new tables hold only the rows that are new or may have changed.
    """
    classified = _classify_creates(requests, flights, rules)
    is_create = F.coalesce(F.col("op") == "CREATE", F.lit(False))
    is_cancel = F.coalesce(F.col("op") == "CANCEL", F.lit(False))

    def create_only(name: str, dtype: str) -> Column:
        return F.when(is_create, F.col(name)).otherwise(F.lit(None).cast(dtype)).alias(name)

    ev = classified.select(
        "seq", "b", create_only("fid", "bigint"), create_only("fprice", "bigint"),
        F.when(is_create, F.col("static")).when(is_cancel, F.lit(None).cast("string"))
        .otherwise(F.lit("UNKNOWN_OP")).alias("static"),
        F.when(is_create, F.col("kind")).when(is_cancel, F.lit(CANCEL)).otherwise(F.lit(STATIC)).alias("kind"),
        create_only("need", "bigint"), create_only("zero", "boolean"), create_only("fopen", "bigint"),
    )
    # copies, the snapshot and the marks are all found by booking id, so the requests move once
    ev = ev.repartition("b").dropDuplicates(["b", "seq"])
    ev = persist(with_booking_marks(_with_snapshot(ev, _booking_snapshot(holds, bookings, flights))), "requests_classified")

    if creates_only:
        changes = grant_creates(ev, rules, persist)
        answered = _answered_creates(ev, changes, rules)
    else:
        changes = persist(fold_requests(ev, rules, persist), "fold")
        answered = ev.join(changes, "seq", "left")
        if rules.reserve_call:
            answered = answered.join(_granted_earlier(ev, changes.filter(F.col("fold_outcome") == rules.granted)), "seq", "left")
    released, replaced = F.lit(False), F.lit(False)
    if not creates_only:
        ended = changes.filter("ends IS NOT NULL").groupBy(F.col("ends").alias("seq"))
        answered = answered.join(ended.agg(F.bool_or(F.col("fold_outcome") == rules.granted).alias("_replaced")), "seq", "left")
        released, replaced = F.col("_replaced").isNotNull(), F.coalesce("_replaced", F.lit(False))
    # names and addresses are the widest part of a request, so they join only its outcome
    res = requests.select("seq", "ts", "op", "flight_id", "passenger_name", "passenger_email", "seat_count", F.col("booking_id").alias("b"))
    res = res.repartition("seq").dropDuplicates(["seq"]).join(answered.drop("b"), "seq", "left")
    outcome = F.coalesce(F.col("fold_outcome"), F.col("static"))
    if rules.reserve_call:
        exists_before = F.col("active0") | F.coalesce("earlier", F.lit(False))
        outcome = F.when(
            (F.col("kind") == STATIC) & (F.col("op") == "CREATE") & exists_before, "ALREADY_EXISTS"
        ).otherwise(outcome)
    res = res.withColumn("outcome", outcome)
    total = F.when(F.col("outcome") == "CONFIRMED", F.try_multiply(F.col("fprice"), F.col("seat_count").cast("bigint")))
    returned = F.when(F.col("outcome") == rules.released, F.col("delta")).otherwise(F.lit(0))
    booked = (F.col("outcome") == rules.granted) & ~replaced
    result = persist(
        res.select(
            "seq", "ts", "op", F.col("b").alias("booking_id"), "flight_id",
            *[F.when(booked, F.col(c)).alias(c) for c in ("passenger_name", "passenger_email")],
            "seat_count", "outcome", total.alias("total_price"), F.col("seats_left").cast("int").alias("seats_left"),
            returned.cast("int").alias("seats_returned"), F.coalesce("has0", F.lit(False)).alias("stored"),
            released.alias("released_later"), replaced.alias("replaced_later"),
        ),
        "outcomes",
    )

    base_holds = hold_snapshot if hold_snapshot is not None else holds
    max_hold = base_holds.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    if changes_only:
        flights = _only(flights, F.col("id"), changes.filter("delta != 0").select("flight"))
        base_holds = _only(base_holds, decimal_text_key("booking_id"), result.filter(F.col("outcome") == rules.released).select("booking_id"))
        if bookings is not None:
            decided = result.filter((F.col("outcome") == "CONFIRMED") | ((F.col("op") == "CANCEL") & (F.col("outcome") != "BOOKING_NOT_FOUND")))
            bookings = _only(bookings, F.col("id"), decided.select("booking_id"))

    # flights: opening seats plus the net change the fold recorded per flight
    new_flights = flights_after(flights, changes.select("flight", "delta"))

    # holds: every hold of a booking released by a cancel becomes RELEASED; granted creates add holds
    old = base_holds
    if not creates_only:
        old = _holds_after(base_holds, result.filter(F.col("outcome") == rules.released).select("booking_id").distinct())
    grants = result.filter(F.col("outcome") == rules.granted).select("seq", "ts", "booking_id", "flight_id", "seat_count", "released_later")
    new_holds = ordered_position(grants, [], ["seq"], "_k").select(
        (max_hold + F.col("_k")).alias("id"),
        "flight_id",
        F.col("booking_id").cast("string").alias("booking_id"),
        "seat_count",
        F.when(F.col("released_later"), "RELEASED").otherwise("ACTIVE").alias("status"),
        _ntz(F.col("ts")).alias("created_at"),
        _ntz(F.col("ts") + F.expr(HOLD_LIFETIME)).alias("expires_at"),
    )
    new_holds = new_holds.select(*[F.col(c).cast(base_holds.schema[c].dataType) for c in base_holds.columns])
    all_holds = old.unionByName(new_holds)

    new_bookings = None
    if bookings is not None:
        new_bookings = _bookings_after(bookings, result)
    return Outcome(result, new_flights, all_holds, new_bookings)


def _bookings_after(bookings: DataFrame, result: DataFrame) -> DataFrame:
    """Bookings after the requests: a confirmed create adds or replaces its row; a cancel that
    found the booking marks it CANCELLED (later than the last confirmed create).

    A booking's last confirmed create is its new row as it stands, so only requests for stored bookings are
    brought together with the old rows.
    """
    confirmed = F.col("outcome") == "CONFIRMED"
    cancelled = (F.col("op") == "CANCEL") & (F.col("outcome") != "BOOKING_NOT_FOUND")
    ts = _ntz(F.col("ts"))
    cols = {
        "id": F.col("booking_id"),
        "seats": F.col("seat_count"),
        "status": F.when(F.col("released_later"), "CANCELLED").otherwise("CONFIRMED"),
        "created_at": ts,
        "updated_at": ts,
    }
    created = result.filter(confirmed & ~F.col("replaced_later")).select(
        *[cols.get(c, F.col(c)).cast(bookings.schema[c].dataType).alias(c) for c in bookings.columns]
    )
    decided = result.filter(F.col("stored") & (confirmed | cancelled)).groupBy(F.col("booking_id").alias("_bid")).agg(
        F.bool_or(confirmed).alias("_created")
    )
    kept = bookings.filter("id IS NOT NULL").join(decided, F.col("id") == F.col("_bid"), "left").filter("_created IS NULL OR NOT _created")
    status = F.when(F.col("_bid").isNotNull(), "CANCELLED").otherwise(F.col("status")).alias("status")
    return kept.select(*[status if c == "status" else F.col(c) for c in bookings.columns]).unionByName(created)


def expire_reservations(holds: DataFrame, bookings: DataFrame, flights: DataFrame, as_of) -> tuple[DataFrame, DataFrame, DataFrame]:
    """ACTIVE holds whose deadline is at or before ``as_of`` become EXPIRED and return their
    seats, except holds of a CONFIRMED booking. Returns (expired holds, new holds, new flights)."""
    confirmed = bookings.filter(F.col("status") == "CONFIRMED").select(F.col("id").alias("_cid")).distinct()
    h = holds.withColumn("_k", decimal_text_key("booking_id")).join(confirmed, F.col("_k") == F.col("_cid"), "left")
    expiring = (F.col("status") == "ACTIVE") & (F.col("expires_at") <= utc_literal(as_of)) & F.col("_cid").isNull()
    h = h.withColumn("_expiring", F.coalesce(expiring, F.lit(False)))
    expired = h.filter("_expiring").select("id", "flight_id", "booking_id", "seat_count")
    new_holds = h.select(
        *[F.when(F.col("_expiring"), F.lit("EXPIRED")).otherwise(F.col("status")).alias("status")
          if c == "status" else F.col(c) for c in holds.columns]
    )
    back = (
        h.filter("_expiring")
        .groupBy(ascii_int("flight_id").alias("_fk"))
        .agg(F.sum("seat_count").alias("_back"))
    )
    new_flights = flights.join(back, flights["id"] == back["_fk"], "left").select(
        *[(F.col("available_seats") + F.coalesce(F.col("_back"), F.lit(0))).cast("int").alias(c)
          if c == "available_seats" else F.col(c) for c in flights.columns]
    )
    return expired, new_holds, new_flights


def _held_by_flight(holds: DataFrame, name: str) -> DataFrame:
    return (
        holds.filter(F.col("status") == "ACTIVE")
        .select(ascii_int("flight_id").alias("_fk"), "seat_count")
        .filter(F.col("_fk").isNotNull())
        .groupBy("_fk")
        .agg(F.sum("seat_count").alias(name))
    )


def audit_inventory(flights: DataFrame, holds: DataFrame, opening: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """Per flight: free seats, seats held by ACTIVE holds, the expected sum and the drift.

    Reserving and releasing move seats between free and held, so their sum is
    conserved. The expected sum is the flight's capacity, or, when ``opening``
    (flights, holds) is given, the free plus held seats of the flight in that
    earlier snapshot, which checks that the changes since then conserved seats.
    """
    j = flights.join(_held_by_flight(holds, "_held"), flights["id"] == F.col("_fk"), "left").drop("_fk")
    held_seats = F.coalesce(F.col("_held"), F.lit(0)).cast("bigint")
    expected = F.col("total_seats")
    if opening is not None:
        open_flights, open_holds = opening
        base = open_flights.select(F.col("id").alias("_oid"), F.col("available_seats").alias("_ofree"))
        base = base.join(_held_by_flight(open_holds, "_oheld"), F.col("_oid") == F.col("_fk"), "left").drop("_fk")
        j = j.join(base, F.col("id") == F.col("_oid"), "left")
        expected = F.coalesce(
            F.col("_ofree").cast("bigint") + F.coalesce(F.col("_oheld"), F.lit(0)).cast("bigint"), expected
        )
    return j.select(
        F.col("id").alias("flight_id"),
        "available_seats",
        held_seats.alias("held_seats"),
        expected.alias("expected"),
        (F.col("available_seats") + held_seats - expected).cast("bigint").alias("drift"),
    )


def reconcile_bookings(bookings: DataFrame, holds: DataFrame) -> DataFrame:
    """Drift between bookings and ACTIVE holds, one row per booking and per booking id text of
    holds without a booking. First match wins: ORPHAN_HOLD, CANCELLED_STILL_HELD,
    MISSING_HOLD, DUPLICATE_HOLD, MISMATCH (seats or flight of the single hold), OK."""
    act = (
        holds.filter(F.col("status") == "ACTIVE")
        .groupBy(F.col("booking_id").alias("_text"))
        .agg(
            F.count(F.lit(1)).alias("active_holds"),
            F.sum("seat_count").alias("_held"),
            F.min_by(F.struct("seat_count", "flight_id"), F.col("id")).alias("_one"),
        )
    )
    b = bookings.select(
        F.col("id").cast("string").alias("_btext"), F.col("status").alias("_bstatus"), "seats",
        F.col("flight_id").alias("_bflight"),
    )
    j = b.join(act, b["_btext"] == act["_text"], "full_outer")
    n = F.coalesce(F.col("active_holds"), F.lit(0)).cast("bigint")
    mismatch = (F.col("_one.seat_count") != F.col("seats")) | ~same_id("_one.flight_id", "_bflight")
    status = (
        F.when(F.col("_btext").isNull(), "ORPHAN_HOLD")
        .when((F.col("_bstatus") == "CANCELLED") & (n > 0), "CANCELLED_STILL_HELD")
        .when((F.col("_bstatus") == "CONFIRMED") & (n == 0), "MISSING_HOLD")
        .when(n > 1, "DUPLICATE_HOLD")
        .when((n == 1) & F.coalesce(mismatch, F.lit(False)), "MISMATCH")
        .otherwise("OK")
    )
    return j.select(
        F.coalesce(F.col("_btext"), F.col("_text")).alias("booking_id"),
        status.alias("status"),
        n.alias("active_holds"),
        F.coalesce(F.col("_held"), F.lit(0)).cast("bigint").alias("held_seats"),
    )
