"""Seat inventory jobs: apply request logs to the flight, booking and hold tables and write
new snapshots; expire holds; audit seats and reconcile bookings with holds.

Every job writes its tables to a fresh run folder and never overwrites an input.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatline.operators import inventory as inv
from seatline.operators import rebooking, repair, sales
from seatline.operators.bookings import assign_ids
from seatline.operators.flights import seats_when_searched
from seatline.operators.ingest import decode_booking_posts
from seatline.session import new_run_dir, output_root, use_utc
from seatline.sources.tables import read_table, table_path, write_table

# Holds whose deadline passed by this time expire.
EXPIRE_AS_OF = dt.datetime(2026, 3, 1)
# Stranded passengers are rebooked, and drift is repaired, as of the snapshot of the booking store.
REPAIR_AS_OF = REBOOK_AS_OF = dt.datetime(2026, 3, 1)

COMMAND_COLUMNS = ["seq", "ts", "op", "booking_id", "flight_id", "passenger_name", "passenger_email", "seat_count"]


def persister(spark: SparkSession, out: str):
    """A function that writes a DataFrame below ``out`` and returns it read back."""

    def persist(df: DataFrame, name: str) -> DataFrame:
        write_table(df, out, name)
        return spark.read.parquet(table_path(out, name))

    return persist


def _command_log(spark: SparkSession, location: str, op: str | None = None) -> DataFrame:
    """The commands as logged, with copies of redelivered ones."""
    c = read_table(spark, location, "booking_commands").select(*COMMAND_COLUMNS)
    return c if op is None else c.filter(F.col("op") == op)


def _commands(spark: SparkSession, location: str, op: str | None = None) -> DataFrame:
    return _command_log(spark, location, op).dropDuplicates(["seq"])


def _state(spark: SparkSession, location: str):
    return (
        read_table(spark, location, "flights"),
        read_table(spark, location, "seat_reservations"),
        read_table(spark, location, "bookings"),
    )


def _write_tables(tables: dict[str, DataFrame | None], out: str) -> None:
    """Write the given tables below ``out`` at the same time, as a short one leaves most cores idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        for written in [pool.submit(write_table, df, out, name) for name, df in tables.items() if df is not None]:
            written.result()


def _write_state(res: inv.Outcome, out: str) -> None:
    _write_tables({"flights": res.flights, "seat_reservations": res.holds, "bookings": res.bookings}, out)


def reserve_seats(spark: SparkSession, location: str) -> DataFrame:
    """Run the reservation call for every create command in seq order; write new holds and seats."""
    use_utc(spark)
    out = new_run_dir(spark, "reserve_seats")
    flights, holds, _ = _state(spark, location)
    res = inv.apply_requests(_command_log(spark, location, "CREATE"), flights, holds, None, inv.RESERVATION_CALL,
                             persister(spark, out), creates_only=True)
    _write_state(res, out)
    return res.requests.select("seq", "booking_id", "outcome", "seats_left")


def release_reservations(spark: SparkSession, location: str) -> DataFrame:
    """Run the release call for every cancel command in seq order; write released holds and seats."""
    use_utc(spark)
    out = new_run_dir(spark, "release_reservations")
    flights, holds, _ = _state(spark, location)
    res = inv.apply_cancels(_commands(spark, location, "CANCEL"), flights, holds, None, inv.RESERVATION_CALL,
                            persister(spark, out))
    _write_state(res, out)
    return res.requests.select("seq", "booking_id", "outcome", "seats_returned")


def cancel_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Apply the cancel commands alone to the booking and hold snapshots; write all three tables."""
    use_utc(spark)
    out = new_run_dir(spark, "cancel_bookings")
    flights, holds, bookings = _state(spark, location)
    res = inv.apply_cancels(_commands(spark, location, "CANCEL"), flights, holds, bookings, inv.BOOKING_API,
                            persister(spark, out))
    _write_state(res, out)
    return res.requests.select("seq", "booking_id", "outcome", "seats_returned")


def create_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Apply the create commands alone, in seq order, to the opening flights and hold snapshot."""
    use_utc(spark)
    out = new_run_dir(spark, "create_bookings")
    flights, holds, bookings = _state(spark, location)
    res = inv.apply_requests(_command_log(spark, location, "CREATE"), flights, holds, bookings, inv.BOOKING_API,
                             persister(spark, out), creates_only=True)
    _write_state(res, out)
    return res.requests.select("seq", "booking_id", "outcome", "total_price", "seats_left")


def replay_commands(spark: SparkSession, commands: DataFrame, flights: DataFrame, holds: DataFrame,
                    bookings: DataFrame, out: str, changes_only: bool = False) -> DataFrame:
    """Replay creates and cancels in seq order on one state and write the three new tables, or only their
    changed rows, to ``out``."""
    res = inv.apply_requests(commands, flights, holds, bookings, inv.BOOKING_API, persister(spark, out), changes_only=changes_only)
    _write_state(res, out)
    return res.requests


def replay_booking_commands(spark: SparkSession, location: str) -> DataFrame:
    """Replay the whole interleaved command log; freed seats can be sold again."""
    use_utc(spark)
    out = new_run_dir(spark, "replay_booking_commands")
    flights, holds, bookings = _state(spark, location)
    req = replay_commands(spark, _command_log(spark, location), flights, holds, bookings, out)
    return req.select("seq", "op", "booking_id", "outcome", "total_price", "seats_left")


def _seat_changes(spark: SparkSession, out: str, commands: DataFrame) -> DataFrame:
    """(flight_id, ts, delta): every change of free seats in the replay written to ``out``."""
    changes = read_table(spark, out, "fold").filter("flight IS NOT NULL AND delta != 0").join(commands.select("seq", "ts"), "seq")
    return changes.select(F.col("flight").alias("flight_id"), "ts", "delta")


def replay_searches(spark: SparkSession, location: str) -> DataFrame:
    """Every logged search with the free seats that its flights had at that moment, from a replay of all commands."""
    use_utc(spark)
    out = new_run_dir(spark, "replay_searches")
    flights, holds, bookings = _state(spark, location)
    commands = replay_commands(spark, _command_log(spark, location), flights, holds, bookings, out)
    return seats_when_searched(read_table(spark, location, "searches"), flights, _seat_changes(spark, out, commands))


def flight_sales_report(spark: SparkSession, location: str) -> DataFrame:
    """Per flight, after a replay of all commands: seats sold, revenue, load factor and bookings turned away."""
    use_utc(spark)
    out = new_run_dir(spark, "flight_sales_report")
    flights, holds, bookings = _state(spark, location)
    commands = replay_commands(spark, _command_log(spark, location), flights, holds, bookings, out)
    return sales.flight_sales_report(flights, read_table(spark, out, "bookings"), commands)


def booking_pace(spark: SparkSession, location: str) -> DataFrame:
    """How every flight filled up day by day before departure, next to the mean of its route."""
    use_utc(spark)
    out = new_run_dir(spark, "booking_pace")
    flights, holds, bookings = _state(spark, location)
    commands = replay_commands(spark, _command_log(spark, location), flights, holds, bookings, out)
    return sales.booking_pace(flights, _seat_changes(spark, out, commands), commands, persister(spark, out))


def repair_store_drift(spark: SparkSession, location: str) -> DataFrame:
    """Release holds that no booking justifies, reserve or delete confirmed bookings without one, and write the
    three repaired tables."""
    use_utc(spark)
    out = new_run_dir(spark, "repair_store_drift")
    flights, holds, bookings = _state(spark, location)
    repaired = repair.repair_store_drift(bookings, holds, flights, REPAIR_AS_OF, persister(spark, out))
    write_table(repaired.bookings, out, "bookings")
    write_table(repaired.holds, out, "seat_reservations")
    write_table(repaired.flights, out, "flights")
    return repaired.changes


def rebook_cancelled_flights(spark: SparkSession, location: str) -> DataFrame:
    """Move the confirmed bookings of cancelled flights to later flights with room, cancel the rest, and
    write the three updated tables."""
    use_utc(spark)
    out = new_run_dir(spark, "rebook_cancelled_flights")
    flights, holds, bookings = _state(spark, location)
    moves = persister(spark, out)(rebooking.rebook_cancelled_flights(bookings, flights), "moves")
    after = rebooking.tables_after(moves, bookings, holds, flights, REBOOK_AS_OF)
    write_table(after.bookings, out, "bookings")
    write_table(after.holds, out, "seat_reservations")
    write_table(after.flights, out, "flights")
    outcome = F.when(F.col("new_flight_id").isNull(), "CANCELLED").otherwise("REBOOKED")
    return moves.select("booking_id", "old_flight_id", "new_flight_id", outcome.alias("outcome"))


def create_bookings_from_posts(spark: SparkSession, location: str) -> DataFrame:
    """Decode posted bodies, number them above the largest booking id in arrival order, price
    and allocate them against the opening flights, and write the three tables."""
    use_utc(spark)
    out = new_run_dir(spark, "create_bookings_from_posts")
    persist = persister(spark, out)
    flights, holds, bookings = _state(spark, location)
    posts = decode_booking_posts(read_table(spark, location, "booking_posts"))
    numbered = assign_ids(posts, bookings.select("id"), [F.col("received_at"), F.col("request_id")])
    numbered = persist(numbered.drop("body"), "numbered_posts")
    base = bookings.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    requests = numbered.select(
        (F.col("booking_id") - base).alias("seq"),
        F.col("received_at").alias("ts"),
        F.lit("CREATE").alias("op"),
        "booking_id", "flight_id", "passenger_name", "passenger_email", "seat_count",
        (F.col("status") != "OK").alias("_malformed"),
    )
    no_holds = holds.limit(0)
    res = inv.apply_requests(requests, flights, no_holds, bookings, inv.BOOKING_API, persist, hold_snapshot=holds, creates_only=True)
    _write_state(res, out)
    return res.requests.join(numbered.select("request_id", "booking_id"), "booking_id").select(
        "request_id", "booking_id", "outcome", "total_price", "seats_left"
    )


def expire_reservations(spark: SparkSession, location: str) -> DataFrame:
    """Expire ACTIVE holds past their deadline (sparing confirmed bookings) and return their seats."""
    use_utc(spark)
    out = new_run_dir(spark, "expire_reservations")
    flights, holds, bookings = _state(spark, location)
    expired, new_holds, new_flights = inv.expire_reservations(holds, bookings, flights, EXPIRE_AS_OF)
    write_table(new_holds, out, "seat_reservations")
    write_table(new_flights, out, "flights")
    write_table(expired, out, "expired")
    return spark.read.parquet(table_path(out, "expired"))


def audit_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Per flight, free plus held seats against capacity."""
    use_utc(spark)
    return inv.audit_inventory(read_table(spark, location, "flights"), read_table(spark, location, "seat_reservations"))


def reconcile_bookings(spark: SparkSession, location: str) -> DataFrame:
    """Drift between the booking store and the seat holds, written as a report table."""
    use_utc(spark)
    out = new_run_dir(spark, "reconcile_bookings")
    report = inv.reconcile_bookings(read_table(spark, location, "bookings"),
                                    read_table(spark, location, "seat_reservations"))
    write_table(report, out, "drift_report")
    return spark.read.parquet(table_path(out, "drift_report"))


def reconcile_after_replay(spark: SparkSession, location: str) -> DataFrame:
    """Replay the whole command log, then count bookings per drift status in the opening
    tables and in the tables the replay wrote, to show what drift the replay added or cleared.

    The replayed tables are written first and read back, so the report reads
    exactly what a later job would read.
    """
    use_utc(spark)
    out = new_run_dir(spark, "reconcile_after_replay")
    flights, holds, bookings = _state(spark, location)
    replay_commands(spark, _command_log(spark, location), flights, holds, bookings, out)
    after_b = spark.read.parquet(table_path(out, "bookings"))
    after_h = spark.read.parquet(table_path(out, "seat_reservations"))
    before = inv.reconcile_bookings(bookings, holds).groupBy("status").agg(F.count(F.lit(1)).alias("before"))
    after = inv.reconcile_bookings(after_b, after_h).groupBy("status").agg(F.count(F.lit(1)).alias("after"))
    report = before.join(after, "status", "full_outer").select(
        "status",
        F.coalesce(F.col("before"), F.lit(0)).cast("bigint").alias("before"),
        F.coalesce(F.col("after"), F.lit(0)).cast("bigint").alias("after"),
    )
    write_table(report, out, "drift_counts")
    return spark.read.parquet(table_path(out, "drift_counts"))


def audit_inventory_after_replay(spark: SparkSession, location: str) -> DataFrame:
    """Replay the whole command log, then audit the written flights and holds against the
    opening snapshot: free plus held seats per flight must be what they were before, so a
    nonzero drift marks a flight where the replay did not conserve seats (a cancel that
    releases several holds of one booking returns the seats of only one)."""
    use_utc(spark)
    out = new_run_dir(spark, "audit_inventory_after_replay")
    flights, holds, bookings = _state(spark, location)
    replay_commands(spark, _command_log(spark, location), flights, holds, bookings, out)
    after_f = spark.read.parquet(table_path(out, "flights"))
    after_h = spark.read.parquet(table_path(out, "seat_reservations"))
    report = inv.audit_inventory(after_f, after_h, opening=(flights, holds))
    write_table(report, out, "conservation")
    return spark.read.parquet(table_path(out, "conservation"))


def _finished(spark: SparkSession, step: str) -> str | None:
    """Folder of the attempt that completed a step, or None if none has."""
    try:
        return spark.read.schema("attempt string").json(f"{step}/_complete").first()["attempt"]
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _finish(spark: SparkSession, step: str, attempt: str) -> None:
    spark.range(1, numPartitions=1).select(F.lit(attempt).alias("attempt")).write.json(f"{step}/_complete")


def _commands_by_day(spark: SparkSession, location: str, out: str) -> DataFrame:
    """The command log without repeated rows, written once in a folder for each UTC day (column day)."""
    step = f"{out}/commands"
    attempt = _finished(spark, step)
    if attempt is None:
        attempt = f"{step}/attempt-{uuid.uuid4().hex[:8]}"
        log = _commands(spark, location).withColumn("day", F.to_date("ts"))
        log.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(attempt)
        _finish(spark, step, attempt)
    schema = T.StructType([*_commands(spark, location).schema, T.StructField("day", T.DateType())])
    return spark.read.schema(schema).parquet(attempt)


def _after_days(spark: SparkSession, table: DataFrame, name: str, attempts: list[str]) -> DataFrame:
    """``table`` with the latest of the rows that the given days wrote for each id in place of its own."""
    if not attempts:
        return table
    day = F.regexp_extract("_metadata.file_path", "/day=([0-9-]+)/", 1)
    changes = spark.read.schema(table.schema).parquet(*[table_path(a, name) for a in attempts])
    latest = changes.groupBy("id").agg(F.max_by(F.struct(*table.columns), day).alias("_row")).select("_row.*")
    return table.join(latest.select("id"), "id", "left_anti").unionByName(latest)


def replay_days(spark: SparkSession, location: str, out: str, stop_after: int | None = None) -> DataFrame:
    """Apply the command log one UTC day at a time below ``out``.

    A day writes only the rows of the three tables that it changed or added. The next
    day starts from the given tables with the latest row of every id. A day is complete once
    its marker is written, after its rows and summary; a rerun over the same ``out``
    reuses complete days and resumes at the first incomplete one, writing that day to a
    fresh attempt folder so a half-written attempt is never read. After the last
    day the three whole tables are written below ``out``/final. ``stop_after`` stops after that many newly
    written days (to exercise resuming).
    """
    cmds = _commands_by_day(spark, location, out)
    days = sorted(r["day"] for r in cmds.select("day").distinct().collect())
    names = ["flights", "seat_reservations", "bookings"]
    opening = dict(zip(names, _state(spark, location), strict=True))
    attempts: list[str] = []

    def state() -> list[DataFrame]:
        return [_after_days(spark, opening[name], name, attempts) for name in names]

    written = 0
    for day in days:
        day_dir = f"{out}/day={day.isoformat()}"
        attempt = _finished(spark, day_dir)
        if attempt is not None:
            attempts.append(attempt)
            continue
        if written == stop_after:
            break
        attempt = f"{day_dir}/attempt-{uuid.uuid4().hex[:8]}"
        req = replay_commands(spark, cmds.filter(F.col("day") == F.lit(day)).drop("day"), *state(), attempt, changes_only=True)
        attempts.append(attempt)
        summary = req.agg(
            F.count(F.lit(1)).alias("commands"),
            F.count_if(F.col("outcome") == "CONFIRMED").alias("confirmed"),
            F.count_if(F.col("outcome") == "CANCELLED").alias("cancelled"),
        ).select(
            F.lit(day).alias("day"), "commands", "confirmed", "cancelled",
            state()[0].agg(F.sum("available_seats").cast("bigint")).scalar().alias("free_seats"),
        )
        write_table(summary, attempt, "summary")
        _finish(spark, day_dir, attempt)
        written += 1
    if len(attempts) == len(days) and _finished(spark, f"{out}/final") is None:
        final = f"{out}/final/attempt-{uuid.uuid4().hex[:8]}"
        _write_tables(dict(zip(names, state(), strict=True)), final)
        _finish(spark, f"{out}/final", final)
    schema = "day DATE, commands BIGINT, confirmed BIGINT, cancelled BIGINT, free_seats BIGINT"
    if not attempts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[table_path(a, "summary") for a in attempts])


def inputs_version(tables: list[DataFrame]) -> str:
    """A short text that changes when a file of the given tables is added, removed or rewritten."""
    file = [f"_metadata.{c}" for c in ("file_path", "file_size", "file_modification_time")]
    parts = [
        t.select(*file).distinct().agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()
        for t in tables
    ]
    return hashlib.sha1(repr([tuple(p) for p in parts]).encode()).hexdigest()[:12]


def replay_in_batches(spark: SparkSession, location: str) -> DataFrame:
    """Replay the command log day by day, each day from the previous day's tables; a rerun
    resumes after the last complete day, and starts afresh when an input file has changed.
    Returns one summary row per day."""
    use_utc(spark)
    version = inputs_version([read_table(spark, location, "booking_commands"), *_state(spark, location)])
    return replay_days(spark, location, f"{output_root(spark)}/replay_in_batches/{version}")
