"""The delivery loop on open streams: accepted notifications and worker results in, commands out.

Each notification has a state of its own, so the two streams may run at any pace
against each other: results wait for their notification, and are then taken in the
order of their table. The states of many notifications are kept and updated together, as a call
for each would cost far more than its work. Nothing depends on clocks or watermarks. A run ends with the
input that is there; the next run over the same folder goes on from its checkpoint
with whatever has arrived since, and never repeats a command.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from seatline.operators import delivery
from seatline.session import new_run_dir, use_utc
from seatline.sources.tables import read_table
from seatline.streaming.core import POSITION, file_sink, read_stream, run_available, state_group

COMMANDS = "notification_id bigint, channel string, attempt_num int, asked_at timestamp"
_ASKED = "notification string, channel string, attempt_num int, asked_us bigint"
_RESULT = ["channel", "attempt_num", "result", "retryable", "at_us"]


class Delivery:
    """What one notification has asked for and heard back.

    ``plan`` is None until the notification arrives. A delivery is over once it has
    succeeded or no planned channel is left; all that is kept then is that fact.
    """

    def __init__(self, doc: dict | None = None, max_attempts: int = delivery.MAX_ATTEMPTS):
        doc = doc or {}
        self.max_attempts = max_attempts
        self.over: bool = doc.get("over", False)
        self.plan: list[str] | None = doc.get("plan")
        self.waiting: list[list] = doc.get("waiting", [])
        self.heard: list[list] = doc.get("heard", [])
        self.failures: dict[str, int] = doc.get("failures", {})
        self.asked: list[list] = doc.get("asked", [])

    def doc(self) -> dict:
        if self.over:
            return {"over": True}
        return {k: v for k, v in vars(self).items() if v and k != "max_attempts"}

    def to_json(self) -> str:
        return json.dumps(self.doc())

    def accept(self, plan: list[str] | None, at: int) -> Iterator[tuple[str, int, int]]:
        """Take up the notification; a second copy changes nothing. Without a plan nothing is ever asked."""
        if self.over or self.plan is not None:
            return
        if not plan:
            self.over = True
            return
        self.plan = plan
        yield from self._ask(plan[0], 1, at)
        waiting, self.waiting = self.waiting, []
        for result in waiting:
            yield from self.hear(*result)

    def hear(self, channel: str, attempt: int, result: str, retryable: bool, at: int) -> Iterator[tuple[str, int, int]]:
        """Take up a worker's result and yield the command it calls for, if that is new."""
        if self.over:
            return
        if self.plan is None:
            self.waiting.append([channel, attempt, result, retryable, at])
            return
        if [channel, attempt] in self.heard:
            return
        self.heard.append([channel, attempt])
        if result == "SUCCESS":
            self.over = True
            return
        count = self.failures.get(channel, 0) + 1
        self.failures[channel] = count if retryable else max(count, self.max_attempts)
        left = [c for c in self.plan if self.failures.get(c, 0) < self.max_attempts]
        if not left:
            self.over = True
        elif channel in left:
            yield from self._ask(channel, attempt + 1, at)
        else:
            yield from self._ask(left[0], 1, at)

    def _ask(self, channel: str, attempt: int, at: int) -> Iterator[tuple[str, int, int]]:
        if [channel, attempt] not in self.asked:
            self.asked.append([channel, attempt])
            yield channel, attempt, at


def _step(max_attempts: int):
    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        docs = json.loads(state.get[0]) if state.exists else {}
        touched: dict[str, Delivery] = {}
        events = pd.concat(list(batches)).sort_values(["is_result", "file", "row"])
        asked: list[tuple[str, str, int, int]] = []
        for name, is_result, plan, at, *result in events[["notification", "is_result", "channels", "at_us", *_RESULT[:4]]].itertuples(index=False, name=None):
            one = touched.get(name)
            if one is None:
                one = touched[name] = Delivery(docs.get(name), max_attempts)
            if is_result:
                channel, attempt, outcome, retryable = result
                new = one.hear(channel, int(attempt), outcome, bool(retryable), int(at))
            else:
                new = one.accept(None if plan is None else list(plan), int(at))
            asked += [(name, *command) for command in new]
        docs.update((name, one.doc()) for name, one in touched.items())
        state.update((json.dumps(docs),))
        if asked:
            yield pd.DataFrame(asked, columns=["notification", "channel", "attempt_num", "asked_us"])

    return step


def orchestrate_deliveries_to(
    spark: SparkSession, location: str, base: str, max_attempts: int = delivery.MAX_ATTEMPTS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Take up the notifications and results that have arrived since the last run over ``base``, and
    return all commands asked for so far. They lie in one folder per channel below ``base``."""
    notifications = read_stream(spark, location, "notifications", max_files_per_trigger)
    kept = delivery._with_prefs(notifications, read_table(spark, location, "preferences"), deduped=True)
    results = read_stream(spark, location, "delivery_attempts", max_files_per_trigger)
    place = [F.col(POSITION)["file"].alias("file"), F.col(POSITION)["row"].alias("row")]
    accepted = kept.select(
        "notification_id", F.lit(False).alias("is_result"), *place, F.unix_micros("accepted_at").alias("at_us"),
        F.when(delivery._not_muted(F.col("kind")), delivery._plan_column()).alias("channels"),
    )
    heard = results.select(
        "notification_id", F.lit(True).alias("is_result"), *place, F.unix_micros("ts").alias("at_us"), "channel", "attempt_num", "result", "retryable"
    )
    commands = (
        accepted.unionByName(heard, allowMissingColumns=True)
        .withColumn("notification", F.coalesce(F.col("notification_id").cast("string"), F.lit("")))
        .drop("notification_id")
        .withColumn("_group", state_group("notification"))
        .groupBy("_group")
        .applyInPandasWithState(_step(max_attempts), _ASKED, "docs string", "append", "NoTimeout")
        .select(F.nullif("notification", F.lit("")).cast("bigint").alias("notification_id"), "channel", "attempt_num", F.timestamp_micros("asked_us").alias("asked_at"))
    )
    run_available(file_sink(commands, f"{base}/commands", f"{base}/checkpoint", ["channel"]))
    return spark.read.schema(COMMANDS).parquet(f"{base}/commands").select("notification_id", "channel", "attempt_num", "asked_at")


def orchestrate_deliveries(spark: SparkSession, location: str) -> DataFrame:
    """Every delivery command that notifications and results call for: the first channel of the
    plan, then retries of a channel until it is exhausted, then the next channel."""
    use_utc(spark)
    return orchestrate_deliveries_to(spark, location, new_run_dir(spark, "orchestrate_deliveries"))
