"""Notification delivery: opt-outs, channel plans, attempt deduplication, delivery state,
attempt traces, campaign and quota rules, and delivery audits.

Preferences are normalised before use: channel names are trimmed and
lower-cased, kinds trimmed and upper-cased, unknown entries ignored. A user
without a preferences row, or with a null list, gets the defaults.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatline.functions.columns import trimmed
from seatline.operators.ordering import kth_smallest, ordered_position, running_max, running_sums

DEFAULT_PLAN = ["push", "email", "sms"]
FALLBACK_PLAN = ["push", "email"]
MAX_ATTEMPTS = 3


def dedupe_notifications(notifications: DataFrame) -> DataFrame:
    """Notifications once per id: rows sharing a notification_id are redelivered copies."""
    return notifications.dropDuplicates(["notification_id"])


def _prefs(preferences: DataFrame) -> DataFrame:
    return preferences.select(
        F.col("user_id").alias("_uid"),
        F.lower(trimmed("preferred_channel")).alias("_preferred"),
        F.coalesce(
            F.transform("disabled_channels", lambda x: F.lower(trimmed(x))), F.array().cast("array<string>")
        ).alias("_disabled"),
        F.coalesce(
            F.transform("muted_kinds", lambda x: F.upper(trimmed(x))), F.array().cast("array<string>")
        ).alias("_muted"),
    )


def _with_prefs(notifications: DataFrame, preferences: DataFrame, deduped: bool = False) -> DataFrame:
    p = _prefs(preferences)
    n = notifications if deduped else dedupe_notifications(notifications)
    j = n.join(p, F.col("user_id") == F.col("_uid"), "left").drop("_uid")
    return j.withColumn("_disabled", F.coalesce("_disabled", F.array().cast("array<string>"))).withColumn(
        "_muted", F.coalesce("_muted", F.array().cast("array<string>"))
    )


def _not_muted(kind: Column) -> Column:
    muted = F.coalesce(F.array_contains(F.col("_muted"), kind), F.lit(False))
    return (kind == "TRANSACTIONAL") | ~muted


def apply_opt_outs(notifications: DataFrame, preferences: DataFrame) -> DataFrame:
    """Notifications the user has not muted; TRANSACTIONAL ones are never muted."""
    j = _with_prefs(notifications, preferences)
    return j.filter(_not_muted(F.col("kind"))).select("notification_id", "user_id", "kind")


def _plan_column() -> Column:
    base = F.filter(
        F.array(*[F.lit(c) for c in DEFAULT_PLAN]),
        lambda c: ~F.coalesce(F.array_contains(F.col("_disabled"), c), F.lit(False)),
    )
    pref = F.col("_preferred")
    front = pref.isin("push", "email") & F.array_contains(base, pref)
    moved = F.when(front, F.concat(F.array(pref), F.filter(base, lambda c: c != pref))).otherwise(base)
    fallback = F.when(F.col("kind") == "TRANSACTIONAL", F.array(*[F.lit(c) for c in FALLBACK_PLAN]))
    return F.when(F.size(moved) > 0, moved).otherwise(fallback)


def plan_channels(notifications: DataFrame, preferences: DataFrame, deduped: bool = False) -> DataFrame:
    """Ordered channel plan per kept notification: push, email, sms by default, minus disabled
    channels; a preferred push or email goes first; sms is always last. With every channel
    disabled a transactional notification gets [push, email] and other kinds get no plan.
    ``deduped`` says the notifications are already once per id (as on a deduplicated stream)."""
    j = _with_prefs(notifications, preferences, deduped).filter(_not_muted(F.col("kind")))
    planned = j.withColumn("channels", _plan_column()).filter(F.col("channels").isNotNull())
    return planned.select("notification_id", "kind", "channels")


ATTEMPT_COLUMNS = [
    "notification_id", "channel", "attempt_num", "provider", "sent_at", "ts", "result", "return_code", "retryable",
]


def dedupe_attempts(attempts: DataFrame) -> DataFrame:
    """One attempt per (notification_id, channel, attempt_num): the earliest reported.

    Ties go to the earliest sent_at, then result, provider and return_code
    ascending with nulls last. ``min_by`` aggregates map-side first, so a key
    reported many times never gathers in one task.
    """
    row = F.struct(*[F.col(c) for c in ATTEMPT_COLUMNS])
    order = attempt_order()
    return (
        attempts.groupBy("notification_id", "channel", "attempt_num")
        .agg(F.min_by(row, order).alias("r"))
        .select(*[F.col("r")[c].alias(c) for c in ATTEMPT_COLUMNS])
    )


def attempt_order() -> Column:
    """Which report of an attempt counts: earliest ts, then sent_at, result, provider and
    return code ascending with nulls last."""
    return F.struct(
        F.col("ts"), F.col("sent_at"), F.col("result").isNull(), F.col("result"),
        F.col("provider").isNull(), F.col("provider"), F.col("return_code").isNull(), F.col("return_code"),
    )


def channel_stats(attempts: DataFrame) -> DataFrame:
    """Per (notification_id, channel): successes, failures and whether the channel is exhausted.

    A channel is exhausted when it has no SUCCESS and either a failure that is not
    retryable or at least MAX_ATTEMPTS failures.
    """
    ok = F.col("result") == "SUCCESS"
    s = attempts.groupBy("notification_id", "channel").agg(
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        F.count_if(~ok & ~F.col("retryable")).alias("final_failures"),
    )
    return s.withColumn(
        "exhausted",
        (F.col("successes") == 0) & ((F.col("final_failures") > 0) | (F.col("failures") >= MAX_ATTEMPTS)),
    )


def first_success(attempts: DataFrame) -> DataFrame:
    """Per notification with a SUCCESS: the channel and ts of the earliest one (ties by channel)."""
    return (
        attempts.filter(F.col("result") == "SUCCESS")
        .groupBy("notification_id")
        .agg(F.min_by(F.struct("channel", "ts"), F.struct("ts", "channel")).alias("s"))
        .select("notification_id", F.col("s.channel").alias("channel"), F.col("s.ts").alias("ts"))
    )


def delivery_state(plans: DataFrame, attempts: DataFrame) -> DataFrame:
    """One state per planned notification from its plan and deduplicated attempts.

    DELIVERED by the channel of the earliest success on any channel; otherwise the
    first planned channel that is not exhausted is next: PENDING when it is the
    first of the plan, else ``<LAST EXHAUSTED CHANNEL>_FAILED``; EXHAUSTED when
    every planned channel is. The plan is exploded to at most three rows per
    notification and joined with per-channel statistics, so nothing is collected.
    """
    stats = channel_stats(attempts).select("notification_id", "channel", "exhausted")
    steps = plans.select("notification_id", "channels", F.posexplode("channels").alias("pos", "channel"))
    j = steps.join(stats, ["notification_id", "channel"], "left")
    nxt = j.groupBy("notification_id").agg(
        F.first("channels").alias("channels"),
        F.min(F.when(~F.coalesce(F.col("exhausted"), F.lit(False)), F.col("pos"))).alias("next_pos"),
    )
    won = first_success(attempts).select("notification_id", F.col("channel").alias("won"))
    s = nxt.join(won, "notification_id", "left")
    next_channel = F.element_at("channels", F.col("next_pos") + 1)
    state = (
        F.when(F.col("won").isNotNull(), "DELIVERED")
        .when(F.col("next_pos").isNull(), "EXHAUSTED")
        .when(F.col("next_pos") == 0, "PENDING")
        .otherwise(F.concat(F.upper(F.element_at("channels", F.col("next_pos"))), F.lit("_FAILED")))
    )
    channel = F.when(F.col("won").isNotNull(), F.col("won")).otherwise(next_channel)
    return s.select("notification_id", state.alias("state"), channel.alias("channel"))


def attempt_trace(notifications: DataFrame, preferences: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempt chain per correlation_id with the reason each channel was used.

    Steps follow ts, then channel, then attempt_num. retry: an earlier step used
    the same channel; failover: another earlier step exists; preferred: the
    user's preferred channel; else default. Steps are numbered by range-partitioned
    positions, so even a correlation id with a great many attempts is split across tasks.
    """
    n = dedupe_notifications(notifications).select("notification_id", "correlation_id", "user_id")
    p = preferences.select(F.col("user_id"), F.lower(trimmed("preferred_channel")).alias("_preferred"))
    j = attempts.join(n, "notification_id").join(p, "user_id", "left")
    order = ["ts", "channel", "attempt_num", "notification_id"]
    j = ordered_position(j, ["correlation_id"], order, "step")
    j = ordered_position(j, ["correlation_id", "channel"], order, "_nth")
    reason = (
        F.when(F.col("_nth") > 1, "retry")
        .when(F.col("step") > 1, "failover")
        .when(F.coalesce(F.col("channel") == F.col("_preferred"), F.lit(False)), "preferred")
        .otherwise("default")
    )
    return j.select(
        "correlation_id", "notification_id", F.col("step").cast("int").alias("step"), "channel", "attempt_num",
        "result", reason.alias("reason"),
    )


def dedupe_campaign(notifications: DataFrame, sent: DataFrame | None = None) -> DataFrame:
    """One marketing send per (user_id, campaign_id): the earliest accepted, ties by smallest id.

    ``sent`` (user_id, campaign_id), when given, lists pairs already sent in earlier runs;
    they get no new send."""
    m = dedupe_notifications(notifications).filter(
        (F.col("kind") == "MARKETING") & F.col("campaign_id").isNotNull()
    )
    if sent is not None:
        m = m.join(sent.select("user_id", "campaign_id").distinct(), ["user_id", "campaign_id"], "left_anti")
    row = F.struct("notification_id", "accepted_at")
    return (
        m.groupBy("user_id", "campaign_id")
        .agg(F.min_by(row, F.struct("accepted_at", "notification_id")).alias("r"))
        .select(F.col("r.notification_id").alias("notification_id"), "user_id", "campaign_id",
                F.col("r.accepted_at").alias("accepted_at"))
    )


def apply_quota(notifications: DataFrame, limit: int = 3, key: str = "user_id", period: str = "day") -> DataFrame:
    """ADMITTED or DEFERRED per notification: at most ``limit`` non-transactional
    notifications per ``key`` and UTC ``period`` (a ``date_trunc`` unit such as hour, day or
    week), by accepted_at then id; TRANSACTIONAL notifications are always admitted.

    Instead of ranking every row in one window per key and period, the limit-th
    smallest (accepted_at, id) of each key and period is found with a salted two-round
    top-k, and each row is compared with it.
    """
    n = dedupe_notifications(notifications).withColumn("_day", F.date_trunc(period, "accepted_at"))
    counted = n.filter(F.col("kind") != "TRANSACTIONAL")
    kth = kth_smallest(counted, [key, "_day"], ["accepted_at", "notification_id"], limit)
    j = n.join(kth, [key, "_day"], "left")
    mine = F.struct(F.col("accepted_at").alias("accepted_at"), F.col("notification_id").alias("notification_id"))
    admitted = (F.col("kind") == "TRANSACTIONAL") | F.col("kth").isNull() | (mine <= F.col("kth"))
    return j.select("notification_id", F.when(admitted, "ADMITTED").otherwise("DEFERRED").alias("decision"))


def dispatch_notifications(notifications: DataFrame, preferences: DataFrame, limit: int = 1) -> DataFrame:
    """(notification_id, kind, decision, channel, send_day): what becomes of every notification.

    MUTED by the user; NO_CHANNEL left to reach them; REPEATED, a marketing send of
    a campaign the user has had; else SEND on the first channel of the plan.
    TRANSACTIONAL notifications go out on the UTC day they were accepted. Others
    wait for the first day on which the user has had fewer than ``limit`` of them.

    A send takes the later of its own day and the day after the send ``limit``
    places before it. So within every ``limit``-th send of a user the day is the
    place plus the largest (own day - place) so far: a running maximum, which is split
    over tasks however many notifications one user has.
    """
    n = _with_prefs(notifications, preferences).withColumn("_plan", _plan_column())
    campaign = (F.col("kind") == "MARKETING") & F.col("campaign_id").isNotNull()
    n = n.select(
        "notification_id", "user_id", "kind", "accepted_at", F.col("_plan")[0].alias("channel"),
        F.when(campaign, F.col("campaign_id")).alias("campaign_id"),
        F.when(~_not_muted(F.col("kind")), "MUTED").when(F.col("_plan").isNull(), "NO_CHANNEL").alias("decision"),
    )
    place = F.struct("accepted_at", "notification_id")
    firsts = (
        n.filter(F.col("decision").isNull() & F.col("campaign_id").isNotNull())
        .groupBy("user_id", "campaign_id").agg(F.min(place).alias("_first"))
    )
    repeated = F.coalesce(F.col("_first") < place, F.lit(False))
    n = n.join(firsts, ["user_id", "campaign_id"], "left").withColumn(
        "decision", F.coalesce("decision", F.when(repeated, "REPEATED"), F.lit("SEND"))
    ).drop("_first", "campaign_id").withColumn("_day", F.unix_date(F.to_date("accepted_at")))
    sends = F.col("decision") == "SEND"
    bulk = sends & (F.col("kind") != "TRANSACTIONAL")

    queued = ordered_position(n.filter(bulk), ["user_id"], ["accepted_at", "notification_id"], "_n")
    queued = queued.withColumns({"_lane": F.pmod("_n", F.lit(limit)), "_turn": F.floor((F.col("_n") - 1) / limit)})
    waited = running_max(queued, ["user_id", "_lane"], ["_turn"], F.col("_day") - F.col("_turn"), "_late")
    waited = waited.withColumn("_day", (F.col("_late") + F.col("_turn")).cast("int")).select(*n.columns)
    return n.filter(~bulk).unionByName(waited).select(
        "notification_id", "kind", "decision", F.when(sends, F.col("channel")).alias("channel"),
        F.when(sends, F.date_from_unix_date("_day")).alias("send_day"),
    )


def audit_deliveries(plans: DataFrame, attempts: DataFrame) -> DataFrame:
    """Planned notifications delivered twice, sent off their plan, or sent by SMS before a
    cheaper planned channel was exhausted.

    For early SMS, each SMS attempt looks at the attempts whose ts is before its
    sent_at. Attempts and SMS checks are merged in one time order per
    notification and running counts per channel are read at each check, so no
    pairs of attempts are formed; the counts are range-partitioned running sums,
    so a notification with a great many attempts is still split across tasks.
    """
    a = attempts.select("notification_id", "channel", "ts", "sent_at", "result", "retryable")
    a = a.join(plans.select("notification_id", "channels"), "notification_id").checkpoint()  # read by three branches
    per_n = a.groupBy("notification_id").agg(
        F.first("channels").alias("channels"),
        (F.count_if(F.col("result") == "SUCCESS") > 1).alias("second_success"),
        F.max(~F.array_contains(F.col("channels"), F.col("channel"))).alias("off_plan"),
    )
    ok = F.col("result") == "SUCCESS"
    events = a.select(
        "notification_id", "channels", F.col("ts").alias("_t"), F.lit(1).alias("_kind"),
        "channel", ok.alias("_ok"), (~ok & ~F.col("retryable")).alias("_final"), (~ok).alias("_fail"),
    )
    checks = a.filter(F.col("channel") == "sms").select(
        "notification_id", "channels", F.col("sent_at").alias("_t"), F.lit(0).alias("_kind"),
        F.lit(None).cast("string").alias("channel"), F.lit(False).alias("_ok"), F.lit(False).alias("_final"),
        F.lit(False).alias("_fail"),
    )
    # A check sorts before attempts at the same instant: only ts strictly before sent_at counts.
    timeline = events.unionByName(checks).withColumn("_u", F.monotonically_increasing_id())
    counters = {}
    for ch in ["push", "email"]:
        on = F.col("channel") == ch
        for flag in ["ok", "final", "fail"]:
            counters[f"{ch}_{flag}"] = F.coalesce((on & F.col(f"_{flag}")).cast("int"), F.lit(0))
    timeline = running_sums(timeline, ["notification_id"], ["_t", "_kind", "_u"], counters)

    def open_channel(ch: str) -> Column:
        exhausted = (F.col(f"{ch}_ok") == 0) & ((F.col(f"{ch}_final") > 0) | (F.col(f"{ch}_fail") >= MAX_ATTEMPTS))
        return F.array_contains(F.col("channels"), ch) & ~exhausted

    early = (
        timeline.filter(F.col("_kind") == 0)
        .groupBy("notification_id")
        .agg(F.max(open_channel("push") | open_channel("email")).alias("early_sms"))
    )
    out = per_n.join(early, "notification_id", "left").select(
        "notification_id", "second_success", "off_plan",
        F.coalesce(F.col("early_sms"), F.lit(False)).alias("early_sms"),
    )
    return out.filter(F.col("second_success") | F.col("off_plan") | F.col("early_sms"))


def audit_campaign_sends(notifications: DataFrame, attempts: DataFrame) -> DataFrame:
    """(campaign_id, user_id) pairs whose marketing notifications did not succeed exactly once."""
    m = dedupe_notifications(notifications).filter(
        (F.col("kind") == "MARKETING") & F.col("campaign_id").isNotNull()
    ).select("notification_id", "user_id", "campaign_id")
    wins = attempts.filter(F.col("result") == "SUCCESS").groupBy("notification_id").agg(
        F.count(F.lit(1)).alias("_wins")
    )
    per = m.join(wins, "notification_id", "left").groupBy("campaign_id", "user_id").agg(
        F.count(F.lit(1)).alias("notifications"),
        F.coalesce(F.sum("_wins"), F.lit(0)).cast("bigint").alias("successes"),
    )
    return per.filter(F.col("successes") != 1)


def failover_funnel(plans: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per kind, plan position and channel: notifications that planned the channel there,
    that tried it, that were delivered by it (first success) and the attempts spent on it.

    Attempts on a channel outside the notification's plan land on a row with a null
    position and nothing planned. Each notification contributes at most one row per
    channel to each side, so the final grouping over (kind, position, channel) is a
    handful of keys combined map-side; no per-notification grouping is needed.
    """
    stats = attempts.groupBy("notification_id", "channel").agg(F.count(F.lit(1)).alias("attempts"))
    won = first_success(attempts).select("notification_id", F.col("channel").alias("_won"))
    tried = (
        stats.join(plans.select("notification_id", "kind", "channels"), "notification_id")
        .join(won, "notification_id", "left")
    )
    pos = F.array_position("channels", F.col("channel"))
    tried_side = tried.select(
        "kind",
        F.when(pos > 0, pos).cast("int").alias("position"),
        "channel",
        F.lit(0).alias("_planned"),
        F.lit(1).alias("_tried"),
        F.coalesce(F.col("_won") == F.col("channel"), F.lit(False)).cast("int").alias("_delivered"),
        F.col("attempts").alias("_attempts"),
    )
    planned_side = plans.select("kind", F.posexplode("channels").alias("_pos", "channel")).select(
        "kind",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "channel",
        F.lit(1).alias("_planned"),
        F.lit(0).alias("_tried"),
        F.lit(0).alias("_delivered"),
        F.lit(0).cast("bigint").alias("_attempts"),
    )
    return (
        planned_side.unionByName(tried_side)
        .groupBy("kind", "position", "channel")
        .agg(
            F.sum("_planned").cast("bigint").alias("planned"),
            F.sum("_tried").cast("bigint").alias("attempted"),
            F.sum("_delivered").cast("bigint").alias("delivered"),
            F.sum("_attempts").cast("bigint").alias("attempts"),
        )
    )
