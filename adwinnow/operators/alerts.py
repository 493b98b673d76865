"""Build alerts from queued winners, and history rows from delivered alerts.

Alerts are keyed by ``(ad_name, winner_type)``. The outbox consumer is responsible for sending them
and records the results in ``alert_receipts``.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    sha2,
    struct,
    to_json,
    when,
)

from adwinnow.functions.levels import parse_level_label
from adwinnow.functions.measures import zero_if_null
from adwinnow.operators.ordering import first_per_key
from adwinnow.operators.winners import compute_creative_outcomes
from adwinnow.settings import WinnerRules
from adwinnow.sources.schemas import QUEUE

ALERT_KEY = ["ad_name", "winner_type"]
ALERT_DETAIL_COLUMNS = (
    "achieved_date",
    "ad_id",
    "spend",
    "revenue",
    "roas",
    "bonus",
    "campaign_name",
    "creative_facebook_url",
)


def has_alert_key() -> Column:
    return col("ad_name").isNotNull() & col("winner_type").isNotNull()


def is_successful_delivery() -> Column:
    return col("status") == HTTPStatus.OK.value


def alert_status(history: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return each alert's ``is_reported`` flag, ``receipts`` count and earliest ``delivered_at``."""
    events = history.select(*ALERT_KEY, lit(True).alias("in_history")).unionByName(
        receipts.select(
            *ALERT_KEY, "status", "sent_at", lit(False).alias("in_history")
        ),
        allowMissingColumns=True,
    )
    return (
        events.filter(has_alert_key())
        .groupBy(*ALERT_KEY)
        .agg(
            bool_or("in_history").alias("is_reported"),
            count_if(~col("in_history")).alias("receipts"),
            F.min(when(is_successful_delivery(), col("sent_at"))).alias("delivered_at"),
        )
    )


def pending_alerts(
    queue: DataFrame, history: DataFrame, receipts: DataFrame
) -> DataFrame:
    """Return one alert per queued winner that is neither reported nor delivered.

    ``alert_id`` depends only on the alert key, so senders can use it as an idempotency key.
    """
    earliest = first_per_key(
        queue.filter(has_alert_key()),
        ALERT_KEY,
        [asc_nulls_last(name) for name in ALERT_DETAIL_COLUMNS],
    )
    return (
        earliest.join(alert_status(history, receipts), ALERT_KEY, "left")
        .filter("delivered_at IS NULL AND is_reported IS NOT TRUE")
        .select(
            *ALERT_KEY,
            *ALERT_DETAIL_COLUMNS,
            zero_if_null("receipts").alias("failed_attempts"),
            sha2(concat(length("ad_name"), lit(":"), *ALERT_KEY), 256).alias(
                "alert_id"
            ),
            to_json(struct(*ALERT_KEY, *ALERT_DETAIL_COLUMNS)).alias("message"),
        )
    )


def find_unacknowledged_alerts(queue: DataFrame, history: DataFrame) -> DataFrame:
    """Return the queue rows whose alert key is not in the history."""
    return queue.join(history.select(*ALERT_KEY), ALERT_KEY, "left_anti").select(
        *queue.columns
    )


def rows_to_report(
    queue: DataFrame, history: DataFrame, states: DataFrame
) -> DataFrame:
    """Build history rows from distinct, unreported queue rows that ``states`` marks as delivered."""
    delivered = states.filter("delivered_at IS NOT NULL").select(
        *ALERT_KEY, "delivered_at"
    )
    unreported = queue.distinct().join(
        find_unacknowledged_alerts(delivered, history), ALERT_KEY
    )
    return unreported.select(*QUEUE, col("delivered_at").alias("reported_at"))


def alert_states(receipts: DataFrame) -> DataFrame:
    """Summarize each alert's attempts, deliveries and ``state``. Duplicate receipts count once."""
    state = (
        when(col("deliveries") == 0, "failing")
        .when(col("deliveries") == 1, "delivered")
        .otherwise("delivered_again")
    )
    return (
        receipts.select(*ALERT_KEY, "status", "sent_at")
        .distinct()
        .groupBy(*ALERT_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(is_successful_delivery()).alias("deliveries"),
            F.min("sent_at").alias("first_attempt_at"),
            F.min(when(is_successful_delivery(), col("sent_at"))).alias("delivered_at"),
        )
        .withColumn("state", state)
    )


def with_queued_alerts(states: DataFrame, queue: DataFrame) -> DataFrame:
    """Extend ``alert_states`` output with ``was_queued`` and rows for unattempted queued alerts."""
    queued = queue.filter(has_alert_key()).select(
        *ALERT_KEY, lit(True).alias("was_queued")
    )
    defaults = {"was_queued": False, "attempts": 0, "deliveries": 0, "state": "waiting"}
    return queued.distinct().join(states, ALERT_KEY, "full").fillna(defaults)


def audit_history(history: DataFrame, fact: DataFrame, rules: WinnerRules) -> DataFrame:
    """Validate each reported ad name and level against the current fact data."""
    level = parse_level_label(col("winner_type"), rules)
    reported = history.groupBy("ad_name", level.alias("reported_level")).agg(
        count("*").alias("times_reported"),
        F.sum("bonus").alias("bonus_reported"),
        F.min("achieved_date").alias("first_achieved_date"),
    )
    audit_status = (
        when(col("reported_level") == 0, "bad_label")
        .when(col("level_num").isNull(), "unknown_name")
        .when(col("level_num") < col("reported_level"), "unsupported")
        .when(col("times_reported") > 1, "repeated")
        .otherwise("ok")
    )
    return reported.join(
        compute_creative_outcomes(fact, rules), "ad_name", "left"
    ).select(
        *reported.columns,
        zero_if_null("level_num").alias("current_level"),
        audit_status.alias("verdict"),
    )
