"""Jobs that enqueue winners, dispatch alerts and record them in the alert history.

Jobs with the same ``output_dir`` share one queue, outbox and history, initialized from the input
tables. The queue and history are append-only: a winner stops being pending once its alert is in
the history, so an acknowledgement cannot overwrite a concurrent merge.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from adwinnow.operators import alerts, latency, queue
from adwinnow.operators.winners import get_highest_levels
from adwinnow.plans.inputs import read_current_fact, read_current_thumbnails, read_fact
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.schemas import QUEUE
from adwinnow.sources.stored import WRITE_COLUMN
from adwinnow.sources.tables import DataDir, read_table
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import materialize

QUEUE_TABLE = "unreported_winners"
HISTORY_TABLE = "reported_winners"

_WINNER_COLUMNS = ("winner_type", "achieved_date", "spend", "revenue", "bonus")


def filter_unacknowledged(warehouse: Warehouse, queue_df: DataFrame) -> DataFrame:
    """Return the queue rows that have not been acknowledged in this warehouse."""
    history_table = warehouse.table(HISTORY_TABLE)
    return (
        alerts.find_unacknowledged_alerts(queue_df, history_table.read())
        if history_table.exists()
        else queue_df
    )


def read_queue(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Read the current queue, including merged winners and excluding acknowledged ones."""
    return filter_unacknowledged(warehouse, warehouse.current(data_dir, QUEUE_TABLE))


def merge_winners(
    warehouse: Warehouse,
    data_dir: DataDir,
    fact_df: DataFrame,
    thumbnails_df: DataFrame,
    settings: Settings,
    label: str | None = None,
) -> DataFrame:
    """Insert unreported, unqueued winners and return the queue, with new rows flagged ``inserted``."""
    queue_table = warehouse.copy_of(data_dir, QUEUE_TABLE)
    history_df = warehouse.current(data_dir, HISTORY_TABLE)
    winners_df = get_highest_levels(fact_df, settings.winners)
    unreported_df = queue.filter_unreported(winners_df, history_df, settings.winners)
    candidates_df = queue.build_queue_rows(
        unreported_df, fact_df, thumbnails_df, settings
    )
    write_id = queue_table.append(
        queue.filter_unqueued(candidates_df, queue_table.read()).select(*QUEUE), label
    )
    queue_df = (
        queue_table.read_numbered()
        .withColumn("inserted", col(WRITE_COLUMN) == write_id)
        .drop(WRITE_COLUMN)
    )
    return filter_unacknowledged(warehouse, queue_df)


def publish_pending_alerts(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Publish ``pending_alerts`` and append any new alerts to ``alert_outbox``."""
    queue_df = read_queue(warehouse, data_dir)
    history_df = warehouse.current(data_dir, HISTORY_TABLE)
    receipts_df = read_table(warehouse.spark, data_dir, "alert_receipts")
    warehouse.publish("unaddressable_winners", queue_df.filter(~alerts.has_alert_key()))
    pending_df = warehouse.publish(
        "pending_alerts", alerts.pending_alerts(queue_df, history_df, receipts_df)
    )
    outbox = warehouse.table("alert_outbox")
    new_df = (
        pending_df.join(outbox.read(), alerts.ALERT_KEY, "left_anti")
        if outbox.exists()
        else pending_df
    )
    outbox.append(new_df)
    return pending_df


def winner_candidates(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Dry-run the merge: return every winner as a queue row, and whether it would be inserted.

    ``outcome`` is 'reported', 'queued' or 'new'. No tables are modified.
    """
    rules = settings.winners
    warehouse = Warehouse(spark, output_dir)
    fact_df = read_current_fact(warehouse, data_dir, settings, fact_table)
    thumbnails_df = read_current_thumbnails(warehouse, data_dir)
    return queue.classify_merge_candidates(
        queue.build_queue_rows(
            get_highest_levels(fact_df, rules), fact_df, thumbnails_df, settings
        ),
        warehouse.current(data_dir, HISTORY_TABLE),
        warehouse.current(data_dir, QUEUE_TABLE),
        rules,
    )


def enqueue_new_winners(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Enqueue each winner's highest level, unless it is already reported or queued.

    Intended to run hourly or daily. The merge is insert-only, keyed by ad ID, name, date and level label.
    Returns the full queue, with ``inserted`` set to true on this run's rows.
    """
    warehouse = Warehouse(spark, output_dir)
    fact_df = read_current_fact(warehouse, data_dir, settings, fact_table)
    thumbnails_df = read_current_thumbnails(warehouse, data_dir)
    return merge_winners(warehouse, data_dir, fact_df, thumbnails_df, settings)


def enqueue_winners_strict(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    fact_table: str | None = None,
) -> DataFrame:
    """Enqueue only winners above their highest reported or queued level, and return the inserted rows.

    Unlike ``enqueue_new_winners``, this never creates a duplicate or lower-level alert when restated
    metrics change a winner's date, ad ID or level.
    """
    warehouse = Warehouse(spark, output_dir)
    queue_table = warehouse.copy_of(data_dir, QUEUE_TABLE)
    history_df = warehouse.current(data_dir, HISTORY_TABLE)
    known_levels_df = queue.get_known_levels(
        settings.winners, history_df, queue_table.read()
    )
    fact_df = read_current_fact(warehouse, data_dir, settings, fact_table)
    promoted_df = queue.filter_above_known_level(
        get_highest_levels(fact_df, settings.winners), known_levels_df
    )
    new_df = queue.build_queue_rows(
        promoted_df, fact_df, read_current_thumbnails(warehouse, data_dir), settings
    )
    inserted_df = queue_table.read_write(queue_table.append(new_df.select(*QUEUE)))
    return queue.with_known_level(
        inserted_df.select("ad_name", *_WINNER_COLUMNS), known_levels_df
    )


def scheduled_runs_catch_up(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    first_run: date | None = None,
    last_run: date | None = None,
) -> DataFrame:
    """Backfill missed daily runs of ``enqueue_new_winners``, using the data as of each run date.

    Defaults to the last seven days. Each run is a single write to the queue, labelled with its
    date, so a restart resumes after the last completed run. Returns each run's inserted rows.
    """
    last_run = last_run or settings.today
    first_run = first_run or last_run - timedelta(days=6)
    if first_run > last_run:
        raise ValueError(f"the first run, {first_run}, is after the last, {last_run}")
    warehouse = Warehouse(spark, output_dir)
    queue_table = warehouse.copy_of(data_dir, QUEUE_TABLE)
    run_dates = [
        first_run + timedelta(days=offset)
        for offset in range((last_run - first_run).days + 1)
    ]
    labels = {day: f"catch_up-{day}" for day in run_dates}

    if pending_dates := [
        day for day in run_dates if not queue_table.number_of(labels[day])
    ]:
        visible_df = queue.get_visible_rows(
            read_table(spark, data_dir, "ad_daily"), pending_dates[0], last_run
        )
        winners_df = queue.compute_winners_by_run(
            visible_df, settings.winners, last_run
        )
        history_df = warehouse.current(data_dir, HISTORY_TABLE)
        unreported_df = queue.filter_unreported(
            winners_df, history_df, settings.winners
        )
        thumbnails_df = read_current_thumbnails(warehouse, data_dir)
        new_df = materialize(
            queue.compute_inserts_by_run(
                unreported_df, visible_df, thumbnails_df, queue_table.read(), settings
            )
        )
        for day in pending_dates:
            queue_table.append(
                new_df.filter(col("run_date") == day).drop("run_date"), labels[day]
            )

    dates_by_write = {
        queue_table.number_of(label): day for day, label in labels.items()
    }
    run_date = coalesce(
        *(
            when(col(WRITE_COLUMN) == write_id, day)
            for write_id, day in dates_by_write.items()
        )
    )
    inserted_df = queue_table.read_numbered().filter(
        col(WRITE_COLUMN).isin(*dates_by_write)
    )
    return inserted_df.select(
        run_date.alias("run_date"), "ad_name", "ad_id", *_WINNER_COLUMNS
    )


def dispatch_winner_alerts(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Idempotently write one structured alert per pending winner to the outbox.

    Queue rows missing an ad name or level label are quarantined. Returns the alerts still pending.
    """
    return publish_pending_alerts(Warehouse(spark, output_dir), data_dir)


def acknowledge_alerts(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Move delivered alerts from the queue to the history.

    The move is a single append to the history, so it is atomic. Returns the union of both tables;
    ``state`` is 'reported' for existing history rows, 'moved' for rows added by this run, and
    'pending' for rows still in the queue.
    """
    warehouse = Warehouse(spark, output_dir)
    queue_df = warehouse.copy_of(data_dir, QUEUE_TABLE).read()
    history_table = warehouse.copy_of(data_dir, HISTORY_TABLE)
    alert_states_df = alerts.alert_states(read_table(spark, data_dir, "alert_receipts"))
    write_id = history_table.append(
        alerts.rows_to_report(queue_df, history_table.read(), alert_states_df)
    )

    state = when(col(WRITE_COLUMN) == write_id, "moved").otherwise("reported")
    reported_df = (
        history_table.read_numbered().withColumn("state", state).drop(WRITE_COLUMN)
    )
    pending_df = read_queue(warehouse, data_dir).withColumn("state", lit("pending"))
    return reported_df.unionByName(pending_df, allowMissingColumns=True)


def winner_alert_latency(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure each winner level's latency from achievement to data availability to alert.

    Levels revoked by late-arriving rows are included; ``still_earned`` distinguishes them.
    """
    receipts_df = read_table(spark, data_dir, "alert_receipts")
    return latency.compute_alert_latency(
        read_fact(spark, data_dir, settings), receipts_df, settings.winners
    )
