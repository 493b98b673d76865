"""Exactly-once processing of import rows for incremental jobs, including late-arriving data.

Rows may arrive in any order: a sync can be partially delivered, and new rows can have an old
``synced_at``. Each job therefore stores the rows it has ingested. Comparing source and ingested
row counts per sync identifies the days with new rows. Of those days, only the partially ingested
ones are compared row by row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from adwinnow.functions.dates import utc_date, utc_midnight
from adwinnow.sources.state import collect_partition_values
from adwinnow.sources.stored import StoredTable


@dataclass(frozen=True)
class Batch:
    """Stored rows to process, the run date they were ingested on and the label for their writes."""

    rows: DataFrame
    today: date
    label: str


def apply_new_rows(
    source_df: DataFrame,
    ingested_table: StoredTable,
    final_table: StoredTable,
    process_batch: Callable[[Batch], None],
    *,
    cutoff: date,
    today: date,
) -> Batch:
    """Process the rows of ``source_df`` not yet in ``ingested_table`` and return their batch.

    The first run processes rows synced before ``cutoff`` as a separate initial batch.
    ``final_table`` is the last table that ``process_batch`` writes. A previous batch that was not
    committed to it is retried first and, unless it is the initial batch, is returned if there are
    no new rows.
    """
    if not ingested_table.exists():
        ingested_table.append(
            source_df.filter(col("synced_at") < utc_midnight(cutoff)),
            f"import/0/{today}",
        )
    batch_id, batch = _read_last_batch(ingested_table)
    if today < batch.today:
        raise ValueError(
            f"the stored tables are as of {batch.today} and cannot go back to {today}"
        )
    if was_uncommitted := not final_table.number_of(batch.label):
        process_batch(batch)

    days = _find_days_with_new_rows(source_df, ingested_table.read())
    if days or not (batch_id and was_uncommitted):
        ingested_table.append(
            _get_unprocessed_rows(source_df, ingested_table.read(), days),
            f"import/{batch_id + 1}/{today}",
        )
        _, batch = _read_last_batch(ingested_table)
        process_batch(batch)
    return batch


def _read_last_batch(ingested_table: StoredTable) -> tuple[int, Batch]:
    label = ingested_table.last_label()
    _, batch_id, run_date = label.split("/")
    batch_df = ingested_table.read_write(ingested_table.number_of(label))
    return int(batch_id), Batch(batch_df, date.fromisoformat(run_date), label)


def _find_days_with_new_rows(
    source_df: DataFrame, ingested_df: DataFrame
) -> list[date]:
    count_deltas_df = source_df.selectExpr("synced_at", "1 AS rows").union(
        ingested_df.selectExpr("synced_at", "-1")
    )
    pending_syncs_df = (
        count_deltas_df.groupBy("synced_at")
        .agg(F.sum("rows").alias("gained"))
        .filter("gained > 0")
    )
    return _collect_sync_days(pending_syncs_df)


def _get_unprocessed_rows(
    source_df: DataFrame, ingested_df: DataFrame, days: list[date]
) -> DataFrame:
    partial_days = _collect_sync_days(_filter_by_sync_days(ingested_df, days))
    remaining_df = _filter_by_sync_days(source_df, partial_days).exceptAll(
        _filter_by_sync_days(ingested_df, partial_days)
    )
    return _filter_by_sync_days(
        source_df, [day for day in days if day not in partial_days]
    ).unionByName(remaining_df)


def _collect_sync_days(df: DataFrame) -> list[date]:
    days = collect_partition_values(
        df.select(utc_date("synced_at").alias("day")), "day"
    )
    return [date.fromisoformat(day) for day in days]


def _filter_by_sync_days(df: DataFrame, days: list[date]) -> DataFrame:
    min_synced_at = utc_midnight(min(days, default=date.max))
    return df.filter(
        (col("synced_at") >= min_synced_at) & utc_date("synced_at").isin(days)
    )
