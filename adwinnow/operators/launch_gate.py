"""Buffer streaming rows until their ad's creation date is reached."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date, when

from adwinnow.functions.dates import utc_date
from adwinnow.functions.parsing import parse_timestamp
from adwinnow.operators.fact import is_launched
from adwinnow.sources.warehouse import Warehouse

_DUE, _NOW = "due", "now"
_EPOCH = date(1970, 1, 1)


class PendingLaunchBuffer:
    """Stores each batch partitioned by launch date, and releases the rows due by today.

    Buffering and releasing happen in one write, so an interruption cannot lose a row or release it
    twice. Rows with an unparseable creation time are never due, and are dropped.
    """

    def __init__(self, warehouse: Warehouse, table_name: str) -> None:
        self.table = warehouse.table(table_name, partition_by=_DUE)

    def admit(self, batch: DataFrame, today: date, label: str) -> None:
        """Buffer the batch, and replace ``released`` with the new and buffered rows now due."""
        pending_days = self.table.partitions() - {_NOW}
        due_days = [day for day in pending_days if int(day) <= (today - _EPOCH).days]
        if due_days:
            batch = batch.unionByName(self.table.read(due_days).drop(_DUE))
        launch_day = unix_date(utc_date(parse_timestamp("ad_created_time"))).cast(
            "string"
        )
        df = batch.withColumn(
            _DUE, when(is_launched(today), _NOW).otherwise(launch_day)
        )
        self.table.append(
            df.dropna(subset=_DUE), label, [_NOW, *due_days], is_clustered=True
        )

    def released(self) -> DataFrame:
        return self.table.read([_NOW]).drop(_DUE)
