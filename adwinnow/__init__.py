"""Ad-performance analytics on Spark: from raw daily ad metrics to winner alerts."""

from adwinnow.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
