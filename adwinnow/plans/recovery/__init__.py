"""Failover from the primary connector to the fallback source."""
