"""Fallback source ingestion: insight records, report pages and creative API responses."""
