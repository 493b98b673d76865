"""KPI reports."""
