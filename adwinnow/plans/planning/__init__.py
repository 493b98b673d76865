"""Budgets, forecasts and other models."""
