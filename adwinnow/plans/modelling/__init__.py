"""The fact table, the daily performance table and their intermediate models."""
