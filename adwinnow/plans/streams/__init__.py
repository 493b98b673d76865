"""Streaming queries that run over stored tables until all available input is processed."""
