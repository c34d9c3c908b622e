"""Queries as (session, data folder) -> DataFrame functions, wiring sources to transforms."""
