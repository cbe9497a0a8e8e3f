"""Structured Streaming jobs over the raw log and the saved page responses."""

from panelspark.streaming.jobs import (
    current_alerts,
    daily_counts_stream,
    fingerprint_stream,
    latest_upsert_stream,
    page_ingest_stream,
    quarantine_stream,
    read_page_stream,
    read_raw_stream,
    revision_alert_stream,
    run_until_caught_up,
)

__all__ = [
    "current_alerts",
    "daily_counts_stream",
    "fingerprint_stream",
    "latest_upsert_stream",
    "page_ingest_stream",
    "quarantine_stream",
    "read_page_stream",
    "read_raw_stream",
    "revision_alert_stream",
    "run_until_caught_up",
]
