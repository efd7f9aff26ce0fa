"""Reading landed raw feeds and keeping the stored tables of the pipeline."""

from coinpulse.sources.raw import (
    MARKETS,
    POLL_LOG,
    RAW_SCHEMA,
    TRENDING,
    ingest_raw,
    landed_before,
    read_poll_log,
    read_raw,
)
from coinpulse.sources.store import TableStore

__all__ = [
    "MARKETS",
    "POLL_LOG",
    "RAW_SCHEMA",
    "TRENDING",
    "TableStore",
    "ingest_raw",
    "landed_before",
    "read_poll_log",
    "read_raw",
]
