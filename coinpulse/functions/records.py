"""Compact stand-ins for landed records in repeat counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_digest(*columns: str) -> Column:
    """A struct of the SHA-256 digests (32 bytes each) of the given text columns.

    Counting distinct records by their digests shuffles 32 bytes per column
    instead of whole JSON documents.  Two texts share a digest only through a
    SHA-256 collision; a null text keeps a null digest, so nulls still group
    together as they do in ``distinct``.
    """
    return F.struct(*[F.unhex(F.sha2(F.col(c), 256)).alias(c) for c in columns])
