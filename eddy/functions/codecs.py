"""Decoding of binary message fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(binary) -> Column:
    """Decode BINARY as UTF-8; each maximal invalid byte sequence becomes U+FFFD.

    NULL stays NULL. Decoding happens in the JVM (``make_valid_utf8``).
    """
    c = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(c.cast("string"))


def is_valid_utf8(binary) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL)."""
    c = F.col(binary) if isinstance(binary, str) else binary
    return F.is_valid_utf8(c.cast("string"))
