"""Replacements for personal data that keep equality but not the values."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # bytes of a SHA-256 block


def keyed_hash(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text in lowercase hex, computed by Spark's own functions; NULL stays NULL."""
    key = secret.encode("utf-8")
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def pseudonym(kind: str, value: Column, secret: str) -> Column:
    """``kind`` and a keyed hash: equal values get equal pseudonyms, and other kinds get others."""
    return F.concat(F.lit(f"{kind}-"), keyed_hash(F.concat(F.lit(f"{kind}:"), value), secret))
