"""Secrets in text: known formats, and strings that compress badly where a secret is expected.

A candidate is any long unbroken string shortly after a sensitive word, or right
after such a secret, as the lines of a private key are. It is compressed by
zstandard together with the text around it, with a dictionary of common
identifiers; the bytes it adds are its novelty. Names and paths repeat what the
dictionary or the context holds and add little; keys do not.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from stockroom.llm.columns import add_columns, whole_text

# Formats reported whatever their novelty. An assignment's value needs 12 characters or more.
_ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ASSIGNED_LEAST = 12
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "novel")
_SENSITIVE = re.compile(r"pass(?:word|wd|phrase)|secret|token|key|credential|authorization|bearer|signature", re.A | re.I)
REACH = 40  # characters between a sensitive word, or a secret that goes on, and a candidate
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_NAMES = re.compile(r"(?:[A-Za-z_-]+=(?!=|\Z))*")  # of settings, before their value
_PART = re.compile(r"[^=]{16,}(?:=+\Z)?")
_GOES_ON = re.compile(r"[^A-Za-z0-9]*")  # between the lines or parts of one secret
CONTEXT = 400  # characters before and after a string that prime its compression
NOVEL_SHARE = 0.6  # least added bytes for each character of a string reported for its novelty alone

# What code and configuration are full of.
IDENTIFIERS = (
    "password secret token api_key access_key private_key client_id client_secret authorization bearer username user_id "
    "session_id request response content_type application/json charset utf-8 https://www. http://localhost .com/ .org/ "
    "getElementById addEventListener function return const import from class public static void string boolean integer "
    "configuration environment production development database connection timeout default example placeholder "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx "
).encode()


def _long_strings(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every long unbroken string; names of settings are left out and values parted at ``=``."""
    for run in _LONG.finditer(text):
        start, end = _NAMES.match(text, *run.span()).end(), run.end()
        parts = [m.span() for m in _PART.finditer(text, start, end)]
        yield from parts or [(start, end)] * (end - start >= 16)


class SecretScanner:
    """Finds secrets in texts; ``identifiers`` primes the compressor."""

    def __init__(self, identifiers: bytes = IDENTIFIERS, level: int = 3):
        self.identifiers, self.level = identifiers, level

    def novelty(self, text: str, start: int, end: int) -> int:
        """Compressed bytes that the string adds to the text around it."""
        around = text[max(0, start - CONTEXT):start] + "\n" + text[end:end + CONTEXT]
        primer = zstandard.ZstdCompressionDict(self.identifiers + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        compress = zstandard.ZstdCompressor(level=self.level, dict_data=primer, write_content_size=False).compress
        return len(compress(text[start:end].encode())) - len(compress(b""))

    def scan(self, text: str) -> list[tuple[int, int, int, int]]:
        """(start, place of its kind in KINDS, end, novelty) of every secret, by start and then kind."""
        spans = [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= _ASSIGNED_LEAST]
        spans += [(m.start(), 1, m.end()) for m in _ACCESS_KEY.finditer(text)]
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
        found = [(*span, self.novelty(text, span[0], span[2])) for span in spans]
        words = [m.end() for m in _SENSITIVE.finditer(text)]
        last = -1  # end of the last secret that a sensitive word announced
        for start, end in _long_strings(text) if words else ():
            before = bisect_right(words, start)
            near = before and start - words[before - 1] <= REACH
            if near or 0 <= last and start - last <= REACH and _GOES_ON.fullmatch(text, last, start):
                known = any(a < end and start < b for a, _, b in spans)
                added = 0 if known else self.novelty(text, start, end)
                if known or added >= NOVEL_SHARE * (end - start):
                    last = end
                    found += [] if known else [(start, 3, end, added)]
        return sorted(found)


def scan_secrets(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Adds ``secrets``: kind, start, end (code points, end exclusive) and novelty of every secret of the whole text.

    Spans of the known formats are always reported, each kind on its own, so
    they may overlap; ``novel`` spans lie outside them. A null or empty text has none.
    """
    scanner = SecretScanner()

    def compute(batch: pa.RecordBatch):
        return [pa.array([[{"kind": KINDS[kind], "start": start, "end": end, "novelty": added}
                           for start, kind, end, added in scanner.scan(text)] for text in whole_text(batch)], kinds)]

    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("novelty", pa.int64())]))
    return add_columns(docs, compute, "secrets array<struct<kind:string,start:bigint,end:bigint,novelty:bigint>>", keep)
