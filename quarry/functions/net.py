"""Addresses and URLs."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DOTTED = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.(\d{1,3})$"


def ipv4_number(ip: Column) -> Column:
    """Dotted IPv4 text to its 32-bit number a*2^24+b*2^16+c*2^8+d; null when
    the text is not four parts of 0-255."""
    parts = [F.regexp_extract(ip, _DOTTED, i).cast("long") for i in range(1, 5)]
    valid = ip.rlike(_DOTTED)
    for p in parts:
        valid = valid & (p <= 255)
    number = (F.shiftleft(parts[0], 24) + F.shiftleft(parts[1], 16)
              + F.shiftleft(parts[2], 8) + parts[3])
    return F.when(valid, number)


def url_host(url: Column) -> Column:
    """Host of an absolute http(s) URL as written; null otherwise."""
    return F.when(url.rlike(r"(?i)^https?://[^/?#]+"),
                  F.regexp_extract(url, r"(?i)^https?://([^/?#:]+)", 1))
