"""URL checks and host extraction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def http_url_or_null(c: Column | str) -> Column:
    """Keep a URL only when it starts with ``http://`` or ``https://`` (case-sensitive)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.startswith("http://") | c.startswith("https://"), c)


def url_host(c: Column | str) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#``, ``:`` or the end."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.contains("://"), F.regexp_extract(c, r"://([^/?#:]*)", 1))


def host_suffixes(host: Column | str) -> Column:
    """All dot-boundary suffixes of a host, the host itself included.

    ``shop.com.au.example`` gives the host, ``com.au.example``,
    ``au.example`` and ``example``. Matching these against a suffix table is
    an equi-join, not a pattern scan.
    """
    host = F.col(host) if isinstance(host, str) else host
    parts = F.split(host, r"\.", -1)
    return F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda i: F.array_join(F.slice(parts, i, F.size(parts) - i + 1), "."),
    )
