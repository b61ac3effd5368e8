"""Column expressions for URL parsing that tolerate malformed input."""

from __future__ import annotations

import string
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common multi-label public suffixes. For other hosts, the suffix is the last label.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "gov.uk",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IP_ADDRESS_PATTERN = r"\A(\[.*\]|[0-9.]+)\z"


def url_host(url: Column) -> Column:
    """Extract the host, from after the first ``://`` up to the next ``/``, ``?`` or ``#``.

    ASCII letters are lowercased. Returns an empty string if the URL is null or has no ``://``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path without the query or fragment; empty if the URL has no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH_PATTERN, 2)


def host_name(host: Column) -> Column:
    """Strip the user info, port and trailing dot so that variants of a host map to one site."""
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def public_suffix(
    hostname: Column, compound_suffixes: Collection[str] = COMPOUND_SUFFIXES
) -> Column:
    """Return the longest matching compound suffix, else the last label; empty for an IP address."""
    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in compound_suffixes}, reverse=True
    )
    candidates = [
        F.substring_index(hostname, ".", -label_count) for label_count in label_counts
    ]
    return F.coalesce(
        F.when(hostname.rlike(_IP_ADDRESS_PATTERN), ""),
        *[
            F.when(candidate.isin(*compound_suffixes), candidate)
            for candidate in candidates
        ],
        F.substring_index(hostname, ".", -1),
    )


def registered_domain(hostname: Column, suffix: Column) -> Column:
    """Return the public suffix plus the preceding label. IP addresses are returned unchanged."""
    label_count = F.size(F.split(suffix, r"\.")) + 1
    domain = F.call_function("substring_index", hostname, F.lit("."), -label_count)
    return F.when(suffix == "", hostname).otherwise(domain)
