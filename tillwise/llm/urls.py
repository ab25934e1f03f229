"""URL parsing helpers for grouping and sorting pages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    split,
    when,
)

# Skips the optional scheme and user info, then captures the host, the port, and the path with its query string.
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::([0-9]*))?([^#]*)"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host, or an empty string if the URL is null or has no host."""
    return lower(_extract_url_part(url, 1))


def url_key(url: Column | str) -> Column:
    """A key by which a domain's pages sort together: ``https://www.a.org/b?c#d`` gives ``org,a)/b?c``.

    The scheme, user, a leading ``www``, the ports 80 and 443 and the fragment are left out. Spaces
    and control characters become ``%20``. A null or empty address gives ``)/``.
    """
    labels = split(regexp_replace(extract_host(url), r"^www[0-9]*\.|\.$", ""), r"\.")
    port = _extract_url_part(url, 2)
    path = _extract_url_part(url, 3)
    key = concat(
        array_join(reverse(labels), ","),
        when(port.isin("", "80", "443"), "").otherwise(concat(lit(":"), port)),
        when(path.startswith("/"), ")").otherwise(")/"),
        path,
    )
    return regexp_replace(key, r"[\x00-\x20\x7F]", "%20")


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)
