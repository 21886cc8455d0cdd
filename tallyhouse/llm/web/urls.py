"""Column expressions for parsing URLs and matching them against hand-written allow and block rules."""

from __future__ import annotations

import string
from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

# Common multi-label public suffixes. Every top-level domain is implicitly a suffix.
PUBLIC_SUFFIXES = (
    *("ac.uk", "co.uk", "gov.uk", "org.uk"),
    *("com.au", "edu.au", "gov.au", "net.au", "org.au"),
    *("ac.jp", "co.jp", "ne.jp", "or.jp"),
    *("co.in", "co.kr", "co.nz", "co.za"),
    *("com.ar", "com.br", "com.cn", "com.mx", "com.tr", "com.tw"),
)


class Rule(NamedTuple):
    """Allows or blocks URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to a ``/``, ``?`` or ``#``; empty if absent."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return coalesce(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``; empty if there is no ``://``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def domain_and_suffix(
    host: Column, suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> tuple[Column, Column]:
    """Return the host's registered domain and public suffix, ignoring userinfo, port and a trailing dot.

    For an IP address, the domain is the address itself and the suffix is empty.
    """
    hostname = regexp_replace(substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    max_labels = max((suffix.count(".") + 1 for suffix in suffixes), default=1)
    suffix_matches = {
        n: substring_index(hostname, ".", -n).isin(*suffixes)
        for n in range(max_labels, 1, -1)
    }

    def extract_suffix(extra_labels: int) -> Column:
        """Return the public suffix plus ``extra_labels`` preceding labels."""
        candidates = [
            when(is_match, substring_index(hostname, ".", -n - extra_labels))
            for n, is_match in suffix_matches.items()
        ]
        return coalesce(*candidates, substring_index(hostname, ".", -1 - extra_labels))

    is_ip = hostname.rlike(r"^(\[.*|[\d.]+)\z")
    return when(is_ip, hostname).otherwise(extract_suffix(1)), when(
        is_ip, ""
    ).otherwise(extract_suffix(0))


def match_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the (``name``, ``verdict``) of the longest matching rule, or null. Block rules win ties."""
    matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.host + rule.path), rule.verdict),
            reverse=True,
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name: string, verdict: string>"))
