"""URL allowlist and blocklist filtering using a broadcast trie.

The trie is keyed by host labels from right to left, then by path segments under each host. A lookup
takes one step per label and segment, regardless of the number of rules, and requires no shuffle.
"""

from collections.abc import Iterable
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartercast.llm.batches import map_values
from quartercast.llm.frames import text_or_empty, with_struct_fields

ALLOW = "allow"
BLOCK = "block"
MAX_RULE_BYTES = 32 << 20

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Labels and segments never contain a slash, so it is a safe sentinel key. On a host node it maps to
# the path trie; on a path node it maps to the rules that end within the next segment.
_RULES_KEY = "/"

Trie = dict[str, dict]


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``.

    An empty host matches every host.
    """

    verdict: str
    host: str
    path: str = ""

    @classmethod
    def parse(cls, verdict: str, entry: str) -> "UrlRule":
        """Parse a list entry such as ``example.org`` or ``example.org/forum/`` into a rule."""
        host, slash, path = entry.strip().partition("/")
        return cls(verdict, host, slash + path)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` to a ``/``, ``?`` or ``#``, in ASCII lowercase."""
    return F.translate(
        F.regexp_extract(url, _HOST_AND_PATH, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to a ``?`` or ``#``, without normalizing it."""
    return F.regexp_extract(url, _HOST_AND_PATH, 2)


def apply_url_rules(
    pages_df: DataFrame,
    rules: Iterable[UrlRule],
    url_column: str = "url",
    default: str = ALLOW,
    max_rule_bytes: int = MAX_RULE_BYTES,
) -> DataFrame:
    """Add or replace the ``host``, ``path``, matching ``rule`` and ``verdict`` columns.

    The longest host match takes precedence, then the longest path match; block rules win ties. If
    no rule matches, the verdict is ``default``. A URL that is null or has no ``://`` gets an empty
    host and path. Ports and usernames are treated as part of the host. Rows are evaluated
    independently, so duplicates are preserved and empty input produces empty output.
    """
    trie = pages_df.sparkSession.sparkContext.broadcast(
        build_trie(rules, max_rule_bytes)
    )
    result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})

    def match_urls(urls: pa.StructArray) -> pa.Array:
        url_parts = zip(
            urls.field("host").to_pylist(), urls.field("path").to_pylist(), strict=True
        )
        return pa.array(
            [
                find_longest_match(trie.value, *url) or (None, default)
                for url in url_parts
            ],
            result_type,
        )

    url = text_or_empty(url_column)
    parsed_df = pages_df.withColumns({"host": url_host(url), "path": url_path(url)})
    match_result = map_values(
        match_urls, F.struct("host", "path"), "rule string, verdict string"
    )
    return with_struct_fields(parsed_df, match_result, "rule", "verdict")


def build_trie(rules: Iterable[UrlRule], max_rule_bytes: int = MAX_RULE_BYTES) -> Trie:
    """Build the trie for ``find_longest_match``; raise if the rules are too large to broadcast."""
    root: Trie = {}
    total_bytes = 0
    for verdict, raw_host, path in rules:
        host = raw_host.encode().lower().decode()
        total_bytes += len(f"{host}{path}\n".encode())
        if verdict not in (ALLOW, BLOCK) or "/" in host:
            raise ValueError(f"Not a valid rule: {verdict} {host!r} {path!r}")
        if total_bytes > max_rule_bytes:
            raise ValueError(
                f"The rules exceed max_rule_bytes, which is {max_rule_bytes}"
            )
        *segments, segment_prefix = path.split("/")
        node = root
        for key in [*_reversed_host_labels(host), _RULES_KEY, *segments, _RULES_KEY]:
            node = node.setdefault(key, {})
        rules_by_prefix = node.setdefault(len(segment_prefix), {})
        if verdict == BLOCK or segment_prefix not in rules_by_prefix:
            rules_by_prefix[segment_prefix] = (host + path, verdict)
    return root


def find_longest_match(trie: Trie, host: str, path: str) -> tuple[str, str] | None:
    """Return the entry and verdict of the longest matching rule, or None if no rule matches."""
    segments = path.split("/")
    for _, path_trie in reversed(
        _collect_matching_rules(trie, _reversed_host_labels(host))
    ):
        for depth, rules_by_length in reversed(
            _collect_matching_rules(path_trie, islice(segments, len(segments) - 1))
        ):
            for length in sorted(rules_by_length, reverse=True):
                if matched_rule := rules_by_length[length].get(
                    segments[depth][:length]
                ):
                    return matched_rule
    return None


def _reversed_host_labels(host: str) -> list[str]:
    return host.split(".")[::-1] if host else []


def _collect_matching_rules(node: Trie, keys: Iterable[str]) -> list[tuple[int, dict]]:
    """Traverse the trie until a key is missing and return the ``(depth, rules)`` pairs found."""
    visited = [node]
    for key in keys:
        if key not in visited[-1]:
            break
        visited.append(visited[-1][key])
    return [
        (depth, node[_RULES_KEY])
        for depth, node in enumerate(visited)
        if _RULES_KEY in node
    ]
