"""Allow or block URLs by longest match against a large set of host and path rules."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridtally.llm.frames import AliasedTable, Columns, apply_arrow_udf
from gridtally.llm.text import ascii_lower
from gridtally.sources.scratch import checkpoint_dataframe

VERDICTS = ("allow", "block")

# Memory budget per trie, and the overhead per host label or path segment, excluding its text.
TRIE_BYTES = 128 * 2**20
_NODE_BYTES = 250

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Sentinel trie keys. As integers, they cannot collide with a host label or path segment.
_PATHS, _ENDINGS = 0, 1
# Field order defines match precedence: the longer rule, then the longer host, then "block".
_MATCH_SCHEMA = "struct<length: int, host_length: int, verdict: string, rule: string>"

Trie = dict


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host: the text after the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path: the text after the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, the best matching ``rule`` and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence, with
    ties broken by the longer host, then by "block". If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A null URL or one without ``://`` has an empty host and path. A rule with a null path matches
    all paths; rules with a null host or an unknown verdict are ignored. Rows are evaluated
    independently, regardless of URL length or duplicates, and empty input gives empty output.

    The rules are broadcast as a trie. Rule sets too large for one trie are sharded and applied in
    multiple passes.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    aliased = AliasedTable(pages)
    url = aliased["url"].cast("string")
    df = aliased.rows.withColumns(
        {
            "host": url_host(url),
            "path": url_path(url),
            "best": F.lit(None).cast(_MATCH_SCHEMA),
        }
    )
    for shard_index, trie in enumerate(_build_trie_shards(rules)):
        df = _with_best_match(checkpoint_dataframe(df) if shard_index else df, trie)
    verdict = F.coalesce("best.verdict", F.lit(default))
    return aliased.restore(df, "host", "path", rule=F.col("best.rule"), verdict=verdict)


def build_trie(rules: Iterable[tuple[str, str, str]]) -> Trie:
    """Build a trie of nested dicts keyed by reversed host labels, then complete path segments.

    The text after a path's last slash is stored under `_ENDINGS` and matched as a segment prefix.
    """
    trie: Trie = {}
    for host, path, verdict in rules:
        *segments, last_segment = path.split("/")
        node = trie
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        match = (len(host + path), len(host), verdict, host + path)
        node[last_segment] = max(match, node.get(last_segment, match))
    return trie


def find_longest_match(
    trie: Trie, host: str, path: str
) -> tuple[int, int, str, str] | None:
    """Return the highest-precedence match as ``(length, host_length, verdict, rule)``, or None."""
    segments = path.split("/")
    matches = (
        rules_by_prefix.get(segment[:length])
        for host_node in _walk_trie(trie, reversed(host.split(".")))
        for path_node, segment in zip(
            _walk_trie(host_node.get(_PATHS), segments), segments
        )
        for length, rules_by_prefix in path_node.get(_ENDINGS, {}).items()
    )
    return max(filter(None, matches), default=None)


def _walk_trie(node: Trie | None, steps: Iterable[str]) -> Iterator[Trie]:
    steps = iter(steps)
    while node:
        yield node
        node = node.get(next(steps, None))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH, group), F.lit(""))


def _build_trie_shards(rules: DataFrame) -> Iterator[Trie]:
    """Hash-partition the rules into enough tries for each to fit within `TRIE_BYTES`."""
    valid_rules = rules.where(
        F.isnotnull("host") & F.col("verdict").isin(*VERDICTS)
    ).select(
        ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    valid_rules = checkpoint_dataframe(valid_rules.distinct())
    rule_text = F.concat("host", "path")
    n_nodes = F.regexp_count(rule_text, F.lit("[./]")) + 5
    (estimated_bytes,) = valid_rules.agg(
        F.sum(n_nodes * _NODE_BYTES + 2 * F.octet_length(rule_text))
    ).first()
    n_shards = (estimated_bytes or 0) // TRIE_BYTES + 1
    for shard_index in range(n_shards):
        yield build_trie(
            valid_rules.where(
                F.pmod(F.xxhash64(rule_text), F.lit(n_shards)) == shard_index
            ).collect()
        )


def _with_best_match(df: DataFrame, trie: Trie) -> DataFrame:
    broadcast_trie = df.sparkSession.sparkContext.broadcast(trie)

    def match_urls(hosts: pa.Array, paths: pa.Array) -> Columns:
        urls = zip(hosts.to_pylist(), paths.to_pylist())
        return {
            "match": [
                find_longest_match(broadcast_trie.value, host, path)
                for host, path in urls
            ]
        }

    matched = df.select(
        "*",
        apply_arrow_udf(
            match_urls, f"match {_MATCH_SCHEMA}", F.col("host"), F.col("path")
        ),
    )
    return matched.withColumn("best", F.greatest("best", "match")).drop("match")
