"""Exact URL allowlist and blocklist filtering, without joining the pages to the lists.

Each URL is expanded into the keys of all entries that could match it. The candidate keys of all pages form the
universe of a Bloom filter cascade over the lists, so each page is evaluated within its own partition and
frequent hosts cause no skew.
"""

from __future__ import annotations

import json
import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.bloom_cascade import build_cascade, with_membership
from millrace.llm.columns import (
    bind,
    unique_column_name,
    stored,
    text_or_empty,
    with_struct_fields,
)

# At roughly 10 to 50 bits per key, this limits a broadcast cascade to about 100 MB.
KEYS_PER_CASCADE = 16_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# The `kind` of host blocklist entries. Rule entries use their verdict as the kind.
_HOST = "host"


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> Column:
    """Parse a URL into a struct of `host` (after the first `://`, ASCII-lowercased) and `path` (up to `?` or `#`)."""
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.struct(_ascii_lower(host).alias("host"), path.alias("path"))


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    default: Literal["allow", "block"] = "allow",
    *,
    keys_per_cascade: int = KEYS_PER_CASCADE,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `blocked_host` and `verdict` (allow or block) to every row.

    `rules` has the columns host, path and verdict. A rule fits its host and all subdomains if the URL's path
    starts with its own. The longest fitting rule decides and is named in `rule`; ties go to the longer host,
    then to block. Without a rule, a page is blocked if it lies on or below a host in the `host` column of
    `blocked_hosts`, which `blocked_host` then names. All other pages get the `default`.

    A null URL, or one without `://`, has an empty host and path and gets the default. Entries without a host
    and rules without a verdict are ignored, a null path is empty, and any other verdict is an error. Repeated
    rows are judged alike. Lists of over `keys_per_cascade` entries are applied in parts, one after another.
    """
    parsed_url = split_url(text_or_empty(url_column))
    entries = stored(_build_rule_entries(rules, blocked_hosts))
    num_buckets = entries.count() // keys_per_cascade + 1
    shapes = [
        shape.asDict()
        for shape in entries.select("kind", "labels", "path_chars").distinct().collect()
    ]
    candidates = bind(
        parsed_url, lambda parsed_url: _candidate_entries(parsed_url, shapes)
    )
    universe = pages.select(F.explode(candidates["key"]))

    best_column = unique_column_name(pages, "best")
    mask_column = unique_column_name(pages, "listed")
    evaluated = pages.withColumn(best_column, F.lit(None))
    for bucket in range(num_buckets):
        bucket_keys = entries.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_buckets)) == bucket
        ).select("key")
        cascade = build_cascade(bucket_keys, universe)
        flagged = with_membership(
            stored(evaluated) if bucket else evaluated,
            mask_column,
            cascade,
            candidates["key"],
        )
        matches = F.zip_with(
            candidates,
            mask_column,
            lambda candidate, is_listed: F.when(is_listed, candidate),
        )
        evaluated = flagged.withColumn(
            best_column, F.greatest(best_column, F.array_max(matches))
        ).drop(mask_column)

    is_rule = F.col(best_column)["is_rule"]
    name = F.col(best_column)["name"]
    result = F.struct(
        parsed_url["host"].alias("host"),
        parsed_url["path"].alias("path"),
        F.when(is_rule, name).alias("rule"),
        F.when(~is_rule, name).alias("blocked_host"),
        F.when(is_rule, F.col(best_column)["kind"])
        .when(~is_rule, "block")
        .otherwise(default)
        .alias("verdict"),
    )
    return with_struct_fields(evaluated, result).drop(best_column)


def _key(kind: Column, host: Column, path: Column) -> Column:
    """Build a composite lookup key. Hosts never contain `#`, so the delimiter is unambiguous."""
    return F.concat_ws("#", kind, host, path)


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    """Return the `key` and shape (kind, host label count, path length) of every rule and blocked host."""
    verdict = F.col("verdict")
    verdict_error = F.raise_error(
        F.concat(F.lit("a verdict must be allow or block, not "), verdict)
    )
    kind = (
        F.when(verdict.isin("allow", "block"), verdict)
        .otherwise(verdict_error)
        .alias("kind")
    )
    entries = rules.filter(verdict.isNotNull()).select(
        kind, "host", text_or_empty("path").alias("path")
    )
    if blocked_hosts is not None:
        entries = entries.union(blocked_hosts.select(F.lit(_HOST), "host", F.lit("")))
    return entries.filter(F.col("host") != "").select(
        _key(F.col("kind"), _ascii_lower(F.col("host")), F.col("path")).alias("key"),
        "kind",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_chars"),
    )


def _candidate_entries(parsed_url: Column, shapes: list[dict]) -> Column:
    """Return the entry of each shape that would match a URL. The greatest listed struct takes precedence.

    The number of shapes depends on the distinct host and path lengths, not on the number of entries.
    """

    def build_candidate(shape: Column) -> Column:
        host = F.call_function(
            "substring_index", parsed_url["host"], F.lit("."), -shape["labels"]
        )
        path = F.left(parsed_url["path"], shape["path_chars"])
        return F.struct(
            (shape["kind"] != _HOST).alias("is_rule"),
            (F.length(host) + F.length(path)).alias("chars"),
            F.length(host).alias("host_chars"),
            shape["kind"].alias("kind"),
            F.concat(host, path).alias("name"),
            _key(shape["kind"], host, path).alias("key"),
        )

    all_shapes = F.from_json(
        F.lit(json.dumps(shapes)),
        "array<struct<kind string, labels int, path_chars int>>",
    )
    eligible_shapes = F.filter(
        all_shapes,
        lambda shape: shape["path_chars"] <= F.octet_length(parsed_url["path"]),
    )
    return F.transform(eligible_shapes, build_candidate)
