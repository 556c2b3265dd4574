"""Incremental sessionization across micro-batches.

Spark's `session_window` shuffles all rows for a key to one task and, when streaming, either withholds open
sessions or rewrites every session on each batch. Storing sessions in a keyed table avoids both limitations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from millrace.operators.sessions import (
    MergeFunction,
    merge_spans,
    find_mergeable_sessions,
)
from millrace.sinks.keyed import KeyedTable


def extend_sessions(
    table: KeyedTable,
    events: DataFrame,
    load: str,
    key: str,
    gap_seconds: int,
    **merges: MergeFunction,
) -> int:
    """Merge events with a `log_time` column into a session table keyed by `key` and `first_time`.

    Returns the number of rows written. See `merge_spans` for `merges`.
    """
    spans = events.selectExpr(
        key, "log_time AS first_time", "log_time AS last_time", *merges
    )
    matched = find_mergeable_sessions(
        table.lookup(events.select(key), before=load), spans, key, gap_seconds
    )
    return table.replace(
        matched,
        merge_spans(spans.unionByName(matched), key, gap_seconds, **merges),
        load,
    )
