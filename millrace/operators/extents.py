"""Min/max ranges of a column in a batch, used to prune reads of stored data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Conversions to and from an integer representation, by column type.
_TO_NUMERIC = {"timestamp": F.unix_micros, "date": F.unix_date, "bigint": F.col}
_FROM_NUMERIC = {
    "timestamp": F.timestamp_micros,
    "date": F.date_from_unix_date,
    "bigint": F.lit,
}
# Bucket width by column type: one day, or about a million offsets.
_BUCKET_WIDTH = {"timestamp": 86_400_000_000, "date": 1, "bigint": 1 << 20}
_MAX_BUCKETS = 100


@dataclass(frozen=True)
class ValueRange:
    """An inclusive range, in microseconds for timestamps and days for dates. Bounds are None if empty."""

    least: int | None
    greatest: int | None

    @staticmethod
    def aggregates(df: DataFrame, column: str) -> list[Column]:
        """Return the min and max aggregate expressions for a column."""
        numeric_value = _TO_NUMERIC[dict(df.dtypes)[column]](column)
        return [
            F.min(numeric_value).alias("least"),
            F.max(numeric_value).alias("greatest"),
        ]

    @classmethod
    def of(cls, df: DataFrame, column: str) -> ValueRange:
        """Compute the range of a column. Triggers a scan of `df`."""
        return cls(*df.agg(*cls.aggregates(df, column)).first())

    @classmethod
    def stretches(cls, df: DataFrame, column: str) -> list[ValueRange]:
        """Return one range per non-empty bucket, skipping large gaps, or one overall if there are too many."""
        bucket = F.floor(
            _TO_NUMERIC[dtype := dict(df.dtypes)[column]](column) / _BUCKET_WIDTH[dtype]
        )
        bounds = (
            df.groupBy(bucket).agg(*cls.aggregates(df, column)).take(_MAX_BUCKETS + 1)
        )
        return (
            [cls(*row[1:]) for row in bounds]
            if len(bounds) <= _MAX_BUCKETS
            else [cls.of(df, column)]
        )

    def __bool__(self) -> bool:
        return self.least is not None

    def widened(self, before: int = 0, after: int = 0) -> ValueRange:
        """Return the range extended by the given margin on each side."""
        return ValueRange(self.least - before, self.greatest + after) if self else self

    def onwards(self) -> ValueRange:
        """Return a range with the same lower bound and no upper limit."""
        return ValueRange(self.least, 2**63 - 1) if self else self

    def overlaps(self, other: ValueRange) -> bool:
        """Return whether the two ranges overlap."""
        return (
            bool(self and other)
            and self.least <= other.greatest
            and other.least <= self.greatest
        )

    def select(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` is within this range."""
        return filter_by_ranges(df, column, [self])


def is_within(column: str, dtype: str, ranges: Sequence[ValueRange]) -> Column:
    """Build a predicate for `column` being in any of `ranges`. It can be pushed down to files and databases."""
    convert = _FROM_NUMERIC[dtype]
    bounds = (
        (convert(F.lit(r.least)), convert(F.lit(r.greatest))) for r in ranges if r
    )
    return reduce(or_, (F.col(column).between(*pair) for pair in bounds), F.lit(False))


def filter_by_ranges(
    df: DataFrame, column: str, ranges: Sequence[ValueRange]
) -> DataFrame:
    """Return the rows whose `column` is within any of `ranges`."""
    return df.filter(is_within(column, dict(df.dtypes)[column], ranges))
