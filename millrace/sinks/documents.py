"""Document collection sinks, backed by JSON Lines folders or MongoDB.

A location that starts with `mongodb://` or `mongodb+srv://` and ends in `/database.collection` requires the
MongoDB Spark connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changelog import earliest_per_key, filter_new_rows
from millrace.sinks.folders import LoadFolder
from millrace.storage import write_and_count

CONNECTOR = "mongodb"

# Maximum number of files that a load writes per date partition.
_FILES_PER_DAY = 64


def _deduplicate_documents(documents: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate by document id, keeping the row that sorts first so that retries are deterministic."""
    return earliest_per_key(documents, [*extra_keys, "document_id"], documents.columns)


class FolderCollection(LoadFolder):
    """A JSON Lines collection partitioned by `log_date`. Documents with the same id must have the same date."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(
            spark,
            path,
            f"{schema}, log_date date",
            ["log_date"],
            "json",
            along="log_date",
        )

    def insert(self, documents: DataFrame, load: str) -> int:
        """Insert one document per new `document_id` and return the count. Only the batch's dates are scanned."""
        new_documents = filter_new_rows(
            documents, self.near(documents), ["document_id"]
        )
        # A single shuffle both co-locates duplicate ids and limits the number of files per date.
        bucketed = new_documents.withColumn(
            "_file", F.pmod(F.xxhash64("document_id"), _FILES_PER_DAY)
        )
        return self.append(
            _deduplicate_documents(
                bucketed.repartition("log_date", "_file"), "log_date", "_file"
            ),
            load,
        )


class MongoCollection:
    """A MongoDB collection that uses the document id as `_id`, which makes writes idempotent."""

    def __init__(self, uri: str):
        self._uri = uri

    def insert(self, documents: DataFrame, load: str) -> int:
        """Upsert the documents and return the number written."""
        keyed_df = _deduplicate_documents(documents.drop("log_date")).withColumn(
            "_id", F.col("document_id")
        )
        return write_and_count(
            keyed_df, format=CONNECTOR, mode="append", **{"connection.uri": self._uri}
        )


def open_collection(
    spark: SparkSession, location: str, schema: str
) -> FolderCollection | MongoCollection:
    """Open the collection at `location`, which is a MongoDB URI or a folder path."""
    if location.startswith(("mongodb://", "mongodb+srv://")):
        return MongoCollection(location)
    return FolderCollection(spark, location, schema)
