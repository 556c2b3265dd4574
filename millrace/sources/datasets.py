"""Input datasets and their schemas.

A *log* is a copy of a partitioned topic. A *record* is identified by its partition and offset; a redelivered
record appears as *duplicate rows*, identical in every column. Offsets increase in arrival order. `log_time` is
set by the producer and may be out of order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.messages import HEADERS_TYPE
from millrace.sources.folders import BatchLimit, read_folder, stream_folder

# A record's unique key, followed by the sort keys for arrival order and producer timestamp order.
POSITION_COLUMNS = ("log_partition", "log_offset")
LOG_ORDER = ("log_offset", "log_partition")
TIME_ORDER = ("log_time", *LOG_ORDER)

TELEMETRY_TOPIC = "temperature-telemetry"
SENSOR_TOPIC = "sensor-telemetry"

HEADERS_SCHEMA = f"headers {HEADERS_TYPE}"
_LOG_SCHEMA = "log_offset bigint, log_partition int, log_time timestamp"


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or folder with a known schema, readable as a batch or as a stream."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the dataset's path under `data_dir`, where datasets are stored by name."""
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the dataset from an explicit path."""
        return read_folder(spark, path, self.schema)

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset from its default path under `data_dir`."""
        return self.read(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, path: str, batch_limit: BatchLimit = BatchLimit()
    ) -> DataFrame:
        """Read the dataset at `path` as a file stream."""
        return stream_folder(spark, path, self.schema, batch_limit)


TELEMETRY = Dataset(
    "temperature_telemetry",
    f"""{_LOG_SCHEMA}, record_key string, schema_version int, id bigint, temperature int, humidity int,
    read_at bigint""",
)
DEVICE_UPDATES = Dataset(
    "device_updates",
    f"""{_LOG_SCHEMA}, record_key string, id bigint, serial string, firmware string, model string,
    temperature_threshold int, latitude double, longitude double""",
)
SENSOR_READINGS = Dataset(
    "sensor_telemetry",
    f"""{_LOG_SCHEMA}, sensor_id string, measured_at timestamp, temperature float, humidity float,
    soil_fertility float""",
)
TRANSACTION_FEED = Dataset(
    "transaction_feed",
    f"{_LOG_SCHEMA}, transaction_id string, product_id string, category string, quantity int, price float",
)
SALES_TABLE = Dataset(
    "sales_transactions",
    """transaction_id string, product_id string, category string, quantity int, price decimal(10,2),
    inserted_at timestamp""",
)
SALES_TOPIC = Dataset(
    "sales_topic",
    f"""{_LOG_SCHEMA}, record_key string, transaction_id string, product_id string, category string, quantity int,
    price double, sold_ms bigint""",
)
USER_RECORDS = Dataset(
    "user_records",
    f"{_LOG_SCHEMA}, schema_version int, registertime bigint, userid string, regionid string, gender string",
)
CONSOLE_LINES = Dataset("console_lines", "line_id bigint, line_text string")
MESSAGES = Dataset(
    "wire_messages",
    f"{_LOG_SCHEMA}, topic string, record_key string, payload binary, {HEADERS_SCHEMA}",
)
SCHEMA_VERSIONS = Dataset(
    "schema_versions",
    "schema_id bigint, subject string, version_no int, schema_text string",
)
SCHEMA_PROPOSALS = Dataset(
    "schema_proposals",
    "proposal_id bigint, subject string, schema_text string, auto_register boolean",
)
GROUP_COMMITS = Dataset(
    "group_commits",
    """commit_id bigint, group_name string, topic string, log_partition int, next_offset bigint,
    committed_at timestamp""",
)

DATASETS = {
    dataset.name: dataset
    for dataset in (
        TELEMETRY,
        DEVICE_UPDATES,
        SENSOR_READINGS,
        TRANSACTION_FEED,
        SALES_TABLE,
        SALES_TOPIC,
        USER_RECORDS,
        CONSOLE_LINES,
        MESSAGES,
        SCHEMA_VERSIONS,
        SCHEMA_PROPOSALS,
        GROUP_COMMITS,
    )
}
