"""Test that a small batch's shuffle size and leftover temporary data do not grow with job history."""

from __future__ import annotations

from pathlib import Path

import pytest

from millrace.plans.devices.alerts import raise_critical_alerts
from millrace.plans.sensors.monitors import watch_for_silence
from millrace.plans.telemetry.patterns import alert_on_jumps
from millrace.plans.telemetry.windows import keep_activity_sessions
from millrace.plans.users.reports import count_users_per_region, region_table
from millrace.sources.datasets import (
    DEVICE_UPDATES,
    SENSOR_READINGS,
    TELEMETRY,
    USER_RECORDS,
)
from millrace.storage import CHECKPOINT_DIR_KEY
from tests.support import add_file, assert_same_rows, make_log_row

HISTORY_KEYS = 3000

JOBS = {
    "jumps": (TELEMETRY, alert_on_jumps),
    "sessions": (TELEMETRY, keep_activity_sessions),
    "silences": (SENSOR_READINGS, watch_for_silence),
    "regions": (
        USER_RECORDS,
        lambda spark, source, *args: count_users_per_region(
            spark, source, f"{source}-users", *args
        ),
    ),
    "alerts": (
        TELEMETRY,
        lambda spark, source, *args: raise_critical_alerts(
            spark, source, _devices_path(source), *args
        ),
    ),
}


def _devices_path(source: str) -> str:
    return DEVICE_UPDATES.path(str(Path(source).parent))


def _make_row(offset: int, key: int) -> dict:
    key_columns = dict.fromkeys(("record_key", "sensor_id", "userid"), str(key))
    return make_log_row(
        offset,
        0,
        id=key,
        temperature=offset,
        temperature_threshold=0,
        registertime=key,
        **key_columns,
    )


def _get_shuffle_write_bytes(spark) -> int:
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorList(True).head().totalShuffleWrite()


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_does_not_shuffle_history_or_leak_temp_dirs(spark, work, name):
    dataset, job = JOBS[name]
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    dirs_before = set(checkpoint_dir.glob("millrace-*"))
    for batch_index, num_keys in enumerate([HISTORY_KEYS, 2, 2]):
        rows = [
            _make_row(batch_index * HISTORY_KEYS + key, key) for key in range(num_keys)
        ]
        add_file(work.path, DEVICE_UPDATES, rows)
        shuffle_bytes_before = _get_shuffle_write_bytes(spark)
        job(spark, add_file(work.path, dataset, rows), work / "output", work / "state")
    assert _get_shuffle_write_bytes(spark) - shuffle_bytes_before < 2 * HISTORY_KEYS
    assert set(checkpoint_dir.glob("millrace-*")) == dirs_before


def test_region_is_recomputed_when_latest_user_leaves(spark, work):
    def make_user_row(offset, user_id, region_id, register_time):
        return make_log_row(
            offset, 0, userid=user_id, regionid=region_id, registertime=register_time
        )

    for rows in (
        [
            make_user_row(1, "a", "north", 1),
            make_user_row(2, "b", "north", 9),
            make_user_row(3, "c", "west", 5),
        ],
        [
            make_user_row(4, "b", None, 9),
            make_user_row(5, "c", None, None),
            make_user_row(0, "a", "stale", 0),
        ],
    ):
        source = add_file(work.path, USER_RECORDS, rows)
        count_users_per_region(
            spark, source, work / "users", work / "counts", work / "state"
        )
    assert_same_rows(
        region_table(spark, work / "counts").read(),
        [("north", None, 1, 1), (None, None, 2, 9)],
    )
