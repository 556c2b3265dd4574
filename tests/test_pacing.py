"""Check that jobs limited to one file per micro-batch match the single-batch result or reject the limit."""

from __future__ import annotations

import importlib
from functools import partial

import pyarrow as pa
import pytest

from millrace.functions.times import DAY
from millrace.plans.catalog import all_queries
from millrace.plans.sensors.monitors import keep_hopping_averages
from millrace.plans.telemetry.patterns import alert_on_jumps
from millrace.plans.telemetry.windows import publish_minute_maxima
from millrace.plans.topics.consume import consume_topics
from millrace.sinks.folders import read_output
from millrace.sources import datasets
from millrace.sources.datasets import MESSAGES, SENSOR_READINGS, TELEMETRY
from millrace.streaming.runner import Run
from tests.awkward import generate_edge_case_datasets
from tests.support import (
    add_file,
    assert_exact_answer,
    assert_same_rows,
    connect_to_datasets,
    make_log_row,
    collect_rows,
)

QUERIES = all_queries()
FILE_BY_FILE = Run(files_per_batch=1)

# Query name -> (job function name, streaming source dataset).
PACED_JOBS = {
    "avro_topics_to_evolving_tables": ("sink_topics_to_evolving_tables", MESSAGES),
    "consumer_group_resume": ("deliver_to_groups", MESSAGES),
    "max_temperature_avro_to_text": ("publish_avro_minute_maxima", MESSAGES),
    "max_temperature_per_minute": ("publish_minute_maxima", TELEMETRY),
    "sensor_hopping_averages": ("keep_hopping_averages", SENSOR_READINGS),
}
REJECTING_JOBS = {
    "low_temperature_avro_to_avro": "publish_low_avro_readings",
    "sales_feed_to_table": "load_till_feed",
    "sales_summary_no_grace": "publish_strict_summary",
    "sales_summary_push": "push_sales_changes",
    "sales_summary_refinements": "publish_sales_refinements",
    "temperature_jumps": "alert_on_jumps",
}


def _patch_file_by_file(
    patch: pytest.MonkeyPatch, query_name: str, job_name: str
) -> None:
    module = importlib.import_module(QUERIES[query_name].__module__)
    patch.setattr(
        module, job_name, partial(getattr(module, job_name), run=FILE_BY_FILE)
    )


@pytest.fixture(scope="module")
def paced_runs(start_cases, spark, tmp_path_factory, awkward_seed):
    root = tmp_path_factory.mktemp("paced")

    def run_rate_limited(name: str) -> tuple[pa.Table, str]:
        input_dir, rows_by_dataset, (_, source) = (
            root / name,
            generate_edge_case_datasets(awkward_seed),
            PACED_JOBS[name],
        )
        # Put the newest rows first so that all other rows arrive as late as possible.
        source_rows = sorted(
            rows_by_dataset.pop(source.name), key=lambda row: row[2], reverse=True
        )
        for dataset_name, rows in rows_by_dataset.items():
            add_file(input_dir, datasets.DATASETS[dataset_name], rows)
        for chunk in (0, 2, 1):
            add_file(
                input_dir,
                source,
                source_rows[
                    chunk * len(source_rows) // 3 : (chunk + 1) * len(source_rows) // 3
                ],
            )
        return QUERIES[name](spark.newSession(), str(input_dir)).toArrow(), str(
            input_dir
        )

    with pytest.MonkeyPatch.context() as patch:
        for name, (job_name, _) in PACED_JOBS.items():
            _patch_file_by_file(patch, name, job_name)
        yield start_cases(
            test_files_in_any_order_give_the_answer_of_one_batch, run_rate_limited
        )


@pytest.mark.parametrize("name", PACED_JOBS)
def test_files_in_any_order_give_the_answer_of_one_batch(paced_runs, name):
    result, input_dir = paced_runs[name].result()
    assert_exact_answer(QUERIES[name], result, connect_to_datasets(input_dir))


@pytest.mark.parametrize("name", REJECTING_JOBS)
def test_order_dependent_job_rejects_rate_limit(spark, awkward_dir, monkeypatch, name):
    _patch_file_by_file(monkeypatch, name, REJECTING_JOBS[name])
    with pytest.raises(ValueError, match="order of its input"):
        QUERIES[name](spark, awkward_dir)


def _make_reading(offset: int, seconds: float, temperature: int = 5) -> dict:
    return make_log_row(offset, seconds, record_key="1", id=1, temperature=temperature)


@pytest.mark.parametrize("first_run", [Run(), FILE_BY_FILE], ids=["whole", "paced"])
def test_windows_close_after_backlog_and_dropped_late_rows_are_counted(
    spark, work, first_run
):
    for rows in ([_make_reading(1, 5 * DAY)], [_make_reading(2, 0)]):
        source = add_file(work.path, TELEMETRY, rows)
    publish = partial(
        publish_minute_maxima, spark, source, work / "maxima", work / "state"
    )
    assert publish(run=first_run) == {"written": 2, "dropped_late": 0}
    add_file(
        work.path,
        TELEMETRY,
        [
            _make_reading(3, 1),
            _make_reading(4, 2),
            _make_reading(5, 3),
            _make_reading(6, 5 * DAY),
        ],
    )
    assert publish() == {"written": 1, "dropped_late": 3}
    with pytest.raises(ValueError, match="pace the backlog"):
        publish(run=Run(interval=1, files_per_batch=1))


def test_out_of_order_reading_is_stored_and_counted(spark, work):
    for rows in (
        [_make_reading(5, 0, 0)],
        [_make_reading(2, 0, 50), _make_reading(5, 0, 0), _make_reading(6, 0, 20)],
    ):
        report = alert_on_jumps(
            spark, add_file(work.path, TELEMETRY, rows), work / "jumps", work / "state"
        )
    assert report == {"alerts": 1, "out_of_order": 1}
    assert collect_rows(
        read_output(spark, work / "state/out_of_order", "log_offset bigint")
    ) == [(2,)]


def test_time_limited_consumer_stops_mid_backlog_and_resumes_on_next_run(spark, work):
    num_files = 20 * spark.sparkContext.defaultParallelism
    for offset in range(num_files):
        source = add_file(work.path, MESSAGES, [make_log_row(offset, 0, topic="users")])
    consume = partial(
        consume_topics, spark, source, work / "out", work / "state", group="g"
    )
    first_run_count = consume(run=Run(seconds=0.1))["consumed"]
    assert 0 < first_run_count < num_files and consume() == {
        "consumed": num_files - first_run_count
    }
    assert_same_rows(
        read_output(spark, work / "out/g", "log_offset bigint"), zip(range(num_files))
    )
