"""Tests for the CLI, which exposes each job as a command and its parameters as options."""

from __future__ import annotations

import json
import signal
import threading
from datetime import UTC, datetime

import pytest

from millrace.cli import build_parser, main
from millrace.plans.catalog import all_jobs
from millrace.sources.datasets import TELEMETRY
from tests.support import add_file, make_log_row


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for args in [[], ["query"], *([name] for name in all_jobs())]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0 and "usage:" in capsys.readouterr().out


def test_options_are_parsed_as_parameter_types():
    args = "export-sales --table t --topics o --state s --now 2025-06-02T10:00Z".split()
    options = build_parser().parse_args([*args, "--transforms", '[{"type": "x"}]'])
    assert (options.now, options.transforms) == (
        datetime(2025, 6, 2, 10, tzinfo=UTC),
        [{"type": "x"}],
    )


def test_sigterm_lets_in_flight_batch_finish(spark, work, capsys):
    def send_sigterm_after_stream_starts():
        while not spark.streams.active and not finished.wait(0.05):
            pass
        if not finished.is_set():
            signal.raise_signal(signal.SIGTERM)

    source = add_file(
        work.path,
        TELEMETRY,
        [make_log_row(1, 0, temperature=20), make_log_row(2, 0, temperature=25)],
    )
    path_args = [
        "--source",
        source,
        "--output",
        work / "high",
        "--state",
        work / "state",
    ]
    finished = threading.Event()
    threading.Thread(target=send_sigterm_after_stream_starts).start()
    try:
        main(
            [
                "forward-high-temperatures",
                *path_args,
                "--limit",
                "25",
                "--interval",
                "0.1",
            ]
        )
    finally:
        finished.set()
    assert json.loads(capsys.readouterr().out) == {"incoming": 2, "outgoing": 1}


def test_query_command_writes_result(spark, work, data_dir):
    main(["query", "newest_users", "--data-dir", data_dir, "--output", work / "newest"])
    assert spark.read.parquet(work / "newest").count() == 10
