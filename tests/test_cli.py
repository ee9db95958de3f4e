"""The command-line entry runs a job by name."""

from __future__ import annotations

from barkeep.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_cli_lists_jobs_and_runs_one(spark, capsys):
    names = available_jobs()
    assert "hourly_upsert" in names and "feed_counts" in names and "stream_upsert" in names
    main(["accept_payloads", data_dir("sf0.001")])
    assert capsys.readouterr().out.strip() == "accept_payloads: 100 rows"
