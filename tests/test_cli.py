"""The command-line entry runs a daily load and reports it."""

from __future__ import annotations

import json

from ledgerline.__main__ import main
from ledgerline.session import new_workspace
from ledgerline.sources.target import LoaderConfig, read_target


def test_daily_command_loads_and_reports(spark, sf001, capsys):
    root = new_workspace(spark, "test-cli")
    code = main(["daily", "--root", root, "--sources", sf001, "--ds", "2024-04-08"])
    out = [json.loads(line) for line in capsys.readouterr().out.splitlines() if line.startswith("{")]
    assert code == 0 and out[0]["status"] == "succeeded" and out[0]["label"] == "2024-04-08"
    assert read_target(spark, LoaderConfig(root=root)).count() == out[0]["batch_rows"]
