"""Tests for the command-line interface."""

import json

import pytest

from loopwatch.cli import JOBS, STREAMS, main
from tests import plants


def test_stream_processes_available_data_and_exits(spark, tmp_path, capsys):
    input_dir = plants.write_exports(
        tmp_path / "inbox", {"A1.1.csv": ["Timestamp,Variable,Value", "1,valve,2.5"]}
    )
    main(["stream_csv_ingest", "--watch", input_dir, "--store", f"{tmp_path}/store"])
    assert "valve" in capsys.readouterr().out


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {*JOBS, *STREAMS} < set(capsys.readouterr().out.split())
