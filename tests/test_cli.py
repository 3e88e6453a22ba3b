"""The command-line runner lists jobs and writes a job's result to a new folder."""

import tempfile
from pathlib import Path

import pytest

from ordergrid.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "lateness_by_mode" in listed and listed == job_names()


def test_writes_a_result_and_refuses_an_existing_folder(spark, sf001):
    out = Path(tempfile.mkdtemp(prefix="cli-")) / "lateness"
    assert main(["lateness_by_mode", sf001, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 4
    with pytest.raises(Exception):
        main(["lateness_by_mode", sf001, "--out", str(out)])
