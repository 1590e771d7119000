"""End-to-end tests for the CLI commands."""

import signal
import time

import pytest

from hazeline import cli
from hazeline.sources.tables import read_table
from tests.builders import time_at, events


@pytest.fixture
def output(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


def test_reports_missing_required_option(capsys):
    with pytest.raises(SystemExit):
        cli.main(["train-forest", "--history", "history.csv"])
    assert "--model" in capsys.readouterr().err
