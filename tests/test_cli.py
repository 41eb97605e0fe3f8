"""The command line lists the analyses and stores a result table."""

import os
import tempfile

import pytest

from pluvio.cli import analyses, main
from tests.conftest import data_root


def test_list_and_run(spark, capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(analyses()) and any(line.startswith("climate_report_job\t") for line in listed)
    out = os.path.join(tempfile.mkdtemp(prefix="pluvio-cli-"), "stats")
    assert main(["run", "spatial_stats", "--root", f"{data_root()}/sf0.001", "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["lat", "lon", "avg_precipitation", "max_precipitation"]
    with pytest.raises(SystemExit):  # an existing folder is left alone
        main(["run", "row_count", "--root", f"{data_root()}/sf0.001", "--out", out])
    assert len(spark.read.parquet(out).columns) == 4
