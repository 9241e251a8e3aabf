import os
import tempfile

from quotaflow import cli
from tests.conftest import DATA_ROOT


def test_runs_a_job(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="quotaflow-cli-"), "gap")
    cli.main(["mapping_gap", os.path.join(DATA_ROOT, "sf0.001"), out])
    assert spark.read.parquet(out).where("period_year IS NULL").count() == 1
