"""Tables stored as folders, other time zones, and cluster sessions without a shared folder."""

from types import SimpleNamespace

import pytest

from riskframe.plans import reports
from riskframe.session import scratch_dir


def test_column_defaults_are_written(spark, sf0001):
    assert reports.column_defaults(spark, sf0001).inputFiles()


def test_cluster_needs_a_shared_folder():
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=SimpleNamespace(
        getCheckpointDir=lambda: None, master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_dir(session, "any")
