import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from ledgerscope.scale.joins import BROADCAST_LIMIT_SETTING
from ledgerscope.session import build_session
from ledgerscope.sources.commits import CommitLog
from ledgerscope.stores.workspace import Workspace
from tests.awkward_data import write_edge_case_dataset
from tests.builders import settings


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Provide a shared local SparkSession. Its time zone has DST, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g"
            ),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return the path to a small dataset with nulls, duplicates, outliers and malformed text."""
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails the next write to the named table partway through."""

    @contextmanager
    def inject_write_failure(table_name: str, kind: str | None = None):
        original_begin = CommitLog.begin

        def begin_and_fail(log, *args):
            commit = original_begin(log, *args)
            if Path(commit.path).parent.name == table_name and kind in (
                None,
                commit.kind,
            ):
                Path(commit.path).mkdir(parents=True)
                Path(commit.path, "part-0.parquet").write_text("half a file")
                raise RuntimeError("stopped on purpose")
            return commit

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(CommitLog, "begin", begin_and_fail)
            yield

    return inject_write_failure


@pytest.fixture
def as_if_large(spark):
    """Disable broadcast joins and partition coalescing to exercise the large-data code paths."""
    with settings(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        yield
