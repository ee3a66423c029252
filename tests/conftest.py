"""Shared Spark session for the tests: local, eight shuffle partitions, UTC,
and a checkpoint folder of its own (a cluster names a shared one)."""

from __future__ import annotations

import pytest

from tapline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[8]", 8, app_name="tapline-tests", extra={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(tmp_path_factory):
    return tmp_path_factory.mktemp("scratch")
