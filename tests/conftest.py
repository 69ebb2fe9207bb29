from __future__ import annotations

import os
import tempfile

import pytest

from seatline.session import OUTPUT_DIR_CONF, builder


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    s = (
        builder("seatline-tests", "local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    s.conf.set(OUTPUT_DIR_CONF, scratch + "/output")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    root = data_root()
    path = os.path.join(root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables")
    return path
