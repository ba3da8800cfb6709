"""Shared fixtures: one local Spark session and a fresh warehouse folder per test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from quayside.plans.warehouse import Warehouse


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def scratch_root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch_root) -> SparkSession:
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("quayside-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.quayside.warehouse.dir", os.path.join(scratch_root, "default-warehouse"))
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch_root, "checkpoints"))
    yield session


@pytest.fixture()
def warehouse(spark, scratch_root) -> Warehouse:
    return Warehouse(spark, tempfile.mkdtemp(prefix="wh-", dir=scratch_root))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request) -> str:
    return data_dir(request.param)
