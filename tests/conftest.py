"""Shared fixtures: a local Spark session and the folders of test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (e.g. 'sf0.001')."""
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (SparkSession.builder.master("local[4]")
               .appName("dosemart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
               .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("ckpt")))
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
