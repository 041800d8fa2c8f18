import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="gensight-test-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    s = (SparkSession.builder.master("local[8]")
         .appName("gensight-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.driver.memory", "8g")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .config("spark.gensight.store", os.path.join(scratch, "store"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture
def out(scratch):
    return tempfile.mkdtemp(prefix="out-", dir=scratch)
