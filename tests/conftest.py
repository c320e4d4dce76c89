import os
import tempfile

import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables_dir(sf: str = "0.01") -> str:
    return os.path.join(DATA_ROOT, f"sf{sf}")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="haulkit-tests-")
    builder = (SparkSession.builder.master("local[*]")
               .appName("haulkit-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "8g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse")))
    s = builder.getOrCreate()
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


@pytest.fixture(scope="session")
def sf001():
    return tables_dir("0.01")
