import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (SparkSession.builder.master("local[*]")
         .appName("strata-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def duck(sf001):
    """DuckDB connection with every input table of sf0.01 registered as a view."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{os.path.join(sf001, f)}'")
    return con


def rows_equal(spark_df, duck_rows, key=None, tol=1e-6):
    """Compare Spark rows to DuckDB rows as sorted multisets, floats within ``tol``."""
    import math

    def norm(v):
        if isinstance(v, (bytes, bytearray, memoryview)):
            return bytes(v)
        if isinstance(v, float):
            return round(v, 6) if not math.isnan(v) else "nan"
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        if isinstance(v, (list, tuple)):
            return tuple(norm(x) for x in v)
        if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
            return round(float(v), 6)
        return v

    a = sorted((tuple(norm(x) for x in r) for r in spark_df.collect()), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in duck_rows), key=repr)
    assert len(a) == len(b), f"{len(a)} rows != {len(b)} rows"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
