import contextlib

import pyarrow.parquet as pq
import pytest

from barwright.plans.warehouse import Warehouse
from barwright.queries.registry import QUERIES
from barwright.session import get_session
from barwright.sources.datasets import TABLE_SCHEMAS
from tests.awkward import write_edge_case_data
from tests.builders import LoadContext, make_arrow_table, rows_of


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Chicago",
        # Tests run many short jobs, which don't benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m",
    }
    # Start in a temp directory so workers can't import the package, as on a cluster without it.
    with contextlib.chdir(tmp_path_factory.mktemp("session")):
        session = get_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Return a directory containing the smallest sample dataset plus edge-case rows."""
    return write_edge_case_data(tmp_path_factory.mktemp("data"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def site(warehouse, tmp_path) -> LoadContext:
    (tmp_path / "landing").mkdir()
    return LoadContext(warehouse, str(tmp_path / "landing"), str(tmp_path / "archive"))


@pytest.fixture
def run_query(spark, tmp_path_factory):
    """Write the given rows as Parquet tables, run a named query, and return its sorted rows."""

    def run(name: str, **tables: list[dict]) -> list[tuple]:
        input_dir = tmp_path_factory.mktemp("example")
        for table in TABLE_SCHEMAS:
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])),
                input_dir / f"{table}.parquet",
            )
        return rows_of(QUERIES[name](spark, str(input_dir)))

    return run


@pytest.fixture
def set_conf(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
