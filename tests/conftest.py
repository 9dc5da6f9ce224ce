import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seqferry.session import build_session
from seqferry.sources.tables import SCHEMAS
from tests.awkward_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Allow each task one retry, since tasks would be retried on a cluster.
    session = build_session("local[*, 2]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(test_data, tmp_path_factory) -> str:
    """Return a directory containing the smallest dataset with the edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name in SCHEMAS:
        base_table = pq.read_table(test_data / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(base_table.column_names, row)) for row in EDGE_CASE_ROWS[name]],
            base_table.schema,
        )
        pq.write_table(
            pa.concat_tables([base_table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_values = {}

    def set_config(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_values.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_config
    for key, value in original_values.items():
        spark.conf.set(key, value)
