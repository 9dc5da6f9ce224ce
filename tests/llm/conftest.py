import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seqferry.llm import frames
from tests.checks import read_parquet_rows
from tests.llm.corpora import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def corpus_dir(test_data, tmp_path_factory) -> str:
    """Return a directory containing the smallest corpus with the edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS
        ],
        "labels": [
            {"doc_id": 9001, "quality": 1},
            {"doc_id": 9004},
            {"quality": 0},
            {"doc_id": 77_777, "quality": 0},
        ],
        "benchmark": [{"item_id": 900}, {"item_id": 901, "text": ""}, {}],
    }
    for name, rows in edge_cases.items():
        base_table = pq.read_table(test_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(
            pa.concat_tables(
                [base_table, pa.Table.from_pylist(rows, base_table.schema)]
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    return read_parquet_rows(corpus_dir, "documents")


@pytest.fixture(scope="session")
def empty_dir(test_data, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(test_data / "sf0.001" / f"{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def without_broadcasts(monkeypatch, settings):
    """Disable broadcast joins and force salting of hot keys, to exercise the join strategy used on a large corpus."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "ROWS_PER_SHARE", 5)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
