import pyarrow as pa
import pytest

from seqferry.llm.queries import read_corpus_table
from seqferry.llm.stage_store import StageStore
from tests.llm.corpora import write_table


def make_stage_inputs(spark, base_dir, n_rows: int) -> list:
    rows = [(doc_id, "own") for doc_id in range(n_rows)]
    data_dir = write_table(
        base_dir, "documents", rows, doc_id=pa.int64(), _metadata=pa.string()
    )
    return [read_corpus_table(spark, data_dir, "documents")]


def test_recomputes_incomplete_stage_and_reuses_completed_stage(spark, tmp_path):
    inputs = make_stage_inputs(spark, tmp_path, 2)
    output_dir = tmp_path / "out"
    store = StageStore(str(output_dir), inputs)
    (output_dir / "stage").mkdir()
    write_table(output_dir / "stage", "part-0", [(99,)], id=pa.int64())

    assert store.result("stage", lambda: spark.range(1)).collect() == [(0,)]
    assert StageStore(str(output_dir), inputs).result(
        "stage", pytest.fail
    ).collect() == [(0,)]
    assert (output_dir / "stage" / "part-0.parquet").exists()


def test_rejects_output_dir_from_different_input_or_unknown_origin(spark, tmp_path):
    StageStore(str(tmp_path / "out"), make_stage_inputs(spark, tmp_path, 2))
    changed_inputs = make_stage_inputs(spark, tmp_path, 30)
    with pytest.raises(FileExistsError, match="other input"):
        StageStore(str(tmp_path / "out"), changed_inputs)
    with pytest.raises(FileExistsError, match="not from this pipeline"):
        StageStore(str(tmp_path), changed_inputs)
