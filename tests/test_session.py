from seqferry import session
from seqferry.session import repartition_if_small
from tests.checks import to_multiset


def make_numbers_table(spark, base_dir, n_files: int):
    spark.range(1000, numPartitions=n_files).write.parquet(str(base_dir / "numbers"))
    return spark.read.parquet(str(base_dir / "numbers"))


def test_single_small_file_is_repartitioned_to_default_parallelism(spark, tmp_path):
    df = make_numbers_table(spark, tmp_path, 1)
    assert (
        repartition_if_small(df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert to_multiset(repartition_if_small(df)) == to_multiset(df)


def test_table_with_one_file_per_core_is_not_repartitioned(spark, tmp_path):
    df = make_numbers_table(spark, tmp_path, spark.sparkContext.defaultParallelism)
    assert repartition_if_small(df) is df


def test_file_with_multiple_row_groups_is_not_repartitioned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "ROW_GROUP_BYTES", 100)
    df = make_numbers_table(spark, tmp_path, 1)
    assert repartition_if_small(df) is df
