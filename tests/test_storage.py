"""Tests for result, table and model storage and the shared checkpoint directory."""

import dataclasses
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.mllib.recommendation import ALS as RddAls
from pyspark.sql import functions as F

from cartcast import workspace
from cartcast.filesystem import HadoopPath
from cartcast.operators.scoring import score_pairs
from cartcast.session import configured
from cartcast.sources import models, results, tables
from cartcast.sources.shop import Shop
from cartcast.sources.tables import Table
from tests import shops
from tests.support import (
    assert_same_rows,
    list_data_files,
    physical_plan,
    collect_sorted_rows,
    stopping_at,
    written_plans,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
@pytest.mark.parametrize("write", [results.write_result, results.write_single_file])
def test_result_round_trip(awkward, output, write, file_format):
    written_df = write(awkward.log.repartition(3), output, file_format)
    assert (written_df.dtypes, collect_sorted_rows(written_df)) == (
        awkward.log.dtypes,
        collect_sorted_rows(awkward.log),
    )
    assert len(list_data_files(output)) == (
        1 if write is results.write_single_file else 3
    )


# Of these two, only RawLocalFileSystem supports file concatenation.
@pytest.mark.parametrize("file_system", ["LocalFileSystem", "RawLocalFileSystem"])
def test_single_file_is_globally_sorted(spark, output, file_system):
    df = spark.range(-50, 950).repartition(4)
    fs_conf = {
        "fs.file.impl": f"org.apache.hadoop.fs.{file_system}",
        "fs.file.impl.disable.cache": "true",
    }
    with configured(spark, NO_COALESCE_CONF | fs_conf):
        results.write_single_file(df, output, order_by=["id"])
    [file] = list_data_files(output)
    assert file.read_text().split() == [str(number) for number in range(-50, 950)]


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_single_file_write_task_does_not_sort(spark, output, file_format):
    df = spark.range(5000).repartition(4)
    small_split_conf = {
        "parquet.block.size": "1024",
        "spark.sql.files.maxPartitionBytes": "1024",
        "spark.sql.files.maxRecordsPerFile": "7",
    }
    with configured(
        spark, NO_COALESCE_CONF | small_split_conf
    ), written_plans() as plans:
        results.write_single_file(df, output, file_format, order_by=["id"])
    assert "rangepartitioning" in plans[0]
    assert ") Sort" not in plans[-1] and ") Exchange" not in plans[-1]
    assert len(list_data_files(output)) == 1
    assert [row.id for row in results.read_result(spark, output).collect()] == list(
        range(5000)
    )


def test_sorted_write_of_empty_input_creates_single_file(spark, output):
    results.write_single_file(spark.range(0), output, order_by=["id"])
    assert [file.read_text() for file in list_data_files(output)] == [""]


def test_splice_rejects_external_parts_and_existing_directory(spark, tmp_path):
    (tmp_path / "part").write_text("1\n")
    target, part = (
        HadoopPath(spark, str(tmp_path / name)) for name in ("new/whole", "part")
    )
    with pytest.raises(ValueError, match="its own folder"):
        target.splice(lambda folder: [part])
    with pytest.raises(FileExistsError):
        (part.parent / "whole").splice(lambda folder: [part])
    assert part.exists()


def test_single_file_is_written_by_executor_without_concatenation(spark, output):
    max_records_conf = {"spark.sql.files.maxRecordsPerFile": "7"}
    with configured(spark, max_records_conf), mock.patch.object(
        HadoopPath, "splice"
    ) as mock_splice:
        assert results.write_single_file(spark.range(100), output).count() == 100
    assert not mock_splice.called and len(list_data_files(output)) == 1


# Rename order: set the old manifest aside, back up the old data, back up the old manifest,
# write the new manifest, publish the new data, publish the new manifest.
@pytest.mark.parametrize("rename", range(2, 7))
def test_interrupted_overwrite_exposes_no_result_and_allows_rerun(
    spark, output, rename
):
    results.write_result(spark.range(5), output)
    with stopping_at(HadoopPath, "rename", call=rename):
        results.write_result(spark.range(3), output)
    assert not results.is_result(spark, output)
    assert results.write_result(spark.range(2), output).count() == 2


def test_empty_result_creates_file_and_preserves_schema(spark, output):
    assert results.write_single_file(spark.range(0), output).columns == ["id"]
    assert [file.read_text() for file in list_data_files(output)] == [""]


def test_overwrite_backs_up_previous_result(spark, tmp_path, output):
    results.write_result(spark.range(5), output)
    results.write_result(spark.range(2), output)
    assert spark.read.parquet(output).count() == 2
    [backup_path] = (tmp_path / results.BACKUP_DIR).iterdir()
    assert results.read_result(spark, str(backup_path)).count() == 5


def test_failed_write_preserves_existing_result(spark, output):
    results.write_result(spark.range(5), output)
    with pytest.raises(Exception, match="broken"):
        results.write_result(
            spark.range(3).filter(F.raise_error(F.lit("broken")).isNull()), output
        )
    assert results.read_result(spark, output).count() == 5


def test_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        results.write_result(spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError):
        Table.seeded(str(tmp_path), spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_read_candidates_prunes_window_partitions(spark, output):
    window_starts = [date(2014, 12, day) for day in (1, 8, 15)]
    df = spark.createDataFrame(
        [(day, day.day) for day in window_starts], "window_start date, id long"
    )
    results.write_partitioned(df, output, ["window_start"])
    candidates_df = results.read_candidates(spark, output, window_starts[1:])
    assert sorted(collect_sorted_rows(candidates_df)) == [
        (window_starts[1], 8),
        (window_starts[2], 15),
    ]
    assert "PartitionFilters: [window_start" in physical_plan(candidates_df)


@pytest.fixture
def prices(spark, output):
    return Table.seeded(
        output, make_prices_df(spark, (1, 10), (2, 20), (3, 30)), key=["id"]
    )


def make_prices_df(spark, *rows):
    return spark.createDataFrame(rows, "id long, price long").coalesce(1)


def test_upserts_insert_update_and_delete(spark, prices):
    initial_snapshot_df = prices.read()
    prices.upsert(
        make_prices_df(spark, (2, 21), (3, None), (4, 40)), delete=F.isnull("price")
    )
    assert collect_sorted_rows(prices.lookup(spark.range(2, 4))) == [(2, 21)]
    prices.upsert(make_prices_df(spark, (3, 33), (4, 41)), step=2)
    assert collect_sorted_rows(prices.read()) == [(1, 10), (2, 21), (3, 33), (4, 41)]
    assert prices.properties == {"step": 2}
    assert collect_sorted_rows(initial_snapshot_df) == [(1, 10), (2, 20), (3, 30)]


def test_uncommitted_write_is_not_visible(spark, prices, output):
    with stopping_at(HadoopPath, "write_json"):
        prices.upsert(make_prices_df(spark, (1, 11)), step=1)
    reopened_table = Table(spark, output)
    assert reopened_table.properties == {}
    reopened_table.upsert(make_prices_df(spark, (2, 22)))
    assert collect_sorted_rows(reopened_table.read()) == [(1, 10), (2, 22), (3, 30)]
    assert [Path(folder).name for folder in reopened_table.obsolete_folders()] == [
        "version=2"
    ]


@pytest.mark.parametrize(
    ("size", "versions"), [(3, 1), (5000, 2)], ids=["small", "large"]
)
def test_upsert_compaction_does_not_rewrite_large_base(spark, output, size, versions):
    base_df = spark.range(size, numPartitions=1).selectExpr("id", "id AS price")
    table = Table.seeded(output, base_df, key=["id"])
    with mock.patch.object(tables, "MAX_PENDING_UPSERTS", 2):
        table.upsert(make_prices_df(spark, (1, 11), (2, 22)), step=1)
        table.upsert(make_prices_df(spark, (2, None)), delete=F.isnull("price"), step=2)
    assert len({Path(file).parent for file in table.read().inputFiles()}) == versions
    assert collect_sorted_rows(table.read().filter("id < 3")) == [(0, 0), (1, 11)]
    assert (table.read().count(), table.properties) == (size - 1, {"step": 2})


def test_append_compaction_does_not_rewrite_large_base(spark, output):
    base_df = spark.range(5000, numPartitions=1).selectExpr("id", "id AS price")
    table = Table.seeded(output, base_df)
    [base_file] = table.read().inputFiles()
    with mock.patch.object(tables, "MAX_APPENDS", 4):
        for price in range(3):
            table.append(make_prices_df(spark, (-1, price)))
    assert (
        len(table.read().inputFiles()) == 2 and base_file in table.read().inputFiles()
    )
    assert (table.read().count(), collect_sorted_rows(table.last_appended())) == (
        5003,
        [(-1, 2)],
    )


def test_keyed_table_rejects_append_and_unkeyed_table_rejects_upsert(
    spark, prices, tmp_path
):
    df = make_prices_df(spark, (1, 10))
    unkeyed_table = Table.seeded(str(tmp_path / "unkeyed"), df)
    unkeyed_table.append(df)
    unkeyed_table.compact()
    assert collect_sorted_rows(unkeyed_table.last_appended()) == [(1, 10)]
    assert collect_sorted_rows(unkeyed_table.read()) == [(1, 10), (1, 10)]
    for write in (unkeyed_table.upsert, prices.append):
        with pytest.raises(ValueError, match="instead"):
            write(df)


@pytest.mark.parametrize(
    ("extra_user", "complaint"),
    [
        ((1, [0.0, 0.0]), "repeated ids"),
        ((None, [0.0, 0.0]), "null ids"),
        ((9, [1.0, 2.0, 3.0]), "aren't 2 finite numbers"),
        ((9, [1.0, float("nan")]), "aren't 2 finite numbers"),
        ((9, None), "aren't 2 finite numbers"),
    ],
)
def test_invalid_model_is_not_saved(spark, example, output, extra_user, complaint):
    model = example.item_model
    user_factors_df = model.users.union(
        spark.createDataFrame([extra_user], model.users.schema)
    )
    with pytest.raises(models.InvalidModelError, match=complaint):
        models.save_factor_model(
            dataclasses.replace(model, users=user_factors_df), output
        )
    assert not Path(output).exists()


def test_scoring_rejects_vector_longer_than_rank(spark, tmp_path):
    shop_tables = shops.example_tables()
    shop_tables["item_model_users"].append((4, [1, 1, 1]))
    shop = Shop(spark, shops.write_shop(tmp_path, shop_tables))
    with pytest.raises(Exception, match="length isn't 2"):
        score_pairs(shop.log, shop.item_model).collect()


def test_partially_written_model_is_not_loaded(spark, example, output):
    with stopping_at(HadoopPath, "write_json"):
        models.save_factor_model(example.item_model, output)
    with pytest.raises(FileNotFoundError):
        models.load_factor_model(spark, output, "item_id")


def test_model_load_requires_matching_product_column(spark, example, output):
    models.save_factor_model(example.item_model, output)
    assert models.load_factor_model(spark, output, "item_id").rank == 2
    with pytest.raises(models.InvalidModelError):
        models.load_factor_model(spark, output, "category_id")


def test_loaded_ml_and_mllib_models_match_spark_predictions(spark, tmp_path):
    rows = [(1, 7, 3.0), (1, 8, 1.0), (2, 7, 4.0)]
    ratings_df = spark.createDataFrame(rows, "user int, item int, rating double")
    pairs_df = ratings_df.selectExpr(
        "bigint(user) AS user_id", "bigint(item) AS item_id"
    )
    ml_model = ALS(rank=3, maxIter=2, numUserBlocks=1, numItemBlocks=1).fit(ratings_df)
    ml_model.save(str(tmp_path / "current"))
    mllib_model = RddAls.train(
        ratings_df.rdd.map(tuple), rank=3, iterations=2, blocks=1
    )
    mllib_model.save(spark.sparkContext, str(tmp_path / "older"))
    expected = {
        "current": collect_sorted_rows(ml_model.transform(ratings_df).drop("rating")),
        "older": [
            (user, item, mllib_model.predict(user, item))
            for user, item in collect_sorted_rows(pairs_df)
        ],
    }
    for name, scores in expected.items():
        model = models.load_factor_model(spark, str(tmp_path / name), "item_id")
        assert_same_rows(
            collect_sorted_rows(score_pairs(pairs_df, model)), scores, 1e-5
        )


def test_materialize_writes_to_checkpoint_directory(spark):
    [file] = workspace.materialize(spark.range(3, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cleanup_deletes_only_intermediate_tables_of_completed_steps(spark, tmp_path):
    source_df = workspace.materialize(spark.range(3), "source")
    intermediate_files = []

    def run_steps():
        doubled_df = workspace.materialize(source_df.selectExpr("2 * id AS id"), "step")
        intermediate_files.extend(doubled_df.inputFiles())
        return doubled_df

    assert collect_sorted_rows(
        workspace.materialize_steps(spark, run_steps, "result")
    ) == [(0,), (2,), (4,)]
    assert intermediate_files and not any(
        HadoopPath(spark, file).exists() for file in intermediate_files
    )
    assert source_df.count() == 3
    with pytest.raises(PermissionError):
        HadoopPath(spark, str(tmp_path)).release()
    assert tmp_path.exists()


def test_cluster_requires_checkpoint_directory():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
