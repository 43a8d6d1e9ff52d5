"""Test that avoiding repeated scans does not change the text export output."""

import logging
from unittest import mock

import pytest

from cartcast.jobs import exports
from cartcast.operators.recommend import recommend_items, user_batch
from cartcast.schema import BUY, CART, PAIR, VIEW
from cartcast.session import configured
from cartcast.sources.shop import Shop
from tests import shops
from tests.support import list_data_files, hour, collect_sorted_rows


def read_lines_by_folder(output_dir):
    return sorted(
        (str(file.parent.relative_to(output_dir)), line)
        for file in list_data_files(output_dir)
        for line in file.read_text().splitlines()
    )


@pytest.mark.parametrize("threshold", ["10mb", "-1"])
def test_shared_scan_preserves_nulls_duplicates_and_dates_without_carts(
    spark, tmp_path, threshold
):
    tables = shops.generate_skewed_tables()
    # Synthetic rows, each with one field deliberately set to null.
    cart_row = (100, 778, CART, None, 21, hour("12-15 10"))
    incomplete_rows = [
        (*cart_row[:i], None, *cart_row[i + 1 :]) for i in (0, 1, 2, 4, 5)
    ]
    incomplete_rows += [
        (100, 778, BUY, None, 21, None),
        (None, None, VIEW, None, None, hour("09-01 07")),
    ]
    tables["behavior_log"] += incomplete_rows * 2
    tables["item_catalog"] += [(None, None, 21), (778, None, None)]
    shop = Shop(spark, shops.write_shop(tmp_path / "shop", tables, nullable=True))
    sources = (shop.log, shop.catalog, shop.category_model, shop.item_model)

    shared_dir = str(tmp_path / "shared")
    separate_dir = str(tmp_path / "separate")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        exports.recommend_and_export(*sources, shared_dir, batches=3)
    recommendations_df = recommend_items(*sources)
    exports.export_text_results(
        recommendations_df, shop.log, shop.catalog, separate_dir, batches=3
    )
    lines = read_lines_by_folder(shared_dir)
    assert lines == read_lines_by_folder(separate_dir)
    assert {",778", "100,778"} <= {
        line for folder, line in lines if folder.startswith("windows")
    }


@pytest.mark.parametrize("compress", ["false", "true"])
def test_preview_scans_batch_files_only_when_compressed(
    spark, example, output, caplog, compress
):
    pairs = [
        (user, item) for user in (-(2**63), -5, 9, 10, 100) for item in range(95, 102)
    ]
    # Synthetic pairs that deliberately include nulls and duplicates.
    pairs += [(None, 3), (9, None), (None, None), (10, 95), (2**63 - 1, 1)]
    recommendations_df = spark.createDataFrame(pairs, "user_id long, item_id long")
    with (
        configured(spark, {"mapreduce.output.fileoutputformat.compress": compress}),
        caplog.at_level(logging.INFO, "cartcast"),
        mock.patch.object(
            exports, "show_each", wraps=exports.show_each
        ) as mock_show_each,
    ):
        exports.export_text_results(
            recommendations_df, example.log, example.catalog, output, batches=4
        )

    rows = collect_sorted_rows(recommendations_df.select(*PAIR, user_batch(4)))
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    batch_previews = [
        [row for row in rows if row[2] == batch][:10] for batch in range(4)
    ]
    expected_lines = [
        "\t".join(map(str, row)) for batch in batch_previews for row in batch
    ]
    assert caplog.messages[-1].splitlines()[1:] == [
        "user_id\titem_id\tbatch",
        *expected_lines,
    ]
    assert len(expected_lines) < len(pairs)
    assert bool(mock_show_each.call_args.args[1].inputFiles()) == (compress == "true")
