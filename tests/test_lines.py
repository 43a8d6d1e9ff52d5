"""Test the readers for text input files."""

import pytest
from cartcast.schema import TEXT_LINES
from cartcast.session import configured
from cartcast.sources import readers
from cartcast.sources.results import read_result
from tests.shops import EXAMPLE_CATALOG_CSV, EXAMPLE_LOG_CSV
from tests.support import hour, collect_sorted_rows


def make_lines_df(spark, lines):
    rows = [("a.csv", line_no, line) for line_no, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, TEXT_LINES)


def test_csv_readers_match_table_schemas_and_rows(spark, example, tmp_path):
    (tmp_path / "log.csv").write_text(EXAMPLE_LOG_CSV)
    (tmp_path / "catalog.csv").write_text(EXAMPLE_CATALOG_CSV)
    log_df = readers.read_behavior_log(spark, str(tmp_path / "log.csv"), "csv")
    catalog_df = readers.read_item_catalog(spark, str(tmp_path / "catalog.csv"), "csv")
    assert (log_df.dtypes, collect_sorted_rows(log_df)) == (
        example.log.dtypes,
        collect_sorted_rows(example.log),
    )
    assert (catalog_df.dtypes, collect_sorted_rows(catalog_df)) == (
        example.catalog.dtypes,
        collect_sorted_rows(example.catalog),
    )


def test_strict_read_fails_on_malformed_line_even_if_filtered_out(spark, tmp_path):
    # Append a synthetic, deliberately malformed line.
    (tmp_path / "log.csv").write_text(EXAMPLE_LOG_CSV + "1,2,cart,,5,2014-11-30 10\n")
    log_df = readers.read_behavior_log(spark, str(tmp_path / "log.csv"), "csv")
    with pytest.raises(Exception, match="bad_behavior in .*log.csv: 1,2,cart"):
        log_df.filter("behavior = 3").select("user_id").collect()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {"a.csv": [f"line {n}" for n in range(3000)], "b c.csv": ["x", "", "x"]}
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        rows = collect_sorted_rows(readers.read_lines(spark, str(tmp_path), "csv"))
    assert sorted(
        (path.rsplit("/", 1)[1], line_no, line) for path, line_no, line in rows
    ) == [
        (name.replace(" ", "%20"), line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
