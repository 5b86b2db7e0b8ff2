import pyarrow.parquet
import pytest
from pyspark.sql.functions import lower

from orderlens.plans.jobs import publishing
from orderlens.plans.questions.open_orders import fill_rate_by_customer
from orderlens.quality.report import ChecksFailed
from orderlens.sources import csv_files
from orderlens.sources.catalog import read_current_tables, publish_tables
from orderlens.sources.layouts import DATASET_TABLES, UNDOCUMENTED
from orderlens.sources.tables import read_tables, table_path, write_table
from tests.support import assert_same_rows, values


def stored_columns(folder):
    return {
        name: pyarrow.parquet.read_table(table_path(folder, name)).to_pydict()
        for name in DATASET_TABLES
    }


def test_publish_replaces_existing_tables_and_preserves_all_rows(spark, odd, tmp_path):
    spark.sql("CREATE SCHEMA releases")
    spark.range(3).write.saveAsTable("releases.shipments")
    tables = read_tables(spark, odd)
    expected = sorted(
        (name, df.count(), len(df.columns), len(df.columns), True)
        for name, df in tables.items()
    )
    for _ in range(2):
        assert (
            values(
                publishing.publish_catalog_tables(
                    spark, odd, tmp_path, namespace="releases"
                )
            )
            == expected
        )
    assert len(list(tmp_path.glob("release-*/historical.parquet"))) == 1
    published = read_current_tables(spark, "releases", tables)
    for name, df in tables.items():
        assert published[name].dtypes == df.dtypes
        assert_same_rows(published[name].collect(), df.collect())
    assert values(fill_rate_by_customer(spark, published)) == values(
        fill_rate_by_customer(spark, odd)
    )


def test_blocked_release_writes_nothing(spark, odd, tmp_path):
    tables = read_tables(spark, odd)
    without_stock = tables | {"atp_snapshot": tables["atp_snapshot"].limit(0)}
    assert publishing.publish_catalog_tables(
        spark, without_stock, tmp_path, namespace="blocked"
    ).isEmpty()
    with pytest.raises(ChecksFailed, match="material_known"):
        publishing.publish_catalog_tables(
            spark,
            odd,
            tmp_path,
            namespace="blocked",
            blocking=["material_known"],
            strict=True,
        )
    with pytest.raises(ValueError, match="unknown checks: misspelt"):
        publishing.publish_catalog_tables(
            spark, odd, tmp_path, namespace="blocked", blocking=["misspelt"]
        )
    assert not spark.catalog.databaseExists("blocked") and not any(tmp_path.iterdir())


def test_descriptions_preserve_quotes_and_backslashes(spark, tmp_path):
    text = 'it\'s a "test" \\ with `everything`'
    tables = {"numbers": spark.range(1)}
    publish_tables(
        spark,
        tables,
        "quoted",
        tmp_path,
        table_text=lambda _: text,
        column_text=lambda *_: text,
    )
    (column,) = spark.catalog.listColumns("quoted.numbers")
    assert (
        column.description
        == spark.catalog.getTable("quoted.numbers").description
        == text
    )


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_parquet_and_csv_export_stats_match_source(spark, request, tmp_path, tables):
    source = request.getfixturevalue(tables)
    expected = []
    dtypes = {name: dict(df.dtypes) for name, df in read_tables(spark, source).items()}
    for name, columns in stored_columns(source).items():
        for column, col_values in columns.items():
            non_null = [value for value in col_values if value is not None]
            length = (
                sum(map(len, non_null)) if dtypes[name][column] == "string" else None
            )
            formats = ["parquet"] if column == "lane_leads" else ["parquet", "csv"]
            expected += [
                (name, column, file_format, len(col_values), len(non_null), length)
                for file_format in formats
            ]
    write_table(spark.range(3), tmp_path, "historical")
    assert_same_rows(
        publishing.export_dataset_files(spark, source, tmp_path).collect(), expected
    )


def test_export_fails_on_round_trip_mismatch(spark, tiny, monkeypatch):
    original_read_csv = csv_files.read_csv

    # Inject corruption that leaves all counts and string lengths unchanged.
    def read_csv_with_lowercase_dc(session, folder, name, schema):
        df = original_read_csv(session, folder, name, schema)
        return df.withColumn("dc", lower("dc")) if name == "atp_snapshot" else df

    monkeypatch.setattr(csv_files, "read_csv", read_csv_with_lowercase_dc)
    with pytest.raises(ChecksFailed, match="1 failed: the csv copy of atp_snapshot"):
        publishing.export_dataset_files(spark, tiny)


def test_data_dictionary_lists_every_column_with_example_value(spark, tiny):
    dictionary = publishing.build_data_dictionary(spark, tiny)
    entries = {(row.table_name, row.column_name): row for row in dictionary.collect()}
    columns_by_table = stored_columns(tiny)
    assert len(entries) == sum(map(len, columns_by_table.values()))
    for name, columns in columns_by_table.items():
        for position, (column, col_values) in enumerate(columns.items(), start=1):
            entry, non_null = entries[name, column], {
                str(value).lower() for value in col_values if value is not None
            }
            assert (entry.column_position, entry.has_values) == (
                position,
                bool(non_null),
            )
            assert (
                entry.data_type == "array"
                or not non_null
                or entry.example_value.lower() in non_null
            )
    dtypes = {entry.data_type for entry in entries.values()}
    assert dtypes == {
        "string",
        "int",
        "bigint",
        "double",
        "boolean",
        "date",
        "timestamp",
        "array",
    }
    stock_entry = entries["shipments", "ve35_in_transit_cs"]
    assert (stock_entry.dc, stock_entry.stock_unit) == (
        "VE35",
        "cases",
    ) and "VE35" in stock_entry.description
    assert sum(entry.dc is not None for entry in entries.values()) == 32


def test_data_dictionary_flags_undocumented_columns_and_requires_a_table(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no table"):
        publishing.build_data_dictionary(spark, tmp_path)
    write_table(spark.range(2).toDF("va14_atp_ea"), tmp_path, "extras")
    dictionary = publishing.build_data_dictionary(spark, tmp_path, tables=None)
    (entry,) = values(dictionary, "table_name", "example_value", "dc", "description")
    assert entry == ("extras", "1", None, UNDOCUMENTED)
