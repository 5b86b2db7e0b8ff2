"""The export scans its input and each output once and still detects a mismatched copy."""

import re

import pytest
from pyspark.sql.functions import reverse

from orderlens.operators.profiles import profile_columns, write_and_profile
from orderlens.plans.jobs import publishing
from orderlens.quality.report import ChecksFailed
from orderlens.sources.csv_files import write_csv
from orderlens.sources.layouts import DATASET_TABLES
from orderlens.sources.tables import write_table
from tests.support import actions, settings, table


def test_export_detects_corrupted_parquet_with_one_scan_per_path(
    spark, tiny, tmp_path, monkeypatch
):
    # Inject a fault into the only column that the CSV export omits.
    def write_with_lanes_reversed(df, folder, name):
        written_df = write_table(df, folder, name)
        return (
            written_df.withColumn("lane_leads", reverse("lane_leads"))
            if name == "dim_location"
            else written_df
        )

    monkeypatch.setattr(publishing, "write_table", write_with_lanes_reversed)
    with (
        settings(spark, {"spark.sql.maxMetadataStringLength": 1000}),
        actions(spark) as plans,
        pytest.raises(ChecksFailed, match="1 failed: the parquet copy of dim_location"),
    ):
        publishing.export_dataset_files(spark, tiny, tmp_path)
    for name in DATASET_TABLES:
        for path in (
            f"{tiny}/{name}.parquet",
            f"{tmp_path}/{name}.parquet",
            f"{tmp_path}/{name}.csv",
        ):
            assert (
                sum(
                    bool(re.search(rf"Location: .*{re.escape(path)}]", plan))
                    for plan in plans
                )
                == 1
            ), path


@pytest.mark.parametrize("copies", [0, 2])
def test_write_time_profile_matches_scan_for_null_duplicate_and_empty_input(
    spark, tmp_path, copies
):
    rows = [
        {},
        {"plnt_cd": "", "lane_leads": []},
        {"plnt_cd": "007", "plnt_nm": ' "東京",\n𝄞'},
    ]
    sites_df = write_table(
        table(spark, "dim_location", copies * rows), tmp_path, "sites"
    )
    csv_df, metrics = write_and_profile(
        sites_df, lambda observed_df: write_csv(observed_df, tmp_path, "sites")
    )
    assert metrics == profile_columns(sites_df).collect()
    assert csv_df.count() == 3 * copies
