"""Jobs that derive build and synthesis inputs from an existing dataset, so they need not be supplied manually."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators.filters import among
from orderlens.operators.lanes import (
    fill_missing_lane_leads,
    lane_baselines,
    ensure_lane_leads_column,
)
from orderlens.operators.observed_dimensions import (
    NAMING_ATTRIBUTES,
    get_latest_attribute_values,
    build_dimension_tables,
)
from orderlens.sources.folders import PathLike
from orderlens.sources.tables import (
    Source,
    resolve_output_folder,
    pin_source,
    read_ratings,
    read_tables,
    read_whole_tables,
    resolve_table_path,
    write_table,
    write_tables,
)
from orderlens.synthesis.calibration import calibrate_settings, measure_rates
from orderlens.synthesis.settings import DEFAULT_SETTINGS, Settings

RATES_TABLE = "synthesis_rates"


def derive_dimensions(
    spark: SparkSession, source: Source, output_dir: PathLike | None = None
) -> DataFrame:
    """Derive and write the three dimension tables from order lines, for users who only have order extracts.

    Each attribute takes its latest value across all lines, and products also get the list price and case pack from
    their open lines. All values are written to ``dimension_values``, where ``distinct_values`` above 1 indicates
    conflicting lines. Returns the values of the name, hierarchy and segment attributes.
    """
    folder = resolve_output_folder(spark, source, output_dir, "dimensions")
    order_tables = read_tables(spark, source, ["historical", "shipments"]).values()
    attribute_values = write_table(
        get_latest_attribute_values(*order_tables), folder, "dimension_values"
    )
    write_tables(spark, build_dimension_tables(attribute_values), folder)
    return among(attribute_values, attribute=NAMING_ATTRIBUTES)


def derive_lane_baselines(
    spark: SparkSession, source: Source, output_dir: PathLike | None = None
) -> DataFrame:
    """Write ``lane_baselines`` and a ``dim_location`` with a lead time for every lane, as order planning requires.

    Missing lead times are imputed as the lane's mean planned days excluding supply risk delay, falling back to the
    mean across all lanes if the lane has no history. Existing lead times in ``dim_location`` are preserved.
    """
    source = pin_source(spark, source)
    folder = resolve_output_folder(spark, source, output_dir, "lane_baselines")
    locations = ensure_lane_leads_column(
        read_whole_tables(spark, source, ["dim_location"])["dim_location"]
    )
    history, customers = read_tables(
        spark, source, ["historical", "dim_customer"]
    ).values()
    baselines = lane_baselines(
        history, read_ratings(spark, source), locations, customers
    )
    stored = write_table(baselines, folder, "lane_baselines")
    write_table(fill_missing_lane_leads(locations, stored), folder, "dim_location")
    return stored


def calibrate_synthesis_rates(
    spark: SparkSession, source: Source, output_dir: PathLike | None = None
) -> DataFrame:
    """Write ``synthesis_rates``: the source's rates of cuts, blocks, rejections, cancellations and similar events.

    Use ``load_calibrated_settings`` to pass them to the synthesis jobs, so load-test data matches the source's rates.
    """
    source = pin_source(spark, source)
    tables = read_tables(
        spark,
        source,
        ["dim_product", "shipments", "historical", "allocation", "inbound_schedule"],
    )
    rates = measure_rates(tables, read_ratings(spark, source))
    return write_table(
        rates,
        resolve_output_folder(spark, source, output_dir, RATES_TABLE),
        RATES_TABLE,
    )


def load_calibrated_settings(
    spark: SparkSession, rates_dir: PathLike, settings: Settings = DEFAULT_SETTINGS
) -> Settings:
    """Return synthesis settings updated with the rates that ``calibrate_synthesis_rates`` wrote to ``rates_dir``."""
    return calibrate_settings(
        spark.read.parquet(resolve_table_path(spark, rates_dir, RATES_TABLE)), settings
    )
