"""Tables derived from the delivery history: a copy merged with the order feed, and a stratified sample."""

from collections.abc import Iterable
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from orderlens.defaults import SEED
from orderlens.functions.draws import RandomColumns
from orderlens.operators import amendments
from orderlens.operators.lead_times import LANE_KEY
from orderlens.operators.sampling import Quota, stratified_sample
from orderlens.sources.folders import PathLike, join
from orderlens.sources.incremental import RESERVED_COLUMNS, KeyedTable
from orderlens.sources.tables import (
    Source,
    resolve_output_folder,
    pin_source,
    read_table,
    read_whole_tables,
    write_table,
)


def merged_history(
    spark: SparkSession, folder: PathLike, extra_fields: Iterable[StructField] = ()
) -> KeyedTable:
    """Return the table that ``merge_order_updates`` maintains in ``folder``, adding ``extra_fields`` to its schema."""
    path = join(folder, "merged_history")
    base_schema = amendments.MERGED_HISTORY.schema
    fields = {}
    for field in (
        *base_schema,
        *KeyedTable(spark, path, base_schema, ["line_id"]).stored_fields(),
        *extra_fields,
    ):
        fields.setdefault(field.name.lower(), field)
    return KeyedTable(
        spark, path, StructType(list(fields.values())).toNullable(), ["line_id"]
    )


def merge_order_updates(
    spark: SparkSession, source: Source, output_dir: PathLike | None = None
) -> DataFrame:
    """Upsert the order feed into a stored copy of the history, updating amended lines and inserting new ones.

    The first run loads the full history. Later runs on the same ``output_dir`` write only new history lines and lines
    with a higher revision in the feed, so replaying the same or an older feed is a no-op.

    All history columns are preserved; the reserved names ``batch`` and ``removed`` are prefixed with ``source_``.
    Columns added to the history later are null for previously copied lines.
    """
    source = pin_source(spark, source)
    (history,) = read_whole_tables(spark, source, ["historical"]).values()
    history = history.withColumnsRenamed(
        {name: f"source_{name}" for name in RESERVED_COLUMNS}
    )
    feed = read_table(spark, source, "order_feed")
    target = merged_history(
        spark,
        resolve_output_folder(spark, source, output_dir, "merged_history"),
        history.schema,
    )
    stored = target.read()
    if target.last_batch() is None:
        target.upsert(amendments.init_merged_history(history, stored.schema), 0)
    elif (late_arriving_ids := amendments.find_late_arriving_ids(stored, history)).size:
        target.upsert(
            amendments.build_late_arriving_upserts(stored, history, late_arriving_ids),
            target.last_batch() + 1,
        )
    stored = target.read()
    if (amended_ids := amendments.find_amended_ids(stored, feed)).size:
        target.upsert(
            amendments.build_amendment_upserts(stored, feed, amended_ids),
            target.last_batch() + 1,
        )
    return target.read().select(
        "line_id",
        "origin",
        "revision",
        "material",
        "plnt_cd",
        "cancelled_fl",
        "ordr_qty",
        "delv_qty",
        "cut_qty",
    )


def lane_stratified_sample(
    spark: SparkSession,
    source: Source,
    output_dir: PathLike | None = None,
    *,
    one_in: int = 15,
    seed: int = SEED,
) -> DataFrame:
    """Write a stratified sample of ``historical`` with exactly one in ``one_in`` lines per lane.

    Sample sizes are rounded up so no lane is dropped. ``weight`` is the number of lines each sampled row represents.
    """
    quota = Quota(Fraction(1, one_in), round_up=True)
    sort_key = RandomColumns(seed, "lane_sample", "line_id").ticket("pick")
    (history,) = read_whole_tables(spark, source, ["historical"]).values()
    sample = stratified_sample(history, LANE_KEY, quota, sort_key, "line_id")
    stored = write_table(
        sample,
        resolve_output_folder(spark, source, output_dir, "lane_sample"),
        "historical",
    )
    return stored.select("line_id", *LANE_KEY, "weight")
