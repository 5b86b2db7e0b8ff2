"""Read a stored table as a streaming file source."""

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.folders import Folder, PathLike, join
from orderlens.sources.layouts import LAYOUTS
from orderlens.sources.tables import pin_source, table_names

# Cap the files per micro-batch to limit the work lost if a failure occurs while processing a backlog.
FILES_PER_BATCH = 10_000

# By default Spark skips new files dated over a week before the latest one, which would miss a restored backfill.
_MAX_FILE_AGE = "36500d"


def _require_same_source(
    spark: SparkSession, output_dir: PathLike, name: str, subfolder: str
) -> None:
    checkpoint_folder = Folder(spark, join(output_dir, "checkpoints", "sources"))
    if not checkpoint_folder.holds(name):
        checkpoint_folder.add_text(name, subfolder)
    elif checkpoint_folder.read_text(name) != subfolder:
        raise ValueError(
            f"{name} was replaced since the stream into {output_dir} began; choose a new output folder"
        )


def read_stream(
    spark: SparkSession,
    data_dir: PathLike,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
    output_dir: PathLike | None = None,
) -> DataFrame:
    """Stream a table's existing and future files from all month partitions, using its declared schema.

    In a folder with manifests, the latest version is read. A version that replaces the table rewrites all rows to
    new files, which a resumed stream would double-count. If the stream's ``output_dir`` is given, this raises instead.
    """
    source = pin_source(spark, data_dir)
    if name not in table_names(spark, source):
        raise FileNotFoundError(f"found no table {name} in {source.folder}")
    if output_dir is not None:
        _require_same_source(spark, output_dir, name, source.subfolders.get(name, ""))
    reader = spark.readStream.schema(LAYOUTS[name].schema)
    reader = reader.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
        recursiveFileLookup=True,
    )
    parent_dir, _, basename = source.path(name).rpartition("/")
    # A plain path would have to be a directory. A glob pattern also matches a single-file table.
    return reader.parquet(join(parent_dir, "{" + basename + "}"))
