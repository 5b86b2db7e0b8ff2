"""Side tables that every task can scan in full, any number of times, while processing its own partition."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from orderlens.sources.folders import Folder, join
from orderlens.sources.workspace import new_folder

RowReader = Callable[[], Iterator[pa.StructScalar]]


def in_memory_reader(df: DataFrame) -> RowReader:
    """Collect ``df`` and return a reader that holds the rows in its closure. Use only for small tables."""
    table = df.toArrow()
    return lambda: iter(table.to_struct_array())


def file_backed_reader(df: DataFrame) -> RowReader:
    """Return a reader that loads one row at a time, for tables with a few large rows.

    Each row is written to its own file in the shared folder, and every executor downloads the files to local disk
    once. Replacement executors download them too, so the files must exist for the lifetime of the application.
    """
    spark = df.sparkSession
    folder = new_folder(spark, "side-table")
    df.write.option("maxRecordsPerFile", 1).parquet(folder, compression="snappy")
    file_names = Folder(spark, folder).names("part-*.parquet")
    for file_name in file_names:
        spark.sparkContext.addFile(join(folder, file_name))

    def read_rows() -> Iterator[pa.StructScalar]:
        for file_name in file_names:
            with pq.ParquetFile(SparkFiles.get(file_name)) as file:
                for batch in file.iter_batches(use_threads=False):
                    yield from batch.to_struct_array()

    return read_rows
