"""Read and write the tables of a saved model."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.folders import PathLike
from orderlens.sources.tables import resolve_table_path, write_table

# Effects are smoothed with a pseudo-count of this many average lines, which limits the influence of rare materials.
PRIOR_LINES = 20


class ModelTable(NamedTuple):
    """One table of a model, with its declared schema."""

    name: str
    schema: str

    def write(self, df: DataFrame, model_dir: PathLike) -> DataFrame:
        return write_table(df, model_dir, self.name)

    def read(self, spark: SparkSession, model_dir: PathLike) -> DataFrame:
        return spark.read.schema(self.schema).parquet(
            resolve_table_path(spark, model_dir, self.name)
        )
