"""Write and read CSV exports that round-trip losslessly.

The dialect is RFC 4180 in UTF-8 with LF line endings. A null is an empty field and an empty string is a pair of quotes.
Plain CSV is ten times the size of Parquet, so the files are compressed unless the caller passes ``"none"``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, StructType

from orderlens.sources.folders import PathLike, join

_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Multiline CSV files cannot be split across tasks, so keep them small.
ROWS_PER_FILE = 500_000

CSV_COMPRESSION = "gzip"


def csv_path(folder: PathLike, name: str) -> str:
    return join(folder, f"{name}.csv")


def flat_columns(table: DataFrame) -> list[str]:
    """Return the columns that CSV supports, excluding arrays, maps and structs."""
    return [
        field.name for field in table.schema if isinstance(field.dataType, AtomicType)
    ]


def write_csv(
    table: DataFrame, folder: PathLike, name: str, compression: str = CSV_COMPRESSION
) -> DataFrame:
    """Overwrite the CSV export of a table's flat columns and return a DataFrame that reads it back."""
    flat_df = table.drop(*set(table.columns).difference(flat_columns(table)))
    writer = flat_df.write.options(
        maxRecordsPerFile=ROWS_PER_FILE, compression=compression, **_DIALECT
    )
    writer.csv(csv_path(folder, name), mode="overwrite")
    return read_csv(table.sparkSession, folder, name, flat_df.schema)


def read_csv(
    spark: SparkSession, folder: PathLike, name: str, schema: StructType
) -> DataFrame:
    """Read a CSV export with an explicit schema, since inference would strip leading zeros from codes."""
    # By default the reader also parses quoted empty strings as null. A unique null sentinel prevents that.
    options = {
        "multiLine": True,
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
        **_DIALECT,
    }
    return spark.read.schema(schema).options(**options).csv(csv_path(folder, name))
