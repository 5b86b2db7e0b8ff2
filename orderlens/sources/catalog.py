"""Publish tables and their descriptions to the Spark catalog as numbered releases.

Release 2 of the schema ``sales`` is a separate schema, ``sales_release_2``, whose tables are immutable. ``sales``
exposes them through views, and its ``current_release`` property identifies the live release. Publishing a new
release takes these steps, and can be interrupted at any of them:

1. Write all files to a new folder.
2. Register the release's tables, then seal the release with a digest of their contents.
3. Repoint each view to its new table with a single ``ALTER VIEW``. Spark would execute ``CREATE OR REPLACE`` by
   dropping the view first.
4. Update ``current_release``, which commits the release.

Every view therefore always serves a complete table. During step 3 some serve the old release and some the new, so
readers that need cross-table consistency should use ``read_release_tables`` or query a release schema directly. Only
one job at a time may publish to a schema.

A history table marked for monthly partitioning is registered as ``historical_by_month`` in its release schema.
``historical`` there is a view of it without the month column, so every published table keeps its original columns.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import AbstractContextManager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from orderlens.functions.digests import fingerprint, quoted
from orderlens.session import run_concurrently
from orderlens.sources.folders import Folder, PathLike, join
from orderlens.sources.layouts import describe_column, describe_table
from orderlens.sources.months import MONTH, MonthPartitionedTables
from orderlens.sources.tables import create_small_df

BY_MONTH_SUFFIX = "_by_month"

# Property keys of a published schema, then of a release schema. _FINGERPRINT is a prefix for a table name.
_CURRENT = "current_release"
_LAST = "last_release"
_DIGEST = "content_digest"
_REPLACED = "replaced_release"
_FINGERPRINT = "fingerprint_of_"

_RELEASE_LOG_SCHEMA = "release int, replaced_release int, is_live boolean, table_name string, row_count bigint, rows_changed boolean"


class CorruptReleaseError(RuntimeError):
    """Raised when a release's data no longer matches the fingerprints recorded when it was sealed."""


class _WrittenTable(NamedTuple):
    """Metadata needed to register a fully written table in the catalog."""

    path: str
    file_format: str
    schema: StructType
    description: str
    fingerprint: str
    by_month: bool

    @property
    def contents(self) -> list:
        return [
            self.file_format,
            self.schema.json(),
            self.description,
            self.fingerprint,
        ]


def qualified_name(namespace: str, *table: str) -> str:
    """Return the quoted SQL identifier for ``schema`` or ``catalog.schema``, optionally followed by a table name."""
    return ".".join(map(quoted, (*namespace.split("."), *table)))


def release_schema(namespace: str, release: int) -> str:
    return f"{namespace}_release_{release}"


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    tables = spark.sql(f"SHOW TABLES IN {qualified_name(namespace)}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def _list_release_tables(
    spark: SparkSession, schema: str
) -> tuple[list[str], list[str]]:
    """Return a release's published table names, and the subset that are views of month-partitioned tables."""
    all_names = list_tables(spark, schema)
    names = [name for name in all_names if not name.endswith(BY_MONTH_SUFFIX)]
    return names, [name for name in names if name + BY_MONTH_SUFFIX in all_names]


def _fingerprint_column(df: DataFrame) -> Column:
    unhashable_columns = [
        column for column, dtype in df.dtypes if re.search(r"\b(map|variant)\b", dtype)
    ]
    return fingerprint(df.columns, unhashable_columns).alias("rows")


def _get_properties(spark: SparkSession, namespace: str) -> dict[str, str]:
    if not spark.catalog.databaseExists(qualified_name(namespace)):
        return {}
    schema_info = dict(
        spark.sql(f"DESCRIBE SCHEMA EXTENDED {qualified_name(namespace)}").collect()
    )
    return dict(re.findall(r"\((\w+),([\w/-]+)\)", schema_info["Properties"]))


def _set_properties(
    spark: SparkSession, namespace: str, properties: dict[str, object]
) -> None:
    assignments = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    spark.sql(
        f"ALTER SCHEMA {qualified_name(namespace)} SET PROPERTIES ({assignments})"
    )


def current_release(spark: SparkSession, namespace: str) -> int:
    """Return the live release number, or 0 if none has been committed."""
    return int(_get_properties(spark, namespace).get(_CURRENT, 0))


def last_release(spark: SparkSession, namespace: str) -> int:
    """Return the highest release number ever committed, which exceeds the live one after a rollback."""
    return int(_get_properties(spark, namespace).get(_LAST, 0))


def replaced_release(spark: SparkSession, namespace: str, release: int) -> int:
    """Return the release this one first replaced, or 0 if none. After a rollback it can be below ``release - 1``."""
    return int(
        _get_properties(spark, release_schema(namespace, release)).get(
            _REPLACED, release - 1
        )
    )


def get_served_release(spark: SparkSession, namespace: str, name: str) -> int | None:
    """Return the release that ``name`` currently points to, or None if it is not a view of a release table."""
    ((metadata_json,),) = spark.sql(
        f"DESCRIBE TABLE EXTENDED {qualified_name(namespace, name)} AS JSON"
    ).collect()
    match = re.search(
        r"_release_(\d+)`\.`\w+`$", json.loads(metadata_json).get("view_text", "")
    )
    return int(match[1]) if match else None


class ReleaseDraft(AbstractContextManager):
    """Stages a release's files in a new folder under ``location`` so they can be validated before publishing.

    On exit from the ``with`` block, the folder is deleted unless the catalog may reference it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: PathLike,
        *,
        file_format: str = "parquet",
        table_text: Callable[[str], str] = describe_table,
        column_text: Callable[[str, str], str] = describe_column,
    ):
        self._spark = spark
        self._folder = join(location, f"release-{uuid.uuid4().hex}")
        self._format = file_format
        self._table_text = table_text
        self._column_text = column_text
        self._written: dict[str, _WrittenTable] = {}
        self._is_registered = False

    def __exit__(self, *_: object) -> None:
        if not self._is_registered:
            Folder(self._spark, self._folder).remove()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write and fingerprint a table in one pass, then read it back. Tables may be written concurrently."""
        if name.endswith(BY_MONTH_SUFFIX):
            raise ValueError(
                f"names that end in {BY_MONTH_SUFFIX}, like {name}, are kept for partitioned tables"
            )
        path = join(self._folder, f"{name}.{self._format}")
        observation = Observation()
        data_df = df.drop(MONTH)
        by_month = MONTH in df.columns
        df.observe(observation, _fingerprint_column(data_df)).write.save(
            path, self._format, partitionBy=MONTH if by_month else None
        )
        commented_schema = StructType()
        for field in data_df.schema:
            commented_schema.add(
                field.name,
                field.dataType,
                metadata={"comment": self._column_text(name, field.name)},
            )
        description = self._table_text(name)
        self._written[name] = _WrittenTable(
            path,
            self._format,
            commented_schema,
            description,
            observation.get["rows"],
            by_month,
        )
        return self._spark.read.load(path, self._format, data_df.schema).drop(MONTH)

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        run_concurrently(
            self._spark,
            {name: partial(self.write, df, name) for name, df in tables.items()},
        )

    def publish(self, namespace: str) -> int:
        """Publish the staged tables as the next release of ``namespace`` and return the release number.

        An interrupted run does not consume a number, so a retry completes the same release. No release is created if
        the rows, columns and descriptions match the live one. Release files are never modified or deleted.
        """
        spark = self._spark
        contents = json.dumps(
            {name: table.contents for name, table in self._written.items()},
            sort_keys=True,
        )
        digest = hashlib.sha256(contents.encode()).hexdigest()
        live_release = current_release(spark, namespace)
        next_release = last_release(spark, namespace) + 1
        release_by_digest = {
            _get_properties(spark, release_schema(namespace, release)).get(
                _DIGEST
            ): release
            for release in (next_release, live_release)
        }
        if digest not in release_by_digest:
            if live_release and spark.catalog.databaseExists(
                qualified_name(release_schema(namespace, next_release))
            ):
                # An interrupted run with different data may have pointed views at the tables about to be replaced.
                _repoint_views(spark, namespace, live_release)
            self._is_registered = True
            _register_tables(
                spark,
                release_schema(namespace, next_release),
                self._written,
                {_DIGEST: digest, _REPLACED: live_release},
            )
        elif release_by_digest[digest] == next_release:
            # There may have been a rollback since the interrupted run sealed this release.
            _set_properties(
                spark,
                release_schema(namespace, next_release),
                {_REPLACED: live_release},
            )
        return _activate_release(
            spark, namespace, release_by_digest.get(digest, next_release)
        )


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    namespace: str,
    location: PathLike,
    **options: object,
) -> int:
    """Stage the tables in a ``ReleaseDraft`` with the given ``options``, publish it, and return the release number."""
    with ReleaseDraft(spark, location, **options) as draft:
        draft.write_all(tables)
        return draft.publish(namespace)


def roll_back(
    spark: SparkSession, namespace: str, release: int, compare_values: bool = False
) -> None:
    """Reactivate a committed release. Other releases stay readable, and their numbers are not reused.

    Old files may have been expired or modified. If ``find_corrupt_tables`` reports any tables, raise without changes.
    """
    if corrupt_tables := find_corrupt_tables(spark, namespace, release, compare_values):
        raise CorruptReleaseError(
            f"release {release} of {namespace} has lost or changed rows in {', '.join(corrupt_tables)}"
        )
    _activate_release(spark, namespace, release)


def _get_committed_fingerprints(
    spark: SparkSession, namespace: str, release: int
) -> dict[str, str]:
    schema = release_schema(namespace, release)
    properties, (names, _) = _get_properties(spark, schema), _list_release_tables(
        spark, schema
    )
    return {
        name: properties[_FINGERPRINT + name]
        for name in names
        if _FINGERPRINT + name in properties
    }


def _parse_row_count(table_fingerprint: str) -> int:
    return int(table_fingerprint.partition("/")[0])


def find_corrupt_tables(
    spark: SparkSession, namespace: str, release: int, compare_values: bool = False
) -> list[str]:
    """Return the tables whose row counts differ from those recorded when the release was sealed.

    Counting reads no columns. With ``compare_values``, a full scan also detects modified values.
    """
    schema = release_schema(namespace, _require_committed(spark, namespace, release))
    for name in list_tables(spark, schema):
        spark.catalog.refreshTable(qualified_name(schema, name))

    def is_intact(name: str, expected_fingerprint: str) -> bool:
        df = spark.table(qualified_name(schema, name))
        if compare_values:
            return df.agg(_fingerprint_column(df)).first()[0] == expected_fingerprint
        return df.count() == _parse_row_count(expected_fingerprint)

    fingerprints = _get_committed_fingerprints(spark, namespace, release)
    intact_by_table = run_concurrently(
        spark,
        {
            name: partial(is_intact, name, expected)
            for name, expected in fingerprints.items()
        },
    )
    return [name for name in fingerprints if not intact_by_table[name]]


def get_release_log(spark: SparkSession, namespace: str) -> DataFrame:
    """Return one row per table per committed release, to help choose a release to pin or roll back to.

    Only catalog metadata is read. ``rows_changed`` indicates whether the table's rows differ from those in
    ``replaced_release``, which is null for the first release.
    """
    live_release = current_release(spark, namespace)
    releases = range(1, last_release(spark, namespace) + 1)
    fingerprints_by_release = {
        release: _get_committed_fingerprints(spark, namespace, release)
        for release in releases
    }
    entries = []
    for release, fingerprints in fingerprints_by_release.items():
        previous_release = replaced_release(spark, namespace, release) or None
        for name, table_fingerprint in fingerprints.items():
            rows_changed = table_fingerprint != fingerprints_by_release.get(
                previous_release, {}
            ).get(name)
            entries.append(
                (
                    release,
                    previous_release,
                    release == live_release,
                    name,
                    _parse_row_count(table_fingerprint),
                    rows_changed,
                )
            )
    return create_small_df(spark, entries, _RELEASE_LOG_SCHEMA)


def _require_committed(spark: SparkSession, namespace: str, release: int) -> int:
    if not 1 <= release <= last_release(spark, namespace):
        raise LookupError(f"{namespace} has no release {release}")
    return release


def _register_tables(
    spark: SparkSession,
    schema: str,
    written_tables: dict[str, _WrittenTable],
    properties: dict[str, object],
) -> None:
    """Register an uncommitted release's tables. Stale entries from an interrupted run are dropped; their files remain."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualified_name(schema)}")
    _, views = _list_release_tables(spark, schema)
    stale_entries = {
        qualified_name(schema, name): name in views
        for name in list_tables(spark, schema)
    }
    for stale_name, is_view in stale_entries.items():
        if spark.catalog.getTable(stale_name).tableType != (
            "VIEW" if is_view else "EXTERNAL"
        ):
            raise ValueError(
                f"the schema {schema} holds tables that belong to no release"
            )
    _set_properties(spark, schema, {_DIGEST: "unsealed"})
    for stale_name, is_view in stale_entries.items():
        spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {stale_name}")
    for name, table in sorted(written_tables.items()):
        if table.by_month:
            _register_month_partitions(spark, schema, name, table)
        else:
            target = qualified_name(schema, name)
            spark.catalog.createTable(
                target, table.path, table.file_format, table.schema, table.description
            )
    fingerprints = {
        _FINGERPRINT + name.lower(): table.fingerprint
        for name, table in written_tables.items()
    }
    _set_properties(spark, schema, fingerprints | properties)


def _register_month_partitions(
    spark: SparkSession, schema: str, name: str, table: _WrittenTable
) -> None:
    """Register a table's month partitions for partition pruning, and create a view without the partition column."""
    partitioned_table = qualified_name(schema, name + BY_MONTH_SUFFIX)
    view = qualified_name(schema, name)
    column_defs = []
    sql_params = {"path": table.path, "description": table.description}
    for index, field in enumerate(table.schema):
        column_defs.append(
            f"{StructType().add(field.name, field.dataType).toDDL()} COMMENT :column_{index}"
        )
        sql_params[f"column_{index}"] = field.metadata["comment"]
    storage_clause = (
        f"USING {table.file_format} PARTITIONED BY ({MONTH} INT) LOCATION :path"
    )
    spark.sql(
        f"CREATE TABLE {partitioned_table} ({', '.join(column_defs)}) {storage_clause} COMMENT :description",
        sql_params,
    )
    spark.sql(f"ALTER TABLE {partitioned_table} RECOVER PARTITIONS")
    spark.sql(
        f"CREATE VIEW {view} AS SELECT * EXCEPT ({MONTH}) FROM {partitioned_table}"
    )
    _set_view_comment(spark, view, table.description)


def _set_view_comment(spark: SparkSession, view: str, description: str) -> None:
    spark.sql(
        f"ALTER VIEW {view} SET TBLPROPERTIES ('comment' = :description)",
        {"description": description},
    )


def _activate_release(spark: SparkSession, namespace: str, release: int) -> int:
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {qualified_name(namespace)}")
    _repoint_views(spark, namespace, release)
    _set_properties(
        spark,
        namespace,
        {_CURRENT: release, _LAST: max(release, last_release(spark, namespace))},
    )
    return release


def _repoint_views(spark: SparkSession, namespace: str, release: int) -> None:
    """Create or repoint a view for each table in a release, carrying over the table's descriptions."""
    schema = release_schema(namespace, release)
    existing_names = list_tables(spark, namespace)
    names, _ = _list_release_tables(spark, schema)
    for name in names:
        view = qualified_name(namespace, name)
        table = qualified_name(schema, name)
        definition = f"VIEW {view} AS SELECT * FROM {table}"
        if name not in existing_names:
            spark.sql(f"CREATE {definition}")
        elif spark.catalog.getTable(view).tableType == "VIEW":
            spark.sql(f"ALTER {definition}")
        else:
            _replace_table_with_view(
                spark,
                namespace,
                name,
                definition,
                kept_as=f"{name}_before_release_{release}",
            )
        _set_view_comment(spark, view, spark.catalog.getTable(table).description or "")


def _replace_table_with_view(
    spark: SparkSession, namespace: str, name: str, definition: str, kept_as: str
) -> None:
    """Replace a table that predates the first release with a view, renaming the table to ``kept_as`` as a backup.

    This one-time swap is not atomic, so the name is briefly missing. If view creation fails, the table is restored.
    """
    spark.sql(
        f"ALTER TABLE {qualified_name(namespace, name)} RENAME TO {quoted(kept_as)}"
    )
    try:
        spark.sql(f"CREATE {definition}")
    except BaseException:
        spark.sql(
            f"ALTER TABLE {qualified_name(namespace, kept_as)} RENAME TO {quoted(name)}"
        )
        raise


def get_documentation_coverage(
    spark: SparkSession, namespace: str, name: str
) -> tuple[int, int, bool]:
    """Return a catalog table's column count, its commented column count, and whether it has a description."""
    target = qualified_name(namespace, name)
    comments = [field.metadata.get("comment") for field in spark.table(target).schema]
    return (
        len(comments),
        sum(map(bool, comments)),
        bool(spark.catalog.getTable(target).description),
    )


def read_current_tables(
    spark: SparkSession, namespace: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Read the named tables and views in a schema as currently defined, by default all of them."""
    return {
        name: spark.table(qualified_name(namespace, name))
        for name in names or list_tables(spark, namespace)
    }


def read_release_tables(
    spark: SparkSession,
    namespace: str,
    names: Iterable[str] | None = None,
    release: int | None = None,
) -> dict[str, DataFrame]:
    """Read the tables of one release, by default the live one, as a snapshot unaffected by later releases.

    Date-range queries scan only the matching month partitions. A schema without releases is read directly.
    """
    release = (
        current_release(spark, namespace)
        if release is None
        else _require_committed(spark, namespace, release)
    )
    if not release:
        return read_current_tables(spark, namespace, names)
    schema = release_schema(namespace, release)
    all_names, views = _list_release_tables(spark, schema)
    tables = read_current_tables(spark, schema, names or all_names)
    partitioned_tables = {
        name: spark.table(qualified_name(schema, name + BY_MONTH_SUFFIX))
        for name in views
        if name in tables
    }
    return MonthPartitionedTables(tables, partitioned_tables)
