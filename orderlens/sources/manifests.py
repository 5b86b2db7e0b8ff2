"""Atomic multi-table commits using versioned manifests.

A job writes its tables to a new staging subfolder, then commits them by writing a small manifest that maps each
table to its subfolder. The highest-numbered manifest defines the current dataset. A failure at any point therefore
leaves the previous version intact, and readers of a snapshot are isolated from later commits.

    _manifests/000001.json
    _manifests/000002.json      {"historical": "tables-9b1f...", "shipments": "tables-9b1f...", ...}
    tables-40c2.../historical.parquet
    tables-9b1f.../historical.parquet
"""

import json
import re
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from orderlens.sources.folders import Folder, PathLike, join

SUFFIX = ".parquet"

_MANIFESTS = "_manifests"
_DRAFT_PREFIX = "tables-"

_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class Snapshot:
    """A source pinned to one ``version`` of a folder's tables, unaffected by later commits.

    Version 0 represents a folder without manifests, whose tables are stored at its top level.
    """

    folder: str
    version: int = 0
    subfolders: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        if not self.version:
            return join(self.folder, name + SUFFIX)
        if name not in self.subfolders:
            raise FileNotFoundError(
                f"found no table {name} in version {self.version} of {self.folder}"
            )
        return join(self.folder, self.subfolders[name], name + SUFFIX)

    def names(self, spark: SparkSession) -> list[str]:
        if self.version:
            return sorted(self.subfolders)
        return [
            name.removesuffix(SUFFIX)
            for name in Folder(spark, self.folder).names("*" + SUFFIX)
        ]


def _manifest_name(version: int) -> str:
    return f"{version:06}.json"


def list_versions(spark: SparkSession, folder: PathLike) -> list[int]:
    """List the committed versions of a folder, oldest first."""
    names = Folder(spark, join(folder, _MANIFESTS)).names()
    return sorted(
        int(name.removesuffix(".json"))
        for name in names
        if re.fullmatch(r"\d+\.json", name)
    )


def snapshot(
    spark: SparkSession, folder: PathLike, version: int | None = None
) -> Snapshot:
    """Load the snapshot for a committed version, defaulting to the latest."""
    versions = list_versions(spark, folder)
    if version is None and not versions:
        return Snapshot(join(folder))
    version = versions[-1] if version is None else version
    if version not in versions:
        raise FileNotFoundError(f"found no version {version} in {folder}")
    manifest = Folder(spark, join(folder, _MANIFESTS)).read_text(
        _manifest_name(version)
    )
    return Snapshot(join(folder), version, json.loads(manifest))


@contextmanager
def new_version(
    spark: SparkSession, folder: PathLike, keep_others: bool = False
) -> Iterator[str]:
    """Yield a staging folder and, on exit, atomically commit its tables as the next version of ``folder``.

    With ``keep_others``, tables not written in the block are carried over from the previous version. If the block
    raises, nothing is committed and the staging folder is deleted.
    """
    subfolder = _DRAFT_PREFIX + uuid.uuid4().hex
    staging_path = join(folder, subfolder)
    try:
        yield staging_path
    except BaseException:
        Folder(spark, staging_path).remove()
        raise
    new_entries = dict.fromkeys(Snapshot(staging_path).names(spark), subfolder)
    with _COMMIT_LOCK:
        latest = snapshot(spark, folder)
        manifest = json.dumps(
            {**latest.subfolders, **new_entries} if keep_others else new_entries,
            indent=1,
        )
        Folder(spark, join(folder, _MANIFESTS)).add_text(
            _manifest_name(latest.version + 1), manifest
        )


def list_superseded_folders(
    spark: SparkSession, folder: PathLike, keep: int = 2
) -> list[str]:
    """List subfolders not referenced by the latest ``keep`` versions. Only delete them while no job is writing."""
    if keep < 1:
        raise ValueError("the newest version must be kept")
    retained_versions = (
        snapshot(spark, folder, version)
        for version in list_versions(spark, folder)[-keep:]
    )
    referenced = {
        subfolder
        for version in retained_versions
        for subfolder in version.subfolders.values()
    }
    return [
        join(folder, name)
        for name in Folder(spark, folder).names(_DRAFT_PREFIX + "*")
        if name not in referenced
    ]
