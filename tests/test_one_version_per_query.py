"""Each query reads all tables from a single dataset version, even when new versions are committed concurrently."""

from itertools import count
from pathlib import Path

import pytest

from orderlens.entry_points import discover_entry_points
from orderlens.sources import tables
from orderlens.sources.manifests import Snapshot
from tests.support import thorough

QUERIES = {
    name: query
    for name, query in discover_entry_points().items()
    if ".plans." in query.__module__
}
JOBS = [
    name
    for name, query in QUERIES.items()
    if ".jobs." in query.__module__ and name != "build_atp_snapshot"
]


@pytest.mark.parametrize("name", [*sorted(QUERIES.keys() - JOBS), *thorough(*JOBS)])
def test_query_reads_all_tables_from_single_version(
    spark, tiny, tmp_path, monkeypatch, name
):
    version_counter = count(1)
    versions_read = set()
    original_snapshot = tables.snapshot
    original_scan = tables._scan

    def fake_snapshot(session, folder):
        """Simulate a concurrent job recommitting the same tables before every snapshot lookup."""
        if folder != tiny:
            return original_snapshot(session, folder)
        version_dir = tmp_path / f"version-{next(version_counter)}"
        version_dir.symlink_to(tiny)
        return Snapshot(str(version_dir))

    def spy_scan(session, path, *options):
        if Path(path).is_relative_to(tmp_path):
            versions_read.add(Path(path).parent.name)
        return original_scan(session, path, *options)

    monkeypatch.setattr(tables, "snapshot", fake_snapshot)
    monkeypatch.setattr(tables, "_scan", spy_scan)
    QUERIES[name](spark, tiny)
    assert len(versions_read) == 1
