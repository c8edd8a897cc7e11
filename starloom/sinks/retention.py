"""Find and delete unreferenced data left in a target by appends, refreshes and aborted loads."""

from dataclasses import replace

from starloom.catalog import Catalog
from starloom.sinks.catalogs import open_catalog
from starloom.sinks.target import StoredTable, Target
from starloom.spec import CatalogSpec
from starloom.storage import Folder


def find_unused_paths(target: Target) -> list[str]:
    """List the segments and withdrawn files that the current release does not read, relative to the target root.

    Earlier releases or an in-progress load may still need them.
    """
    tables = target.current().tables.values()
    active_segments = {
        f"{table.folder}/segment={segment}"
        for table in tables
        for segment in table.segments
    }
    all_segments = (
        f"{folder}/{name}"
        for folder in Folder(target.spark, target.root).names()
        if not folder.startswith("_")
        for name in Folder(target.spark, f"{target.root}/{folder}").names()
        if name.startswith("segment=")
    )
    withdrawn_files = (
        f"{table.folder}/segment={segment}/{name}"
        for table in tables
        for segment in table.segments
        for name in table.withdrawn.get(segment, ())
    )
    return sorted(
        {*all_segments} - active_segments
        | {*filter(Folder(target.spark, target.root).exists, withdrawn_files)}
    )


def purge(target: Target) -> list[str]:
    """Delete unused data written by this ``target`` instance and return the deleted paths.

    The current release and any in-progress load are unaffected; earlier releases become unreadable.
    Data from other runs is never deleted here. `find_unused_paths` lists it for storage-level retention policies.
    """
    current_release_number = target.current().number
    root = Folder(target.spark, target.root)
    finished_segments = {
        segment
        for segment, release_number in target.written.items()
        if release_number <= current_release_number
    }
    paths_to_delete = [
        path
        for path in find_unused_paths(target)
        if "/".join(path.split("/")[:2]) in finished_segments
    ]
    for path in paths_to_delete:
        root.delete(path)
    return paths_to_delete


def read_all_segments(target: Target, spec: CatalogSpec) -> Catalog:
    """Load a catalog from every file in the target's catalog table directories, whether published or not."""

    def with_all_segments(table: StoredTable) -> StoredTable:
        names = Folder(target.spark, f"{target.root}/{table.folder}").names()
        return replace(
            table,
            segments={name.removeprefix("segment="): 0 for name in names},
            withdrawn={},
        )

    release = target.current()
    return open_catalog(
        replace(
            release,
            tables={
                name: with_all_segments(table) for name, table in release.tables.items()
            },
        ),
        spec,
    )
