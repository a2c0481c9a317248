"""Versioned Parquet tables with staged writes and atomic commits.

Overwriting Parquet in place exposes partial writes to readers and loses the old data if the job fails. Instead,
each write goes to a new directory, and a small JSON manifest lists the directories or files in each table::

    orders/write_id=w3f2a/partition_name=y2025/part-00000.parquet
    _commits/0000000002.json

A commit can publish several tables atomically. Files are never modified or deleted, so a job that fails before
committing has no visible effect and is safe to rerun. A store supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallydock.operators.joins import semi_join, anti_join
from tallydock.runtime import new_scratch_path
from tallydock.schema import PARTITION
from tallydock.sources import catalog
from tallydock.sources.files import Folder

log = logging.getLogger(__name__)

WRITE_ID = "write_id"
COMMITS_DIR = "_commits"


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's data paths, along with the metadata (``notes``) committed with them."""

    name: str
    schema: StructType
    paths: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def fingerprint(self) -> str:
        """A hash of this version's paths, which changes whenever a path is added or removed."""
        return hashlib.sha256("\n".join(sorted(self.paths)).encode()).hexdigest()

    def noting(self, **notes: Any) -> TableVersion:
        """Return a copy with ``notes`` merged into its metadata."""
        return replace(self, notes={**self.notes, **notes})

    def plus(self, other: TableVersion) -> TableVersion:
        """Return a copy with the paths and metadata of ``other`` added."""
        return replace(self, paths=self.paths + other.paths).noting(**other.notes)

    def minus(self, other: TableVersion) -> TableVersion:
        """Return a copy without the paths in ``other``."""
        return self.only(set(self.paths) - set(other.paths))

    def only(self, paths: Iterable[str]) -> TableVersion:
        """Return a copy filtered to the given paths."""
        selected_paths = set(paths)
        return replace(
            self, paths=tuple(path for path in self.paths if path in selected_paths)
        )

    def in_partitions(self, names: Iterable[str]) -> TableVersion:
        """Return a copy filtered to the given partitions."""
        partition_dirs = {f"{PARTITION}={name}" for name in names}
        return self.only(
            path for path in self.paths if partition_dirs.intersection(path.split("/"))
        )


class TableStore:
    """Versioned tables under a root directory. An instance sees the snapshot it opened, plus its own commits."""

    def __init__(
        self, spark: SparkSession, root: str, commits_dir: str = COMMITS_DIR
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, str(root))
        self.root = self._folder.path
        self._journal = commits_dir
        self._sequence = 0
        self._tables: dict[str, TableVersion] = {}
        if commits := self._folder.names(commits_dir):
            self._sequence = int(commits[-1].removesuffix(".json"))
            for name, entry in self._folder.read_json(
                f"{commits_dir}/{commits[-1]}"
            ).items():
                schema = StructType.fromJson(entry["schema"])
                self._tables[name] = TableVersion(
                    name, schema, tuple(entry["paths"]), entry["notes"]
                )

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def versions(self) -> list[TableVersion]:
        return list(self._tables.values())

    def version(self, name: str) -> TableVersion:
        """Return the published version of a table."""
        if name not in self:
            raise LookupError(f"No table {name} has been published in {self.root}")
        return self._tables[name]

    def draft(self, label: str) -> TableStore:
        """Open a draft store on the same files. Its commits are durable but not visible to this store's readers."""
        return TableStore(self.spark, self.root, f"_drafts/{label}")

    def read(self, name: str) -> DataFrame:
        """Read the published version of a table."""
        return self.scan(self.version(name))

    def scan(self, version: TableVersion, *extra_columns: Column) -> DataFrame:
        """Read a staged or published version, listing and scanning only its own paths."""
        schema = StructType(list(version.schema)).add(WRITE_ID, "string")
        if version.paths:
            base_path = f"{self.root}/{version.name}"
            reader = self.spark.read.schema(schema).option("basePath", base_path)
            df = reader.parquet(*(f"{base_path}/{path}" for path in version.paths))
        else:
            df = self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return df.select(*version.schema.names, *extra_columns)

    def stage(
        self,
        name: str,
        df: DataFrame,
        subpartition_cols: Sequence[str] = (),
        **options: str,
    ) -> TableVersion:
        """Write ``df`` as an unpublished version of a table.

        If there is a ``partition_name`` column, the data is partitioned by it, and each partition can be read and
        replaced independently. ``subpartition_cols`` add further partition levels. ``options`` are passed to the
        Parquet writer.
        """
        write_dir = f"{WRITE_ID}=w{uuid.uuid4().hex}"
        is_partitioned = PARTITION in df.columns
        partition_cols = (
            [PARTITION, *subpartition_cols]
            if is_partitioned
            else list(subpartition_cols)
        )
        df.write.options(**options).partitionBy(*partition_cols).parquet(
            f"{self.root}/{name}/{write_dir}"
        )
        paths = (
            [
                f"{write_dir}/{part}"
                for part in self._folder.names(f"{name}/{write_dir}")
            ]
            if is_partitioned
            else [write_dir]
        )
        return TableVersion(name, df.schema, tuple(paths))

    def stage_append(self, name: str, df: DataFrame) -> TableVersion:
        """Stage a version that appends ``df`` to the published table, if any. Existing files are not rewritten."""
        staged = self.stage(name, df)
        return self.version(name).plus(staged) if name in self else staged

    def split(
        self, version: TableVersion, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> tuple[TableVersion, TableVersion]:
        """Split a version into files with no rows matching ``filter_rows`` and files with at least one."""
        if not version.paths:
            return version, version
        depth = 3 if PARTITION in version.schema.names else 2
        df = self.scan(
            version,
            F.substring_index("_metadata.file_path", "/", -depth).alias("_file"),
        )
        matched_files = {
            file for (file,) in filter_rows(df).select("_file").distinct().collect()
        }
        matched_dirs = {file.rpartition("/")[0] for file in matched_files}
        expanded_paths = []
        for path in version.paths:
            expanded_paths += (
                self._children(version.name, path) if path in matched_dirs else [path]
            )
        untouched = replace(
            version,
            paths=tuple(path for path in expanded_paths if path not in matched_files),
        )
        return untouched, replace(version, paths=tuple(sorted(matched_files)))

    def cut_out(
        self, version: TableVersion, keys_df: DataFrame, pruning_filter: Column
    ) -> tuple[TableVersion, DataFrame]:
        """Prepare a copy-on-write delete of the rows matching ``keys_df``, rewriting as few files as possible.

        ``pruning_filter`` narrows the scan and must match every row to be deleted. Returns the untouched files and
        the remaining rows of the files that need rewriting.
        """
        untouched, touched = self.split(
            version,
            lambda df: semi_join(df.filter(pruning_filter), keys_df, keys_df.columns),
        )
        return untouched, anti_join(self.scan(touched), keys_df, keys_df.columns)

    def smaller_than(self, version: TableVersion, size_bytes: int) -> TableVersion:
        """Filter a version to the paths smaller than ``size_bytes``."""
        return version.only(
            path
            for path in version.paths
            if self._folder.size(f"{version.name}/{path}") < size_bytes
        )

    def commit(self, *versions: TableVersion) -> None:
        """Atomically publish staged versions. Fails if another writer has committed in the meantime.

        Catalog views of registered tables are then refreshed in the order given.
        """
        versions = [
            catalog.inherit_registration(staged, self._tables.get(staged.name))
            for staged in versions
        ]
        self._record(
            {**self._tables, **{version.name: version for version in versions}}
        )
        catalog.refresh_views(
            self, [*(version.name for version in versions), *self._tables]
        )

    def promote(self, draft: TableStore) -> None:
        """Atomically publish all tables in a draft, then clear the draft for reuse."""
        self.commit(*draft.versions)
        self.discard(draft)

    def discard(self, draft: TableStore) -> None:
        """Clear a draft without publishing it."""
        draft._record({})

    def _record(self, tables: dict[str, TableVersion]) -> None:
        manifest = {
            name: {
                "schema": table.schema.jsonValue(),
                "paths": table.paths,
                "notes": dict(table.notes),
            }
            for name, table in tables.items()
        }
        self._folder.write_json(
            f"{self._journal}/{self._sequence + 1:010d}.json", manifest
        )
        self._sequence, self._tables = self._sequence + 1, tables

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read back the published result."""
        self.commit(self.stage(name, df))
        return self.read(name)

    def superseded_paths(self) -> list[str]:
        """List data paths that no published table or view references, for a retention job to delete.

        Deleting them is only safe while no job is writing, reading an older version or waiting to resume.
        """
        catalog.refresh_views(self, self._tables)
        superseded = []
        for table in self.versions:
            referenced = set(table.paths)
            ancestors = {
                path.rsplit("/", levels)[0] for path in referenced for levels in (1, 2)
            } - referenced
            pending = self._folder.names(table.name)
            while pending:
                superseded += [
                    f"{self.root}/{table.name}/{path}"
                    for path in sorted(set(pending) - referenced - ancestors)
                ]
                pending = [
                    child
                    for path in pending
                    if path in ancestors
                    for child in self._children(table.name, path)
                ]
        return superseded

    def _children(self, table: str, folder: str) -> list[str]:
        return [f"{folder}/{name}" for name in self._folder.names(f"{table}/{folder}")]

    def report(self, name: str, results: Mapping[str, Any]) -> None:
        """Log a job's results and save them alongside its tables, one JSON report per run."""
        log.info("%s: %s", name, dict(results))
        self._folder.write_json(f"_reports/{name}/{time.time_ns()}.json", dict(results))

    def last_report(self, name: str) -> dict[str, Any]:
        """Return the latest report saved under ``name``."""
        return self._folder.read_json(
            f"_reports/{name}/{self._folder.names(f'_reports/{name}')[-1]}"
        )


def open_store(spark: SparkSession, target: str | None) -> TableStore:
    """Open the store at ``target``, or a new one in the shared scratch directory if no target is given."""
    return TableStore(spark, target or new_scratch_path(spark, "tables"))
