"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory under ``data`` and becomes visible once a manifest listing the
table's current directories is added under ``_versions``. Nothing is overwritten, so a failed job
leaves the previous version intact, and running queries can still read their files.
"""

import dataclasses
import json
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carestrata.sources.filesystem import Folder, Journal, ManagedFolder
from carestrata.sources.scratch import FAST_CODEC

PART_COLUMN = "_part"
"""Rows that are written with this column go to separate files for each of its values."""

# Tiered compaction: this many directories in one tier are merged into one in the next tier.
_COMPACTION_FAN_IN = 16


class MissingTableError(FileNotFoundError):
    """Raised when a table has no published version."""


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one published table version.

    ``labels`` holds writer metadata, such as the run date; ``layout`` holds internal table metadata.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict[str, Any] = field(default_factory=dict)
    labels: dict[str, Any] = field(default_factory=dict)
    layout: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A table that supports atomic replace and append operations."""

    def __init__(self, spark: SparkSession, path: str, compression: str = FAST_CODEC):
        self.spark = spark
        self.path = path
        self.compression = compression
        self._versions = Journal(spark, f"{path}/_versions")

    def version(self) -> TableVersion:
        """Return the latest published version, or version 0 before the first write."""
        number = self._versions.last_number()
        return TableVersion(**self._versions.read(number)) if number else TableVersion()

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self._versions.last_number() > 0

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later writes do not affect the returned DataFrame."""
        version = self._published()
        return self._scan(version, version.folders)

    def replace(
        self,
        rows: DataFrame,
        before_publish: Callable[[], None] | None = None,
        **labels: Any,
    ) -> None:
        """Replace the table's contents with ``rows``. If ``before_publish`` raises, the commit is aborted."""
        previous = self.version()
        folder = self._write(previous, rows)
        if before_publish:
            before_publish()
        self._publish(
            previous,
            folders=[folder],
            schema=_serialize_schema(rows),
            labels=labels,
            layout={},
        )

    def append(self, rows: DataFrame, **labels: Any) -> None:
        """Append rows that match the table's schema. The first append creates the table.

        Recent appends are compacted as they accumulate, which keeps the directory count low.
        """
        append_count = self.version().layout.get("appends", 0) + 1
        self._add(rows, labels, {"appends": append_count})
        while append_count % _COMPACTION_FAN_IN == 0:
            self._merge_folders(-_COMPACTION_FAN_IN)
            append_count //= _COMPACTION_FAN_IN

    def compact(self) -> None:
        """Rewrite the table as one directory of evenly sized files."""
        self._merge_folders(0)

    def unused_folders(self) -> list[str]:
        """List directories the latest version does not reference. They can be expired once no job uses them."""
        data_dir = Folder(self.spark, f"{self.path}/data")
        referenced = set(self.version().folders)
        partly_referenced = {name.partition("/")[0] for name in referenced} - referenced
        unreferenced = (
            set(data_dir.walk(partly_referenced.__contains__))
            - referenced
            - partly_referenced
        )
        return [
            f"{data_dir.path}/{name}"
            for name in sorted(unreferenced)
            if not name.endswith("/_SUCCESS")
        ]

    def expire_own_folders(self) -> list[str]:
        """Delete the :meth:`unused_folders` created by this application and return the rest."""
        for path in self.unused_folders():
            Folder(self.spark, path).remove_if_own()
        return self.unused_folders()

    def unpublished_writes(self) -> list[DataFrame]:
        """Return writes that interrupted jobs completed after the latest version but never published."""
        prefix = f"{self.path}/data/{self.version().number + 1:08d}-"
        staged_paths = (
            path for path in self.unused_folders() if path.startswith(prefix)
        )
        completed_paths = (
            path for path in staged_paths if Folder(self.spark, path).has("_SUCCESS")
        )
        return [self.spark.read.parquet(path) for path in completed_paths]

    def _published(self) -> TableVersion:
        version = self.version()
        if not version.number:
            raise MissingTableError(f"no table has been published at {self.path}")
        return version

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        paths = (f"{self.path}/data/{name}" for name in folders)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _add(
        self, rows: DataFrame, labels: dict[str, Any], layout: dict[str, int]
    ) -> None:
        previous = self.version()
        if previous.number:
            table_schema = StructType.fromJson(previous.schema)
            rows = rows.select(*table_schema.names).to(table_schema)
        folders = [*previous.folders, self._write(previous, rows)]
        self._publish(
            previous,
            folders=folders,
            schema=_serialize_schema(rows),
            labels=labels,
            layout=layout,
        )

    def _merge_folders(self, start_index: int) -> None:
        previous = self._published()
        rows = self._scan(previous, previous.folders[start_index:]).hint("rebalance")
        self._publish(
            previous,
            folders=[*previous.folders[:start_index], self._write(previous, rows)],
        )

    def _write(self, previous: TableVersion, rows: DataFrame) -> str:
        """Write rows to a new directory for the next version and return its name."""
        folder = ManagedFolder(
            self.spark, f"{self.path}/data", f"{previous.number + 1:08d}"
        )
        partition_columns = [PART_COLUMN] if PART_COLUMN in rows.columns else None
        rows.write.parquet(
            folder.path,
            "append",
            partitionBy=partition_columns,
            compression=self.compression,
        )
        return folder.path.rpartition("/")[2]

    def _publish(self, previous: TableVersion, **changes: Any) -> None:
        version = dataclasses.replace(previous, number=previous.number + 1, **changes)
        self._versions.write(version.number, asdict(version))


def list_stored_tables(spark: SparkSession, root: str) -> list[StoredTable]:
    """List all stored tables at or below ``root``."""
    root = root.rstrip("/")
    entries = Folder(spark, root).walk(
        lambda name: not re.fullmatch(r"_.*|\d{8}-\w+", name)
    )
    journal_paths = sorted(
        f"{root}/{path}" for path in entries if f"/{path}".endswith("/_versions")
    )
    return [
        StoredTable(spark, path.removesuffix("/_versions")) for path in journal_paths
    ]


def _serialize_schema(rows: DataFrame) -> dict[str, Any]:
    return json.loads(rows.drop(PART_COLUMN).schema.toNullable().json())
