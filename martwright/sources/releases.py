"""Versioned Parquet tables with atomic multi-table commits.

Spark cannot overwrite a directory that it is reading, and cannot commit two tables atomically. A job
therefore writes its output to new directories and then commits a release: a small JSON manifest that
lists the directories of every table. Readers use the latest release, so they never see the output of a
job that fails before committing. Nothing is ever overwritten or deleted. A store supports one writer at a time.
"""

import json
import posixpath
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.operators.frames import create_literal_df
from martwright.sources import catalog, files

_PART_COLUMN = "table_part"


@dataclass
class Release:
    """A point-in-time snapshot of the tables in a store.

    Each table consists of named partitions (``parts``), one directory each. ``properties`` holds job
    metadata, such as progress markers, as JSON values.
    """

    spark: SparkSession
    root: str
    number: int
    schemas: dict[str, dict]
    parts: dict[str, dict[str, str]]
    properties: dict[str, Any]

    def __contains__(self, table: str) -> bool:
        return table in self.parts

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the data directories of a table, optionally limited to the given partitions."""
        if table not in self:
            raise KeyError(f"No table '{table}' has been published in {self.root}")
        return [
            f"{self.root}/{path}"
            for partition, path in self.parts[table].items()
            if partitions is None or partition in partitions
        ]

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table, or only the given partitions. Later releases do not affect the DataFrame."""
        paths = self.folders(table, partitions)
        schema = StructType.fromJson(self.schemas[table])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def expose(
        self, table: str, name: str, columns: Collection[str] | None = None
    ) -> None:
        """Register a table, or a subset of its columns, as the catalog table ``name`` without copying data."""
        table_schema = StructType.fromJson(self.schemas[table])
        schema = StructType(
            [table_schema[column] for column in columns or table_schema.names]
        )
        paths = self.parts[table].values()
        location = (
            f"{self.root}/{{{','.join(paths)}}}" if paths else f"{self.root}/empty"
        )
        if not paths and not files.exists(self.spark, location):
            files.create_folder(self.spark, location)
        catalog.set_table_location(self.spark, name, schema, location)


class Draft(Release):
    """An uncommitted release, initialized with the tables of the current release."""

    def declare(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist. Raise ``ValueError`` if it exists with a different schema."""
        self.parts.setdefault(table, {})
        table_schema = StructType.fromJson(
            self.schemas.setdefault(table, schema.jsonValue())
        )
        if table_schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"Table '{table}' holds {table_schema.simpleString()}, not {schema.simpleString()}"
            )

    def reset(self, table: str, schema: StructType) -> None:
        """Truncate a table and set its schema. Its files are retained for readers of earlier releases."""
        self.schemas[table], self.parts[table] = schema.jsonValue(), {}

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table without rewriting existing data."""
        self.declare(table, df.schema)
        path = self._new_path(table)
        df.write.parquet(f"{self.root}/{path}")
        self.parts[table][path] = path

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df``, and return a DataFrame that reads the written data."""
        self.reset(table, df.schema)
        self.append(table, df)
        return self.read(table)

    def replace_parts(
        self,
        table: str,
        df: DataFrame,
        partition_expr: Column,
        omit: Collection[str] = (),
    ) -> None:
        """Partition ``df`` by ``partition_expr``, and overwrite only the partitions that receive rows.

        ``omit`` lists columns that are only needed by ``partition_expr`` and are dropped before writing.
        """
        self.declare(table, df.drop(*omit).schema)
        self.parts[table].update(
            self._write_divided(
                table, df.withColumn(_PART_COLUMN, partition_expr).drop(*omit)
            )
        )

    def distribute(self, df: DataFrame, table: Column) -> None:
        """Append each row to the table named by the ``table`` expression, in a single write.

        The target tables must already be declared. Each reads only the columns in its own schema.
        """
        for name, path in self._write_divided(
            "shared", df.withColumn(_PART_COLUMN, table)
        ).items():
            self.parts[name][path] = path

    def replace_folder(self, name: str) -> str:
        """Return a new path that replaces the directory ``name``. The caller can write files of any format to it."""
        self.parts[name] = {name: self._new_path(name)}
        return self.folders(name)[0]

    def _write_divided(self, name: str, df: DataFrame) -> dict[str, str]:
        path = self._new_path(name)
        df.write.partitionBy(_PART_COLUMN).parquet(f"{self.root}/{path}")
        return {
            unquote(part_path.rpartition("=")[2]): part_path
            for part_path in _list_part_paths(self.spark, self.root, path)
        }

    def _new_path(self, name: str) -> str:
        return f"data/{name}-{self.number:08d}-{uuid4().hex[:12]}"


class TableStore:
    """A directory of table data and the release manifests that reference it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        file_names = files.list_names(spark, f"{self.root}/releases")
        self._newest = max(
            (
                int(name.removesuffix(".json"))
                for name in file_names
                if name.endswith(".json")
            ),
            default=0,
        )

    def current(self) -> Release:
        """Return the latest release. Read multiple tables from the same release for a consistent snapshot."""
        while files.exists(self.spark, self._manifest_path(self._newest + 1)):
            self._newest += 1
        if self._newest == 0:
            return Release(self.spark, self.root, 0, {}, {}, {})
        manifest = json.loads(
            files.read_text(self.spark, self._manifest_path(self._newest))
        )
        return Release(self.spark, self.root, self._newest, **manifest)

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a table from the latest release."""
        return self.current().read(table, partitions)

    def declare(self, table: str, schema: StructType) -> None:
        """Create and commit an empty table if it does not exist."""
        if table not in self.current():
            with self.draft() as draft:
                draft.declare(table, schema)

    @contextmanager
    def draft(self) -> Iterator[Draft]:
        """Stage changes, and commit them atomically if the block exits without an error.

        Raises ``FileExistsError`` if another job has committed a release in the meantime.
        """
        base = self.current()
        draft = Draft(
            self.spark,
            self.root,
            base.number + 1,
            base.schemas,
            base.parts,
            base.properties,
        )
        yield draft
        manifest = {
            "schemas": draft.schemas,
            "parts": draft.parts,
            "properties": draft.properties,
        }
        files.create_text(
            self.spark, self._manifest_path(draft.number), json.dumps(manifest)
        )

    def retired_folders(self) -> list[str]:
        """List the data directories that the latest release no longer references, for a retention job to expire."""
        release = self.current()
        referenced_paths = {
            path
            for partitions in release.parts.values()
            for path in partitions.values()
        }
        parent_paths = {posixpath.dirname(path) for path in referenced_paths}
        candidate_paths = []
        for name in files.list_names(self.spark, f"{self.root}/data"):
            path, release_number = f"data/{name}", int(name.rsplit("-", 2)[1])
            if path in parent_paths:
                candidate_paths += _list_part_paths(self.spark, self.root, path)
            elif release_number <= release.number:
                candidate_paths.append(path)
        return sorted(
            f"{self.root}/{path}"
            for path in candidate_paths
            if path not in referenced_paths
        )

    def _manifest_path(self, release_number: int) -> str:
        return f"{self.root}/releases/{release_number:08d}.json"


def _list_part_paths(spark: SparkSession, root: str, path: str) -> list[str]:
    """List the partition directories created by a partitioned write."""
    return [
        f"{path}/{name}"
        for name in files.list_names(spark, f"{root}/{path}")
        if name.startswith(f"{_PART_COLUMN}=")
    ]
