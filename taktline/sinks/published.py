"""Catalog tables with atomic partition updates, which are safe to query during a write.

New rows are staged in a new folder that stays unreferenced until it is complete. A journal entry
then makes it the current release, and the catalog location of each changed partition is updated.
Files are never rewritten or deleted, so running queries can finish, and a reader sees either the
old or the new version of a partition, never a mix.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from taktline.functions.columns import row_hash
from taktline.sinks.journal import Journal
from taktline.sinks.table import TableSpec
from taktline.workspace import find_paths, qualify_uri, make_folder

_FOLDER_PROPERTY = "taktline.folder"
_RELEASE_PROPERTY = "taktline.release"


@dataclass(frozen=True)
class StagedWrite:
    """An unpublished write, with the folder and checksum each partition will have on release."""

    follows_release: int
    partitions: dict[str, list[str]]
    changed: list[str]


class PublishedTable:
    """The catalog table ``name``, defined by ``spec`` and stored under ``root``.

    Opening it syncs the catalog to the latest release. This completes an update that was
    interrupted between partitions, and restores the table if the catalog is not persistent.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, name: str
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.name = name
        self._folder = qualify_uri(
            spark, f"{root.rstrip('/')}/{spec.name}", escaped=False
        )
        self._releases = Journal(spark, root, spec.name)
        self._column = spec.partitioning.column
        if not spark.catalog.tableExists(name):
            self._create()
        self._catch_up()

    def scan(self) -> DataFrame:
        """Read the published table through the catalog."""
        return self.spark.table(self.name)

    def draft(
        self, df: DataFrame, partitions: Collection[Any] | None = None
    ) -> StagedWrite:
        """Stage ``df`` as the next version of ``partitions``, or of the whole table by default.

        Unchanged partitions keep their existing files. ``df`` is evaluated twice.
        """
        release = self._releases.length()
        manifest = self._releases.read(release)
        partition_expr = expr(self.spec.partitioning.expression)
        df = df.select(self.spec.names).withColumn(self._column, partition_expr)
        partition_value = col(self._column).cast("string")
        checksum = F.sum(row_hash(self.spec.names).cast("decimal(20, 0)")).cast(
            "string"
        )
        checksums = dict(df.groupBy(partition_value).agg(checksum).collect())

        changed = {
            key: value
            for key, value in checksums.items()
            if value not in manifest.get(key, ())
        }
        in_scope = (
            manifest.keys()
            if partitions is None
            else manifest.keys() & map(str, partitions)
        )
        dropped = in_scope - checksums.keys()
        folder = f"release-{uuid.uuid4().hex}"
        if changed:
            df = df.where(partition_value.isin(list(changed))).hint(
                "rebalance", self._column
            )
            writer = df.sortWithinPartitions(self._column, *self.spec.key).write
            writer = writer.options(**self.spec.file_options())
            writer.parquet(f"{self._folder}/{folder}", partitionBy=self._column)
        retained = {key: entry for key, entry in manifest.items() if key not in dropped}
        written = {key: [folder, value] for key, value in changed.items()}
        return StagedWrite(release, retained | written, sorted({*changed, *dropped}))

    def release(self, staged_write: StagedWrite) -> None:
        """Publish a staged write."""
        if staged_write.follows_release != self._releases.length():
            raise ValueError(f"{self.name} has had another release since this draft")
        if staged_write.changed:
            self._releases.add(staged_write.partitions)
        self._catch_up()

    def unused_folders(self) -> list[str]:
        """List folders of old releases and failed writes, deletable once no query reads them."""
        in_use = {folder for folder, _ in self._releases.last().values()}
        folders = find_paths(self.spark, self._folder, "release-*")
        return [folder for folder in folders if folder.rpartition("/")[2] not in in_use]

    def _create(self) -> None:
        layout = self.spec.partitioning
        columns = self.spec.columns
        if layout.column not in self.spec.names:
            columns += f", {layout.column} {layout.data_type}"
        # An explicit location makes the table external, so the catalog never deletes its files.
        location = f"{self._folder}/table"
        make_folder(self.spark, location)
        self.spark.sql(
            f"""CREATE TABLE {self.name} ({columns}) USING parquet PARTITIONED BY ({layout.column})
            LOCATION {_quote_sql_string(location)}
            TBLPROPERTIES ('{_FOLDER_PROPERTY}' = {_quote_sql_string(self._folder)})"""
        )

    def _catch_up(self) -> None:
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        if properties.get(_FOLDER_PROPERTY) != self._folder:
            raise ValueError(
                f"{self.name} exists, and is not published from {self._folder}"
            )
        applied = int(properties.get(_RELEASE_PROPERTY, 0))
        latest = self._releases.length()
        if applied == latest:
            return
        old = self._releases.read(applied)
        new = self._releases.read(latest)

        def partition_sql(key: str) -> str:
            return f"PARTITION ({self._column} = '{key}')"

        def location_sql(key: str) -> str:
            return "LOCATION " + _quote_sql_string(
                f"{self._folder}/{new[key][0]}/{self._column}={key}"
            )

        moved = (key for key in new if old.get(key, new[key]) != new[key])
        clauses = [f"{partition_sql(key)} SET {location_sql(key)}" for key in moved]
        if added := [
            f"{partition_sql(key)} {location_sql(key)}" for key in new.keys() - old
        ]:
            clauses.append(f"ADD IF NOT EXISTS {' '.join(added)}")
        if dropped := old.keys() - new:
            clauses.append(f"DROP IF EXISTS {', '.join(map(partition_sql, dropped))}")
        for clause in (
            *clauses,
            f"SET TBLPROPERTIES ('{_RELEASE_PROPERTY}' = '{latest}')",
        ):
            self.spark.sql(f"ALTER TABLE {self.name} {clause}")


def _quote_sql_string(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
