"""Keyed Parquet tables with idempotent inserts, upserts and replacements.

A table is a plain partitioned folder that any tool can read. Updates use Spark's dynamic partition
overwrite: only the affected partitions are read and rewritten, and they are swapped in after all
tasks have succeeded, so a failed job leaves existing rows unchanged. The swap is one rename per
partition rather than a transaction, so a table supports only one writer at a time. If that writer
is killed during the swap, the next writer to open the table completes it.
"""

from __future__ import annotations

import datetime as dt
import secrets
import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    current_timestamp,
    expr,
    lit,
    max_by,
    min_by,
    pmod,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from taktline.functions.clock import date_of_hour, to_hour_number
from taktline.functions.columns import alias_columns
from taktline.operators.difference import find_missing_rows
from taktline.operators.lookup import Lookup
from taktline.sinks.hours import (
    UNTIL_HOUR,
    HourSpans,
    HourRanges,
    filter_dates_in_spans,
)
from taktline.sinks.journal import ChangeLog
from taktline.sources.files import require_columns
from taktline.workspace import (
    find_paths,
    has_path,
    make_folder,
    materialize_with_metrics,
    scratch_table,
)

AUDIT_COLUMNS = "created_at timestamp, updated_at timestamp"
SMALL_FILE_BYTES = 16 * 1024**2

# Row group size for tables that serve point lookups. Smaller row groups improve data skipping.
LOOKUP_ROW_GROUP_BYTES = 8 * 1024**2
BLOOM_FILTER_BYTES = 256 * 1024

# Inserts compare each partition in this many hash buckets of the first non-partition key column.
_KEY_GROUPS = 256

_IS_NEW = "_is_new"
_SWAPPED = "_SWAPPED"


@dataclass(frozen=True)
class Partitioning:
    """A partition column, and the SQL expression that derives it from the column ``source``.

    Inserts and upserts match keys only within the incoming row's partition. If a key can move
    between partitions, its old partition must be replaced along with the new one.
    """

    column: str
    data_type: str
    source: str
    expression: str


def by_date(column: str, of: str | None = None) -> Partitioning:
    """Partition by the date ``column``, deriving it from the column ``of`` if given."""
    date_expr = f"greatest(to_date({of}), DATE '{dt.date.min}')"
    return Partitioning(column, "date", of or column, date_expr if of else column)


def by_month(of: str) -> Partitioning:
    """Partition by month, for tables with few rows per date."""
    return Partitioning("month", "date", of, f"trunc(to_date({of}), 'month')")


def by_century(of: str) -> Partitioning:
    """Partition by century, for tables with a row for every date.

    In such a table, a single outlier date would create thousands of monthly partitions.
    """
    return Partitioning("century", "int", of, f"int(year({of}) / 100)")


def by_number(column: str) -> Partitioning:
    """Partition by the value of an integer column."""
    return Partitioning(column, "int", column, column)


def by_hash(column: str, buckets: int = 4) -> Partitioning:
    """Partition into a fixed number of hash buckets, for tables without a date."""
    return Partitioning("bucket", "int", column, f"pmod(hash({column}), {buckets})")


@dataclass(frozen=True)
class TableSpec:
    """A table's folder name, DDL schema, unique key and partitioning.

    An ``audited`` table also records when each row was created and last written. A table that is
    partitioned by date can be subpartitioned by hour if ``time`` is an SQL expression for the event
    time. Writes to a ``tracked`` table first record their dates in a change log. Scans that filter
    on a ``searched_by`` column can skip row groups without the requested value. ``alike`` lists the
    key columns that identify small groups of rows sharing most of their other values.
    """

    name: str
    columns: str
    key: tuple[str, ...]
    partitioning: Partitioning
    audited: bool = False
    time: str | None = None
    tracked: bool = False
    searched_by: tuple[str, ...] = ()
    alike: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @property
    def date_column(self) -> str:
        """The date column of a table partitioned by date, month or century."""
        layout = self.partitioning
        is_coarse = layout in (by_month(layout.source), by_century(layout.source))
        return layout.source if is_coarse else layout.column

    def file_options(self) -> dict[str, Any]:
        """Return the Parquet writer options.

        A ``searched_by`` column gets a Bloom filter in each row group where it is not fully
        dictionary-encoded.
        """
        if not self.searched_by:
            return {}
        options = {
            "parquet.block.size": LOOKUP_ROW_GROUP_BYTES,
            "parquet.bloom.filter.max.bytes": BLOOM_FILTER_BYTES,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        for column in self.searched_by:
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.candidates.number#{column}"] = 8
        return options

    def extended(self, name: str, extra_columns: str) -> TableSpec:
        """Return a copy of this spec with a new name and additional columns."""
        return replace(self, name=name, columns=f"{self.columns}, {extra_columns}")


class Table:
    """A Parquet table under ``root``. Opening it validates its schema, or creates it if missing.

    Opening a table ``read_only`` never modifies it, so this is safe while a writer is active.
    A table first written ``by_hour`` permanently uses the layout described in ``sinks.hours``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        *,
        read_only: bool = False,
        by_hour: bool = False,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.path = f"{root.rstrip('/')}/{spec.name}"
        self.columns = spec.names
        self.changes = ChangeLog(spark, root, spec.name)
        self._partition = spec.partitioning.column
        self._levels = [self._partition]
        ddl_parts = [spec.columns, AUDIT_COLUMNS] if spec.audited else [spec.columns]
        if self._partition not in self.columns:
            ddl_parts.append(f"{self._partition} {spec.partitioning.data_type}")
        stored_schema = self._stored_schema()
        if spec.time and (
            UNTIL_HOUR in stored_schema.names if stored_schema else by_hour
        ):
            self._levels.append(UNTIL_HOUR)
            ddl_parts.append(f"{UNTIL_HOUR} int")
        self._ddl = ", ".join(ddl_parts)
        self._schema = StructType.fromDDL(self._ddl)

        if stored_schema:
            require_columns(spec.name, stored_schema, self._schema)
        if not read_only:
            make_folder(spark, self.path)
            self._complete_swaps()

    def is_empty(self) -> bool:
        """Return whether the table has no rows, using only the folder listing."""
        return not has_path(self.spark, self.path, self._pattern())

    def dates(self) -> list[dt.date]:
        """Return the partitions of a date-partitioned table, using only the folder listing."""
        folders = find_paths(self.spark, self.path, f"{self._partition}=*")
        return [dt.date.fromisoformat(folder.rpartition("=")[2]) for folder in folders]

    def has_finished_write(self) -> bool:
        """Return whether any write has completed. False after an interrupted initial load."""
        return has_path(self.spark, self.path, "_SUCCESS")

    def read(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Read the declared columns of ``partitions`` (default: all). Call again after a write."""
        return self.scan(partitions).selectExpr(*self.columns)

    def scan(self, partitions: Collection[Any] | None = None) -> DataFrame:
        """Like ``read``, with the partition and audit columns. Other partitions are not listed."""
        return self._load([""] if partitions is None else self._folders(partitions))

    def read_hours(self, spans: HourSpans) -> DataFrame:
        """Read the partitions that overlap ``spans``, which may include rows from other hours."""
        hour_ranges = HourRanges(
            self._folders(filter_dates_in_spans(self.dates(), spans))
        )
        return self._load(hour_ranges.holding(spans)).selectExpr(*self.columns)

    def files(self) -> DataFrame:
        """List each data file's ``partition``, ``folder``, ``name`` and ``bytes``."""
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", "*.parquet"
        )
        subpartition_pattern = "/[^/]+" * (len(self._levels) - 1)
        pattern = f"/({self._partition}=([^/]+){subpartition_pattern})/([^/]+)$"
        folder, partition, name = (
            regexp_extract("path", pattern, group) for group in (1, 2, 3)
        )
        file_cols = alias_columns(
            partition=partition, folder=folder, name=name, bytes=col("length")
        )
        return reader.load(self.path).select(file_cols)

    def append(self, df: DataFrame, hours: Collection[int] | None = None) -> None:
        """Append rows without checking for existing keys. Streams pass the batch's ``hours``."""
        self._announce(hours and set(map(date_of_hour, hours)))
        self._append(self._shaped(df, hours))

    def append_within(self, df: DataFrame, dates: Collection[dt.date]) -> None:
        """Append rows that fall within ``dates``, then log the dates actually written."""
        self.changes.announce(dates)
        observation = Observation()
        rebalanced_df = self._balanced(self._shaped(df))
        observed_df = rebalanced_df.observe(
            observation, collect_set(self._partition).alias("dates")
        )
        self._save(observed_df, "append", _unique_attempt_options())
        self.changes.narrow(observation.get["dates"])

    def insert_new(self, df: DataFrame) -> None:
        """Insert only rows with new keys (first write wins). ``df`` must be unique on the key."""
        if self.is_empty():
            return self.append(df)
        observation, key = Observation(), self.spec.key
        hash_col = next((name for name in key if name != self._partition), key[0])
        group_cols = [self._partition, pmod(F.hash(hash_col), lit(_KEY_GROUPS))]
        partitions = collect_set(self._partition).alias("partitions")
        with scratch_table(
            self._shaped(df).observe(observation, partitions)
        ) as staged_df:
            partitions = observation.get["partitions"]
            self._announce(partitions)
            self._append(
                find_missing_rows(
                    self.scan(partitions), staged_df, key, group_cols, self.spec.alike
                )
            )

    def upsert(
        self, df: DataFrame, *, keep: Sequence[str] = (), order: Sequence[str] = ()
    ) -> None:
        """Insert new keys and update existing ones, preserving the columns in ``keep``.

        Key matching is null-safe, and an incoming null overwrites an existing value. Without
        ``order``, ``df`` must be unique on the key. With it, the row that sorts last by those
        columns wins, whether incoming or existing.
        """
        df = self._shaped(df)
        if self.is_empty():
            self._announce(None)
            return self._append(
                self._merged(df.limit(0), df, keep, order) if order else df
            )
        df, partitions = self._staged(df)
        self._overwrite(self._merged(self.scan(partitions), df, keep, order))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Any] | None = None,
        scope: Lookup | None = None,
    ) -> None:
        """Upsert ``df`` and delete the other existing rows in ``partitions``.

        With a ``scope``, existing rows that match none of its keys are preserved. ``partitions``
        must cover every row of ``df``. It defaults to the partitions of ``scope`` if given, and
        otherwise to those of ``df``.
        """
        if self.is_empty():
            return self.append(df)
        df = self._shaped(df)
        if partitions is None and scope is None:
            df, partitions = self._staged(df)
        else:
            if partitions is None:
                partition_expr = expr(self.spec.partitioning.expression)
                partitions = scope.table.agg(collect_set(partition_expr)).first()[0]
            self._announce(partitions)
        self._rewrite(self._folders(partitions), df, scope)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        if self.is_empty():
            return self.append(df)
        self._announce(None)
        self._rewrite(self._folders(), self._shaped(df), scope=None)

    def replace_dates(self, df: DataFrame, dates: Collection[dt.date] | None) -> None:
        """Overwrite the given dates with ``df``, or the whole table if ``dates`` is None."""
        if dates is None:
            return self.replace_all(df)
        self.replace(df, dates)

    def replace_hours(
        self, df: DataFrame, hours: Collection[int], scope: Lookup
    ) -> None:
        """Like ``replace``, for the partitions of ``hours``. ``scope`` may use the key ``hour``."""
        if self.is_empty():
            return self.append(df, hours)
        dates = set(map(date_of_hour, hours))
        self._announce(dates)
        folders = HourRanges(self._folders(dates)).holding(
            [(hour, hour) for hour in hours]
        )
        self._rewrite(folders, self._shaped(df, hours), scope, hour=self._hour())

    def compact(self, small_file_bytes: int = SMALL_FILE_BYTES) -> None:
        """Compact partitions that are fragmented into small files, without changing their rows."""
        fragmented_df = (
            self.files()
            .groupBy("folder")
            .agg(
                ((count("*") > 1) & (avg("bytes") < small_file_bytes)).alias(
                    "is_scattered"
                )
            )
            .where("is_scattered")
        )
        if folders := [row.folder for row in fragmented_df.collect()]:
            self._overwrite(self._load(folders))

    def _announce(self, partitions: Collection[dt.date] | None) -> None:
        if self.spec.tracked:
            self.changes.announce(partitions)

    def _stored_schema(self) -> StructType | None:
        """Return the schema of one existing partition, or None if there are none."""
        for folder in find_paths(self.spark, self.path, f"{self._partition}=*"):
            if has_path(self.spark, folder, "*"):
                return (
                    self.spark.read.option("basePath", self.path).parquet(folder).schema
                )
        return None

    def _pattern(self, partitions: Collection[Any] | None = None) -> str:
        value_glob = (
            "*" if partitions is None else f"{{{','.join(map(str, set(partitions)))}}}"
        )
        return "/".join(
            [f"{self._partition}={value_glob}", *(f"{n}=*" for n in self._levels[1:])]
        )

    def _folders(
        self, partitions: Collection[Any] | None = None, root: str = ""
    ) -> list[str]:
        """List the leaf folders of ``partitions``, relative to ``root`` or the table path."""
        paths = find_paths(self.spark, root or self.path, self._pattern(partitions))
        return ["/".join(path.split("/")[-len(self._levels) :]) for path in paths]

    def _load(self, folders: Sequence[str], root: str = "") -> DataFrame:
        if not folders:
            return self.spark.range(0).select().to(self._schema)
        reader = self.spark.read.schema(self._ddl).option("basePath", root or self.path)
        return reader.parquet(*(f"{root or self.path}/{folder}" for folder in folders))

    def _hour(self) -> Column:
        return to_hour_number(expr(self.spec.time))

    def _shaped(self, df: DataFrame, hours: Collection[int] | None = None) -> DataFrame:
        """Conform ``df`` to the storage schema, adding the partition and audit columns."""
        derived_cols = {self._partition: expr(self.spec.partitioning.expression)}
        if UNTIL_HOUR in self._levels:
            hour_ranges = HourRanges(
                self._folders(hours and set(map(date_of_hour, hours)))
            )
            derived_cols[UNTIL_HOUR] = hour_ranges.place(self._hour(), hours or ())
        if self.spec.audited:
            derived_cols |= {
                "created_at": current_timestamp(),
                "updated_at": current_timestamp(),
            }
        df = df.withColumns(derived_cols)
        require_columns(self.spec.name, df.schema, self._schema)
        return df.selectExpr(*self._schema.names)

    def _rewrite(
        self,
        folders: Sequence[str],
        df: DataFrame,
        scope: Lookup | None,
        **derived_keys: Column,
    ) -> None:
        """Replace the rows of ``folders`` matching ``scope``, which can use ``derived_keys``."""
        existing_df = self._load(folders)
        if self.spec.audited:
            df = self._merged(existing_df, df).where(_IS_NEW).drop(_IS_NEW)
        if scope is not None:
            out_of_scope_df = scope.join(existing_df.withColumns(derived_keys), "anti")
            df = df.unionByName(out_of_scope_df.selectExpr(*self._schema.names))
        if stale_folders := set(folders) - self._overwrite(df):
            self._clear(stale_folders)

    def _staged(self, df: DataFrame) -> tuple[DataFrame, list[Any]]:
        """Materialize ``df``, record its partitions in the change log, and return both."""
        df, metrics = materialize_with_metrics(
            df, partitions=collect_set(self._partition)
        )
        self._announce(metrics["partitions"])
        return df, metrics["partitions"]

    def _merged(
        self,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        keep: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Merge rows by key: preserved columns from the first version, the rest from the last."""
        key = dict.fromkeys([*self.spec.key, *self._levels])
        preserved_cols = [*keep, "created_at"] if self.spec.audited else keep
        update_cols = [
            name for name in self._schema.names if name not in (*key, *preserved_cols)
        ]
        return (
            incoming_df.withColumn(_IS_NEW, lit(True))
            .unionByName(existing_df.withColumn(_IS_NEW, lit(False)))
            .groupBy(*key)
            .agg(
                min_by(struct(*preserved_cols), struct(_IS_NEW, *order)).alias("first"),
                max_by(struct(*update_cols, _IS_NEW), struct(*order, _IS_NEW)).alias(
                    "last"
                ),
            )
            .select(*key, "first.*", "last.*")
        )

    def _append(self, df: DataFrame) -> None:
        self._save(self._balanced(df), "append", _unique_attempt_options())

    def _overwrite(self, df: DataFrame) -> set[str]:
        """Overwrite the partitions present in ``df`` and return their folders."""
        observation = Observation()
        string_fields = ", ".join(f"{name}: string" for name in self._levels)
        # Cast after aggregating: formatting a date per row costs about as much as writing the row.
        partitions = collect_set(struct(*self._levels)).cast(
            f"array<struct<{string_fields}>>"
        )
        df = self._balanced(df).observe(observation, partitions.alias("places"))
        self._save(df, "overwrite", {"partitionOverwriteMode": "dynamic"})
        return {
            "/".join(f"{name}={partition[name]}" for name in self._levels)
            for partition in observation.get["places"]
        }

    def _complete_swaps(self) -> None:
        """Recover partitions that a killed writer had fully staged but not yet swapped in.

        Spark writes them to a staging folder and adds a ``_SUCCESS`` marker before the swap starts.
        """
        for marker in find_paths(self.spark, self.path, ".spark-staging-*/_SUCCESS"):
            staging_path = marker.rpartition("/")[0]
            pending_folders = self._folders(root=staging_path)
            if pending_folders and not has_path(self.spark, staging_path, _SWAPPED):
                self._overwrite(self._load(pending_folders, staging_path))
                make_folder(self.spark, f"{staging_path}/{_SWAPPED}")

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition columns; AQE splits large partitions across tasks."""
        return df.selectExpr(*self._schema.names).hint("rebalance", *self._levels)

    def _save(self, df: DataFrame, mode: str, options: dict[str, str]) -> None:
        writer = df.sortWithinPartitions(*self._levels, *self.spec.key).write
        writer = writer.options(**options, **self.spec.file_options())
        writer.parquet(self.path, mode=mode, partitionBy=self._levels)

    def _clear(self, folders: Collection[str]) -> None:
        """Truncate the given partitions, which a dynamic partition overwrite cannot do."""
        view = f"table_{uuid.uuid4().hex}"
        null_values = ", ".join(
            "NULL" for name in self._schema.names if name not in self._levels
        )
        self.scan().createTempView(view)
        try:
            for folder in folders:
                levels = (
                    "{} = '{}'".format(*level.split("=")) for level in folder.split("/")
                )
                target = f"{view} PARTITION ({', '.join(levels)})"
                self.spark.sql(
                    f"INSERT OVERWRITE {target} SELECT {null_values} WHERE false"
                )
        finally:
            self.spark.catalog.dropTempView(view)


def _unique_attempt_options() -> dict[str, str]:
    """Return options with a unique attempt ID, so the commit skips task files of killed runs."""
    return {"mapreduce.job.application.attempt.id": str(secrets.randbits(30))}
