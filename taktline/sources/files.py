"""Input tables with declared schemas.

A table resolves to the file or directory ``<name>.parquet``, falling back to the ``<name>``
directory that the jobs write, so one job's output location can be the next job's input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from taktline.workspace import has_path

# Streams process a backlog in micro-batches of this size and checkpoint after each one.
BYTES_PER_BATCH = 1024**4

_EMPTY_SOURCE_ERROR = "UNABLE_TO_INFER_SCHEMA"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def require_columns(table_name: str, actual: StructType, expected: StructType) -> None:
    """Validate that every expected column exists with the right type. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table_name}: {'; '.join(mismatches)}")


@dataclass(frozen=True)
class Source:
    """An input table, defined by its name and a DDL schema string."""

    name: str
    columns: str

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def exists(self, spark: SparkSession, data_dir: str) -> bool:
        """Return whether this table exists in ``data_dir``."""
        return has_path(spark, data_dir, self._entry(spark, data_dir))

    def read(
        self, spark: SparkSession, data_dir: str, partition: str | None = None
    ) -> DataFrame:
        """Read the declared columns, plus the ``partition`` column if the table has it."""
        path = f"{data_dir}/{self._checked_entry(spark, data_dir)}"
        df = spark.read.schema(self.columns).parquet(path)
        return df.selectExpr(*self.schema.names, *{partition}.intersection(df.columns))

    def list_files(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """List the ``path``, ``modificationTime`` and ``length`` of the table's current files."""
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
        return reader.load(f"{data_dir}/{self._entry(spark, data_dir)}").drop("content")

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        entry = self._checked_entry(spark, data_dir)
        reader = spark.readStream.schema(self.columns)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # By default Spark skips files a week older than the newest one, even if their rows are new.
        reader = reader.option("maxFileAge", "36500d")
        # Skip partition discovery: a stored log's date partitions are redundant and may not exist yet.
        reader = reader.option("recursiveFileLookup", entry == self.name)
        # A plain path must be a directory, whereas a glob also matches a single file.
        return reader.parquet(f"{data_dir}/{{{entry}}}")

    def _checked_entry(self, spark: SparkSession, data_dir: str) -> str:
        """Validate the schema and return the table's file or directory name.

        Without this check, a column missing from the Parquet files would be read as null.
        """
        entry = self._entry(spark, data_dir)
        try:
            actual_schema = spark.read.parquet(f"{data_dir}/{entry}").schema
        except AnalysisException as error:
            if error.getCondition() != _EMPTY_SOURCE_ERROR:
                raise
        else:
            require_columns(self.name, actual_schema, self.schema)
        return entry

    def _entry(self, spark: SparkSession, data_dir: str) -> str:
        default = f"{self.name}.parquet"
        existing = (
            entry for entry in (default, self.name) if has_path(spark, data_dir, entry)
        )
        return next(existing, default)


CATALOG = Source("product_catalog", "product_code string, code_description string")
CATALOG_UPDATES = Source(
    "catalog_updates",
    "update_id bigint, product_code string, code_description string, updated_at timestamp_ntz",
)
CURSOR_WRITES = Source(
    "cursor_writes",
    "write_id bigint, line_id bigint, last_processed_time string, updated_at timestamp_ntz",
)
REPORT_PERIODS = Source(
    "report_periods",
    "report_id bigint, subject_type string, subject_code string, start_date date, end_date date",
)
SHIFT_CALENDAR = Source(
    "shift_calendar",
    "shift_id bigint, line_id bigint, shift_start timestamp_ntz, shift_end timestamp_ntz, "
    "planned_break_seconds bigint",
)
PRODUCT_STANDARDS = Source(
    "product_standards", "product_code string, ideal_cycle_seconds bigint"
)
CYCLES = Source(
    "cycles",
    """line_id bigint, timestamp_conveyor timestamp_ntz, code_timestamp timestamp_ntz,
    product_code string, operator_code string, order_id string, equipment_records_count bigint,
    first_equipment timestamp_ntz, last_equipment timestamp_ntz, side_a_start timestamp_ntz,
    side_a_end timestamp_ntz, auto_flip timestamp_ntz, side_b_start timestamp_ntz,
    side_b_end timestamp_ntz, process_end timestamp_ntz, fresh_start timestamp_ntz,
    is_completed int, process_date date, closed_at timestamp_ntz, total_seconds bigint,
    time_minutes bigint, wait_time_seconds bigint""",
)
