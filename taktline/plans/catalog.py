"""Product description lookups and catalog upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from taktline.operators.lookup import Lookup
from taktline.sources.files import CATALOG

# Placeholder shown in the statistics for products with no catalog description.
NO_DESCRIPTION = "NO DESCRIPTION"


class ProductCatalog:
    """A catalog snapshot, taken once so that all tables in a run use consistent descriptions."""

    def __init__(self, entries: DataFrame) -> None:
        products = entries.select(
            "product_code", "code_description", lit(True).alias("_listed")
        )
        digest = bit_xor(xxhash64("product_code", "code_description"))
        self._entries = Lookup(products, ["product_code"], digest=digest)
        self.digest = self._entries.measured["digest"]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> ProductCatalog:
        """Read a snapshot of the current catalog from ``data_dir``."""
        return cls(CATALOG.read(spark, data_dir))

    def describe(self, rows: DataFrame, missing: str = NO_DESCRIPTION) -> DataFrame:
        """Left join ``rows`` to the catalog on an exact ``product_code`` match.

        Adds ``is_listed`` and ``code_description``, filling null descriptions with ``missing``.
        """
        catalog_columns = {
            "code_description": coalesce("code_description", lit(missing)),
            "is_listed": isnotnull("_listed"),
        }
        return (
            self._entries.join(rows, "left")
            .withColumns(catalog_columns)
            .drop("_listed")
        )


def apply_edits(catalog: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert the latest edit per product code into the catalog and add each code's ``outcome``.

    The latest edit's description is applied as is, even if null. Codes are never deleted.
    """
    latest_edits = (
        edits.where(isnotnull("product_code"))
        .groupBy("product_code")
        .agg(F.max(struct("updated_at", "update_id", "code_description")).alias("edit"))
    )
    existing_entries = catalog.select(
        "product_code", struct("code_description").alias("entry")
    )
    old_description = col("entry.code_description")
    new_description = col("edit.code_description")
    description = when(isnull("edit"), old_description).otherwise(new_description)
    return existing_entries.join(latest_edits, "product_code", "full").select(
        "product_code",
        description.alias("code_description"),
        when(isnull("entry"), "inserted")
        .when(description.eqNullSafe(old_description), "unchanged")
        .otherwise("updated")
        .alias("outcome"),
    )
