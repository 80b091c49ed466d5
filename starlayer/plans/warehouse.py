"""Storage layout and table access for a warehouse."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlayer.schemas import (
    BIGINT,
    BRONZE_SCHEMAS,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
    TEXT,
    columns,
)
from starlayer.sources.catalog import create_schema
from starlayer.sources.folders import Folder, MetadataLog, OwnFolder
from starlayer.sources.scratch import create_scratch_folder
from starlayer.sources.tables import (
    Partitioning,
    Table,
    partition_by_hash,
    partition_by_month,
)
from starlayer.sources.upserts import KeyedTable

LAYERS = ("bronze", "silver", "gold")

# Sized for sample data. For production volumes, choose a number that gives each bucket a few gigabytes.
DEFAULT_NUM_BUCKETS = 8

REJECTED_LINES_SCHEMA = columns(
    file_name=TEXT,
    path=TEXT,
    line_no=BIGINT,
    reason=TEXT,
    column_name=TEXT,
    line_text=TEXT,
)

# Versions are ordered by raw values that cleaning discards, so the history table keeps the raw row to support merges.
PRODUCT_HISTORY_SCHEMA = StructType(
    [*SILVER_SCHEMAS[PRODUCTS], *columns(product=TEXT, raw=BRONZE_SCHEMAS[PRODUCTS])]
)

# SQL expression that normalizes an ERP customer number into a join key.
ERP_JOIN_KEY_EXPR = "upper(rtrim(cid))"
# Merge keys for the master data tables.
SILVER_KEYS = {
    CUSTOMERS: "cst_id",
    PRODUCTS: "product",
    DEMOGRAPHICS: ERP_JOIN_KEY_EXPR,
    LOCATIONS: ERP_JOIN_KEY_EXPR,
}


class Warehouse:
    """A set of tables under one root directory. All state is stored there, so any later session can resume from it.

    If ``catalog_prefix`` is set, even to an empty string, the layers are also registered in the catalog as the
    schemas ``<prefix>bronze``, ``<prefix>silver`` and ``<prefix>gold``.

    If ``buckets`` is set, the silver tables are partitioned for merges: sales by order month, and customers, products
    and ERP rows into that many hash buckets. Otherwise they are unpartitioned, which makes a full refresh faster.
    The bucket count is persisted, so it only needs to be passed once.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog_prefix: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = Folder(spark, root)
        self.catalog_prefix = catalog_prefix
        self.buckets = self._remembered(buckets)
        self._own_folders: dict[str, OwnFolder] = {}
        if catalog_prefix is not None:
            for layer in LAYERS:
                # The schemas contain only views and have separate locations, so dropping one deletes no table data.
                create_schema(
                    f"{catalog_prefix}{layer}", self.root / f"_catalog/{layer}"
                )

    def _remembered(self, buckets: int | None) -> int | None:
        layout_log = MetadataLog(self.root / "_layout")
        stored_buckets = layout_log.latest().get("buckets")
        if buckets not in (None, stored_buckets):
            layout_log.add({"buckets": buckets})
        return buckets or stored_buckets

    def sql_name(self, layer: str, name: str) -> str | None:
        """Return the qualified name of a table or view, or None if the warehouse is not registered in the catalog."""
        return (
            None
            if self.catalog_prefix is None
            else f"{self.catalog_prefix}{layer}.{name}"
        )

    def require_catalog(self) -> None:
        """Raise ``ValueError`` if the warehouse is not registered in the catalog, which publishing views requires."""
        if self.catalog_prefix is None:
            raise ValueError(
                "This job publishes views and needs a warehouse with a catalog prefix"
            )

    def table(
        self,
        namespace: str,
        name: str,
        schema: StructType,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Return the table at ``<root>/<namespace>/<name>``. Only bronze, silver and gold tables have a catalog name."""
        return Table(
            self.root / f"{namespace}/{name}",
            schema,
            partitioning,
            self._name_of(namespace, name),
            self._own_folders,
        )

    def keyed_table(
        self, namespace: str, name: str, schema: StructType, key: str
    ) -> KeyedTable:
        """Like ``table``, but return a table that is hash-partitioned and upserted by ``key``."""
        folder = self.root / f"{namespace}/{name}"
        partitioning = partition_by_hash(key, self.required_buckets())
        return KeyedTable(
            folder,
            schema,
            partitioning,
            self._name_of(namespace, name),
            self._own_folders,
            key=key,
        )

    def _name_of(self, namespace: str, name: str) -> str | None:
        return self.sql_name(namespace, name) if namespace in LAYERS else None

    def bronze(self, name: str) -> Table:
        """Return a bronze (raw) table."""
        return self.table("bronze", name, BRONZE_SCHEMAS[name])

    def silver(self, name: str) -> Table:
        """Return a silver (cleaned) table."""
        if self.buckets and name in SILVER_KEYS:
            schema = (
                PRODUCT_HISTORY_SCHEMA if name == PRODUCTS else SILVER_SCHEMAS[name]
            )
            return self.keyed_table("silver", name, schema, SILVER_KEYS[name])
        partitioning = (
            partition_by_month("sls_order_dt")
            if self.buckets and name == SALES
            else None
        )
        return self.table("silver", name, SILVER_SCHEMAS[name], partitioning)

    def required_buckets(self) -> int:
        """Return the bucket count that in-place updates require, or raise ``ValueError`` if it is not set."""
        if self.buckets is None:
            raise ValueError(
                "This job updates tables in place and needs a warehouse with buckets"
            )
        return self.buckets

    def mergeable(self, name: str) -> Table:
        """Return a silver table for in-place updates. Requires a bucketed warehouse."""
        self.required_buckets()
        return self.silver(name)

    def read_bronze(self, name: str) -> DataFrame:
        """Read a bronze table."""
        return self.bronze(name).read()

    def read_silver(self, name: str) -> DataFrame:
        """Read a silver table."""
        return self.silver(name).read().select(*SILVER_SCHEMAS[name].names)

    def rejected_lines(self, feed: str) -> Table:
        """Return the quarantine table for a feed's malformed lines."""
        return self.table("quarantine", f"{feed}_lines", REJECTED_LINES_SCHEMA)

    def rejected_rows(self, name: str, reason: str) -> Table:
        """Return the quarantine table for a table's raw rows that were rejected for the given reason."""
        return self.table("quarantine", f"{name}_{reason}", BRONZE_SCHEMAS[name])

    def load_journal(self, layer: str) -> MetadataLog:
        """Return the log of a layer's load results."""
        return MetadataLog(self.root / f"loads/{layer}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root.path}/checkpoints/{stream_name}"


def create_scratch_warehouse(
    spark: SparkSession, in_catalog: bool = False, buckets: int | None = None
) -> Warehouse:
    """Create an empty temporary warehouse whose files are kept until the application ends."""
    folder = create_scratch_folder(spark, "warehouse")
    prefix = f"trial_{folder.name[-8:]}_" if in_catalog else None
    return Warehouse(spark, folder.path, prefix, buckets)


@contextmanager
def trial_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield a scratch warehouse registered in the catalog. On exit, its schemas are dropped but its files are kept."""
    warehouse = create_scratch_warehouse(spark, in_catalog=True)
    try:
        yield warehouse
    finally:
        for layer in LAYERS:
            spark.sql(f"DROP SCHEMA {warehouse.catalog_prefix}{layer} CASCADE")
