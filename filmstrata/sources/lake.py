"""Storage layout of the data lake."""

from functools import cached_property

from pyspark.sql import SparkSession

from filmstrata.rules import GOLD_PREFIX, LISTING_PREFIX, SILVER_PREFIX
from filmstrata.sources.bronze_files import BronzeFolder
from filmstrata.sources.catalog import Catalog
from filmstrata.sources.files import FileSystemClient
from filmstrata.sources.gold_tables import GoldTables
from filmstrata.sources.silver_table import SilverTable
from filmstrata.workspace import get_checkpoint_dir, generate_unique_name


class Lake:
    """The Bronze, Silver and Gold layers under `root`, with tables registered in `database`.

    `prefix` is the object key prefix under which the listing's Bronze files are stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        prefix: str = LISTING_PREFIX,
    ):
        self.spark = spark
        self.root = FileSystemClient(spark, str(root)).qualified(str(root))
        self.prefix = f"{prefix.strip('/')}/"
        self._database = database

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake with its own database in the shared checkpoint directory."""
        name = generate_unique_name("lake")
        return cls(spark, f"{get_checkpoint_dir(spark)}/{name}", database=name)

    @cached_property
    def catalog(self) -> Catalog:
        return Catalog(self.spark, self._database, f"{self.root}/warehouse")

    @cached_property
    def bronze(self) -> BronzeFolder:
        return BronzeFolder(
            self.spark, f"{self.root}/{self.prefix}", prefix=self.prefix
        )

    @cached_property
    def silver(self) -> SilverTable:
        return SilverTable(self.spark, f"{self.root}/{SILVER_PREFIX}")

    @cached_property
    def gold(self) -> GoldTables:
        return GoldTables(self.spark, f"{self.root}/{GOLD_PREFIX}", self.catalog)

    def register(self) -> Catalog:
        """Register Silver and the published Gold tables, and return the catalog."""
        self.silver.require_folder()
        self.catalog.sync_silver(self.silver)
        self.gold.register()
        return self.catalog

    def table_path(self, name: str) -> str:
        """Return the path of a derived table or report."""
        return f"{self.root}/tables/{name}"

    def checkpoint_path(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{name}"
