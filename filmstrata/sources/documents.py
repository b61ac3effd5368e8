"""Read and write document store collections, mapping rows to documents and columns to fields."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from filmstrata.concurrency import run_concurrently
from filmstrata.schemas import DATASETS
from filmstrata.sources import filesystem


@dataclass(frozen=True)
class DocumentStore:
    """A document store with one collection per table, accessed via any installed Spark connector.

    ``collections`` maps each table to its target, which is passed to the connector as the option
    named by ``target_option``. ``options`` holds other connector options, such as the connection
    URI, and is excluded from ``repr`` because it may contain credentials.
    """

    collections: Mapping[str, str]
    format: str = "json"
    target_option: str = "path"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if len(set(self.collections.values())) < len(self.collections):
            raise ValueError(
                "tables that share a collection would overwrite each other"
            )

    @classmethod
    def in_folder(
        cls, root: str, folder_names: Mapping[str, str] | None = None
    ) -> DocumentStore:
        """Create a JSON store for titles and ratings. Folder names default to the table names."""
        folder_names = {table: table for table in DATASETS} | dict(folder_names or {})
        return cls(
            {table: filesystem.join(root, name) for table, name in folder_names.items()}
        )

    def _options(self, table: str) -> dict[str, str]:
        return {**self.options, self.target_option: self.collections[table]}

    def write(self, df: DataFrame, table: str) -> None:
        """Overwrite a table's collection."""
        df.write.format(self.format).options(**self._options(table)).mode(
            "overwrite"
        ).save()

    def write_all(
        self, spark: SparkSession, tables: Mapping[str, DataFrame]
    ) -> dict[str, str]:
        """Overwrite multiple collections concurrently and return each table's target."""
        run_concurrently(
            spark, {name: partial(self.write, df, name) for name, df in tables.items()}
        )
        return {name: self.collections[name] for name in tables}

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a collection as one row per document, with nulls for missing fields."""
        return (
            spark.read.format(self.format)
            .options(**self._options(table))
            .schema(schema)
            .load()
        )
