"""Date-partitioned catalog tables that support partition overwrite and survive the loss of an in-memory catalog."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martwright.sources import catalog, files
from martwright.sources.catalog import quote_identifier, quote_literal
from martwright.sources.releases import Release, TableStore


class DatePartitionedTable:
    """A table partitioned by the date column ``partition_column``, created if it does not exist.

    The table directory is a ``TableStore`` that tracks the files of each partition. If the table or any of
    its partitions are missing from the catalog, they are recovered from the store.
    """

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, partition_column: str
    ):
        self.spark = spark
        self.table = quote_identifier(name)
        self.column = partition_column
        table_dir = catalog.get_table_location(spark, name)
        catalog.create_table(
            spark,
            name,
            schema,
            [partition_column],
            location=table_dir if files.exists(spark, table_dir) else None,
        )
        self.store = TableStore(spark, table_dir)
        release = self.store.current()
        if partition_clauses := [
            f"{self._partition(partition_date)} {self._location(release, partition_date)}"
            for partition_date in release.parts
        ]:
            spark.sql(
                f"ALTER TABLE {self.table} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )

    def replace_day(self, partition_date: date, df: DataFrame) -> None:
        """Overwrite the partition for ``partition_date`` with ``df``, even if it is empty.

        The data is written to a new directory, and a single catalog update then switches the partition location.
        Readers see either the old rows or the new ones, and files from an interrupted run are never read.
        """
        with self.store.draft() as draft:
            draft.replace(
                str(partition_date),
                df.to(self.spark.table(self.table).drop(self.column).schema),
            )
        partition_clause = self._partition(str(partition_date))
        location_clause = self._location(draft, str(partition_date))
        self.spark.sql(
            f"ALTER TABLE {self.table} ADD IF NOT EXISTS {partition_clause} {location_clause}"
        )
        self.spark.sql(
            f"ALTER TABLE {self.table} {partition_clause} SET {location_clause}"
        )

    def _partition(self, partition_date: str) -> str:
        return f"PARTITION ({quote_identifier(self.column)} = {quote_literal(partition_date)})"

    @staticmethod
    def _location(release: Release, partition_date: str) -> str:
        (partition_dir,) = release.folders(partition_date)
        return f"LOCATION {quote_literal(partition_dir)}"
