"""Offset ledgers that persist the next offset to read (`ledger_offset`) per topic partition."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallymark.folders import Folder
from tallymark.operators.ledger import parse_ledger, find_unparsable_rows
from tallymark.operators.ranking import get_latest_per_key
from tallymark.schemas import PARTITION
from tallymark.sinks.batch_tables import MergeTable
from tallymark.sinks.files import write_if_absent

LEDGER_COLUMNS = [*PARTITION, "ledger_offset"]


class Ledger(ABC):
    """Base class for offset ledgers with snapshot reads and idempotent upserts."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return a snapshot of the ledger that is unaffected by later upserts."""

    @abstractmethod
    def upsert(self, offsets: DataFrame) -> None:
        """Atomically upsert `offsets`, which must have one row per partition.

        A null offset deletes the partition's row.
        """

    @abstractmethod
    def is_new(self) -> bool:
        """Return True if nothing has been written to the ledger yet."""

    def advance(self, offsets: DataFrame) -> None:
        """Upsert only new or higher offsets, so a replay cannot rewind the ledger."""
        current = self.read().withColumnRenamed("ledger_offset", "current")
        is_new_or_higher = col("current").isNull() | (
            col("ledger_offset") > col("current")
        )
        self.upsert(offsets.join(current, PARTITION, "left").filter(is_new_or_higher))

    def load(self, stored_offsets: DataFrame, quarantine: Folder) -> None:
        """Import offsets stored as `offset_text`, quarantining rows that fail to parse."""
        write_if_absent(find_unparsable_rows(stored_offsets), quarantine)
        self.upsert(parse_ledger(stored_offsets))


class ParquetLedger(Ledger):
    """A Parquet-backed ledger. An upsert writes only the affected topic partitions."""

    _SCHEMA = "topic string, partition_id bigint, ledger_offset bigint, revision bigint"

    def __init__(self, folder: Folder):
        self._table = MergeTable(
            folder,
            self._SCHEMA,
            lambda df: get_latest_per_key(df, PARTITION, ["revision"]),
        )

    def read(self) -> DataFrame:
        return (
            self._table.read().filter(col("ledger_offset").isNotNull()).drop("revision")
        )

    def is_new(self) -> bool:
        return self._table.next_batch_id() == 0

    def upsert(self, offsets: DataFrame) -> None:
        revision = self._table.next_batch_id()
        revision_col = lit(revision).cast("long").alias("revision")
        self._table.add(offsets.select(*LEDGER_COLUMNS, revision_col), revision)
