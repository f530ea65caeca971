"""Inputs that ledger and audit jobs can load from more than one source."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallymark.folders import Folder
from tallymark.operators.ledger import get_initial_ledger, parse_ledger
from tallymark.schemas import CONSUMED_RANGES_SCHEMA
from tallymark.sinks.journal import read_journals
from tallymark.sinks.ledger import Ledger, ParquetLedger
from tallymark.sources.tables import read_table


def open_or_seed_ledger(
    data_dir: str, folder: Folder, ledger: Ledger | None = None
) -> Ledger:
    """Open `ledger` (default: the one in `folder`), seeding it from `stored_offsets` if new."""
    ledger = ledger or ParquetLedger(folder / "ledger")
    if ledger.is_new():
        ledger.load(
            read_table(folder.spark, data_dir, "stored_offsets"), folder / "quarantine"
        )
    return ledger


class RangeHistory(NamedTuple):
    """Consumed offset ranges, read from `data_dir` or a consumer's output folder (`journal`)."""

    spark: SparkSession
    data_dir: str
    journal: str | None = None

    def ranges(self) -> DataFrame:
        return self._read("consumed_ranges").select(*CONSUMED_RANGES_SCHEMA.names)

    def runs(self) -> DataFrame:
        """Return each `run_id` with its `group_name`."""
        runs = self._read("job_runs").select("run_id", "group_name")
        return runs.distinct() if self.journal else runs

    def opening(self) -> DataFrame:
        """Return the initial ledger state, before the first logged write."""
        df = self._read("stored_offsets")
        return get_initial_ledger(df) if self.journal else parse_ledger(df)

    def _read(self, table: str) -> DataFrame:
        if self.journal:
            return read_journals(Folder(self.spark, self.journal))
        return read_table(self.spark, self.data_dir, table)
