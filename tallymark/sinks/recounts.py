"""A versioned table of word counts, where recounting a batch replaces its previous counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallymark.folders import Folder
from tallymark.operators.audits import BATCH
from tallymark.operators.joins import lookup_join
from tallymark.operators.ranking import get_latest_per_key
from tallymark.sinks.batch_tables import BatchLog, MergeTable

_BATCH_SCHEMA = "run_id bigint, batch_at timestamp, revision bigint"


class RecountTable:
    """Word counts by `run_id` and `batch_at`.

    Each recount is written as a new revision, then an index is updated to map the affected batches
    to that revision. This makes a recount atomic and avoids creating a folder per batch.
    """

    def __init__(self, folder: Folder):
        self._counts = BatchLog(
            folder / "counts", f"{_BATCH_SCHEMA}, word string, n bigint"
        )
        self._index = MergeTable(
            folder / "index",
            _BATCH_SCHEMA,
            lambda df: get_latest_per_key(df, BATCH, ["revision"]),
        )

    def replace(self, batches: DataFrame, counts: DataFrame) -> DataFrame:
        """Replace all counts for `batches` with `counts` and return them reloaded from storage."""
        revision = self._index.next_batch_id()
        revision_col = lit(revision).cast("long")
        stored_counts = self._counts.write(
            counts.withColumn("revision", revision_col), revision
        )
        self._index.add(batches.withColumn("revision", revision_col), revision)
        return stored_counts.drop("revision")

    def read(self) -> DataFrame:
        current = lookup_join(
            self._counts.read(), self._index.read(), [*BATCH, "revision"], "left_semi"
        )
        return current.drop("revision")
