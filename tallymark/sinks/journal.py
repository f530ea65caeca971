"""An audit journal of a consumer's ledger writes."""

from functools import reduce

from pyspark.sql import DataFrame

from tallymark.folders import Folder
from tallymark.operators.ranking import get_latest_per_key
from tallymark.schemas import CONSUMED_RANGES_SCHEMA, PARTITION
from tallymark.sinks.batch_tables import MergeTable

RUN_PREFIX = "run-"


class WriteJournal(MergeTable):
    """One run's ledger writes: the offset range and previous offset per batch and partition.

    `stored_at` is null for writes rejected by the monotonic offset check.
    """

    def __init__(self, run_folder: Folder):
        super().__init__(
            run_folder / "journal",
            f"{CONSUMED_RANGES_SCHEMA.toDDL()}, group_name string, n_records bigint, last_offset bigint, "
            "log_line string, revision bigint",
            lambda df: get_latest_per_key(df, ["batch_at", *PARTITION], ["revision"]),
        )


def read_journals(output: Folder) -> DataFrame:
    """Return the union of all run journals in a consumer's output folder."""
    runs = [name for name in output.names() if name.startswith(RUN_PREFIX)]
    if not runs:
        raise FileNotFoundError(f"{output.path} holds no run of a consumer")
    journals = [WriteJournal(output / run).read().drop("revision") for run in runs]
    return reduce(DataFrame.unionByName, journals)
