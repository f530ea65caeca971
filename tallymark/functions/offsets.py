"""Column expressions for parsing and aggregating offsets."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

MIN_OFFSET = -(2**63)
MAX_OFFSET = 2**63 - 1


def parse_offset(text: str) -> Column:
    """Parse an optional sign and ASCII digits as a 64-bit integer; return null if invalid.

    A plain cast is too lenient for ledger offsets because it accepts surrounding whitespace.
    """
    return when(col(text).rlike(r"\A[+-]?[0-9]+\z"), col(text).try_cast("long"))


def offset_range_aggs() -> list[Column]:
    """Return aggregate expressions for the half-open offset range and the record count."""
    return [
        F.min("record_offset").alias("from_offset"),
        (F.max("record_offset") + 1).alias("until_offset"),
        count("*").alias("n_records"),
    ]
