"""Explicit input table schemas. Nothing is inferred, so schema drift fails fast."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Key columns that identify a topic partition and a record within it.
PARTITION = ["topic", "partition_id"]
POSITION_COLUMNS = [*PARTITION, "record_offset"]

_TEXT = StringType()
_LONG = LongType()
_BYTES = BinaryType()
_TIME = TimestampType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TOPIC_RECORDS_SCHEMA = _schema(
    topic=_TEXT,
    partition_id=_LONG,
    record_offset=_LONG,
    record_key=_BYTES,
    record_value=_BYTES,
    created_at=_TIME,
    arrived_at=_TIME,
)
SOCKET_LINES_SCHEMA = _schema(
    line_id=_LONG, conn_id=_LONG, arrived_at=_TIME, line_text=_TEXT
)
TEXT_FILES_SCHEMA = _schema(
    file_id=_LONG, file_path=_TEXT, modified_at=_TIME, file_text=_TEXT
)
STORED_OFFSETS_SCHEMA = _schema(topic=_TEXT, partition_id=_LONG, offset_text=_TEXT)
CONSUMED_RANGES_SCHEMA = _schema(
    run_id=_LONG,
    batch_at=_TIME,
    topic=_TEXT,
    partition_id=_LONG,
    from_offset=_LONG,
    until_offset=_LONG,
    stored_at=_TIME,
)
JOB_RUNS_SCHEMA = _schema(
    run_id=_LONG,
    app_name=_TEXT,
    args=ArrayType(_TEXT),
    group_name=_TEXT,
    topics=ArrayType(_TEXT),
    offset_reset=_TEXT,
    started_at=_TIME,
    stopped_at=_TIME,
    restart_of=_LONG,
)
BROKER_MARKS_SCHEMA = _schema(
    topic=_TEXT,
    partition_id=_LONG,
    polled_at=_TIME,
    earliest_offset=_LONG,
    latest_offset=_LONG,
)
TOPIC_CATALOG_SCHEMA = _schema(topic=_TEXT, cleanup_policy=_TEXT, feed_kind=_TEXT)
TOPIC_PARTITIONS_SCHEMA = _schema(topic=_TEXT, partition_id=_LONG, leader_host=_TEXT)
SEARCH_TERMS_SCHEMA = _schema(term_id=_LONG, term=_TEXT)

TABLE_SCHEMAS = {
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "socket_lines": SOCKET_LINES_SCHEMA,
    "text_files": TEXT_FILES_SCHEMA,
    "stored_offsets": STORED_OFFSETS_SCHEMA,
    "consumed_ranges": CONSUMED_RANGES_SCHEMA,
    "job_runs": JOB_RUNS_SCHEMA,
    "broker_marks": BROKER_MARKS_SCHEMA,
    "topic_catalog": TOPIC_CATALOG_SCHEMA,
    "topic_partitions": TOPIC_PARTITIONS_SCHEMA,
    "search_terms": SEARCH_TERMS_SCHEMA,
}


def require_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns in `schema`; raise ValueError if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"expected {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError("input does not match its schema: " + "; ".join(mismatches))
    return df.select(*schema.names)
