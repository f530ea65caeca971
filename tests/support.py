"""Helpers for comparing Spark results with SQL and with plain Python."""

import importlib
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymark.operators.joins import BROADCAST_LIMIT_KEY
from tallymark.operators.skew import HOT_KEY_SETTING
from tallymark.plans.catalog import JOBS
from tallymark.schemas import TABLE_SCHEMAS, TOPIC_RECORDS_SCHEMA
from tallymark.session import session_builder
from tallymark.sources.tables import get_table_path

REFERENCE_QUERIES = {
    name: sql
    for name, job in JOBS.items()
    if (
        sql := getattr(
            importlib.import_module(job.__module__), f"{name.upper()}_SQL", None
        )
    )
}

# Force the large-input code paths on small tables: disable broadcasts and split hot keys.
LARGE_INPUT_SETTINGS = {
    BROADCAST_LIMIT_KEY: "-1",
    HOT_KEY_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def start_session() -> SparkSession:
    spark = (
        session_builder("tallymark-tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        # A fractional-hour UTC offset exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(
    spark: SparkSession, rows: list[tuple], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame via Arrow so that reading it does not require Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    row_dicts = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def feed(job, *micro_batches, schema=TOPIC_RECORDS_SCHEMA) -> None:
    """Run micro-batches through a job, simulating a live stream that then becomes idle."""
    job.is_live = True
    for batch_id, rows in enumerate(micro_batches):
        job.process(
            make_df(job.folder.spark, rows, schema).select(*job.columns), batch_id
        )
        job.settle(quiet=False)
    job.settle(quiet=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_plan_metrics(df: DataFrame, node_suffix: str, metric: str) -> list[int]:
    """Run a query and return `metric` for each plan node whose name ends with `node_suffix`."""
    df.collect()
    metric_values = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name.endswith(node_suffix) and node.metrics().contains(metric):
            metric_values.append(node.metrics().apply(metric).value())
    return metric_values


def delete_last_commit(job_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    last_commit = max(job_dir.rglob("commits/[0-9]*"), key=lambda path: int(path.name))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(get_table_path(data_dir, table_name)).to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps, which compare equal across zones."""
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def has_same_rows(df: DataFrame, expected) -> bool:
    return collect_sorted_tuples(df) == sorted(expected, key=repr)


def record_words(record: dict) -> list[str]:
    text = (record["record_value"] or b"").decode(errors="replace")
    return [word for word in text.split(" ") if word]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert [dtype.id for dtype in actual.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    rows = zip(*(column.to_pylist() for column in columns), strict=True)
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )
