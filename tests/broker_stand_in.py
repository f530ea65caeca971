"""A fake streaming source that mimics the Kafka connector's options, schema and offsets.

It serves one topic without a broker. The `log` option is a JSON map from partition to synthetic
message values. A null represents a message removed by retention, or a transaction marker.
"""

import json
from datetime import UTC, datetime

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset long, "
    "timestamp timestamp, timestampType int"
)


class FakeKafkaDataSource(DataSource):
    def schema(self):
        return KAFKA_SCHEMA

    def streamReader(self, schema):
        return _FakeKafkaStreamReader(self.options)


class _FakeKafkaStreamReader(DataSourceStreamReader):
    def __init__(self, options):
        self.topic = options["subscribe"]
        self.start = options["startingOffsets"]
        self.log = json.loads(options["log"])

    def initialOffset(self):
        """Resolve starting offsets, rejecting missing or out-of-range ones like the connector."""
        earliest = {
            partition_id: next(
                (offset for offset, value in enumerate(values) if value is not None),
                len(values),
            )
            for partition_id, values in self.log.items()
        }
        if self.start == "earliest":
            return {self.topic: earliest}
        requested = json.loads(self.start).get(self.topic, {})
        if set(requested) != set(self.log):
            raise ValueError("startingOffsets must name all partitions and no others")
        start_offsets = {
            p: earliest[p] if offset == -2 else offset
            for p, offset in requested.items()
        }
        if not all(
            earliest[p] <= offset <= len(self.log[p])
            for p, offset in start_offsets.items()
        ):
            raise ValueError("a start offset is out of range")
        return {self.topic: start_offsets}

    def latestOffset(self):
        return {
            self.topic: {
                partition_id: len(values) for partition_id, values in self.log.items()
            }
        }

    def partitions(self, start, end):
        return [
            InputPartition((partition_id, start[self.topic][partition_id], end_offset))
            for partition_id, end_offset in end[self.topic].items()
        ]

    def read(self, partition):
        partition_id, start_offset, end_offset = partition.value
        for offset in range(start_offset, end_offset):
            if (value := self.log[partition_id][offset]) is not None:
                yield None, value.encode(), self.topic, int(
                    partition_id
                ), offset, datetime.now(UTC), 0
