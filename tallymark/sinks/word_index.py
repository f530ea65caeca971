"""A persistent inverted index that supports word lookups without a full scan."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tallymark.folders import Folder
from tallymark.sinks.files import write_and_reload


class WordIndex:
    """Postings hash-partitioned into shards by word, with each file sorted by word.

    A lookup prunes to one shard per word and uses Parquet statistics to skip most of it. The shard
    count is part of the layout: read an index with the count it was written with.
    """

    _SCHEMA = "word string, file_id bigint, n bigint, line_nos array<bigint>, shard int"

    def __init__(self, folder: Folder, num_shards: int = 16):
        self._folder = folder
        self._shards = num_shards

    def write(self, postings: DataFrame) -> None:
        # The rebalance hint splits large shards across multiple tasks and files based on size.
        sharded = postings.withColumn("shard", self._shard(col("word")))
        sorted_postings = sharded.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "word"
        )
        write_and_reload(sorted_postings, self._folder, "shard")

    def read(self) -> DataFrame:
        return self._table().drop("shard")

    def find(self, words: Sequence[str]) -> DataFrame:
        """Return the postings for the given words."""
        shard_filters = (col("shard") == self._shard(lit(word)) for word in words)
        predicate = reduce(or_, shard_filters, lit(False)) & col("word").isin(*words)
        return self._table().filter(predicate).drop("shard")

    def _table(self) -> DataFrame:
        return self._folder.spark.read.schema(self._SCHEMA).parquet(self._folder.path)

    def _shard(self, word: Column) -> Column:
        return pmod(F.hash(word), lit(self._shards))
