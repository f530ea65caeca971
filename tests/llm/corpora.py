"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "id",
    "group",
    "size",
    "bucket",
    "block",
    "copies",
    "row",
    "draw",
    "start",
    "vector",
    "ids",
    "score",
    "shard",
    "slot",
    "kept",
    "node",
    "host",
    "rule",
    "matches",
    "count",
    "odd.name",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "It's  they'll\tWE'VE, isn't.\r\n  trailing   ",
    "a <|endoftext|> b<|startoftext|>. <|ENDOFTEXT|>",
    "e\u0301 \u0323\u0301x ΟΔΟΣ İstanbul ﬁne\u00a0\u3000 wide \u0085 end\u2028",
    "数字 123456 ١٢٣ 👩‍👩‍👧 \x00\x1c \x7f ...a.,b , .",
    " \n x \n",
]


def prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of random pseudo-words."""
    syllables = [
        "an",
        "ber",
        "ci",
        "dor",
        "el",
        "fa",
        "gé",
        "in",
        "lo",
        "men",
        "or",
        "st",
        "tu",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[start : start + 9]) for start in range(0, n_words, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(rng: random.Random, n_words: int) -> str:
    """Generate deliberately corrupted text."""
    words = prose(rng, n_words).split()
    return rng.choice(
        ["!! ".join(words).upper(), "$$$ ".join(words), f"{words[0]} " * n_words]
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("clash").alias(name) for name in CONFLICTING_COLUMNS))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples and add the conflicting columns."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return with_conflicting_columns(
        make_df(spark, rows_with_source, DOCUMENTS_SCHEMA).repartition(3)
    )


def brute_force_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node id to (minimum id in its connected component, node degree)."""
    components = {node: {node} for node in ids}
    degrees = dict.fromkeys(ids, 0)
    for a, b in edges:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: (min(components[node]), degrees[node]) for node in ids}
