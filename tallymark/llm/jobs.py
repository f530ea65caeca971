"""Predefined corpus jobs: each applies one operator to a whole table in a data directory.

Where all or part of a job's result can be expressed in SQL, a constant next to the job holds the
DuckDB reference query, and the tests compare the two results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, octet_length, sha2, size

from tallymark.folders import resolve_output_folder
from tallymark.llm.bpe import encode_documents
from tallymark.llm.embedding_dedup import ProjectionDedup
from tallymark.llm.jaccard import JaccardJoin
from tallymark.llm.licenses import scan_licenses
from tallymark.llm.mixing import MixPlan, mix_sources
from tallymark.llm.quality import QualityClassifier
from tallymark.llm.sharding import ShardTree, write_shards
from tallymark.llm.tables import read_corpus_table
from tallymark.llm.token_store import TokenStore
from tallymark.llm.tokenizer import resolve_tokenizer_path
from tallymark.llm.top_k import quantize, search_top_k
from tallymark.llm.urls import ALLOW, BLOCK, filter_urls, create_rules_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
N_SHARDS = 8
URL_RULES = [
    (ALLOW, "org/"),
    (BLOCK, "example.org/es/"),
    (BLOCK, "example.org/en/1"),
    (ALLOW, "com/fr/"),
    (BLOCK, "com/de/"),
]


def is_held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on the labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return QualityClassifier.fit(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def build_standard_mix(documents: DataFrame) -> MixPlan:
    """Mix sources with cyclic weights 3, 1, 2, a 150% word budget and at most two epochs each."""
    return mix_sources(documents, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def encode_with_digests(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode documents; return token `ids` and digests of the ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    return encode_documents(documents, tokenizer_path, decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return JaccardJoin().classes(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag those in the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = train_quality_classifier(spark, data_dir).score(documents)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        size("line_scores").alias("n_lines"),
        "n_bad_lines",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources to their target weights and return the word count each document contributes."""
    return build_standard_mix(read_corpus_table(spark, data_dir, "documents")).usage()


def token_shards(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token ids as wavelet matrices and return a per-document manifest."""
    store = TokenStore.write(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_output_folder(spark, output, "tokens").path,
        resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-10 inner product search, using every hundredth vector as a query."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize(col("embedding"), 1024).alias("vector")
    )
    queries = vectors.filter("vec_id % 100 = 0").withColumnRenamed("vec_id", "query_id")
    return search_top_k(vectors, queries, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id % 100 = 0 AND v.vec_id <> q.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
"""


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and their locations."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings with cosine similarity of 0.9 or more and mark one per cluster as kept."""
    return ProjectionDedup().components(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return encode_with_digests(documents, tokenizer_dir).drop("ids")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and its alias URLs."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"),
        create_rules_table(spark, URL_RULES),
    )


def document_shards(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to eight shards and return their assignments for both eight and nine shards.

    Eight shards fill two regions of two racks each. The ninth is placed in a new region, so
    rebalancing moves rows only to that shard.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    folder = resolve_output_folder(spark, output, "shards")
    text = coalesce(col("text").cast("string"), lit(""))
    rebalanced_location = ShardTree.regular(N_SHARDS + 1).locate(col("doc_id"))
    return write_shards(documents, ShardTree.regular(N_SHARDS), folder.path).select(
        "doc_id",
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_location["shard"].alias("grown_shard"),
        "region",
        "rack",
    )
