"""Predefined jobs over a directory of corpus tables. Each takes ``(spark, data_dir)``.

Jobs that can be expressed in plain SQL are followed by the equivalent DuckDB query.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaargraph.llm.arrays import id_count
from bazaargraph.llm.byte_bpe import ByteBpe, read_ranks
from bazaargraph.llm.corpus import read_corpus_table, tokenizer_file, text_or_empty
from bazaargraph.llm.decontamination import flag_contaminated
from bazaargraph.llm.sharding import document_size, with_shards
from bazaargraph.llm.simhash import near_duplicate_groups
from bazaargraph.llm.token_counts import with_token_counts
from bazaargraph.llm.token_store import TokenStore
from bazaargraph.llm.top_k import quantize_embedding, top_inner_products
from bazaargraph.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from bazaargraph.llm.url_filter import ALLOW, BLOCK, classify_urls, build_rule_table
from bazaargraph.sources.scratch import new_scratch_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
RANKS_FILENAME = "byte_bpe_50k.tiktoken"

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def token_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read back their offsets, counts and checksums."""
    store = TokenStore(spark, output or new_scratch_path(spark, "tokens"))
    docs = read_corpus_table(spark, data_dir, "documents")
    store.write(docs, tokenizer_file(TOKENIZER_FILENAME, tokenizer_dir), end_id=0)
    return store.documents().select(
        "doc_id",
        "start",
        id_count("ids").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 40
) -> DataFrame:
    """Assign documents to shards of equal byte size, by language, source and length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    sharded = with_shards(
        docs, ["lang", "source", F.log1p("n_chars")], n_shards=n_shards
    )
    return sharded.select(
        "doc_id",
        document_size().alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return classify_urls(pages, build_rule_table(spark, URL_RULES)).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(repr, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% held-out test split."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labelled documents that are not held out."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and count its toxic passages."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest neighbours by inner product for every hundredth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding("embedding", 1024).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % 100 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_inner_products(queries, vectors, k)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum([p[1] * p[2] FOR p IN list_zip(q.vector, c.vector)]), 0) AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
"""


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag those over the context length ``limit``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_token_counts(
        docs, tokenizer_file(TOKENIZER_FILENAME, tokenizer_dir)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )


def encode_with_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's token ``ids`` with SHA-256 digests of the ids and decoded bytes."""
    codec = ByteBpe(
        docs.sparkSession, read_ranks(tokenizer_file(RANKS_FILENAME, tokenizer_dir))
    )
    return codec.decode(codec.encode(docs)).select(
        "doc_id",
        id_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return the digests of both results."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return encode_with_digests(docs, tokenizer_dir).drop("ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))
