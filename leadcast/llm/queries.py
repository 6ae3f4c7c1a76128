"""Queries that run the corpus operators with production settings on a data directory's tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.llm.embedding_dedup import embedding_classes
from leadcast.llm.labels import is_held_out
from leadcast.llm.mixing import mix_sources
from leadcast.llm.passages import remove_repeated_passages
from leadcast.llm.quality import fit_quality_model, score_quality
from leadcast.llm.simhash import near_duplicate_classes
from leadcast.llm.tokenizer import Tokenizer
from leadcast.llm.top_k import top_inner_products
from leadcast.llm.toxicity import fit_toxicity_model, score_toxicity
from leadcast.llm.url_filter import ALLOW, BLOCK, declared_aliases, filter_urls
from leadcast.llm.vectors import quantised
from leadcast.llm.warc import read_warc, write_warc
from leadcast.operators.bounded import create_local_table
from leadcast.schemas import STRING, build_schema
from leadcast.session import scratch_folder
from leadcast.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
QUANTISATION_SCALE = 256
QUERY_STRIDE = 50

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources by temperature sampling, returning each document with its epoch and position."""
    return mix_sources(read_table(spark, data_dir, "documents")).documents


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    return _predict_labels(score_quality(docs, model), QUALITY_THRESHOLD)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, given the URL rules and aliases declared in its HTML."""
    return apply_url_rules(read_table(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five inner products for every 50th vector, after quantising to integers."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantised(F.col("embedding"), QUANTISATION_SCALE).alias("embedding")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return top_inner_products(queries, vectors).withColumnRenamed("item_id", "vec_id")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and report the removed spans."""
    docs = read_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the lowest id of its near-duplicates."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read each page's record back."""
    warc_dir = scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as token ids and report whether they decode to the original text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return Tokenizer.load().encode_and_verify(docs).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, training_labels(spark, data_dir))
    return _predict_labels(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), duplicate class and keep flag."""
    return embedding_classes(read_table(spark, data_dir, "embeddings"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the documents that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def apply_url_rules(pages: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """Apply ``URL_RULES``, resolving the pages' declared aliases and any crawler ``redirects``."""
    schema = build_schema(verdict=STRING, host=STRING, path=STRING)
    rules = create_local_table(pages.sparkSession, URL_RULES, schema)
    page_aliases = declared_aliases(pages)
    aliases = page_aliases if redirects is None else page_aliases.unionByName(redirects)
    return filter_urls(pages.select("page_id", "url"), rules, aliases).drop("url")


def _predict_labels(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
