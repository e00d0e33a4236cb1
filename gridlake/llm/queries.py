"""Queries that run the corpus operators with production settings on a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from gridlake.llm import mixing, pii, toxicity
from gridlake.llm.decontamination import find_leaks
from gridlake.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from gridlake.llm.token_counts import count_tokens
from gridlake.llm.token_store import write_tokens
from gridlake.llm.vocabularies import Vocabulary
from gridlake.runtime import new_scratch_path
from gridlake.sources.datasets import read_dataset

SOURCE_WEIGHTS = (5, 2, 1)
CONTEXT_TOKENS = 2048
COUNTING_VOCABULARY = "word_bpe_49k.json"
TRAINING_VOCABULARY = "byte_bpe_50k.json"
CORE_PII_KINDS = ("email", "ip", "card", "phone")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and its sampled word count."""
    doc_sizes = mixing.materialize_doc_sizes(read_dataset(spark, data_dir, "documents"))
    sampled_words = (col("size") * col("copies")).alias("taken")
    copy_plan = mixing.plan_copies(doc_sizes, compute_mix_rates(doc_sizes), col("size"))
    return copy_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    documents = read_dataset(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(documents, fit_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four core kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    return pii.find_pii(read_dataset(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in CORE_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*CORE_PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag whether it exceeds the context window."""
    documents = read_dataset(spark, data_dir, "documents")
    counts = count_tokens(documents, Vocabulary.read(COUNTING_VOCABULARY))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near duplicates using four-word shingles and flag the documents to keep."""
    documents = read_dataset(spark, data_dir, "documents")
    return find_near_duplicates(documents, SimilarityConfig(shingle_words=4))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each (document, benchmark item) pair where the document contains the item."""
    documents = read_dataset(spark, data_dir, "documents")
    return find_leaks(documents, read_dataset(spark, data_dir, "benchmark"))


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards and summarize the stored tokens per document."""
    return write_shards_and_report(read_dataset(spark, data_dir, "documents"))


def compute_mix_rates(doc_sizes: DataFrame) -> DataFrame:
    """Compute each source's rate under ``SOURCE_WEIGHTS`` and the seed that best meets its target."""
    rates = mixing.compute_source_rates(
        doc_sizes, mixing.cyclic_weights(SOURCE_WEIGHTS), size=col("size")
    )
    return mixing.with_best_seeds(doc_sizes, rates, col("size"))


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_dataset(spark, data_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(
        read_dataset(spark, data_dir, "documents"), train_labels
    )


def write_shards_and_report(
    docs: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Write token shards and read back each document's ``start``, ``n_tokens`` and ``ids_crc32``.

    ``output_dir`` defaults to a new ``tokens-*`` directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "tokens")
    stored_docs = write_tokens(
        docs, Vocabulary.read(TRAINING_VOCABULARY), output_dir
    ).documents()
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
