"""Build token shards from raw documents: detoxify, deduplicate, decontaminate, mix and tokenize.

Each stage reads the previous stage's output and is checkpointed to Parquet before the next one
starts, so losing an executor recomputes at most part of one stage. All stages except the last
preserve the input schema. Null and empty texts pass the filters and match no other document, so
they reach the mixing stage and are encoded as just the end-of-document token. Empty input produces
empty output. See the operator modules for how null IDs and duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.llm import mixing, queries
from gridlake.llm.decontamination import drop_contaminated
from gridlake.llm.near_duplicates import drop_near_duplicates
from gridlake.llm.toxicity import drop_toxic
from gridlake.runtime import snapshot
from gridlake.sources.datasets import read_dataset

TOKEN_DIR_CONFIG_KEY = "spark.gridlake.tokens.dir"


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the documents and labels in ``sf_dir``."""
    return drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark dataset in ``sf_dir``."""
    return drop_contaminated(docs, read_dataset(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Repeated documents keep their ID."""
    return mixing.mix_sources(
        docs, queries.compute_mix_rates(mixing.materialize_doc_sizes(docs))
    )


def write_token_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write each row as token IDs and return its location and checksum, read back from the shards.

    Shards are written to ``spark.gridlake.tokens.dir``, which must be a new directory. If that
    setting is missing, they go to a new ``tokens-*`` directory under ``spark.checkpoint.dir``.
    """
    return queries.write_shards_and_report(
        docs, spark.conf.get(TOKEN_DIR_CONFIG_KEY, None)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_output", write_token_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset in ``sf_dir`` and return the final report."""
    docs = read_dataset(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = snapshot(stage(spark, docs, sf_dir))
    return docs
