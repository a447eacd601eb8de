"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All but the last preserve their input columns, regardless of column names. Texts are never
truncated, null texts are treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wagewheel.llm import queries
from wagewheel.llm.mixing import mix_sources
from wagewheel.llm.secret_scan import redact_secrets
from wagewheel.llm.simhash import drop_near_duplicates
from wagewheel.llm.tables import read_table, materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``.

    Only the text is scored, so nulls in other columns are ignored and duplicates get the same result.
    """
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each SimHash cluster.

    Null ids sort last, duplicate rows collapse to one, and texts with no words form one cluster.
    """
    return drop_near_duplicates(
        docs, queries.SIMHASH_SHINGLE_WORDS, queries.SIMHASH_RADIUS
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact live credentials and update ``n_chars`` without dropping any documents.

    Null sources count as one owner. Duplicate rows are kept and don't inflate a secret's frequency.
    """
    return redact_secrets(docs, length_column="n_chars")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words.

    Copies keep their id. Null counts as its own source, and identical rows are sampled equally often.
    """
    return mix_sources(docs, queries.MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every piece of every document, including duplicates, to a training sequence.

    An empty text yields one EOS token, null ids are preserved, and other columns are dropped.
    """
    return queries.build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
