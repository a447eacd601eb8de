"""Queries that run each operator on its full table with production settings and report the result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from wagewheel.llm.extraction import extract_text
from wagewheel.llm.language_model import ClassModel
from wagewheel.llm.mixing import MixConfig, plan_mix
from wagewheel.llm.packing import pack_pieces
from wagewheel.llm.search import PivotIndex, quantize
from wagewheel.llm.secret_scan import BASE_RULES, RULES, scan_secrets
from wagewheel.llm.sharding import assign_shards, shard_for_key
from wagewheel.llm.simhash import find_near_duplicate_groups
from wagewheel.llm.tables import read_table
from wagewheel.llm.tokenizing import tokenize_and_split
from wagewheel.llm.toxicity import ToxicityModel
from wagewheel.llm.words import sanitize_text

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096
MIX_CONFIG = MixConfig(weights=(5, 2, 1), scale=1.0, max_epochs=3)
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SIMHASH_SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
VECTOR_SCALE = 256
IS_QUERY_VECTOR = "vec_id % 50 = 0"
NUM_NEIGHBOURS = 5
TOXICITY_THRESHOLD = 0.3


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts by base rule and verdict.

    ``base_sha256`` hashes only the base rule spans. These cover the full match, so an assignment's
    span starts at the variable name.
    """
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = when(kind.isin(base_kinds), secret["match_start"]).otherwise(
            secret["start"]
        )
        rule_position = array_position(lit([rule.kind for rule in RULES]), kind)
        text = concat_ws(":", kind, start, secret["end"])
        return struct(
            start.alias("start"), rule_position.alias("rule"), text.alias("text")
        )

    def format_spans(secrets: Column | str) -> Column:
        return array_join(sort_array(transform(secrets, to_span))["text"], ",")

    def count_by(field: str, *values: str) -> list[Column]:
        return [
            size(filter_secrets(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return scan_secrets(docs).select(
        "doc_id",
        *count_by("kind", *base_kinds),
        sha2(format_spans(filter_secrets("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
        *count_by("verdict", "live", "example"),
        format_spans(filter_secrets("verdict", "live")).alias("live_spans"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, sf_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with a checksum.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count each document contributes to the mix, with its source's size and target."""
    return plan_mix(read_table(spark, sf_dir, "documents"), MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repeats AS taken",
        "source",
        "repeats",
    )


def shard_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard after adding one more shard."""
    text_bytes = sanitize_text("text").cast("binary")
    entries = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(entries, NUM_SHARDS).withColumn(
        "grown_shard", shard_for_key("doc_id", NUM_SHARDS + 1)
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum ``doc_id`` in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    return find_near_duplicate_groups(
        docs, SIMHASH_SHINGLE_WORDS, SIMHASH_RADIUS
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    return extract_text(read_table(spark, sf_dir, "pages")).selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS long) AS n_chars"
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each query vector's nearest neighbours by quantized inner product, excluding itself."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(IS_QUERY_VECTOR), NUM_NEIGHBOURS
    )


def language_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on four of five folds."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _in_fold(1, of=5)
    model = ClassModel.fit(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic ``start:end`` spans."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = train_toxicity_model(spark, sf_dir).score(docs)
    return scored.select(
        "doc_id",
        _in_fold(2, of=4).alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        expr(
            "array_join(transform(spans, s -> concat(s.start, ':', s.end)), ',') AS spans"
        ),
    )


def train_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train on the labelled documents, holding out one of four folds for evaluation."""
    train_labels = read_table(spark, sf_dir, "labels").filter(~_in_fold(2, of=4))
    return ToxicityModel.fit(read_table(spark, sf_dir, "documents"), train_labels)


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by the CRC-32 of ``doc_id`` as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
