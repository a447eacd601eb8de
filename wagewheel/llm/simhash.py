"""SimHash near-duplicate detection (Charikar, 2002) using a meet-in-the-middle Hamming search.

Null text is treated as empty. A text without words has fingerprint 0 and is matched like any other.
Exact duplicates share a fingerprint, and fingerprints are deduplicated before the search.
Empty input returns no rows.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnull, md5, struct, when
from xxhash import xxh64_intdigest

from wagewheel.llm.tables import materialize, unnest_columns, nest_columns
from wagewheel.llm.tasks import configure_executors
from wagewheel.llm.words import sanitize_text
from wagewheel.operators.components import connected_components
from wagewheel.operators.grouping import union_by_name, summarize, top_per_group
from wagewheel.operators.joins import lookup_join

SEED = 42
BITS = 64
HASHES_PER_VOTE = 1 << 16
VARIANTS_PER_TASK = 1_000_000


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the minimum
    ``doc_id`` in the connected component, or null if all its ids are null. Other columns are ignored.
    """
    return _assign_components(
        docs.select("doc_id", "text"), shingle_words, radius
    ).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the row with the smallest ``doc_id`` in each near-duplicate group, with all columns.

    Null ids sort last. Ties are broken by content, and identical rows are deduplicated.
    """
    dedup_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", md5("text").alias("body")
    )
    keyed = docs.select("doc_id", "text", dedup_key.alias("identity"))
    groups = _assign_components(keyed, shingle_words, radius)
    canonical_keys = materialize(
        summarize(groups, ["component"], "min(identity) AS identity").select("identity")
    )
    canonical_docs = lookup_join(
        nest_columns(docs, identity=dedup_key),
        canonical_keys,
        "identity",
        how="left_semi",
    )
    # Skip the second shuffle of the texts unless some rows share both id and text.
    if summarize(groups, ["identity"], "count(*) AS n").filter("n > 1").isEmpty():
        return unnest_columns(canonical_docs)
    return unnest_columns(
        top_per_group(
            canonical_docs, ["identity"], "xxhash64(to_json(row))", 1, "place"
        )
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count
    each time. A text with fewer than ``shingle_words`` words forms a single shingle.
    """

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        buffer = b"".join(
            _compute_fingerprint(text.as_py().lower().split(), shingle_words)
            for text in texts
        )
        return pa.array(np.frombuffer(buffer, "<i8"))

    return compute_fingerprints(sanitize_text(text).cast("binary"))


def _compute_fingerprint(words: list[bytes], width: int) -> bytes:
    width = min(width, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_votes = np.zeros(BITS, np.int64)
    while len(chunk := np.fromiter(islice(hashes, HASHES_PER_VOTE), "<u8")):
        bits = np.unpackbits(chunk.view(np.uint8)).reshape(-1, BITS)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(chunk)
    return np.packbits(bit_votes > 0).tobytes()


def find_hamming_edges(
    fingerprints: DataFrame, radius: int, waves: int = 4
) -> DataFrame:
    """Return ``(node, other)`` edges with the same connected components as all pairs within ``radius``.

    Each fingerprint emits every variant within half the radius, so close pairs share a join key.
    An odd radius can't be split evenly, so one side must flip an extra bit. In any pair, one
    fingerprint has most of the differing bits set, so the extended variants only need to clear
    bits. For radius 3, this gives 561 variants on average instead of 2,081.

    All fingerprints sharing a variant are within ``radius`` of those that emitted it as a base
    variant. Linking them to the smallest of these gives the same connectivity as listing all pairs.
    Variants are hash-partitioned into ``waves`` sequential shuffles to reduce peak disk usage.
    """
    nodes = materialize(fingerprints.selectExpr("fingerprint AS node").distinct())
    base_masks = [
        mask
        for num_bits in range(radius // 2 + 1)
        for mask in _generate_bit_masks(num_bits)
    ]
    extended_masks = _generate_bit_masks(radius // 2 + 1) if radius % 2 else []
    variants_per_node = len(base_masks) + (len(extended_masks) >> (radius // 2 + 1))
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, nodes.count() * variants_per_node // (waves * VARIANTS_PER_TASK)
    )
    partitioned = nodes.repartition(num_partitions)

    def generate_variants(wave: int, masks: list[int], condition: str) -> DataFrame:
        node_masks = partitioned.selectExpr(
            "node", f"explode(from_json('{masks}', 'array<long>')) AS mask"
        )
        variants = node_masks.filter(condition).selectExpr(
            "node ^ mask AS variant", "node"
        )
        return variants.filter(f"pmod(xxhash64(variant), {waves}) = {wave}")

    edges = []
    for emit in (partial(generate_variants, wave) for wave in range(waves)):
        base_variants = emit(base_masks, "true")
        extended_variants = emit(extended_masks, "(node & mask) = mask")
        min_nodes = summarize(
            base_variants.repartition(num_partitions, "variant"),
            ["variant"],
            "min(node) AS other",
        )
        all_variants = union_by_name(base_variants, extended_variants).repartition(
            num_partitions, "variant"
        )
        pairs = all_variants.join(min_nodes.hint("shuffle_hash"), "variant").filter(
            "node != other"
        )
        pairs = pairs.selectExpr(
            "least(node, other) AS node", "greatest(node, other) AS other"
        )
        edges.append(
            materialize(pairs.distinct().filter(f"bit_count(node ^ other) <= {radius}"))
        )
    return union_by_name(*edges).distinct()


def _generate_bit_masks(num_bits: int) -> list[int]:
    """Return every signed 64-bit integer with exactly ``num_bits`` bits set."""
    bit_values = [1 << bit for bit in range(BITS - 1)] + [-1 << (BITS - 1)]
    return [sum(combination) for combination in combinations(bit_values, num_bits)]


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Replace ``text`` with ``fingerprint``, an opaque ``component`` label and ``component_id``."""
    if shingle_words < 1 or radius < 0:
        raise ValueError(
            "shingles need a word at least, and the radius can't be negative"
        )
    configure_executors(docs.sparkSession)
    fingerprints = materialize(
        docs.withColumn("fingerprint", fingerprint("text", shingle_words)).drop("text")
    )
    labels = connected_components(find_hamming_edges(fingerprints, radius))
    labelled = lookup_join(
        fingerprints,
        materialize(labels.toDF("fingerprint", "component")),
        "fingerprint",
    )
    singleton_key = when(isnull("component"), col("fingerprint")).alias("alone")
    labelled = labelled.withColumn("component", struct("component", singleton_key))
    component_ids = summarize(labelled, ["component"], "min(doc_id) AS component_id")
    return lookup_join(labelled, component_ids, "component")
