"""Exact top-k inner-product search with a pivot-distance index (iDistance; Jagadish et al., 2005).

Vectors are keyed by their nearest pivot and their distance to it, so each run of sorted keys is an
annulus around a pivot. The triangle inequality gives a lower bound on the distance from a query to
any vector in an annulus. Since 2 q.x = |q|^2 + |x|^2 - |q - x|^2, this gives an upper bound on the
score. An annulus is pruned for a query if its upper bound is below the query's k-th best score.

When pruning is ineffective, every query must search every pivot. The sorted keys are therefore
range-partitioned into segment groups of bounded size (the ``shelf`` column), and a query is
shuffled once per group rather than once per pivot.

Vectors are integer arrays, and shorter ones are zero-padded. A row is skipped if its id or vector
is null, if the vector contains a null, or if its norm is 2^31 or more, as scores could overflow.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    isnotnull,
    lit,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from wagewheel.llm.tables import materialize_with_row_id, materialize
from wagewheel.llm.tasks import (
    Batches,
    to_single_row_list,
    configure_executors,
    find_run_starts,
)
from wagewheel.operators.grouping import union_by_name, summarize, top_per_group
from wagewheel.operators.joins import lookup_join

ANNULUS_ROWS = 128
SEGMENT_ROWS = 2048
BLOCK_QUERIES = 1024
SEGMENT_GROUP_COMPONENTS = 1 << 23
NO_SCORE = -(2**63) + 1
# Upper bounds are padded by this fraction of the squared norms involved, well above rounding error.
TOLERANCE = 1e-6

KEYED_SCHEMA = "vec_id long, vector binary, pivot long, radius double"
SEGMENT_SCHEMA = (
    "pivot long, longest double, ids array<long>, radii array<double>, vectors binary"
)
BLOCK_SCHEMA = (
    "block array<struct<row_id:long,vec_id:long,pivot:long,floor:long,vector:binary>>"
)
MATCH_SCHEMA = "row_id long, query_id long, vec_id long, score long"


def quantize(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Null and non-finite values become null."""
    return transform(
        embedding, lambda x: when(F.abs(x) < math.inf, floor(x.cast("double") * scale))
    )


@dataclass(frozen=True)
class PivotIndex:
    """An iDistance index that stores all vectors in key order in bounded-size ``segments`` rows.

    ``cells`` holds statistics for each non-empty pivot: the minimum and maximum distance of its
    vectors, their maximum squared norm, the segment count, and the first and last segment group.
    Vectors are serialized using the smallest integer type that fits all components.
    """

    pivots: np.ndarray
    cells: pa.Table
    segments: DataFrame

    @classmethod
    def build(
        cls, vectors: DataFrame, max_pivots: int = 1024, sample_rows: int = 16_384
    ) -> PivotIndex:
        """Build an index from ``vec_id`` and ``vector``; other columns are ignored.

        Pivots are k-means centroids of at most ``sample_rows`` vectors. They affect only speed.
        """
        configure_executors(vectors.sparkSession)
        valid_vectors = materialize(_filter_valid_vectors(vectors))
        num_vectors, width, dtype = _profile_vectors(valid_vectors)
        valid_vectors = _pad_vectors(valid_vectors, width)
        hash_sample = valid_vectors.filter(
            f"pmod(xxhash64(vec_id), {num_vectors // (2 * sample_rows) + 1}) = 0"
        )
        sample = (
            hash_sample.orderBy(xxhash64("vector", "vec_id"))
            .limit(sample_rows)
            .toArrow()
        )
        points = _to_matrix(sample["vector"].combine_chunks().flatten(), width)
        pivots = _fit_centroids(
            points, min(max_pivots, math.isqrt(num_vectors) // 4 + 1)
        )

        parallelism = vectors.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            min(parallelism, len(pivots)),
            math.ceil(num_vectors * width / SEGMENT_GROUP_COMPONENTS),
        )
        keyed = _assign_pivots(valid_vectors, pivots, dtype)
        sort_keys = "pivot", "radius", "row_id"
        sorted_vectors = keyed.repartitionByRange(
            num_groups, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        segments = sorted_vectors.mapInArrow(
            partial(_build_segments, width=width), SEGMENT_SCHEMA
        )
        segments = materialize_with_row_id(
            segments.withColumn("shelf", spark_partition_id())
        )
        cells = summarize(
            segments,
            ["pivot"],
            "min(array_min(radii)) AS near",
            "max(array_max(radii)) AS far",
            "max(longest) AS longest",
            "count(*) AS segments",
            "min(shelf) AS first_shelf",
            "max(shelf) AS last_shelf",
        )
        return cls(pivots, cells.toArrow().sort_by("pivot"), segments)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` matches.

        Ties go to the smaller ``vec_id``. Rows with the query's own id are excluded, and if fewer
        than ``k`` remain, all are returned. Neither queries nor indexed rows are deduplicated. Each
        query searches its nearest pivot first, then uses that k-th score to prune other pivots.
        """
        if k < 1:
            raise ValueError("k must be positive")

        def select_top_k(matches: DataFrame) -> DataFrame:
            return top_per_group(matches, ["row_id"], "score DESC, vec_id", k, "rank")

        valid_queries = materialize(
            _pad_vectors(_filter_valid_vectors(queries), self.pivots.shape[1])
        )
        num_queries, _, dtype = _profile_vectors(valid_queries)
        keyed_queries = _assign_pivots(valid_queries, self.pivots, dtype)
        num_partitions = num_queries // BLOCK_QUERIES + 1
        unbounded = keyed_queries.withColumn("floor", lit(NO_SCORE))
        initial_matches = materialize(
            select_top_k(
                self._search_home(_partition_by_pivot(unbounded, num_partitions), k)
            )
        )
        thresholds = initial_matches.filter(f"rank = {k}").selectExpr(
            "row_id", "score AS floor"
        )
        bounded = lookup_join(keyed_queries, thresholds, "row_id").withColumn(
            "floor", coalesce("floor", lit(NO_SCORE))
        )
        other_matches = self._search_abroad(
            _partition_by_pivot(bounded, num_partitions), k
        )
        top_matches = select_top_k(
            union_by_name(initial_matches.drop("rank"), other_matches)
        )
        return top_matches.select("query_id", "rank", "vec_id", "score")

    def meet(self, blocks: DataFrame) -> DataFrame:
        """Join each query block to every segment of its ``pivot``, salting the key to handle skew.

        Duplicate vectors share a pivot, so one pivot may hold a third of all vectors. A pivot with
        more segments than average is split into average-sized salt buckets (``stripe``), and its
        blocks are replicated to each bucket. There are at most twice as many buckets as pivots.
        """
        segment_counts = np.ones(len(self.pivots))
        segment_counts[self.cells["pivot"].to_numpy()] = self.cells[
            "segments"
        ].to_numpy()
        salt_counts = (
            np.ceil(segment_counts / math.ceil(segment_counts.mean()))
            .astype(int)
            .tolist()
        )
        salt_count_expr = f"from_json('{salt_counts}', 'array<long>')[int(pivot)]"
        salted_segments = self.segments.selectExpr(
            "*", f"pmod(xxhash64(row_id), {salt_count_expr}) AS stripe"
        )
        replicated_blocks = blocks.selectExpr(
            "*", f"explode(sequence(0L, {salt_count_expr} - 1)) AS stripe"
        )
        # Force a sort-merge join: Spark can't size Python output and would broadcast it however large.
        return lookup_join(
            salted_segments,
            replicated_blocks.hint("merge"),
            "pivot",
            "stripe",
            how="inner",
        )

    def _search_home(self, queries: DataFrame, k: int) -> DataFrame:
        """Search the vectors assigned to each query's nearest pivot."""
        pivots = self.pivots

        def route_queries(batches: Batches) -> Batches:
            for pivot_batch in _split_batches_by_pivot(batches, BLOCK_QUERIES):
                block = to_single_row_list(pivot_batch.to_struct_array())
                yield pa.record_batch(
                    {"pivot": pivot_batch["pivot"][:1], "block": block}
                )

        def search_partition(batches: Batches) -> Batches:
            for batch in batches:
                for row in batch.to_struct_array():
                    segments = [_Segment(row, pivots)]
                    yield _expand_annuli(row["block"].values, segments, k, home=True)

        blocks = queries.mapInArrow(route_queries, f"pivot long, {BLOCK_SCHEMA}")
        return self.meet(blocks).mapInArrow(search_partition, MATCH_SCHEMA)

    def _search_abroad(self, queries: DataFrame, k: int) -> DataFrame:
        """Search the other pivots. Each task buffers one segment group and streams the queries."""
        pivots = self.pivots
        pivot_ids, first_group, last_group, *extent = (
            self.cells[name].to_numpy()
            for name in ("pivot", "first_shelf", "last_shelf", "near", "far", "longest")
        )
        num_groups = int(last_group.max(initial=0)) + 1

        def route_queries(batches: Batches) -> Batches:
            for batch in _limit_batch_size(batches, BLOCK_QUERIES):
                points = _unpack_vectors(batch["vector"], pivots.shape[1])
                upper_bounds = compute_score_upper_bounds(
                    points, _pairwise_distances(points, pivots[pivot_ids]), *extent
                )
                needs_pivot = upper_bounds >= batch["floor"].to_numpy()[:, None]
                needs_pivot &= pivot_ids != batch["pivot"].to_numpy()[:, None]
                for group in range(num_groups):
                    needs_group = needs_pivot[
                        :, (first_group <= group) & (group <= last_group)
                    ].any(axis=1)
                    if needs_group.any():
                        block = to_single_row_list(
                            batch.filter(needs_group).to_struct_array()
                        )
                        yield pa.record_batch(
                            {"shelf": np.int32([group]), "block": block}
                        )

        def search_partition(batches: Batches) -> Batches:
            segments = []
            for batch in batches:
                for row in batch.to_struct_array():
                    if not row["block"].is_valid:
                        segments.append(_Segment(row, pivots))
                    elif segments:
                        yield _expand_annuli(
                            row["block"].values, segments, k, home=False
                        )

        blocks = queries.mapInArrow(route_queries, f"shelf int, {BLOCK_SCHEMA}")
        colocated = union_by_name(self.segments, blocks).repartitionById(
            num_groups, "shelf"
        )
        return colocated.sortWithinPartitions(isnotnull("block")).mapInArrow(
            search_partition, MATCH_SCHEMA
        )


class _Segment:
    """A ``segments`` row decoded into NumPy arrays, with per-annulus bounds in ``extent``."""

    def __init__(self, row: pa.StructScalar, pivots: np.ndarray):
        self.pivot = row["pivot"].as_py()
        self.centre = pivots[[self.pivot]]
        self.ids = row["ids"].values.to_numpy().copy()
        self.vectors = _decode_int_matrix(
            row["vectors"].as_py(), len(self.ids), pivots.shape[1]
        )
        radii = row["radii"].values.to_numpy()
        starts = np.arange(0, len(self.ids), ANNULUS_ROWS)
        max_radii, max_sq_norms = (
            np.maximum.reduceat(x, starts)
            for x in (radii, _squared_norms(self.vectors))
        )
        self.extent = radii[starts], max_radii, max_sq_norms
        self.longest = max_sq_norms.max()


def _expand_annuli(
    block: pa.StructArray, segments: list[_Segment], k: int, home: bool
) -> pa.RecordBatch:
    """Return a query block's top-k matches, scanning each segment's highest-bound annuli first.

    If ``home`` is set, a query searches only its nearest pivot's segments; otherwise it skips them.
    """
    row_ids, query_ids, query_pivots, thresholds = (
        block.field(name).to_numpy() for name in ("row_id", "vec_id", "pivot", "floor")
    )
    queries = _unpack_vectors(block.field("vector"), segments[0].centre.size)
    points = queries.astype(float)
    # Floats multiply much faster and are exact while partial sums stay below 2^24 (2^53 for doubles).
    max_sq_score = _squared_norms(points).max() * max(
        segment.longest for segment in segments
    )
    exact_dtype = (
        np.float32
        if max_sq_score < 2.0**46
        else float if max_sq_score < 2.0**104 else np.int64
    )
    queries = queries.astype(exact_dtype)

    top_scores, top_ids = np.full((2, len(queries), k), NO_SCORE)
    for segment in segments:
        upper_bounds = compute_score_upper_bounds(
            points, _pairwise_distances(points, segment.centre), *segment.extent
        )
        scan_order = np.argsort(-upper_bounds.mean(axis=0))
        upper_bounds[(query_pivots == segment.pivot) != home] = -np.inf
        vectors = segment.vectors.astype(exact_dtype)
        for annulus in scan_order:
            active_idx = np.flatnonzero(upper_bounds[:, annulus] >= thresholds)
            rows = slice(annulus * ANNULUS_ROWS, (annulus + 1) * ANNULUS_ROWS)
            scores = vectors[rows] @ queries[active_idx].T
            meets_threshold = (
                scores.max(axis=0).astype(np.int64) >= thresholds[active_idx]
            )
            if not meets_threshold.any():
                continue
            scores = scores.T[meets_threshold].astype(np.int64)
            active_idx = active_idx[meets_threshold]
            ids = np.broadcast_to(segment.ids[rows], scores.shape)
            scores[query_ids[active_idx, None] == ids] = NO_SCORE
            candidate_ids = np.hstack([top_ids[active_idx], ids])
            scores = np.hstack([top_scores[active_idx], scores])
            top_idx = np.lexsort((candidate_ids, -scores))[:, :k]
            top_scores[active_idx] = np.take_along_axis(scores, top_idx, axis=1)
            top_ids[active_idx] = np.take_along_axis(candidate_ids, top_idx, axis=1)
            thresholds = np.maximum(thresholds, top_scores[:, -1])
    query_idx, rank_idx = np.nonzero(
        (top_scores >= thresholds[:, None]) & (top_scores > NO_SCORE)
    )
    columns = (
        row_ids[query_idx],
        query_ids[query_idx],
        top_ids[query_idx, rank_idx],
        top_scores[query_idx, rank_idx],
    )
    return pa.record_batch(list(columns), ["row_id", "query_id", "vec_id", "score"])


def compute_score_upper_bounds(
    queries: np.ndarray,
    distances: np.ndarray,
    min_radii: np.ndarray,
    max_radii: np.ndarray,
    max_sq_norms: np.ndarray,
) -> np.ndarray:
    """Return the score upper bound per query and annulus, given the query-to-pivot distances."""
    query_sq_norms = _squared_norms(queries)[:, None]
    min_distances = np.maximum(
        0, np.maximum(distances - max_radii, min_radii - distances)
    )
    bounds = np.minimum(
        (query_sq_norms + max_sq_norms - min_distances**2) / 2,
        np.sqrt(query_sq_norms * max_sq_norms),
    )
    return bounds + TOLERANCE * (
        query_sq_norms + max_sq_norms + (distances + max_radii) ** 2
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    sq_norm_expr = "aggregate(vector, 0D, (total, x) -> total + CAST(x AS double) * x)"
    typed_vectors = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    return typed_vectors.filter(f"vec_id IS NOT NULL AND {sq_norm_expr} < pow(2, 62)")


def _pad_vectors(vectors: DataFrame, width: int) -> DataFrame:
    padding_expr = f"array_repeat(0L, {width} - size(vector))"
    return vectors.withColumn(
        "vector", expr(f"slice(concat(vector, {padding_expr}), 1, {width})")
    )


def _profile_vectors(vectors: DataFrame) -> tuple[int, int, np.dtype]:
    """Return the vector count, maximum dimension and smallest signed dtype that fits all components."""
    num_vectors, width, min_value = vectors.selectExpr(
        "count(*)",
        "greatest(max(size(vector)), 1)",
        "least(min(array_min(vector)), -max(array_max(vector)) - 1, -1)",
    ).first()
    return num_vectors, width, np.min_scalar_type(min_value)


def _assign_pivots(
    vectors: DataFrame, pivots: np.ndarray, dtype: np.dtype
) -> DataFrame:
    """Materialize each vector as bytes, with its nearest ``pivot`` and distance to it (``radius``)."""

    def add_index_keys(batches: Batches) -> Batches:
        for batch in _limit_batch_size(batches, SEGMENT_ROWS):
            points = _to_matrix(batch["vector"].flatten(), pivots.shape[1])
            distances = _pairwise_distances(points, pivots)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": [point.tobytes() for point in points.astype(dtype)],
                    "pivot": distances.argmin(axis=1),
                    "radius": distances.min(axis=1),
                }
            )

    return materialize_with_row_id(vectors.mapInArrow(add_index_keys, KEYED_SCHEMA))


def _partition_by_pivot(queries: DataFrame, num_partitions: int) -> DataFrame:
    """Range-partition and sort queries by pivot so that those with the same pivot share blocks."""
    partitioned = queries.repartitionByRange(
        num_partitions, "pivot", "row_id"
    ).sortWithinPartitions("pivot")
    return partitioned.select("row_id", "vec_id", "pivot", "floor", "vector")


def _fit_centroids(
    points: np.ndarray, num_centroids: int, num_iterations: int = 5
) -> np.ndarray:
    """Fit k-means centroids, rounded so that squared distances to them are integers and sum exactly."""
    if not len(points):
        return np.zeros((1, points.shape[1]))
    centroids = points[:num_centroids].astype(float)
    for _ in range(num_iterations):
        chunks = np.array_split(points, len(points) // SEGMENT_ROWS + 1)
        labels = np.concatenate(
            [_pairwise_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
        )
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return np.round(centroids)


def _build_segments(batches: Batches, width: int) -> Batches:
    for batch in _split_batches_by_pivot(batches, SEGMENT_ROWS):
        vectors = _unpack_vectors(batch["vector"], width)
        yield pa.record_batch(
            {
                "pivot": batch["pivot"][:1],
                "longest": [_squared_norms(vectors).max()],
                "ids": to_single_row_list(batch["vec_id"]),
                "radii": to_single_row_list(batch["radius"]),
                "vectors": [vectors.tobytes()],
            }
        )


def _split_batches_by_pivot(batches: Batches, max_rows: int) -> Batches:
    for batch in _limit_batch_size(batches, max_rows):
        for start, stop in pairwise(
            [*find_run_starts(batch["pivot"].to_numpy()), len(batch)]
        ):
            yield batch[start:stop]


def _limit_batch_size(batches: Batches, max_rows: int) -> Batches:
    for batch in batches:
        yield from (
            batch.slice(start, max_rows) for start in range(0, len(batch), max_rows)
        )


def _to_matrix(components: pa.Array, width: int) -> np.ndarray:
    return components.to_numpy().reshape(-1, width)


def _unpack_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    return _decode_int_matrix(b"".join(vectors.to_pylist()), len(vectors), width)


def _decode_int_matrix(buffer: bytes, num_rows: int, width: int) -> np.ndarray:
    return np.frombuffer(buffer, f"i{len(buffer) // (num_rows * width)}").reshape(
        num_rows, width
    )


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.square(points, dtype=float).sum(axis=1)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        _squared_norms(points)[:, None]
        - 2 * (points.astype(float) @ pivots.T)
        + _squared_norms(pivots)
    )
    return np.sqrt(np.maximum(sq_distances, 0))
