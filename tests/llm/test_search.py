import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, size

from wagewheel.llm import queries, search, sql
from wagewheel.llm.search import PivotIndex, quantize


def brute_force_search(rows, query_rows, k):
    for query_id, query in query_rows:
        scores = (
            (-sum(a * b for a, b in zip(query, x)), i) for i, x in rows if i != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


def run_index_search(spark, rows, query_rows, k):
    schema = "vec_id long, vector array<long>"
    vectors_df = spark.createDataFrame(rows, schema)
    queries_df = spark.createDataFrame(query_rows, schema)
    index = PivotIndex.build(vectors_df.withColumn("pivot", lit("mine")))
    return sorted(
        map(tuple, index.search(queries_df.withColumn("floor", lit(9)), k).collect())
    )


def test_sample_results_match_sql(spark, sample):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(sql.TOP_K_INNER_PRODUCTS).fetchall()
    assert sorted(
        map(tuple, queries.nearest_vectors(spark, sample).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("spread", [3, 1000, 2**29])
def test_handles_ties_duplicates_and_varying_norms(spark, spread):
    rng = np.random.default_rng(spread)
    points = rng.integers(-spread, spread, (5000, 3)) // rng.integers(1, 4, (5000, 1))
    points[rng.random(5000) < 0.5] = points[0]
    rows = [*enumerate(points.tolist()), (-50, [0, 0, 0])]
    query_rows = rows[::125]
    assert run_index_search(spark, rows, query_rows, 5) == sorted(
        brute_force_search(rows, query_rows, 5)
    )


def test_skewed_pivot_is_split_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    vector_expr = "IF(id % 3 = 0, array(900, 900), array(hash(id) % 500, hash(-id) % 500)) AS vector"
    vectors_df = spark.range(150_000).selectExpr("id AS vec_id", vector_expr)
    index = PivotIndex.build(vectors_df)
    joined_df = index.meet(spark.range(len(index.pivots)).toDF("pivot"))
    stripe_counts = (
        joined_df.groupBy("pivot", "stripe")
        .agg(F.sum(size("ids")).alias("vectors"))
        .collect()
    )
    assert sum(row.vectors for row in stripe_counts) == 150_000
    assert max(row.vectors for row in stripe_counts) < 15_000
    results = index.search(vectors_df.filter("vec_id = 3"), 3).orderBy("rank").collect()
    assert [row.vec_id for row in results] == [0, 6, 9]


def test_queries_are_not_broadcast_or_replicated_per_pivot(spark, monkeypatch, capsys):
    vector_expr = "transform(sequence(1, 32), n -> hash(id, n) % 100) AS vector"
    vectors_df = spark.range(20_000).selectExpr("id AS vec_id", vector_expr)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    index = PivotIndex.build(vectors_df)
    original_map_in_arrow = type(vectors_df).mapInArrow
    captured_dfs = []

    def spy_map_in_arrow(*args):
        captured_dfs.append(original_map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(type(vectors_df), "mapInArrow", spy_map_in_arrow)
    assert index.search(vectors_df.filter("vec_id < 100"), 5).count() == 500
    routed_dfs = [
        df.select(explode("block")) for df in captured_dfs if "block" in df.columns
    ]
    assert len(index.pivots) > 30
    assert sum(df.count() for df in routed_dfs) <= 100 * (1 + 3)
    index.meet(spark.range(3).toDF("pivot")).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_supports_queries_with_wider_integer_type_than_index(spark):
    rows = [(1, [127, -128]), (2, [-128, 127]), (3, [1, 1])]
    query_rows = [(4, [128, 0]), (5, [2**24 + 1, -(2**15) - 1])]
    assert run_index_search(spark, rows, query_rows, 3) == sorted(
        brute_force_search(rows, query_rows, 3)
    )


def test_score_upper_bounds_are_valid_and_prune_distant_annuli():
    rng = np.random.default_rng(0)
    pivot = np.array([[100.0, 0]])
    points = rng.integers(-5, 6, (200, 2)) + pivot.astype(int)
    query_vectors = np.array([[98, 3], [0, 100], [-100, 0]])
    radii = np.linalg.norm(points - pivot, axis=1)
    extent = radii.min(), radii.max(), float((points**2).sum(axis=1).max())
    upper_bounds = search.compute_score_upper_bounds(
        query_vectors, np.linalg.norm(query_vectors - pivot, axis=1)[:, None], *extent
    )[:, 0]
    assert (upper_bounds >= (query_vectors @ points.T).max(axis=1)).all()
    assert upper_bounds[1] < 2000 and upper_bounds[2] < 0


def test_edge_case_rows(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, 1]), (4, [1, 1, 1])]
    invalid_rows = [(5, None), (6, [1, None]), (None, [9, 9]), (7, [2**40])]
    results = run_index_search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 10
    )
    assert results == sorted(brute_force_search(valid_rows, valid_rows, 10))


def test_empty_index_or_queries(spark):
    assert run_index_search(spark, [], [(1, [1])], 3) == []
    assert run_index_search(spark, [(1, [1])], [], 3) == []


def test_quantization(spark):
    df = spark.createDataFrame(
        [([0.5, -0.001, math.nan, -math.inf, None],)], "x array<float>"
    )
    assert df.select(quantize("x", 256)).first()[0] == [128, -1, None, None, None]
