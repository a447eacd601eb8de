from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from tests.llm.prose import generate_text
from wagewheel.llm import queries
from wagewheel.llm.mixing import MixConfig, mix_sources, plan_mix


def compute_expected_targets(sizes, weights, max_epochs=3):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in uncapped_sources
        )
        allocations = {
            source: budget_per_weight * weights[source] for source in uncapped_sources
        }
        over_cap = {
            source
            for source in uncapped_sources
            if allocations[source] > max_epochs * sizes[source]
        }
        if not over_cap:
            return targets | allocations
        targets |= {source: max_epochs * sizes[source] for source in over_cap}
        uncapped_sources -= over_cap


def assert_near_targets(rows, targets):
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        sampled_size = sum(row.size * row.repeats for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert max(row.repeats for row in source_rows) <= min(
            3, min(row.repeats for row in source_rows) + 1
        )


def test_sample_mix_matches_expected_targets(spark, sample, sample_rows):
    sizes = Counter()
    for row in sample_rows("documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    rows = queries.source_mix(spark, sample).collect()
    assert {row.source: row.source_size for row in rows} == sizes
    assert all(row.taken == row.size * row.repeats for row in rows)
    assert_near_targets(
        rows,
        compute_expected_targets(sizes, dict(zip(sorted(sizes), cycle((5, 2, 1))))),
    )


def test_redistributes_excess_until_no_source_exceeds_cap(documents):
    """Source B exceeds its cap first, then a after redistribution. Null sorts last and gets weight 5."""
    counts = {"B": 1, "a": 10, "b": 100, None: 60}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(
        [(n, generate_text(10, n), source) for n, source in enumerate(sources)]
    )
    rows = plan_mix(docs, MixConfig((5, 2, 1))).collect()
    assert_near_targets(rows, {"B": 30, "a": 300, "b": 230, None: 1150})
    assert sorted(
        plan_mix(docs.repartition(5), MixConfig((5, 2, 1))).collect()
    ) == sorted(rows)
    assert sorted(plan_mix(docs, MixConfig((5, 2, 1), seed=1)).collect()) != sorted(
        rows
    )


def test_resamples_edge_case_rows_and_preserves_columns(documents):
    rows = [
        (1, None, "a"),
        (2, "", "silent"),
        (None, "x y", "a"),
        (5, "w " * 100_000, None),
    ]
    rows += [(3, "same\ttwice", "a")] * 2 + [(4, "not wanted", "other")]
    docs = documents(rows).withColumns(
        {name: lit(name) for name in ("repeats", "draw", "row")}
    )
    mixed_df = mix_sources(
        docs, MixConfig({"a": 1, "silent": 1, None: 1}, max_epochs=2)
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 2,
        None: 2,
        3: 4,
        5: 1,
    }


def test_upsampling_is_capped_at_max_epochs(documents):
    docs = documents([(1, "a b", "x"), (2, "c", "y")])
    assert {
        row.repeats for row in plan_mix(docs, MixConfig((1,), scale=10)).collect()
    } == {3}


def test_empty_input_and_invalid_weights(documents):
    assert mix_sources(documents([]), MixConfig((1,))).collect() == []
    for weights in ((), (1, -1)):
        with pytest.raises(ValueError):
            MixConfig(weights)
