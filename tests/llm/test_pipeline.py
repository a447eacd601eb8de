from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.prose import generate_text
from wagewheel.llm.tables import read_table, materialize


def run_pipeline_stages(spark, docs, sf_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        assert docs.dtypes == input_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        results[name] = docs.collect()
    return results.values()


def test_each_stage_processes_previous_stage_output(spark, sample):
    # The insults and the password are synthetic test data.
    injected_texts = {
        -1: f"{generate_text(80, 1)} idiot {generate_text(9, 2)} moron {generate_text(9, 3)} stupid scum loser",
        -2: generate_text(3000, 4) + " more",
        -3: generate_text(3000, 4),
        -4: f"{generate_text(50, 5)} password=n0tARealOne",
        -5: None,
        None: generate_text(30_000, 6),
    }
    sample_df = read_table(spark, sample, "documents")
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in injected_texts.items()
    ]
    docs = sample_df.union(spark.createDataFrame(rows * 2, sample_df.schema))
    docs = docs.withColumns(
        {name: lit("mine") for name in ("score", "row", "row_id", "length")}
    )
    non_toxic, deduplicated, masked, mixed, packed = run_pipeline_stages(
        spark, docs, sample
    )

    def count_injected(rows):
        return Counter(row.doc_id for row in rows if row.doc_id in injected_texts)

    assert count_injected(non_toxic) == dict.fromkeys([-2, -3, -4, -5, None], 2)
    assert len(non_toxic) == pytest.approx(0.88 * docs.count(), rel=0.05)
    assert count_injected(deduplicated) == dict.fromkeys([-3, -4, -5, None], 1)
    assert set(deduplicated) < set(non_toxic) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert Counter(row.doc_id for row in masked) == Counter(
        row.doc_id for row in deduplicated
    )
    assert all("n0tARealOne" not in (row.text or "") for row in masked)
    assert all(row.n_chars == len(row.text or "") for row in masked)
    assert set(mixed) < set(masked) and max(Counter(mixed).values()) in (2, 3)
    assert Counter(r.doc_id for r in packed if not r.piece) == Counter(
        r.doc_id for r in mixed
    )


def test_empty_tables(spark, sample, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
