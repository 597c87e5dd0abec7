"""Tests for the corpus pipeline on sample documents with injected duplicates and edge cases."""

import hashlib
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from seatrack.sources.scratch import materialize


def test_each_stage_processes_previous_stage_output(spark, sample_data, tmp_path):
    table = pq.read_table(sample_data / "sf0.001/documents.parquet")
    doc_a, doc_b = sorted(
        table.to_pylist(), key=lambda row: len(set(row["text"].split()))
    )[-20::10]
    injected_rows = [
        doc_a
        | {
            "doc_id": 1_000,
            "text": doc_a["text"].encode().upper().decode(),
            "lang": None,
            "source": None,
        },
        doc_b | {"doc_id": 1_001, "text": doc_b["text"] + " one more"},
        doc_b | {"doc_id": 1_001, "text": doc_b["text"] + " one more"},
        doc_a
        | {"doc_id": None, "text": " ".join(reversed(doc_a["text"].split())) * 100},
        {"doc_id": 1_002, "text": "12 34"},
        {"doc_id": 1_003},
    ]
    path = str(tmp_path / "documents.parquet")
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(injected_rows, table.schema)]),
        path,
    )
    docs_df = spark.read.parquet(path).selectExpr(
        "*", "0 AS score", "0 AS document", "0 AS copies"
    )
    columns, results = docs_df.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, str(tmp_path)))
        results.append(docs_df.collect())

    identified, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert {1_000, 1_001, None} <= set(identified) and not {1_002, 1_003} & set(
        identified
    )
    assert len(identified) >= 0.98 * table.num_rows
    assert (
        exact_deduped[doc_a["doc_id"]],
        exact_deduped[1_000],
        exact_deduped[1_001],
    ) == (0, 1, 1)
    assert (near_deduped[1_001], near_deduped[None]) == (0, 1)
    assert set(mixed) < set(near_deduped) < set(exact_deduped) < set(identified)
    assert encoded == mixed and set(mixed.values()) == {1, 2, 3}
    digests = {
        row.doc_id: hashlib.sha256(row.text.encode()).hexdigest() for row in results[-2]
    }
    assert all(
        (row.decoded_sha256, row.n_tokens) == (digests[row.doc_id], len(row.token_ids))
        for row in results[-1]
    )


def test_empty_corpus_returns_no_rows(spark, sample_data, tmp_path):
    pq.write_table(
        pq.read_table(sample_data / "sf0.001/documents.parquet").slice(0, 0),
        tmp_path / "documents.parquet",
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def max_python_operators_per_stage(node, parent_count: int = 0) -> int:
    """Return the maximum number of Python operators chained without a shuffle. Each needs its own Python worker."""
    name, children = node.nodeName(), node.children()
    count = (
        0
        if "Exchange" in name
        else parent_count + bool(re.search("Arrow|Pandas|Python", name))
    )
    return max(
        [
            count,
            *(
                max_python_operators_per_stage(children.apply(n), count)
                for n in range(children.size())
            ),
        ]
    )


def test_each_task_uses_at_most_one_python_worker(spark, sample_data, monkeypatch):
    df_class, worker_counts = type(spark.range(0)), []
    original_write = df_class.write.fget

    def write_spy(df):
        plan = df._jdf.queryExecution().executedPlan()
        worker_counts.append(
            max_python_operators_per_stage(
                plan.initialPlan() if "Adaptive" in plan.nodeName() else plan
            )
        )
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(write_spy))
    corpus_pipeline.run(spark, str(sample_data / "sf0.001"))
    assert max(worker_counts) == 1
