"""Test the pipeline stages in sequence on synthetic documents with injected defects."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skyledger.workspace import materialise
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = pa.table({"doc_id": [0], "quality": [1], "toxic": [0]})
    pq.write_table(labels, tmp_path / "labels.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    rng = random.Random(1)
    clean = [prose(rng, 100) for _ in range(40)]
    unique_text = " ".join(prose(rng, 30, "qrstuvw"))
    defective = [clean[0], clean[1][:95], [*clean[2][:60], unique_text], ["spam"] * 90]
    texts = [*map(" ".join, clean + defective), *EDGE_CASE_TEXTS]
    rows = [
        {"text": text, "source": ("a", "b", None)[n % 3]}
        for n, text in enumerate(texts)
    ]
    stage_dfs = [
        documents(spark, [*rows, {**rows[3], "doc_id": 3}, {**rows[6], "doc_id": None}])
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialise(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    filtered, deduplicated, trimmed, mixed, packed = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs[1:]
    )
    assert filtered == Counter([*range(43), 3, None])
    assert deduplicated == trimmed == filtered - Counter([40, 41])
    assert stage_dfs[3].filter("doc_id = 42").select("text", "n_chars").collect() == [
        (unique_text, len(unique_text))
    ]
    assert set(mixed) < set(trimmed) and max(mixed.values()) > 1
    assert packed == mixed


def test_empty_input_returns_no_sequences(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
