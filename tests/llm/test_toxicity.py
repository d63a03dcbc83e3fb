"""Tests for toxicity scoring, evaluated on held-out data. All insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.toxicity import score_toxicity, train_toxicity_model
from skyledger.llm.toxicity_features import (
    FEATURES,
    NUM_FOLDS,
    FeatureExtractor,
    Lexicon,
)
from tests.building import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def make_labels(spark, pairs):
    ids, labels = ([pair[n] for pair in pairs] for n in range(2))
    return make_df(
        spark, doc_id=pa.array(ids, pa.int64()), toxic=pa.array(labels, pa.int32())
    )


def test_features_detect_obfuscation_and_do_not_leak_across_documents():
    extractor = FeatureExtractor(
        Lexicon(np.zeros(0, np.uint64), np.zeros((0, NUM_FOLDS + 1)))
    )
    texts = pa.array(["YOU are an “1d10t”!", "thank you", "moron$$$", None])
    targeted, polite, untargeted, empty = (
        dict(zip(FEATURES, row)) for row in extractor(texts, np.zeros(4, int))
    )
    assert (targeted["insult_density"], targeted["weight_near_second_person"]) == (
        0.25,
        1,
    )
    assert (
        min(
            targeted["obfuscation_rate"],
            targeted["capital_rate"],
            targeted["exclamation_rate"],
        )
        > 0
    )
    assert (polite["second_person_density"], polite["strongest_weight"]) == (0.5, 0)
    assert (untargeted["insult_density"], untargeted["weight_near_second_person"]) == (
        1,
        0,
    )
    assert not any(empty.values())
    (long_text_features,) = extractor(
        pa.array(["fine " * 200_000 + "idiot"]), np.zeros(1, int)
    )
    assert long_text_features[FEATURES.index("strongest_weight")] == 1


def test_held_out_f1_score_meets_threshold(spark, medium_dir):
    scores = queries.toxicity_scores(spark, medium_dir).toPandas()
    assert len(scores) == queries.read_table(spark, medium_dir, "documents").count()
    assert scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        queries.read_table(spark, medium_dir, "labels").toPandas()
    )
    true_positives = (held_out.predicted * held_out.toxic).sum()
    assert (
        2 * true_positives / (held_out.predicted.sum() + held_out.toxic.sum()) >= 0.65
    )


def test_model_learns_unknown_insults_and_scores_edge_cases(spark, as_at_scale):
    rng = random.Random(1)
    vocabulary = prose(rng, 300)

    def make_text(toxic: bool, length: int = 60) -> str:
        insults = [f"zrax{suffix}" for suffix in prose(rng, (3 + length // 50) * toxic)]
        return " ".join(rng.choices(vocabulary, k=length) + insults)

    texts = [make_text(doc_id % 5 == 0, rng.randrange(200)) for doc_id in range(400)]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    labels += [(0, 1), (1, None), (None, 1), (400, 0), (999, 1)]
    docs = documents(spark, [*texts, None, {"doc_id": 0, "text": texts[0]}])
    model = train_toxicity_model(
        docs, make_labels(spark, labels), max_examples=300, n_trees=5
    )

    rows = [
        *EDGE_CASE_TEXTS,
        make_text(False),
        make_text(False, 100_000),
        make_text(True),
        make_text(True, 100_000),
    ]
    rows += [{"doc_id": None, "text": texts[0]}] * 2
    scored = (
        score_toxicity(documents(spark, rows), model).toPandas().sort_values("doc_id")
    )
    assert list(scored.score >= 0.3) == [False] * (len(rows) - 4) + [True] * 4
    assert scored.score.iloc[0] == scored.score.iloc[1]
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(0, 1)], 1.0)])
def test_score_falls_back_to_base_rate_without_both_classes(spark, labels, score):
    docs = documents(spark, ["some text"])
    model = train_toxicity_model(docs, make_labels(spark, labels))
    assert score_toxicity(docs, model).collect() == [(0, score)]
