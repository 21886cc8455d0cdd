import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm import plans
from tallyhouse.llm.classifiers import attention
from tallyhouse.llm.classifiers.passages import extract_passage_features
from tallyhouse.llm.classifiers.quality import (
    fit_quality,
    passage_attention,
    quality_score,
)
from tallyhouse.llm.classifiers.sample import is_held_out, sample_labelled_documents
from tallyhouse.llm.classifiers.toxicity import fit_toxicity, toxicity_score
from tests.builders import column, make_df
from tests.comparison import collect_rows
from tests.llm.helpers import EDGE_CASE_TEXTS, documents, generate_text

CLASSIFIERS = {
    "toxic": (fit_toxicity, toxicity_score),
    "quality": (fit_quality, quality_score),
}
# The spam text and toxic tokens are synthetic test data.
JUNK = "BUY!! $$$ 100% ### " * 30
TOXIC_TOKEN = "zorkw"


def scores(spark, score_col, texts) -> list:
    return column(documents(spark, texts).select(score_col.alias("score")), "score")


def generate_text_with_insertion(
    rng: random.Random, num_words: int, insertion: str
) -> str:
    position = rng.randint(0, num_words)
    return f"{generate_text(rng, position)} {insertion} {generate_text(rng, num_words - position)}"


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(1)
    clean_texts = [generate_text(rng, rng.randint(5, 300)) for _ in range(400)]
    toxic_texts = [
        generate_text_with_insertion(
            rng, rng.randint(5, 300), TOXIC_TOKEN + rng.choice(["ad", "ish", "y"])
        )
        for _ in range(100)
    ]
    labels = make_df(
        spark, "doc_id bigint, toxic int", enumerate([0] * 400 + [1] * 100)
    )
    return fit_toxicity(documents(spark, clean_texts + toxic_texts), labels)


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(2)
    high_quality_texts = [generate_text(rng, rng.randint(20, 1500)) for _ in range(200)]
    low_quality_texts = [
        generate_text_with_insertion(rng, rng.randint(20, 1500), JUNK)
        for _ in range(100)
    ]
    labels = make_df(
        spark, "doc_id bigint, quality int", enumerate([1] * 200 + [0] * 100)
    )
    return fit_quality(documents(spark, high_quality_texts + low_quality_texts), labels)


@pytest.mark.parametrize(
    ("plan", "label"),
    [(plans.toxicity_scores, "toxic"), (plans.quality_scores, "quality")],
)
def test_holdout_accuracy_is_high_overall_and_per_class(
    spark, large_corpus, plan, label
):
    scored = plan(spark, large_corpus).toPandas()
    assert (
        len(scored) == plans.read_corpus_table(spark, large_corpus, "documents").count()
    )
    assert scored.score.between(0, 1).all()
    holdout = scored[scored.held_out].merge(
        plans.read_corpus_table(spark, large_corpus, "labels").toPandas()
    )
    is_correct = holdout.predicted == holdout[label]
    assert (
        is_correct.mean() > 0.97
        and is_correct.groupby(holdout[label]).mean().min() > 0.8
    )


def test_detects_unseen_toxic_variant_at_end_of_long_text(spark, toxicity):
    clean_text = generate_text(random.Random(3), 300)
    long_text = " ".join([clean_text] * 300)
    actual = scores(
        spark,
        toxicity_score(toxicity),
        [clean_text, long_text, f"{long_text} {TOXIC_TOKEN.upper()}ESQUE"],
    )
    assert [score >= 0.5 for score in actual] == [False, False, True]


def test_features_are_scaled_by_their_log_count_ratio(spark):
    texts = [f"{'abc' if i < 30 else 'xyz'}{chr(0x4E00 + i)}" for i in range(100)]
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(i, int(i < 20)) for i in range(100)]
    )
    model = fit_toxicity(documents(spark, texts), labels)
    expected = {
        np.log((20 / 20 + 0.02) / (10 / 80 + 0.02)),
        np.log((0 / 20 + 0.02) / (70 / 80 + 0.02)),
    }
    assert sorted(set(model.ratios)) == pytest.approx(sorted(expected))


def test_attention_focuses_on_low_quality_passage_in_long_document(spark, quality):
    clean_text = generate_text(random.Random(4), 3000)
    assert [
        score >= 0.3
        for score in scores(
            spark, quality_score(quality), [clean_text, f"{clean_text} {JUNK}"]
        )
    ] == [True, False]
    [weights] = scores(spark, passage_attention(quality), [f"{clean_text} {JUNK}"])
    assert (
        len(weights) > 30
        and sum(weights) == pytest.approx(1)
        and sum(weights[-2:]) > 0.5
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = attention.Weights(
        *[rng.normal(0, 0.5, param.shape) for param in attention.init_weights(5, rng)]
    )
    bags = (rng.normal(size=(9, 5)), np.array([0, 1, 5, 9]))
    labels = np.array([1, 0, 1])

    def compute_loss(index: int, delta: np.ndarray) -> float:
        score = attention.forward(
            weights._replace(**{weights._fields[index]: weights[index] + delta}), *bags
        ).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for index, grad in enumerate(attention.gradient(weights, *bags, labels)):
        delta = rng.normal(0, 1e-6, grad.shape)
        assert compute_loss(index, delta) - compute_loss(
            index, -delta
        ) == pytest.approx(2 * (grad * delta).sum(), rel=1e-4)


def test_passage_features_are_independent_of_batching():
    texts = ["ab ab", "", "ab ab " * 200, "x", "é" * 700, ""]
    features, offsets = extract_passage_features(pa.array(texts), 512)
    assert list(np.diff(offsets)) == [1, 1, 3, 1, 3, 1]
    assert (
        features
        == np.vstack(
            [extract_passage_features(pa.array([text]), 512)[0] for text in texts]
        )
    ).all()


@pytest.mark.parametrize(
    ("model", "score"), [("toxicity", toxicity_score), ("quality", quality_score)]
)
def test_edge_case_scores_are_valid_and_independent_of_row_order(
    spark, request, model, score
):
    texts = [*EDGE_CASE_TEXTS, TOXIC_TOKEN[:2], TOXIC_TOKEN[2:]]
    original_scores, reversed_scores = (
        scores(spark, score(request.getfixturevalue(model)), batch)
        for batch in (texts, texts[::-1])
    )
    assert original_scores == pytest.approx(reversed_scores[::-1]) and original_scores[
        0
    ] == pytest.approx(original_scores[1])
    assert all(0 <= value <= 1 for value in original_scores)


@pytest.mark.parametrize("label", CLASSIFIERS)
@pytest.mark.parametrize(
    ("marks", "side"),
    [([], 0), ([(0, None), (None, 1), (9, 1)], 0), ([(0, 1), (1, 1)], 1)],
)
def test_fit_handles_missing_or_single_class_labels(spark, label, marks, side):
    fit, score = CLASSIFIERS[label]
    docs = documents(spark, ["one text", None]).withColumns(
        {name: lit("x") for name in ("label", "key", "turn")}
    )
    model = fit(docs, make_df(spark, f"doc_id bigint, {label} int", marks))
    assert np.sign(scores(spark, score(model), ["one text"])[0] - 0.5) == side
    assert scores(spark, score(model), []) == []


def test_sample_respects_limits_and_deduplicates_without_truncating(spark):
    texts = [f"{i:0100d}" for i in range(300)]
    docs = documents(spark, texts * 2)
    labels = spark.range(600).selectExpr("id AS doc_id", "id % 2 AS mark")

    def sample_texts(df, **limits: int) -> list[str]:
        return sorted(
            column(
                sample_labelled_documents(
                    df, labels, "doc_id", "text", "mark", **limits
                ),
                "text",
            )
        )

    assert sample_texts(docs.union(docs), max_documents=1000, max_bytes=10**6) == texts
    assert 40 < len(sample_texts(docs, max_documents=50, max_bytes=10**6)) <= 50
    byte_limited_sample = sample_texts(docs, max_documents=1000, max_bytes=2050)
    assert len(byte_limited_sample) == 20 and byte_limited_sample == sample_texts(
        docs.repartition(7), max_documents=1000, max_bytes=2050
    )


def test_holdout_split_selects_one_fifth_by_id_checksum(spark):
    ids = make_df(spark, "id bigint", [(None,), *[(i,) for i in range(-20, 20)]])
    expected = [
        (None, False),
        *[(i, zlib.crc32(str(i).encode()) % 5 == 0) for i in range(-20, 20)],
    ]
    assert collect_rows(ids.select("id", is_held_out("id"))) == expected
