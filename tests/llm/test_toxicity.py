from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakemart.llm.pu_learning import SparseExamples, estimate_prior, risk_gradient
from lakemart.llm.toxicity import (
    drop_toxic,
    fit_from_labels,
    fit_toxicity,
    score_toxicity,
)
from lakemart.runtime import create_small_df
from tests.llm.corpus import (
    index_by_id,
    documents,
    sorted_rows,
    with_conflicting_columns,
    words,
)

# Synthetic placeholders for insults.
INSULTS = ("grolk", "zarbix", "mulfer", "Plöde")


def corpus(seed, count):
    """Generate a random corpus in which every fifth text is toxic."""
    rng, texts = Random(seed), []
    for i in range(count):
        tokens = words(rng, rng.randint(5, 300), vocabulary=400)
        if i % 5 == 0:
            tokens += rng.choices(INSULTS, k=2 + len(tokens) // 40)
        rng.shuffle(tokens)
        texts.append(" ".join(tokens))
    return texts


def ids(spark, doc_ids):
    return create_small_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id long")


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model with a quarter of the toxic texts labelled positive and the rest unlabelled."""
    docs_df = with_conflicting_columns(
        documents(spark, [*corpus(1, 1_000), (None, None), (7, "")])
    )
    return fit_toxicity(
        docs_df, ids(spark, [*range(0, 1_000, 20), 0, None, -1]), prior=0.2
    )


def test_classifies_unseen_texts_accurately(spark, model):
    scores = index_by_id(
        score_toxicity(documents(spark, corpus(2, 500)), model).drop("text")
    )
    assert (
        np.mean(
            [(score >= 0.5) == (doc_id % 5 == 0) for doc_id, score in scores.items()]
        )
        > 0.98
    )


def test_learns_with_max_confirmed_limit(spark):
    docs_df = documents(spark, corpus(3, 500))
    model = fit_toxicity(
        docs_df, ids(spark, range(0, 500, 5)), prior=0.2, max_confirmed=30
    )
    assert 95 <= 500 - drop_toxic(docs_df, model).count() <= 105


@pytest.mark.parametrize("least_label", [0, 1])
def test_heavily_duplicated_toxic_text_does_not_affect_features_or_detection(
    spark, least_label
):
    # "snarv" is another synthetic insult.
    texts = corpus(6, 500) + [f"w{i} snarv w1 snarv snarv" for i in range(20)]
    models = []
    for num_duplicates in (0, 260):
        docs_df = documents(spark, texts + [texts[500]] * num_duplicates)
        labels = [
            (i, int(i % 5 == 0 or i >= 500))
            for i in range(0, len(texts) + num_duplicates, 2)
        ]
        labels = create_small_df(spark, labels, "doc_id long, toxic int")
        models.append(
            fit_from_labels(docs_df, labels.where(F.col("toxic") >= least_label))
        )
        assert drop_toxic(docs_df, models[-1]).where("doc_id >= 500").count() == 0
    np.testing.assert_array_equal(models[0].features, models[1].features)


def test_duplicates_do_not_count_towards_max_confirmed(spark):
    texts = corpus(3, 500)
    docs_df = documents(spark, texts + [texts[0]] * 5_000)
    confirmed_df = ids(spark, [*range(0, 500, 5), *range(500, 5_500)])
    model = fit_toxicity(docs_df, confirmed_df, prior=0.2, max_confirmed=30)
    assert 395 <= drop_toxic(docs_df, model).count() <= 405


def test_learns_rare_spelling_among_many_higher_frequency_words(spark):
    # "gr0lk" is an obfuscated synthetic insult.
    frequent_words = " ".join(f"long{i}" for i in range(101_000))
    extra_texts = [f"{frequent_words} w{i}" for i in range(3)] + [
        "gr0lk " * 5,
        "gr0lk " * 6,
    ]
    docs_df = documents(spark, corpus(7, 500) + extra_texts)
    model = fit_toxicity(
        docs_df, ids(spark, [*range(0, 500, 20), *range(500, 505)]), prior=0.2
    )
    assert drop_toxic(docs_df, model).where("doc_id >= 503").count() == 0


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    clean_text = " ".join(words(Random(4), 100_000, vocabulary=400))
    clean_rows = [(None, None), (1, ""), (1, ""), (2, "?!"), (3, clean_text)]
    toxic_rows = [(3, clean_text + " grolk" * 10_000), (4, "w1,GROLK!!“PLÖDE” zarbix")]
    docs_df = with_conflicting_columns(
        documents(spark, clean_rows + toxic_rows)
    ).withColumn("score", F.lit(7))
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted_rows(filtered_df.select("doc_id", "text")) == sorted_rows(clean_rows)
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


@pytest.mark.parametrize("texts", [[], ["a", None]])
def test_flags_nothing_without_positive_labels(spark, texts):
    docs_df = documents(spark, texts)
    model = fit_from_labels(
        docs_df, create_small_df(spark, [(0, None)], "doc_id long, toxic int")
    )
    assert drop_toxic(docs_df, model).count() == len(texts)


@pytest.mark.parametrize("labelled", [[(0, 1)], [(0, 1), (1, 1), (2, 0)]])
def test_high_prior_alone_does_not_flag_texts(spark, labelled):
    docs_df = documents(spark, ["a", "b", "c", "", None])
    model = fit_from_labels(
        docs_df, create_small_df(spark, labelled, "doc_id long, toxic int")
    )
    assert drop_toxic(docs_df, model).count() == 5


def test_positive_only_labels_cause_no_false_positives(spark):
    docs_df = documents(spark, corpus(5, 500))
    labels_df = ids(spark, range(0, 500, 10)).withColumn("toxic", F.lit(1))
    retained_ids = {
        row.doc_id
        for row in drop_toxic(docs_df, fit_from_labels(docs_df, labels_df)).collect()
    }
    toxic_ids = set(range(0, 500, 5))
    assert len(retained_ids - toxic_ids) == 400 and len(retained_ids & toxic_ids) <= 10


def test_prior_estimate_requires_frequent_discriminative_feature():
    observed_counts = np.array([100, 60, 2])
    expected_counts = np.array([99.0, 9.0, 0.02])
    assert estimate_prior(observed_counts, expected_counts, 100) == pytest.approx(0.15)
    assert estimate_prior(observed_counts[::2], expected_counts[::2], 100) is None


def test_negative_risk_estimate_reverses_gradient():
    positives = SparseExamples(1, np.array([0]), np.array([0]), np.array([1.0]))
    unlabelled = SparseExamples(4, np.array([0]), np.array([1]), np.array([1.0]))
    initial_weights = np.array([0.0, 0.0, -3.0])
    overfit_weights = np.array([5.0, 0.0, -3.0])
    assert risk_gradient(positives, unlabelled, 0.25, initial_weights)[0] < 0
    assert risk_gradient(positives, unlabelled, 0.25, overfit_weights)[0] > 0
