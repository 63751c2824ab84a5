import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from riskflow.errors import SizeLimitExceeded
from riskflow.llm import queries, toxicity
from riskflow.llm.tables import read_corpus_table
from riskflow.llm.toxicity import (
    TrainingConfig,
    fit_classifier_chain,
    sample_labelled_texts,
    score,
)
from riskflow.llm.words import terms
from riskflow.workspace import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    count_rows_by,
    create_documents_df,
    generate_text,
    table,
    with_edge_case_ids,
)
from tests.support import collect_records, read_table_records

CATEGORIES = ["rude", "toxic"]


@pytest.fixture(scope="module")
def sample(spark):
    """Return labelled synthetic texts with "grrx" and "pfui" as placeholders for toxic terms."""
    rng, rows = random.Random(0), []
    for i in range(300):
        is_rude = rng.random() < 0.2
        has_other_toxicity = rng.random() < 0.1
        text = generate_text(i, 40) + " Grrx!" * is_rude + " pfui" * has_other_toxicity
        rude_label = int(is_rude) if i % 9 else None
        rows.append(
            {
                "text": text,
                "rude": rude_label,
                "toxic": int(is_rude or has_other_toxicity),
            }
        )
    return create_local_dataframe(spark, rows, "text STRING, rude INT, toxic INT")


@pytest.fixture(scope="module")
def chain(sample):
    return fit_classifier_chain(sample, CATEGORIES)


def test_chain_uses_earlier_predictions_as_features(chain):
    texts = pa.array(
        [generate_text("new", 50), f"{generate_text('long', 40_000)} GRRX", "pfui"]
    )
    assert (chain.predict(texts) > 0.5).tolist() == [
        [False, False],
        [True, True],
        [False, True],
    ]
    assert chain.links["toxic"].earlier_weights[0] > 1


def test_chain_is_trained_on_out_of_fold_predictions(sample, monkeypatch):
    fits, original_fit_link = [], toxicity._fit_link

    def record_fit(term_presence, earlier_predictions, target, config):
        fits.append(
            (
                len(target),
                earlier_predictions,
                original_fit_link(term_presence, earlier_predictions, target, config),
            )
        )
        return fits[-1][2]

    monkeypatch.setattr(toxicity, "_fit_link", record_fit)
    fit_classifier_chain(sample.dropna(), CATEGORIES)
    (n_rows, _, _), *fold_fits, (_, oof_predictions, _) = fits
    for n_train, _, link in fold_fits:
        baseline_probability = link.probabilities(np.zeros(1), np.zeros((1, 0)))
        assert (
            0
            < np.isclose(oof_predictions, baseline_probability, rtol=1e-12).sum()
            <= n_rows - n_train
        )
    assert sum(n_rows - n_train for n_train, _, _ in fold_fits) == n_rows


def test_fit_is_independent_of_partitioning(sample, chain):
    refitted_chain = fit_classifier_chain(sample.repartition(5), CATEGORIES)
    assert (
        refitted_chain.links["toxic"].term_weights.tolist()
        == chain.links["toxic"].term_weights.tolist()
    )


def test_near_duplicates_of_long_toxic_text_do_not_displace_informative_terms(spark):
    # Synthetic data: the nonsense words are placeholders for toxic terms.
    toxic_terms = [f"grrx{i}" for i in range(20)]
    long_text = generate_text("long", 1200)
    rows = [{"text": generate_text(n, 30), "toxic": 0} for n in range(1500)]
    rows += [
        {"text": f"{generate_text(f'rude {n}', 30)} {toxic_terms[n % 20]}", "toxic": 1}
        for n in range(240)
    ]
    rows += [
        {"text": f"{long_text} {toxic_terms[0]} copy{n}", "toxic": 1}
        for n in range(300)
    ]
    model = fit_classifier_chain(
        create_local_dataframe(spark, rows, "text STRING, toxic INT"), ["toxic"]
    )
    clean_texts = [generate_text(word, 30) for word in toxic_terms]
    toxic_texts = [f"{text} {word}" for text, word in zip(clean_texts, toxic_terms)]
    assert np.count_nonzero(model.predict(pa.array(toxic_texts)) > 0.5) == len(
        toxic_terms
    )
    assert model.predict(pa.array(clean_texts)).max() < 0.5
    selected_hashes = model.vocabulary[model.links["toxic"].term_weights != 0]
    rare_words = [word for word in long_text.split() if len(word) == 6]
    assert np.isin(
        terms(pa.array([*toxic_terms, *rare_words])).hashes, selected_hashes
    ).all()


def test_vocabulary_pruning_does_not_change_predictions(sample, monkeypatch):
    texts = sample.toArrow()["text"].combine_chunks()
    lenient_config = TrainingConfig(evidence=0.6)
    actual = fit_classifier_chain(sample, CATEGORIES, lenient_config).predict(texts)
    monkeypatch.setattr(
        toxicity, "_telling_terms", lambda *_: np.unique(terms(texts).hashes)
    )
    assert actual == pytest.approx(
        fit_classifier_chain(sample, CATEGORIES, lenient_config).predict(texts)
    )


def test_edge_cases_are_scored_as_non_toxic(spark, chain):
    rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    actual = collect_records(score(create_documents_df(spark, rows), chain))
    assert len(actual) == len(rows) and all(
        row["toxic_probability"] < 0.1 for row in actual
    )
    assert score(create_documents_df(spark, []), chain).isEmpty()


@pytest.mark.parametrize("condition", ["false", "toxic = 0"])
def test_predicts_non_toxic_without_positive_examples(sample, condition):
    assert (
        fit_classifier_chain(sample.filter(condition), CATEGORIES)
        .predict(pa.array(["grrx"]))
        .max()
        < 0.5
    )


def test_training_sample_is_bounded_and_deduplicated(spark, sample):
    document_rows = [
        (1, "a"),
        (1, "b"),
        (2, "a"),
        (3, None),
        (4, "c"),
        (5, "d"),
        (None, "e"),
    ]
    label_rows = [
        (1, 1, 0),
        (2, 1, 1),
        (3, 1, 1),
        (4, 1, 0),
        (4, 1, 0),
        (5, 1, None),
        (None, 1, 1),
    ]
    documents_df = create_documents_df(spark, document_rows)
    labels_df = table(spark, "labels", label_rows)
    sampled_df = sample_labelled_texts(documents_df, labels_df, ["toxic"], 9)
    assert count_rows_by(sampled_df, "text", "toxic") == {("a", 1): 1, ("c", 0): 1}
    assert sample_labelled_texts(documents_df, labels_df, ["toxic"], 1).count() <= 1
    with pytest.raises(SizeLimitExceeded):
        fit_classifier_chain(sample, CATEGORIES, TrainingConfig(max_rows=299))


def test_query_is_accurate_on_held_out_labels(spark, sample_dir, tmp_path):
    read_corpus_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = read_corpus_table(spark, sample_dir, "labels")
    labels_df.filter(col("doc_id") % 4 != 0).write.parquet(f"{tmp_path}/labels.parquet")
    predictions = dict(
        count_rows_by(
            queries.toxicity_scores(spark, str(tmp_path)), "doc_id", "toxic"
        ).keys()
    )
    held_out = [
        row
        for row in read_table_records(sample_dir, "labels")
        if row["doc_id"] % 4 == 0
    ]
    outcomes = [(predictions[row["doc_id"]], bool(row["toxic"])) for row in held_out]
    assert np.mean([prediction == label for prediction, label in outcomes]) >= 0.93
    assert np.mean([label for prediction, label in outcomes if prediction]) >= 0.8
    assert np.mean([prediction for prediction, label in outcomes if label]) >= 0.5
