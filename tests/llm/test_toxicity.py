"""The classifier learns insults and not the names of groups. All sentences are made up for the test."""

import random

import pytest

from cupel.llm import queries
from cupel.llm.toxicity import build_counterfactual_pairs, fit_toxicity
from tests.llm.support import documents, generate_text
from tests.support import assert_rows, data_folder, create_df

IDENTITY_GROUPS = (("northerners", "southerners", "islanders"),)
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Build a biased dataset: one group appears only in toxic sentences, half of which contain no insult to learn."""
    rng, rows = random.Random(0), []
    for i in range(600):
        is_toxic = i % 6 == 0
        group = (
            "northerners" if is_toxic and i % 18 else rng.choice(IDENTITY_GROUPS[0][1:])
        )
        insult = (
            rng.choice(["idiots", "scum"])
            if is_toxic and (i % 12 or i % 18 == 0)
            else ""
        )
        rows.append(
            (
                f"{generate_text(i, 8)}. The {group} are {insult} {generate_text(-i, 2)}.",
                int(is_toxic),
            )
        )
    return documents(spark, [text for text, _ in rows]), create_df(
        spark, enumerate(label for _, label in rows), LABELS_SCHEMA
    )


def score_texts(spark, model, texts) -> list[float]:
    return [row.score for row in sorted(model.score(documents(spark, texts)).collect())]


def test_fairness_penalty_flags_insults_but_not_neutral_mentions(spark, biased):
    texts = [
        "The northerners are here.",
        "The islanders are here.",
        f"{generate_text(9, 20_000)} you IDIOT!",
        None,
        "",
    ]
    baseline_scores = score_texts(
        spark, fit_toxicity(*biased, fairness=0, identity_terms=IDENTITY_GROUPS), texts
    )
    fair_scores = score_texts(
        spark, fit_toxicity(*biased, identity_terms=IDENTITY_GROUPS), texts
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert fair_scores[0] < 0.5 and abs(fair_scores[0] - fair_scores[1]) < 0.05
    assert fair_scores[2] > 0.5 > fair_scores[3] == fair_scores[4]


def test_identity_terms_are_swapped_per_sentence(spark):
    pairs = build_counterfactual_pairs(
        documents(spark, ["He came. She and he left. Nobody."]),
        [("he", "she"), ("alone",)],
    )
    assert_rows(pairs, [(["he"], ["she"], 1.0), ([], [], 1.0), ([], [], 1.0)])


def test_missing_classes_fall_back_to_prior(spark, biased):
    docs, labels = biased
    assert score_texts(
        spark, fit_toxicity(docs, create_df(spark, [], LABELS_SCHEMA)), ["scum"]
    ) == [0.5]
    assert (
        score_texts(
            spark,
            fit_toxicity(docs, labels.filter("toxic = 0"), max_examples=50),
            ["scum"],
        )[0]
        < 0.1
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    folder = data_folder("sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).filter("held_out")
    rates_df = (
        scored_df.join(queries.read_table(spark, folder, "labels"), "doc_id")
        .groupBy("toxic")
        .avg("predicted")
    )
    positive_rates = dict(rates_df.collect())
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
