"""The quality rules reject low-quality text and are only as strict as each stratum's labels allow."""

import math

import pytest
from pyspark.sql.functions import avg, col, lit

from cupel.llm.quality import POOL, binomial_cdf, calibrate, apply_quality_rules
from tests.llm.support import generate_text
from tests.support import create_df

DOCS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int"


def generate_text_with_symbols(seed: int, interval: int) -> str:
    """Generate synthetic text with a symbol appended every ``interval`` words."""
    return " ".join(
        word + "#" * (i % interval == 0)
        for i, word in enumerate(generate_text(seed, 60).split())
    )


@pytest.fixture(scope="module")
def corpus(spark):
    # Good documents in "code" have the same symbol ratio as low-quality documents in the other strata.
    specs = [
        ("plain", 1, 200, lambda seed: generate_text(seed, 60)),
        ("plain", 0, 40, lambda seed: generate_text_with_symbols(seed, 2)),
        ("plain", 0, 20, lambda seed: generate_text(seed, 60).upper()),
        ("code", 1, 200, lambda seed: generate_text_with_symbols(seed, 2)),
        ("code", 0, 300, lambda seed: generate_text_with_symbols(seed, 3)),
        ("thin", 1, 50, lambda seed: generate_text(seed, 60)),
        (None, 1, 50, lambda seed: generate_text(seed, 60)),
        (None, 0, 5, lambda seed: generate_text_with_symbols(seed, 2)),
    ]
    rows = [
        (lang, label, make_text(seed))
        for lang, label, count, make_text in specs
        for seed in range(count)
    ]
    docs = create_df(
        spark,
        [(doc_id, text, lang) for doc_id, (lang, _, text) in enumerate(rows)],
        DOCS,
    )
    labels = create_df(
        spark, [(doc_id, label) for doc_id, (_, label, _) in enumerate(rows)], LABELS
    )
    return docs, labels, calibrate(docs, labels)


def test_per_stratum_cutoffs_retain_good_documents(corpus):
    docs, labels, calibration = corpus
    grouped = (
        apply_quality_rules(docs, calibration)
        .join(labels, "doc_id")
        .groupBy("lang", "quality")
    )
    pass_rates = {
        row[:2]: row[2] for row in grouped.agg(avg(col("kept").cast("int"))).collect()
    }
    assert (
        pass_rates["plain", 1]
        == pass_rates["code", 1]
        == pass_rates["thin", 1]
        == pass_rates[None, 1]
        == 1
    )
    assert pass_rates["plain", 0] == pass_rates[None, 0] == 0
    # Rejecting all of "code" would match more labels, but that level fails the significance test.
    assert pass_rates["code", 0] == 1


def test_pools_small_strata_and_corrects_for_multiple_testing(corpus):
    levels = {row.stratum: row for row in corpus[2].collect()}
    assert levels.keys() == {'["plain"]', '["code"]', POOL}
    assert levels[POOL].n_good == 100
    assert all(row.level > 0 and row.p_value <= 0.05 / 4 for row in levels.values())
    assert (
        levels['["code"]'].cutoffs.symbols >= 0.5 > levels['["plain"]'].cutoffs.symbols
    )


def test_too_few_labels_fall_back_to_level_zero(spark):
    docs = create_df(
        spark,
        [
            (
                n,
                generate_text_with_symbols(n, 1) if n % 2 else generate_text(n, 60),
                "en",
            )
            for n in range(40)
        ],
        DOCS,
    )
    labels = create_df(spark, [(n, 1 - n % 2) for n in range(40)] * 10, LABELS)
    assert all(
        row.kept and row.level == 0
        for row in apply_quality_rules(docs, calibrate(docs, labels)).collect()
    )


def test_counts_match_hand_computed_values(spark, corpus):
    rows = [
        (None, "a b c a b c d\n#É <\n#É <", "new"),
        (1, None, None),
        (1, None, None),
    ]
    result_df = apply_quality_rules(
        create_df(spark, rows, DOCS).withColumn("kept", lit("replaced")), corpus[2]
    )
    counts = result_df.select(
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_capitals",
        "kept",
    )
    assert sorted(map(tuple, counts.collect())) == [(0, 0, 0, 0, 0, 0, False)] * 2 + [
        (11, 13, 4, 1, 6, 2, False)
    ]


def test_binomial_cdf_is_accurate_when_terms_underflow(spark):
    cases = [(0, 0), (0, 90), (3, 100), (100, 100), (950, 20_000)]
    cdf_df = create_df(spark, cases, "k long, n long").select(
        "*", binomial_cdf(col("k"), col("n"), 0.05)
    )
    for k, n, cdf in cdf_df.collect():
        assert cdf == pytest.approx(
            sum(math.comb(n, j) * 19 ** (n - j) for j in range(k + 1)) / 20**n, rel=1e-8
        )
