"""A toxicity classifier that reduces identity bias with counterfactual logit pairing.

Toxic text often mentions identity groups, so a naive classifier learns to treat any mention as toxic. To counter
this, each labelled sentence with an identity term is paired with copies that substitute another term from the same
category, and score differences within a pair are penalised (Garg et al., 2019).

The model is a logistic regression on binary word and stem features. The logit is linear, so the logit gap within a
pair equals the logit ``z`` of the feature difference. Adding that difference as a training row once per label adds
``2 log cosh(z / 2)`` to the logistic loss, which is quadratic near zero and linear far from it. This lets MLlib
minimise the classification loss and the penalty jointly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    floor,
    greatest,
    lit,
    log,
    log2,
    lower,
    map_from_arrays,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from cupel.llm.frames import column, fold, materialize_to_scratch, restore_columns
from cupel.scratch import scratch_scope

# Identity terms grouped by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    ("he", "she"),
    ("man", "woman", "boy", "girl"),
    ("men", "women", "boys", "girls"),
    ("male", "female", "transgender", "trans", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "christian",
        "catholic",
        "protestant",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "christians",
        "catholics",
        "protestants",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "latino",
        "arab",
        "indigenous",
    ),
    (
        "american",
        "mexican",
        "chinese",
        "indian",
        "german",
        "french",
        "nigerian",
        "turkish",
    ),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
)

# Every text includes the empty token. Its weight acts as the intercept and cancels out in a feature difference.
_INTERCEPT = ""

# A word's prefix serves as its stem, so that inflections missing from the training data are still recognised.
_STEM_LETTERS = 5

# Longer texts contain more informative words by chance, so add one length feature per doubling, starting at 64 words.
_LENGTH_FEATURES = tuple(f"#{2**power}" for power in range(6, 24))

# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
_EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted vectorizer and classifier. Both are standard MLlib models that can be saved and loaded."""

    vectorizer: CountVectorizerModel
    classifier: LogisticRegressionModel

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a toxicity ``score`` from 0 to 1, without a shuffle. Scores of 0.5 or more should be treated as toxic.

        Null or empty text gets the same score as text with no informative words. All rows are returned, including
        duplicates, and an existing ``score`` column is overwritten.
        """
        rows = docs.select(
            _bag_of_words(column(text_column)).alias("words"), fold(docs)
        )
        scored = self.classifier.transform(self.vectorizer.transform(rows))
        return restore_columns(
            scored, docs, {"score": vector_to_array("probability")[1]}
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 5.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    miss_cost: float = 4.0,
    shrinkage: float = 1.0,
    max_examples: int = 200_000,
    max_words: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model on the labelled documents. If there are none, every text scores 0.5.

    Args:
        labels: DataFrame with ``id_column`` and ``label_column`` (1 for toxic, 0 for non-toxic). Other labels, null
            ids and unknown ids are ignored. An id with both labels is treated as toxic. Texts are deduplicated.
        fairness: Weight of a sentence's counterfactual pairs, relative to 1 for a labelled document. 0 disables them.
        identity_terms: Categories of lowercase terms that should not affect the score.
        miss_cost: Class weight of toxic documents relative to non-toxic ones. With 1, scores are probabilities.
        shrinkage: L2 regularisation strength, in units of one document's loss.
        max_examples: Maximum number of labels. Larger inputs are sampled uniformly to bound the broadcast size.
        max_words: Maximum number of word features, excluding identity terms, selected by association with the label.
    """
    typed_labels = labels.select(
        column(id_column), column(label_column).cast("int")
    ).toDF("id", "label")
    sample = _sample_labels(typed_labels, max_examples)
    labelled = (
        docs.select(column(id_column), column(text_column))
        .toDF("id", "text")
        .join(broadcast(sample), "id")
    )
    with scratch_scope():
        examples = materialize_to_scratch(
            labelled.groupBy("text").agg(F.max("label").cast("double").alias("label"))
        )
        n_examples, n_toxic = examples.agg(
            count("*"), count_if(col("label") == 1)
        ).first()
        tokenized = examples.select(_bag_of_words(col("text")).alias("words"), "label")
        identity_features = [
            form
            for category in identity_terms
            for term in category
            for form in (term, term[:_STEM_LETTERS])
        ]
        informative_words = _select_informative_words(
            tokenized, n_examples, n_toxic, max_words
        )
        vocabulary = list(
            dict.fromkeys(
                [_INTERCEPT, *_LENGTH_FEATURES, *identity_features, *informative_words]
            )
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            vocabulary, "words", "features", binary=True
        )

        # An empty text with each label keeps the problem well posed when a class is missing. An all-zero row does
        # not affect the gradient, but keeps the intercept from being a constant column, which MLlib would ignore.
        feature_diffs = [([_INTERCEPT], [], 1.0), ([], [], n_examples + 1.0)]
        if fairness and identity_features:
            pairs = (
                build_counterfactual_pairs(examples, identity_terms)
                .groupBy("lost", "gained")
                .agg(F.sum("share"))
            )
            feature_diffs += [
                (removed, added, fairness * share)
                for removed, added, share in sorted(pairs.collect())
            ]
        class_weight = when(col("label") == 1, miss_cost).otherwise(1.0)
        rows = (
            vectorizer.transform(tokenized)
            .groupBy("features", "label")
            .agg(F.sum(class_weight).alias("weight"))
        )
        penalties = docs.sparkSession.createDataFrame(
            _with_both_labels(feature_diffs, vocabulary), rows.schema
        )
        training = materialize_to_scratch(rows.union(penalties.coalesce(1))).coalesce(
            1 + n_examples // _EXAMPLES_PER_TASK
        )
        estimator = LogisticRegression(
            weightCol="weight",
            fitIntercept=False,
            standardization=False,
            regParam=shrinkage
            / (
                n_examples
                + (miss_cost - 1) * n_toxic
                + sum(weight for _, _, weight in feature_diffs)
            ),
        )
        return ToxicityModel(vectorizer, estimator.fit(training))


def build_counterfactual_pairs(
    examples: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Swap each sentence's identity terms within their category and return the features ``lost`` and ``gained``.

    The ``share`` weights of one mention's swaps sum to 1. Each pair of terms yields only a few distinct differences.
    """
    alternatives = {
        term: [other for other in category if other != term]
        for category in identity_terms
        for term in category
    }
    substitutes = map_from_arrays(
        lit(list(alternatives)),
        lit([" ".join(terms) for terms in alternatives.values()]),
    )
    sentences = examples.select(explode(split("text", r"[.!?\n]+")).alias("sentence"))
    words = col("words")
    term = col("term")
    substitute = col("substitute")
    swaps = (
        sentences.select(_tokenize(col("sentence")).alias("words"))
        .withColumn(
            "term",
            explode(
                array_distinct(
                    F.filter(words, lambda word: word.isin(list(alternatives)))
                )
            ),
        )
        .withColumn("options", array_remove(split(substitutes[term], " "), ""))
        .withColumn("substitute", explode("options"))
    )

    def swap_term(word: Column) -> Column:
        return (
            when(word == term, substitute)
            .when(word == substitute, term)
            .otherwise(word)
        )

    before = _extract_features(words)
    after = _extract_features(transform(words, swap_term))
    removed = sort_array(array_except(before, after)).alias("lost")
    added = sort_array(array_except(after, before)).alias("gained")
    return swaps.select(removed, added, (1 / F.size("options")).alias("share"))


def _tokenize(text: Column) -> Column:
    return split(lower(coalesce(text, lit(""))), r"[^\p{L}\p{M}\p{N}]+")


def _extract_features(words: Column) -> Column:
    forms = transform(
        array_append(words, _INTERCEPT),
        lambda word: array(word, word.substr(1, _STEM_LETTERS)),
    )
    return flatten(forms)


def _bag_of_words(text: Column) -> Column:
    def build_features(words: Column) -> Column:
        doublings = greatest(floor(log2(F.size(words) / 32)), lit(0))
        return concat(
            _extract_features(words),
            F.slice(lit(list(_LENGTH_FEATURES)), 1, doublings.cast("int")),
        )

    return transform(array(_tokenize(text)), build_features)[0]


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` labelled ids with the smallest hashes, prefiltering to keep the final sort small."""
    valid_labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sample_key = xxhash64("id") / 2.0**64 + 0.5
    return (
        valid_labels.filter(
            sample_key <= (2 * size + 100) / max(valid_labels.count(), 1)
        )
        .orderBy(sample_key)
        .limit(size)
    )


def _select_informative_words(
    tokenized: DataFrame, n_examples: int, n_toxic: int, max_words: int
) -> list[str]:
    """Select the words most strongly associated with the label, using the G-test."""
    doc_words = tokenized.select(
        explode(array_distinct("words")).alias("word"), "label"
    )
    word_counts = doc_words.groupBy("word").agg(
        count("*").alias("texts"), F.sum("label").alias("toxic")
    )

    def entropy(total: Column, positives: Column) -> Column:
        total_term, pos_term, neg_term = (
            coalesce(n * log(n), lit(0.0))
            for n in (total, positives, total - positives)
        )
        return total_term - pos_term - neg_term

    doc_freq = col("texts")
    toxic_freq = col("toxic")
    g_statistic = 2 * (
        entropy(lit(n_examples), lit(n_toxic))
        - entropy(doc_freq, toxic_freq)
        - entropy(n_examples - doc_freq, n_toxic - toxic_freq)
    )
    return [
        row.word
        for row in word_counts.filter(g_statistic >= _MIN_G_STATISTIC)
        .orderBy(g_statistic.desc(), "word")
        .take(max_words)
    ]


def _with_both_labels(
    feature_diffs: list[tuple[list[str], list[str], float]], vocabulary: list[str]
) -> list[tuple]:
    word_to_index = {word: index for index, word in enumerate(vocabulary)}
    rows = []
    for removed, added, weight in feature_diffs:
        difference = {word_to_index[word]: 1.0 for word in removed} | {
            word_to_index[word]: -1.0 for word in added
        }
        rows += [
            (SparseVector(len(word_to_index), difference), label, weight / 2)
            for label in (0.0, 1.0)
        ]
    return rows
