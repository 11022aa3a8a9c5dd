"""Predict a product's category from the words in its name."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    lit,
    lower,
    regexp_extract_all,
)

_WORD_BUCKETS = 2**15

# Most hash buckets are empty, so the default smoothing of 1 would outweigh the term counts of small categories.
_SMOOTHING = 0.02


def suggest_categories(training: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``suggested_category`` to products, using naive Bayes fitted to the names and categories in ``training``."""
    # Safe to collect: the ERP's category list bounds the cardinality.
    categories = sorted(
        row.category for row in training.select("category").distinct().collect()
    )
    if len(categories) < 2:
        return products.withColumn(
            "suggested_category", lit(next(iter(categories), None)).cast("string")
        )

    def with_features(df: DataFrame) -> DataFrame:
        words = regexp_extract_all(
            lower(coalesce("product_name", lit(""))), lit(r"\p{L}+"), 0
        )
        hashing_tf = HashingTF(
            inputCol="words", outputCol="features", numFeatures=_WORD_BUCKETS
        )
        return hashing_tf.transform(df.withColumn("words", words))

    label = array_position(lit(categories), col("category")) - 1
    classifier = NaiveBayes(
        smoothing=_SMOOTHING, probabilityCol="", rawPredictionCol=""
    )
    model = classifier.fit(with_features(training).withColumn("label", label))
    suggestion = lit(categories)[col("prediction").cast("int")]
    return model.transform(with_features(products)).select(
        *products.columns, suggestion.alias("suggested_category")
    )
