"""Build packed training sequences from raw documents: ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.

``CORPUS`` is a folder with the tables ``documents``, ``labels`` and ``benchmark``. Each stage takes the session, the
previous stage's output, and that folder. All stages but the last preserve their input columns, regardless of
column names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, length, struct, xxhash64

from cupel.llm import quality
from cupel.llm.decontamination import find_leaks
from cupel.llm.frames import join_narrow, materialize_to_scratch
from cupel.llm.near_duplicates import find_near_duplicate_groups
from cupel.llm.queries import pack_documents, read_table
from cupel.llm.substrings import remove_repeated_passages
from cupel.scratch import create_scratch_folder, scratch_scope
from cupel.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the base quality rules and the rules calibrated on the labels.

    Null and empty texts are dropped, a null language is its own stratum, and duplicate rows get the same result.
    """
    calibration = quality.calibrate(docs, read_table(spark, sf_dir, "labels"))
    rule_inputs = docs.select("text", "lang", struct("*").alias("document"))
    return (
        quality.apply_quality_rules(rule_inputs, calibration)
        .filter("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares at least 80% of its five-word shingles.

    Identical rows are deduplicated. Rows without an id or without words are never treated as duplicates.
    """
    groups = find_near_duplicate_groups(docs, shingle_words=5, threshold=0.8)
    retained_docs = _exclude_documents(docs, groups.filter(~col("kept")))
    duplicate_ids = materialize_to_scratch(
        groups.filter("kept")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return retained_docs
    return _exclude_documents(retained_docs, duplicate_ids).unionByName(
        join_narrow(docs, duplicate_ids, "doc_id", "left_semi").distinct()
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, dropping any document this empties.

    ``n_chars`` is recomputed from the new text. Null texts are kept, and null ids sort last.
    """
    other_columns = struct("*").dropFields("text").alias("rest")
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", other_columns), window=50
    )
    retained_docs = deduplicated.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    ).select("rest.*", "text")
    return retained_docs.withColumn("n_chars", length("text").cast("long")).to(
        docs.schema.toNullable()
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or lightly edited.

    Null texts are kept. Rows are keyed by id and text hash, so ids may be null or non-unique.
    """
    row_key = concat_ws(" ", "doc_id", xxhash64("text")).alias("doc_id")
    leaks = find_leaks(
        docs.select(row_key, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return _exclude_documents(
        docs.select(row_key, struct("*").alias("document")), leaks
    ).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences. A null text yields only the end token."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared scratch folder and deleted after use."""
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for _, stage in STAGES:
        stage_folder = create_scratch_folder(spark)
        with scratch_scope():
            docs = materialize_to_scratch(stage(spark, docs, sf_dir), stage_folder)
        if previous_folder:
            previous_folder.remove()
        previous_folder = stage_folder
    return docs


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return join_narrow(docs, excluded_docs.select("doc_id"), "doc_id", "left_anti").to(
        docs.schema
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
