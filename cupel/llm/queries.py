"""Predefined queries over a corpus directory with ``documents``, ``labels``, ``benchmark`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    when,
)

from cupel.llm import quality, urls
from cupel.llm.decontamination import find_leaks
from cupel.llm.licenses import scan_licenses
from cupel.llm.main_text import extract_main_text
from cupel.llm.near_duplicates import find_near_duplicate_groups
from cupel.llm.packing import SequenceLimits, pack_examples
from cupel.llm.perplexity import score_texts
from cupel.llm.pitman_yor import fit_language_model
from cupel.llm.substrings import remove_repeated_passages
from cupel.llm.tokens import get_tokenizer_path
from cupel.llm.toxicity import fit_toxicity
from cupel.llm.words import split_on_whitespace

TOKENIZER, END_ID = "word_bpe_49k.json", 1
SEQUENCE_LIMITS = SequenceLimits(tokens=2048, segments=128, loss_tokens=2048)
SITE_RULES = (
    (urls.ALLOW, "org/"),
    (urls.BLOCK, "example.org/es/"),
    (urls.BLOCK, "example.org/en/1"),
    (urls.ALLOW, "com/fr/"),
    (urls.BLOCK, "com/de/"),
)

# Documents are split into five folds by id. Each trained model is evaluated on a held-out fold.
_FOLDS, _TOXICITY_FOLD, _LANGUAGE_FOLD = 5, 0, 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply quality rules calibrated to reject at most 5% of the good documents in each language."""
    docs = read_table(spark, folder, "documents")
    verdicts = quality.apply_quality_rules(
        docs, quality.calibrate(docs, read_table(spark, folder, "labels"))
    )
    base_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return verdicts.select(
        "doc_id",
        *base_columns,
        "kept",
        "level",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents containing a benchmark item with at most 15% of its words edited, one row per matched item."""
    return find_leaks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment with its token ids and their checksum."""
    segments = pack_examples(
        docs, get_tokenizer_path(TOKENIZER), END_ID, SEQUENCE_LIMITS
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all document tokens into training sequences and return the position of each segment."""
    return pack_documents(read_table(spark, folder, "documents")).drop("token_ids")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licenses, their most restrictive category, and the ids of the matching sentences."""
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    licenses, sentence_ids = (
        array_join(name, ",").alias(name) for name in ("licenses", "sentence_ids")
    )
    return scanned.select("doc_id", licenses, "category", sentence_ids)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model trained on the labels outside the held-out fold."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = _in_fold(_TOXICITY_FOLD)
    scored = fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text"), window=50
    )
    digest = sha2(concat_ws(" ", split_on_whitespace(col("text"))), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest matching site rule, falling back to spam words in its host."""
    rules = urls.build_site_rules(spark, SITE_RULES).union(
        urls.build_host_word_rules(spark)
    )
    verdicts = urls.apply_url_rules(
        read_table(spark, folder, "pages").select("page_id", "url"), rules
    )
    rule = col("rule")
    is_site_rule = col("rule").isin([site for _, site in SITE_RULES])
    site_rule = when(is_site_rule, rule).alias("rule")
    spam_word = when(~is_site_rule, rule).alias("spam_word")
    return verdicts.select("page_id", "host", "path", site_rule, "verdict", spam_word)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a Pitman-Yor language model trained on the documents outside the held-out fold."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(_LANGUAGE_FOLD)
    model = fit_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that share at least 80% of their four-word shingles, and keep the first of each group."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), shingle_words=4, threshold=0.8
    )


def _in_fold(fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % _FOLDS).eqNullSafe(fold)
