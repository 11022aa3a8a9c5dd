"""Quality rules with cutoffs calibrated on labelled documents, following the Learn then Test framework.

The cutoffs of all rules tighten together over a grid of levels fixed before any label is seen. In each stratum,
a level is *certified* if an exact binomial test shows that it rejects less than ``max_false_rejection`` of the good
documents. Levels are tested in order, from lenient to strict, and the error budget is divided among the strata
(Bonferroni correction). With probability ``confidence``, the limit therefore holds simultaneously for every certified
level of every stratum, so it is safe to select the one that agrees best with the labels.

This module uses only built-in Spark functions and never shuffles the text.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from cupel.llm.frames import (
    column,
    fold,
    join_narrow,
    materialize_to_scratch,
    restore_columns,
)
from cupel.llm.words import WHITESPACE_CHARS, split_on_whitespace

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
LEVELS = 24
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letters",
)

# Key under which strata with too few labels are pooled for calibration. Regular stratum keys are JSON arrays.
POOL = "pool"


class Rule(NamedTuple):
    """Rejects a document whose ``signal``, an SQL expression over ``COUNT_COLUMNS``, exceeds a cutoff."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Interpolate the cutoff geometrically from ``lenient`` at level 1 to ``strict`` at ``LEVELS``; null at 0."""
        return when(
            level > 0,
            self.lenient
            * F.pow(lit(self.strict / self.lenient), (level - 1) / (LEVELS - 1)),
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 3.0, 0.05),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("repeated_phrases", "try_divide(n_repeat_words, n_words)", 0.6, 0.4),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.1),
    Rule("few_letters", "1 - try_divide(n_letters, word_chars)", 0.8, 0.2),
    Rule("long_words", "try_divide(word_chars, n_words)", 30.0, 10.0),
    Rule("short_words", "try_divide(n_words, word_chars)", 0.9, 0.35),
)


def calibrate(
    docs: DataFrame,
    labels: DataFrame,
    *,
    strata: Sequence[str] = ("lang",),
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[Rule] = RULES,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return the best certified level for each stratum, with its test statistics and ``cutoffs``.

    The labelled documents must be a random holdout of the corpus. The guarantee covers good documents that pass
    the base rules. Strata with too few of those to certify any level, even with zero false rejections, share the
    ``POOL`` row, and the limit holds for them in aggregate. Level 0 rejects nothing.

    Args:
        labels: ``id_column`` and ``label_column``: 1 for good, 0 for bad. Other labels, null ids and unknown ids
            are ignored. Labels are deduplicated by id, and an id is good if any of its labels is 1.
        strata: Columns of ``docs`` to stratify by. Null is treated as a regular value.
    """
    if not (0 < max_false_rejection < 1 and 0.5 <= confidence < 1):
        raise ValueError(
            "max_false_rejection lies between 0 and 1, and confidence between 0.5 and 1"
        )
    doc_labels = labels.select(
        column(id_column).alias("id"), column(label_column).cast("int").alias("good")
    )
    doc_labels = (
        doc_labels.filter(col("good").isin(0, 1))
        .groupBy("id")
        .agg(F.max("good").alias("good"))
    )
    texts = docs.select(
        column(id_column).alias("id"),
        _stratum_key(strata),
        column(text_column).alias("text"),
    )
    holdout = _with_text_counts(join_narrow(texts, doc_labels, "id")).filter(
        ~_fails_base_rules()
    )

    levels = sequence(lit(0), lit(LEVELS))
    num_levels_passed = size(
        F.filter(levels, lambda level: size(_violated_rules(rules, level)) == 0)
    )
    examples = holdout.groupBy("stratum", "id", "good").agg(
        F.min(num_levels_passed).alias("fails_from")
    )
    label_counts = materialize_to_scratch(
        examples.groupBy("stratum", "fails_from").agg(
            *_sum_expressions(good=col("good"), bad=1 - col("good"))
        )
    )

    # The pool replaces at least one stratum, so there are never more tests than strata.
    alpha = (1 - confidence) / max(1, label_counts.select("stratum").distinct().count())
    has_enough_labels = F.sum("good").over(Window.partitionBy("stratum")) >= math.log(
        alpha, 1 - max_false_rejection
    )
    pooled = label_counts.withColumn(
        "stratum", when(has_enough_labels, col("stratum")).otherwise(POOL)
    )
    good = col("good")
    bad = col("bad")
    rejected = (col("fails_from") <= col("level")).cast("int")
    level_stats = (
        pooled.withColumn("level", explode(levels))
        .groupBy("stratum", "level")
        .agg(
            *_sum_expressions(
                n_good=good,
                n_bad=bad,
                good_rejected=good * rejected,
                bad_rejected=bad * rejected,
            )
        )
        .withColumn(
            "p_value",
            binomial_cdf(col("good_rejected"), col("n_good"), max_false_rejection),
        )
    )
    # Rejections never decrease as the level rises, so this keeps exactly the levels before the first failed test.
    best_levels = _select_best_level(
        level_stats.filter((col("p_value") <= alpha) | (col("level") == 0))
    )
    cutoffs = struct(*(rule.cutoff(col("level")).alias(rule.name) for rule in rules))
    return materialize_to_scratch(best_levels.withColumn("cutoffs", cutoffs))


def apply_quality_rules(
    docs: DataFrame,
    calibration: DataFrame,
    *,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``base_failed``, ``kept``, the stratum's ``level`` and ``broken_rules`` to each row.

    The base rules need no labels: at least ``MIN_WORDS`` words, of which at most ``MAX_REPEAT_PERCENT`` percent are
    in repeated trigrams. A null text has no words and so fails them. A stratum missing from the calibration falls
    back to the pooled level, or 0 if there is none. Every row is evaluated independently and returned, including
    duplicates. Existing columns with the same names as the output columns are overwritten.
    """
    pool_row = calibration.filter(col("stratum") == POOL).first()
    texts = docs.select(
        _stratum_key(strata), column(text_column).alias("text"), fold(docs)
    )
    texts_with_level = join_narrow(
        texts, calibration.select("stratum", "level"), "stratum", "left"
    )
    level = coalesce("level", lit(pool_row.level if pool_row else 0))
    violations = _violated_rules(rules, level)
    flags = {
        "base_failed": _fails_base_rules(),
        "kept": ~_fails_base_rules() & (size(violations) == 0),
    }
    results = (
        {name: col(name) for name in COUNT_COLUMNS}
        | flags
        | {"level": level, "broken_rules": violations}
    )
    return restore_columns(_with_text_counts(texts_with_level), docs, results)


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability P(X <= successes), summed in log space to avoid underflow."""
    log_p0 = trials * math.log1p(-probability)

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + log((trials - k + 1) / k)
            + math.log(probability / (1 - probability))
        )
        log_total = greatest(log_term, acc["total"]) + log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return struct(log_term.alias("term"), log_total.alias("total"))

    counts = array_remove(sequence(lit(0), successes), 0)
    return exp(
        aggregate(
            counts, struct(log_p0.alias("term"), log_p0.alias("total")), add_term
        )["total"]
    )


def _select_best_level(certified: DataFrame) -> DataFrame:
    """Select each stratum's most accurate level, taking the median of any ties to leave a margin on both sides."""
    window = Window.partitionBy("stratum")
    gain = col("bad_rejected") - col("good_rejected")
    best_levels = certified.withColumn(
        "is_best", gain == F.max(gain).over(window)
    ).filter("is_best")
    is_median = row_number().over(window.orderBy("level")) == ceil(
        count("*").over(window) / 2
    )
    return (
        best_levels.withColumn("is_best", is_median).filter("is_best").drop("is_best")
    )


def _sum_expressions(**values: Column) -> list[Column]:
    return [F.sum(value).alias(name) for name, value in values.items()]


def _stratum_key(strata: Sequence[str]) -> Column:
    return to_json(
        array(*(column(name).cast("string") for name in strata)).cast("array<string>")
    ).alias("stratum")


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _violated_rules(rules: Sequence[Rule], level: Column) -> Column:
    return array_compact(
        array(
            *(when(expr(rule.signal) > rule.cutoff(level), rule.name) for rule in rules)
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise inline it into every loop iteration."""
    return transform(array(value), func)[0]


def _with_text_counts(df: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` for ``text``, using a generator so that downstream filters cannot recompute them."""
    text = coalesce("text", lit(""))
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    # Strip whitespace and lowercase letters. In prose few characters remain, so the later counts are cheap.
    non_lowercase = regexp_replace(text, rf"[{WHITESPACE_CHARS}\p{{Ll}}]+", "")

    def compute_counts(parts: Column) -> Column:
        def count_chars_excluding(char_class: str) -> Column:
            return length(regexp_replace(parts["marks"], f"[{char_class}]+", ""))

        words, lines = parts["words"], parts["lines"]
        word_chars = length(concat_ws("", words))
        counts = {
            "n_words": size(words),
            "word_chars": word_chars,
            "n_symbols": count_chars_excluding("^#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > 3, _count_repeated_trigram_words(words)
            ).otherwise(0),
            "n_lines": size(lines),
            "n_capitals": count_chars_excluding(r"\P{Lu}"),
            "n_letters": word_chars - count_chars_excluding(r"\p{L}\p{M}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    parts = struct(
        split_on_whitespace(text).alias("words"),
        lines.alias("lines"),
        non_lowercase.alias("marks"),
    )
    return df.select("*", inline(transform(array(parts), compute_counts)))


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Candidates are found by sorting integer keys that pack each trigram's hash and position. They are then sorted as
    "trigram position" strings to rule out hash collisions.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def format_trigram(key: Column) -> Column:
        pos = key.bitwiseAND(2**32 - 1).cast("int")
        return concat_ws(" ", *get_trigram(pos), pos)

    def get_word_positions(entry: Column) -> Column:
        return _evaluate_once(
            substring_index(entry, " ", -1).cast("int"),
            lambda pos: array(pos, pos + 1, pos + 2),
        )

    positions = sequence(lit(0), size(words) - 3)
    keys = transform(
        positions, lambda pos: shiftleft(xxhash64(*get_trigram(pos)), 32) + pos
    )
    candidates = _filter_duplicate_prefixes(keys, lambda key: shiftright(key, 32))
    duplicates = _filter_duplicate_prefixes(
        transform(candidates, format_trigram),
        lambda entry: substring_index(entry, " ", 3),
    )
    return size(array_distinct(flatten(transform(duplicates, get_word_positions))))


def _filter_duplicate_prefixes(
    values: Column, prefix: Callable[[Column], Column]
) -> Column:
    """Return the values that share a prefix with another value, by sorting and comparing adjacent elements."""

    def keep_duplicates(sorted_values: Column) -> Column:
        def has_duplicate_prefix(value: Column, index: Column) -> Column:
            return prefix(value).isin(
                prefix(get(sorted_values, index - 1)),
                prefix(get(sorted_values, index + 1)),
            )

        return F.filter(sorted_values, has_duplicate_prefix)

    return _evaluate_once(sort_array(values), keep_duplicates)
