"""License detection by sentence matching, based on German, Manabe and Inoue (2010).

Legal sentences are normalised and labelled with the id of the pattern they match. The sequence of ids is then matched
against ordered rules, which distinguishes licenses that differ by a single clause. The scan is one pass of built-in
Spark functions with no shuffle, and texts without legal keywords skip sentence splitting.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    lower,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from cupel.llm.frames import ROW, column, fold, restore_columns
from cupel.llm.license_rules import (
    CATEGORIES,
    LEGAL_KEYWORD_PATTERN,
    NORMALISATION,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)

UNRECOGNISED = "UNRECOGNISED"

# License notices are line-wrapped inside comments, so a line break alone does not end a sentence.
_SENTENCE_END = "|".join(
    (
        r"(?<=[.!?])(?<!\b[vV]\.)(?<!\b[vV]er\.)\s",
        r"(?<=are met:)\s",
        r"\n[\s#*/;-]{0,20}\n",
        r"\n(?=[ \t#*/;-]{0,20}(?:Copyright|SPDX|All [Rr]ights|Licen[sc]ed|Licen[sc]e:|Released|This|Permission))",
    )
)


def scan_licenses(
    docs: DataFrame,
    *,
    text_column: str = "text",
    sentences: Sequence[tuple[str, str]] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Add the ``licenses`` detected in each text, their most restrictive ``category``, and ``sentence_ids``.

    ``licenses`` is a sorted list that uses SPDX identifiers where available. ``sentence_ids`` lists the ids of the
    legal sentences in order. An ``UNRECOGNISED`` sentence breaks a rule's sequence, so a license with an added clause
    is reported as unknown. Texts without a license, including null and empty texts, get empty lists and a null
    category. All rows are preserved, including duplicates, and existing columns with the output names are replaced.
    """
    text = column(text_column)
    legal_sentences = F.filter(
        split(text, _SENTENCE_END),
        lambda sentence: sentence.rlike(LEGAL_KEYWORD_PATTERN),
    )
    classified = transform(
        transform(legal_sentences, _normalise_sentence),
        lambda sentence: _classify_sentence(sentence, sentences),
    )
    sentence_ids = when(text.rlike(LEGAL_KEYWORD_PATTERN), classified).otherwise(
        array()
    )

    def build_scan_result(ids: Column) -> Column:
        matches = when(size(ids) > 0, _match_rules(ids, rules)).otherwise(array())
        return struct(ids.alias("ids"), matches.alias("found"))

    scanned = docs.select(
        fold(docs), inline(transform(array(sentence_ids), build_scan_result))
    ).toDF(ROW, "ids", "found")
    result_columns = {
        "licenses": array_sort(array_distinct("found.license")),
        "category": get(lit(list(CATEGORIES)), array_max("found.severity")),
        "sentence_ids": col("ids"),
    }
    return restore_columns(scanned, docs, result_columns)


def _normalise_sentence(sentence: Column) -> Column:
    return reduce(
        lambda text, substitution: regexp_replace(text, *substitution),
        NORMALISATION,
        lower(sentence),
    )


def _classify_sentence(sentence: Column, patterns: Sequence[tuple[str, str]]) -> Column:
    return coalesce(
        *(when(sentence.rlike(pattern), name) for name, pattern in patterns),
        lit(UNRECOGNISED),
    )


def _match_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Apply the rules in order to the sentence ids, encoded as ``<A><B>``. Each rule consumes the ids it matches."""

    def rule_to_struct(rule: LicenseRule) -> Column:
        severity = CATEGORIES.index(rule.category)
        finding = struct(
            lit(rule.license).alias("license"), lit(severity).alias("severity")
        )
        pattern = "".join(f"<{name}>" for name in rule.sentences.split())
        return struct(
            finding.alias("finding"),
            lit(pattern).alias("run"),
            lit(rule.fallback).alias("fallback"),
        )

    def make_state(remaining_ids: Column, matches: Column) -> Column:
        return struct(remaining_ids.alias("rest"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining_ids, matches = acc["rest"], acc["found"]
        is_match = remaining_ids.contains(rule["run"]) & (
            ~rule["fallback"] | (size(matches) == 0)
        )
        next_state = make_state(
            replace(remaining_ids, rule["run"], lit("<>")),
            array_append(matches, rule["finding"]),
        )
        return when(is_match, next_state).otherwise(acc)

    encoded_ids = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    no_matches = array().cast("array<struct<license:string,severity:int>>")
    return aggregate(
        array(*map(rule_to_struct, rules)),
        make_state(encoded_ids, no_matches),
        apply_rule,
    )["found"]
