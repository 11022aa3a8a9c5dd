"""Allow or block URLs using pattern rules indexed by their rarest literal token.

Testing every rule against every URL would require a cross join. Instead, each rule is indexed by one token that any
matching URL must contain: the one that appears in the fewest URLs of the corpus. An equi-join on a URL's tokens then
finds its few candidate rules, and only their regular expressions are evaluated. The rules table can be any size,
and only built-in Spark functions are used.

A pattern is matched against the concatenated host and path. It is literal text, except that:

- a leading ``||`` matches the start of the host or of one of its labels;
- ``*`` matches any text;
- ``^`` matches one character other than an ASCII letter or digit, or the start or end of the string.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cupel.llm.frames import column, fold, materialize_to_scratch, restore_columns
from cupel.llm.words import ascii_lower
from cupel.operators.literals import create_literal_df
from cupel.operators.skew import skewed_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = (
    StructType()
    .add("rule", "string")
    .add("pattern", "string")
    .add("host_only", "boolean")
    .add("verdict", "string")
    .add("priority", "integer")
)

# Hostname keywords that indicate gambling, pharmacy, adult and advertising sites.
SPAM_HOST_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "ads",
    "adserver",
)

_TOKEN_CHAR = "A-Za-z0-9"

# Sentinel token added to every URL. It is the join key for rules that have no complete token.
_ANY_URL = ""


def build_site_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build path-prefix rules for a host and its subdomains from (verdict, ``host/path``) pairs. Longest match wins."""
    return create_literal_df(
        spark,
        [(site, f"||{site}", False, verdict, len(site)) for verdict, site in rules],
        RULE_SCHEMA,
    )


def build_host_word_rules(
    spark: SparkSession, words: Sequence[str] = SPAM_HOST_WORDS
) -> DataFrame:
    """Build rules that block hosts containing any of the given words. Site rules take precedence."""
    return create_literal_df(
        spark, [(word, f"^{word}^", True, BLOCK, 0) for word in words], RULE_SCHEMA
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, *, url_column: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and its ``verdict`` (null and ``default`` if no rule matches).

    The host extends from the first ``://`` to ``/``, ``?``, ``#`` or the end, and is ASCII-lowercased. The path
    extends from there to ``?``, ``#`` or the end. Both are empty if the URL is null or has no ``://``. All rows are
    returned, including duplicates, and existing columns with the output names are overwritten.

    Args:
        rules: DataFrame with ``RULE_SCHEMA``. The highest priority wins. Ties prefer block over allow, then the rule
            name that sorts last. Rules with a null pattern or verdict are ignored, and a null priority ranks lowest.
    """
    host, path = (
        coalesce(
            regexp_extract(column(url_column), "://([^/?#]*)([^?#]*)", group), lit("")
        )
        for group in (1, 2)
    )
    rows = pages.select(
        ascii_lower(host).alias("host"), path.alias("path"), fold(pages)
    )
    rows = rows.withColumn("address", concat("host", "path"))
    target = when(col("host_only"), col("host")).otherwise(col("address"))
    matches = find_candidate_rules(rows.select("host", "address"), rules).filter(
        regexp_like(target, col("regex"))
    )
    best_matches = matches.groupBy("address").agg(
        F.max(struct("priority", "verdict", "rule")).alias("winner")
    )
    joined = skewed_join(rows, materialize_to_scratch(best_matches), "address", "left")
    verdict = coalesce("winner.verdict", lit(default))
    output_columns = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("winner.rule"),
        "verdict": verdict,
    }
    return restore_columns(joined, pages, output_columns)


def find_candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` to the rules indexed by one of its tokens, adding each rule's ``regex``."""
    address_tokens = array_union(
        split("address", f"[^{_TOKEN_CHAR}]+"), array(lit(_ANY_URL))
    )
    tokens = addresses.withColumn("token", explode(address_tokens))
    valid_rules = rules.select(RULE_SCHEMA.names).dropna(subset=["pattern", "verdict"])
    rule_tokens = valid_rules.withColumn(
        "token",
        explode(array_append(_extract_complete_tokens(col("pattern")), _ANY_URL)),
    )
    rule_token_counts = rule_tokens.join(
        tokens.groupBy("token").count().hint("shuffle_hash"), "token", "left"
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rule_index = rule_token_counts.groupBy(*RULE_SCHEMA.names).agg(
        min_by("token", sort_key).alias("token")
    )
    return skewed_join(
        tokens,
        materialize_to_scratch(
            rule_index.withColumn("regex", _pattern_to_regex(col("pattern")))
        ),
        "token",
    )


def _extract_complete_tokens(pattern: Column) -> Column:
    """Extract the pattern's alphanumeric runs that are delimited on both sides; others may be part of a longer token."""
    delimiter = f"[^{_TOKEN_CHAR}*]"
    return regexp_extract_all(
        pattern, lit(f"(?<={delimiter})[{_TOKEN_CHAR}]+(?={delimiter})"), 0
    )


def _pattern_to_regex(pattern: Column) -> Column:
    body = regexp_replace(
        regexp_replace(pattern, r"^\|\|", ""), r"[\\.\[\]{}()+?$|]", r"\\$0"
    )
    body = replace(body, lit("^"), lit(rf"(?:[^{_TOKEN_CHAR}]|\A|\z)"))
    body = replace(body, lit("*"), lit(".*"))
    return concat(
        when(pattern.startswith("||"), r"(?s)\A(?:[^/]*\.)?").otherwise("(?s)"), body
    )
