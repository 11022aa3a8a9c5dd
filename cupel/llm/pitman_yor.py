"""Fit a hierarchical Pitman-Yor language model (Teh, 2006) to a corpus by Gibbs sampling.

In Chinese restaurant process terms, every token is a customer in the restaurant of its context (the previous token).
Every table there sends one customer to the parent restaurant shared by all contexts, whose base distribution is
uniform over the known tokens and one unknown token. Each Gibbs sweep runs two Spark jobs:

- over the *bigrams*: resample the table count of each bigram, given the context's new-table rate and the parent's
  weight for the word (see ``seating``);
- over the *words*: aggregate the table counts, resample the parent's, and sample new-table rates and weights again.

A bigram or word seen once always has exactly one table, so sweeps process only the repeated ones.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, count_if, inline, lit

from cupel.functions import total
from cupel.llm.bigrams import count_bigrams, factorise
from cupel.llm.blocks import (
    SHARD,
    plan_partition_layout,
    cogroup_by_key,
    pack,
    choose_shuffle_route,
    unpack,
)
from cupel.llm.frames import broadcast, column, materialize_to_scratch
from cupel.llm.seating import sample_gamma, sample_table_counts
from cupel.llm.vocabulary import (
    RARE_WORD_OFFSET,
    broadcast_common_word_stats,
    fetch_rare_word_stats,
    lookup_word_stats,
    build_common_vocabulary,
)
from cupel.llm.words import SLICE_BYTES, combine_hashes
from cupel.scratch import create_scratch_folder, scratch_scope

# Per word: its customer and table counts as a context, and the number of tables that serve it across all contexts.
_WORD_COUNTS_SCHEMA = "word long, customers long, tables long, served long"


class Prior(NamedTuple):
    """Hyperparameters shared by all restaurants: a discount between 0 and 1, and a positive strength."""

    discount: float = 0.8
    strength: float = 10.0


class LanguageModel(NamedTuple):
    """A fitted model whose DataFrames are materialized in the scratch folder.

    Attributes:
        words: One row per ``word``, with its ``count`` and, for each sample ``k``, its table count as a context
            (``tables_k``) and its probability under the parent's existing tables (``parent_k``).
        pairs: One row per shard, with the bigram counts and, for each sample, the number of tables beyond the first
            for each repeated bigram (``extra_tables``).
        spare: For each sample, the base probability that the parent adds to every token, known or unknown.
        tokens, types: The total and distinct numbers of training tokens.
    """

    prior: Prior
    numbering: Broadcast
    shards: int
    words: DataFrame
    pairs: DataFrame
    spare: list[float]
    tokens: int
    types: int


class _ParentState(NamedTuple):
    """Sampler state after a sweep: one row per repeated word, the singleton word count, and the parent's totals."""

    words: DataFrame
    single_words: int
    customers: int
    tables: int


def fit_language_model(
    docs: DataFrame,
    *,
    prior: Prior = Prior(),
    burn_in: int = 4,
    samples: int = 3,
    common_words: int = 1 << 20,
    block_bytes: int = SLICE_BYTES,
    text_column: str = "text",
) -> LanguageModel:
    """Fit the model to every token of every row, including duplicates. A null text contributes only an end token.

    If the input has no rows, every token maps to the single unknown token and has probability 1.

    Args:
        burn_in: Number of sweeps before the first sample, starting from one table per distinct bigram.
        samples: Number of sweeps after burn-in, whose predictions are averaged.
        common_words: Maximum number of words whose statistics are broadcast, at about 40 bytes each. The rest are
            joined.
        block_bytes: Bytes of text per block, which determines the number of shards.
    """
    if not (0 < prior.discount < 1 and prior.strength > 0 and samples > 0):
        raise ValueError(
            "the discount lies between 0 and 1, and strength and samples are positive"
        )
    spark = docs.sparkSession
    texts = docs.select(column(text_column).alias("text"))
    num_shards = plan_partition_layout(texts, block_bytes).shards
    vocabulary = broadcast(spark, build_common_vocabulary(texts, common_words))
    bigrams = materialize_to_scratch(
        count_bigrams(
            texts, vocabulary, num_shards, choose_shuffle_route(num_shards, block_bytes)
        )
    )
    words_folder = create_scratch_folder(spark)
    table_counts_folder = create_scratch_folder(spark)

    with scratch_scope():
        initial_counts = materialize_to_scratch(
            _sum_word_counts(
                bigrams.mapInArrow(_initialize_table_counts, _WORD_COUNTS_SCHEMA)
            )
        )
        is_singleton = col("customers") == 1
        totals = initial_counts.agg(
            count("*"), count_if(is_singleton), total("customers"), total("served")
        )
        (vocab_size, num_singletons, num_tokens, num_bigrams), repeated = (
            totals.first(),
            initial_counts.filter(~is_singleton),
        )
        rare_words = materialize_to_scratch(
            bigrams.select(SHARD, "repeated").mapInArrow(
                _extract_rare_words, "shard long, word long"
            )
        )
        parent = _resample_parent_tables(
            _ParentState(repeated, num_singletons, num_bigrams, vocab_size),
            vocab_size,
            prior,
            sweep=0,
        )
        bigram_states, parent_states = [], []
        for sweep in range(1, burn_in + samples + 1):
            bigram_state = _resample_bigram_tables(
                bigrams, parent.words, rare_words, prior, sweep
            )
            word_counts = _sum_word_counts(
                repeated.union(bigram_state.select(inline("tally")))
            )
            parent = _resample_parent_tables(
                parent._replace(words=word_counts), vocab_size, prior, sweep
            )
            bigram_states.append(bigram_state.drop("tally"))
            parent_states.append(parent)

        bigram_samples = (
            reduce(DataFrame.union, bigram_states[burn_in:])
            .groupBy(SHARD)
            .agg(collect_list("extra_tables"))
        )
        bigrams = bigrams.join(
            materialize_to_scratch(
                bigram_samples.toDF(SHARD, "extra_tables"), table_counts_folder
            ),
            SHARD,
        )
        word_stats = materialize_to_scratch(
            _build_word_stats(
                parent_states[burn_in:], initial_counts.filter(is_singleton), prior
            ),
            words_folder,
        )
    base_probs = [
        _base_rate(state, vocab_size, prior) / (prior.strength + state.customers)
        for state in parent_states[burn_in:]
    ]
    return LanguageModel(
        prior,
        vocabulary,
        num_shards,
        word_stats,
        bigrams,
        base_probs,
        num_tokens,
        vocab_size,
    )


def _base_rate(parent: _ParentState, vocab_size: int, prior: Prior) -> float:
    """Return the parent's unnormalized weight for creating a new table for any given token."""
    return (prior.strength + prior.discount * parent.tables) / (vocab_size + 1)


def _sum_word_counts(word_counts: DataFrame) -> DataFrame:
    return word_counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in word_counts.columns[1:])
    )


def _build_word_counts(
    contexts: np.ndarray, words: np.ndarray, customers: np.ndarray, tables: np.ndarray
) -> pa.RecordBatch:
    unique_words, indices = factorise(np.concatenate([contexts, words]))
    context_idx, word_idx = np.split(indices, 2)
    inputs = {
        "customers": (context_idx, customers),
        "tables": (context_idx, tables),
        "served": (word_idx, tables),
    }
    columns = {
        name: np.bincount(*args, minlength=len(unique_words)).astype(np.int64)
        for name, args in inputs.items()
    }
    return pa.record_batch({"word": unique_words.view(np.int64), **columns})


def _initialize_table_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        singletons = np.pad(unpack(shard["once"]), ((0, 1), (0, 0)), constant_values=1)
        contexts, words, counts = np.concatenate(
            [singletons, unpack(shard["repeated"])], axis=1
        )
        yield _build_word_counts(contexts, words, counts, np.ones(len(counts)))


def _extract_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        word_ids = unpack(shard["repeated"])[:2]
        rare_ids = np.unique(word_ids[word_ids >= RARE_WORD_OFFSET]).view(np.int64)
        yield pa.record_batch(
            {SHARD: np.full(len(rare_ids), shard[SHARD]), "word": rare_ids}
        )


def _resample_bigram_tables(
    bigrams: DataFrame,
    words: DataFrame,
    rare_words: DataFrame,
    prior: Prior,
    sweep: int,
) -> DataFrame:
    """Resample ``extra_tables`` for each shard's repeated bigrams and aggregate them by word into ``tally``."""
    word_stats = words.select("word", "opening", "weight")
    common_stats = broadcast_common_word_stats(word_stats)

    def resample_shard(shard: pa.Table, rare_stats: pa.Table) -> pa.Table:
        contexts, targets, counts = unpack(shard["repeated"][0].as_py())
        rates = (
            lookup_word_stats(contexts, common_stats.value, rare_stats)["opening"]
            * lookup_word_stats(targets, common_stats.value, rare_stats)["weight"]
        )
        extra_tables = (
            sample_table_counts(
                counts,
                rates,
                prior.discount,
                combine_hashes(combine_hashes(contexts, targets), sweep),
            )
            - 1
        )
        nonzero = np.flatnonzero(extra_tables)
        word_counts = _build_word_counts(
            contexts[nonzero],
            targets[nonzero],
            np.zeros(len(nonzero)),
            extra_tables[nonzero],
        ).to_struct_array()
        word_counts_list = pa.ListArray.from_arrays([0, len(word_counts)], word_counts)
        return pa.table(
            {
                SHARD: shard[SHARD],
                "extra_tables": [pack([extra_tables])],
                "tally": word_counts_list,
            }
        )

    schema = (
        f"shard long, extra_tables binary, tally array<struct<{_WORD_COUNTS_SCHEMA}>>"
    )
    bigram_state = materialize_to_scratch(
        cogroup_by_key(
            bigrams.select(SHARD, "repeated"),
            fetch_rare_word_stats(rare_words, word_stats),
            SHARD,
            resample_shard,
            schema,
        )
    )
    common_stats.destroy()
    return bigram_state


def _resample_parent_tables(
    parent: _ParentState, vocab_size: int, prior: Prior, sweep: int
) -> _ParentState:
    """Sample each word's parent table count, parent ``weight`` and new-table rate (``opening``).

    Uses the parent's totals from the previous sweep. They are sums over all words, so they vary little.
    """
    (discount, strength), base_rate, normalizer = (
        prior,
        _base_rate(parent, vocab_size, prior),
        prior.strength + parent.customers,
    )

    def resample_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, tables, served = (
                batch[name].to_numpy() for name in ("word", "tables", "served")
            )
            seeds = [
                combine_hashes(
                    combine_hashes(word.view(np.uint64), sweep), (1 << 63) + stream
                )
                for stream in range(3)
            ]
            parent_tables = sample_table_counts(
                served, np.full(len(word), base_rate), discount, seeds[0]
            )
            weight = (
                sample_gamma(served - discount * parent_tables + base_rate, seeds[1])
                / normalizer
            )
            new_table_rate = discount * sample_gamma(
                strength / discount + tables, seeds[2]
            )
            sampled = {
                "parent_tables": parent_tables,
                "weight": weight.astype("f4"),
                "opening": new_table_rate.astype("f4"),
            }
            yield pa.record_batch(
                dict(zip(batch.column_names, batch.columns, strict=True)) | sampled
            )

    words = materialize_to_scratch(
        parent.words.mapInArrow(
            resample_partition,
            f"{_WORD_COUNTS_SCHEMA}, parent_tables long, weight float, opening float",
        )
    )
    totals = words.agg(
        *(total(name) + parent.single_words for name in ("served", "parent_tables"))
    )
    return _ParentState(words, parent.single_words, *totals.first())


def _build_word_stats(
    samples: list[_ParentState], singletons: DataFrame, prior: Prior
) -> DataFrame:
    def build_stat_columns(k: int) -> list[Column]:
        parent_prob = (col("served") - prior.discount * col("parent_tables")) / (
            prior.strength + samples[k].customers
        )
        return [
            col("tables").cast("float").alias(f"tables_{k}"),
            parent_prob.cast("float").alias(f"parent_{k}"),
        ]

    sample_dfs = [
        state.words.select("word", "customers", *build_stat_columns(k))
        for k, state in enumerate(samples)
    ]
    repeated_stats = reduce(
        lambda acc, df: acc.join(df.drop("customers").hint("shuffle_hash"), "word"),
        sample_dfs,
    )
    stat_columns = (stat for k in range(len(samples)) for stat in build_stat_columns(k))
    singleton_stats = singletons.withColumn("parent_tables", lit(1)).select(
        "word", "customers", *stat_columns
    )
    return repeated_stats.union(singleton_stats).withColumnRenamed("customers", "count")
