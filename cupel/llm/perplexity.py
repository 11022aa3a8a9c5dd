"""Score texts with a fitted Pitman-Yor language model.

The model is too large to broadcast, so each block of documents looks up its distinct bigrams in the model shards and
then computes its scores locally. The texts are shuffled once, and every pass reuses that shuffle output.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.types import StructType

from cupel.llm.bigrams import extract_bigrams
from cupel.llm.blocks import (
    BLOCK,
    MESSAGE_SCHEMA,
    SHARD,
    assign_blocks,
    plan_partition_layout,
    cogroup_by_key,
    unpack_messages,
    build_replies,
    choose_shuffle_route,
    unpack,
)
from cupel.llm.frames import column
from cupel.llm.pitman_yor import LanguageModel
from cupel.llm.vocabulary import (
    RARE_WORD_OFFSET,
    broadcast_common_word_stats,
    fetch_rare_word_stats,
    lookup_word_stats,
    split_tokens,
)
from cupel.llm.words import SLICE_BYTES, combine_hashes

_SCORE_SCHEMA = "n_tokens long, n_known long, unigram_score double, score double"


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.

    ``score`` is the log10 probability of all words and the end token, with each prediction averaged over the model's
    samples. ``unigram_score`` is the same under a unigram baseline with add-one-half smoothing. A null text is
    treated as empty. Every row is scored, even with a duplicate or null id. Other columns are dropped.
    """
    texts = docs.select(column(id_column), column(text_column)).toDF("id", "text")
    layout = plan_partition_layout(texts, block_bytes)
    blocks = assign_blocks(texts, layout.blocks)
    # Replicate each model shard when the input is much larger than the training corpus.
    num_replicas = max(1, round(layout.shards / model.shards))
    (discount, strength), vocabulary, num_shards, base_probs = (
        model.prior,
        model.numbering,
        model.shards,
        model.spare,
    )
    unigram_normalizer = model.tokens + 0.5 * (model.types + 1)
    common_stats = broadcast_common_word_stats(model.words)
    route = choose_shuffle_route(num_shards * num_replicas, block_bytes)

    def build_requests(block: pa.Table) -> pa.Table:
        tokens = split_tokens(block["text"])
        block_id = block[BLOCK][0].as_py()
        bigrams = extract_bigrams(tokens, vocabulary.value.of(tokens), num_shards)
        return route.send(
            block_id,
            bigrams.shards * num_replicas + block_id % num_replicas,
            bigrams.contexts,
            bigrams.words,
        )

    def extract_rare_words(block: pa.Table) -> pa.Table:
        word_ids = vocabulary.value.of(split_tokens(block["text"]))
        rare_ids = word_ids[word_ids >= RARE_WORD_OFFSET].view(np.int64)
        return pa.table(
            {BLOCK: np.full(len(rare_ids), block[BLOCK][0].as_py()), "word": rare_ids}
        )

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = split_tokens(block["text"])
        word_ids = vocabulary.value.of(tokens)
        is_bigram_reply = replies[SHARD].is_valid()
        stats = lookup_word_stats(
            word_ids, common_stats.value, replies.filter(pc.invert(is_bigram_reply))
        )
        (bigram_counts, extra_tables), _ = unpack_messages(
            replies.filter(is_bigram_reply).sort_by(SHARD), 2
        )
        discounted_counts = bigram_counts - discount * (
            (bigram_counts > 0) + extra_tables / len(base_probs)
        )
        word, context = tokens.ids, np.roll(tokens.ids, 1)
        backoff = sum(
            (strength + discount * stats[f"tables_{k}"])[context]
            * (stats[f"parent_{k}"] + base_prob)[word]
            for k, base_prob in enumerate(base_probs)
        )
        weight = discounted_counts[
            extract_bigrams(tokens, word_ids, num_shards).at_token
        ] + backoff / len(base_probs)
        per_token = {
            "n_known": (stats["count"] > 0).astype(np.int64)[word],
            "unigram_score": np.log10((stats["count"] + 0.5) / unigram_normalizer)[
                word
            ],
            "score": np.log10(weight / (strength + stats["count"])[context]),
        }
        sums = {
            name: np.add.reduceat(values, tokens.bounds[:-1])
            for name, values in per_token.items()
        }
        return pa.table({"id": block["id"], "n_tokens": np.diff(tokens.bounds), **sums})

    first_replica = col(SHARD) * num_replicas
    replicated = model.pairs.withColumn(
        SHARD, explode(sequence(first_replica, first_replica + num_replicas - 1))
    )
    bigram_shards = replicated if num_replicas > 1 else model.pairs
    requests = blocks.groupBy(BLOCK).applyInArrow(build_requests, MESSAGE_SCHEMA)
    bigram_replies = route.ask(
        requests,
        lambda received: cogroup_by_key(
            received, bigram_shards, SHARD, _lookup_bigram_counts, MESSAGE_SCHEMA
        ),
    )
    rare_stats = fetch_rare_word_stats(
        blocks.groupBy(BLOCK).applyInArrow(extract_rare_words, "block long, word long"),
        model.words,
    )
    schema = StructType([texts.schema["id"], *StructType.fromDDL(_SCORE_SCHEMA)])
    scored = cogroup_by_key(
        blocks,
        bigram_replies.unionByName(rare_stats, allowMissingColumns=True),
        BLOCK,
        score_block,
        schema,
    )
    perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
    return scored.withColumn("perplexity", perplexity).withColumnRenamed(
        "id", id_column
    )


def _lookup_bigram_counts(questions: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each requested bigram's count and its extra table count summed over the samples."""
    (contexts, words), offsets = unpack_messages(questions, 2)
    counts, extra_tables = np.zeros((2, len(words)), np.uint64)
    for row in shard.to_pylist():
        singletons = unpack(row["once"])
        repeated = unpack(row["repeated"])
        known_keys = np.concatenate(
            [combine_hashes(*repeated[:2]), combine_hashes(*singletons)]
        )
        indices = (
            pc.index_in(combine_hashes(contexts, words), pa.array(known_keys))
            .fill_null(len(known_keys))
            .to_numpy()
        )
        is_repeated = indices < repeated.shape[1]
        counts[indices < len(known_keys)] = 1
        counts[is_repeated] = repeated[2, indices[is_repeated]]
        extra_tables[is_repeated] = sum(map(unpack, row["extra_tables"]))[
            0, indices[is_repeated]
        ]
    return build_replies(
        questions,
        offsets,
        lambda selection: [counts[selection], extra_tables[selection]],
    )
