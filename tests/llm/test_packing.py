"""Packed sequences contain every token exactly once, respect all three limits, and waste little capacity."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cupel.llm.packing import SequenceLimits, pack_bins, pack_examples
from cupel.llm.tokens import TOKEN_DTYPE, Encoder, get_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import create_df, physical_plan, collect_sorted_rows

BY_WORD = "word_bpe_49k.json"
BY_BYTE = "byte_bpe_50k.json"


def validate_sequences(segments: list, limits: SequenceLimits) -> list[list]:
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert (
            sum(segment.length for segment in sequence) <= limits.tokens
            and len(sequence) <= limits.segments
        )
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return list(sequences.values())


@pytest.mark.parametrize("name", [BY_WORD, BY_BYTE])
def test_segments_reconstruct_document_tokens(spark, name):
    segments = pack_examples(
        documents(spark, EDGE_CASE_TEXTS), get_tokenizer_path(name), 1
    ).collect()
    validate_sequences(segments, SequenceLimits())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        actual = []
        for segment in sorted(
            (row for row in segments if row.doc_id == doc_id), key=lambda row: row.start
        ):
            assert (segment.start, segment.doc_tokens, segment.loss_tokens) == (
                len(actual),
                len(expected),
                segment.length,
            )
            actual += np.frombuffer(segment.token_ids, TOKEN_DTYPE).tolist()
        assert actual == expected


def test_per_word_encoding_matches_full_text_encoding():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BY_WORD))
    encoder = Encoder(get_tokenizer_path(BY_WORD))

    @given(
        st.lists(
            st.text(max_size=4) | st.sampled_from([*" \n\t\x0b'sΣ́ ", "<|endoftext|>"])
        ).map("".join)
    )
    @settings(deadline=None, database=None, max_examples=300)
    def assert_encodings_match(text):
        ids, _ = encoder.encode(pa.chunked_array([[text]]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids

    assert_encodings_match()


def test_instruction_examples_pack_close_to_lower_bound(spark):
    # Synthetic examples: long prompts with short responses, and vice versa.
    rng = random.Random(1)
    limits = SequenceLimits(tokens=256, segments=6, loss_tokens=128)
    sizes = [
        rng.sample([rng.randrange(6), rng.randrange(80)], 2) for _ in range(5000)
    ] + [[400, 400]]
    rows = [
        (i, "ask " * prompt_len or None, "say " * response_len)
        for i, (prompt_len, response_len) in enumerate(sizes)
    ]
    examples = create_df(
        spark, rows, "doc_id long, prompt string, text string"
    ).coalesce(1)
    segments = pack_examples(
        examples, get_tokenizer_path(BY_WORD), 1, limits, prompt_column="prompt"
    ).collect()
    totals = (
        sum(row.length for row in segments),
        len(segments),
        sum(row.loss_tokens for row in segments),
    )
    assert (totals[0], totals[2]) == (
        sum(map(sum, sizes)) + len(sizes),
        sum(response_len + 1 for _, response_len in sizes),
    )
    assert len(validate_sequences(segments, limits)) <= 1.25 * max(
        np.divide(totals, limits)
    )


def test_dot_product_heuristic_pairs_complementary_demands():
    demands = np.array([(6, 1), (5, 2), (1, 6), (2, 5), (3, 3), (3, 3)]).T
    assert len(pack_bins(demands, np.array([10, 10]))) == 2


def test_packing_is_order_independent_and_avoids_shuffle(spark):
    rows = [(i // 2 or None, generate_text(i % 7, 300)) for i in range(30)] * 2
    forward_df, reversed_df = (
        pack_examples(
            create_df(spark, input_rows, "doc_id long, text string").coalesce(1),
            get_tokenizer_path(BY_WORD),
            1,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert (
        collect_sorted_rows(forward_df) == collect_sorted_rows(reversed_df)
        and forward_df.count() == 60
    )
    assert "Exchange" not in physical_plan(forward_df)
