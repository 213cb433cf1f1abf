from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsloom.llm.packing import (
    CREDITS_PER_TOKEN,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from newsloom.llm.tokenizer import Encoder, tokenizer_file
from newsloom.session import create_small_dataframe
from tests.llm.corpora import edge_case_rows, make_documents, generate_text
from tests.tables import flaky, collect_rows

ROWS = [(n, generate_text(n, 5 + n % 40), "en", "aaabbc"[n % 6]) for n in range(240)]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(tokenizer_file("word_bpe_49k.json"), end_id=1)


@settings(max_examples=100, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.floats(0.05, 5)), min_size=1, max_size=5
    ),
    st.integers(1, 9),
)
def test_schedule_matches_sequential_deficit_round_robin(queues, packet_tokens):
    sizes, weights = map(list, zip(*queues))
    schedule = DeficitRoundRobin.of(sizes, weights, 32, packet_tokens)
    deficits = [0] * len(sizes)
    sent = [0] * len(sizes)
    stream = []
    while sent != sizes:
        for queue, quantum in enumerate(schedule.quanta):
            deficits[queue] += quantum
            while (
                sent[queue] < sizes[queue]
                and deficits[queue] >= packet_tokens * CREDITS_PER_TOKEN
            ):
                tokens = range(
                    sent[queue], min(sent[queue] + packet_tokens, sizes[queue])
                )
                stream += [(queue, token) for token in tokens]
                sent[queue], deficits[queue] = (
                    tokens.stop,
                    deficits[queue] - packet_tokens * CREDITS_PER_TOKEN,
                )
    queue_ids, tokens = np.array(stream, np.int64).reshape(-1, 2).T
    assert schedule.stream_positions(queue_ids, tokens).tolist() == list(
        range(len(stream))
    )
    active_queues = np.flatnonzero(sizes)
    queue_indices, starts, lengths = schedule.turns(
        active_queues, np.zeros_like(active_queues), schedule.sizes[active_queues]
    )
    turns = sorted(
        zip(
            schedule.stream_positions(active_queues[queue_indices], starts),
            active_queues[queue_indices],
            starts,
            lengths,
        )
    )
    assert [
        (queue, start + n) for _, queue, start, length in turns for n in range(length)
    ] == stream


def test_packs_each_token_exactly_once_and_fills_all_but_last_sequence(spark, encoder):
    rows = ROWS + edge_case_rows()
    segments_df = pack_documents(
        make_documents(spark, rows), encoder, length=256, max_queues=2
    )
    sorted_segments = sorted(
        segments_df.collect(), key=lambda segment: (segment.sequence_id, segment.offset)
    )
    position = 0
    partial_docs = {}
    complete_docs = Counter()
    for segment in sorted_segments:
        assert (segment.sequence_id, segment.offset) == divmod(position, 256)
        assert 0 < segment.length == len(segment.ids) // 4 <= 256 - segment.offset
        position += segment.length
        ids = (
            partial_docs.pop((segment.doc_id, segment.source, segment.start), b"")
            + segment.ids
        )
        if len(ids) == 4 * segment.doc_tokens:
            complete_docs[segment.doc_id, ids] += 1
        else:
            partial_docs[segment.doc_id, segment.source, len(ids) // 4] = ids

    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoded = (
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, *_ in rows
    )
    assert not partial_docs
    assert complete_docs == Counter(
        (doc_id, np.array([*ids, 1], "<u4").tobytes()) for doc_id, ids in encoded
    )
    sequences = b"".join(
        ids
        for _, ids in collect_rows(
            assemble_sequences(segments_df, 256), "sequence_id", "ids"
        )
    )
    assert sequences.startswith(b"".join(segment.ids for segment in sorted_segments))


def test_sequences_match_source_weights_regardless_of_partitioning_or_retries(
    spark, encoder
):
    weights = {"a": 5, "b": 1, None: 2}

    def pack_and_collect(documents):
        segments_df = pack_documents(documents, encoder, 128, weights, packet_tokens=3)
        return collect_rows(
            segments_df, "sequence_id", "offset", "source", "length", "doc_id", "start"
        )

    segments = pack_and_collect(make_documents(spark, ROWS, 1))
    token_counts = Counter()
    assert segments == pack_and_collect(flaky(make_documents(spark, ROWS[::-1], 5)))
    for sequence_id, _, source, length, *_ in segments:
        token_counts[sequence_id, source] += length
    first_exhausted_at = min(
        max(sequence_id for sequence_id, name in token_counts if name == source)
        for source in "abc"
    )
    assert first_exhausted_at > 30
    for source, target in {"a": 80, "b": 16, "c": 32}.items():
        errors = [
            token_counts[sequence_id, source] - target
            for sequence_id in range(first_exhausted_at)
        ]
        assert np.abs(errors).max() <= 6
        assert np.abs(np.cumsum(errors)).max() <= 6


def test_pads_short_sequence_unless_length_is_power_of_two(spark):
    rows = [(n, 0, n, b"\x01\0\0\0" * n) for n in (3, 4)]
    segments_df = create_small_dataframe(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = collect_rows(
        assemble_sequences(segments_df, 8, pad_id=9), "sequence_id", "ids"
    )
    assert [np.frombuffer(ids, "<u4").tolist() for _, ids in sequences] == [
        [1, 1, 1, 9, 9, 9, 9, 9],
        [1, 1, 1, 1],
    ]


def test_handles_empty_input_and_rejects_non_positive_weights(spark, encoder):
    assert (
        pack_documents(make_documents(spark, []), encoder, weights={"a": 1}).count()
        == 0
    )
    with pytest.raises(ValueError, match="positive"):
        pack_documents(make_documents(spark, []), encoder, weights={"a": 0})
