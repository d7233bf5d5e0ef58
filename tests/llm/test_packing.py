"""Tests for sequence packing, using a reference implementation and document reconstruction."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from heatwise.llm import queries
from heatwise.llm.packing import (
    PackingConfig,
    assemble_sequences,
    assign_pieces,
    pack_documents,
)
from heatwise.llm.tokenizer import Tokenizer, tokenizer_file
from tests.llm.made_up import make_edge_case_rows, get_physical_plan


def reference_packing(lengths: list[int], config: PackingConfig) -> list[tuple]:
    queue = [(length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    sequences = [[] for _ in range(-(-sum(lengths) // config.capacity))]
    pieces = []
    while queue:
        length, doc_index, start = item = max(
            queue, key=lambda item: (item[0], -item[1])
        )
        queue.remove(item)
        free_space = [config.capacity - sum(sequence) for sequence in sequences]
        if max(free_space) < min(length, config.least_room):
            sequences.append([])
            free_space.append(config.capacity)
        piece_length = min(length, max(free_space))
        candidates = [
            index for index, space in enumerate(free_space) if space >= piece_length
        ]
        best_index = min(
            candidates, key=lambda index: sum(map(config.cost, sequences[index]))
        )
        pieces.append(
            (doc_index, start, piece_length, best_index, sum(sequences[best_index]))
        )
        sequences[best_index].append(piece_length)
        if piece_length < length:
            queue.append((length - piece_length, doc_index, start + piece_length))
    return pieces


def validate_and_group_sequences(pieces: list, capacity: int) -> dict:
    """Group pieces by sequence in offset order, asserting that they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sum(
            previous.length for previous in sequences[piece.sequence_id]
        )
        assert 0 < piece.length <= capacity - piece.offset
        sequences[piece.sequence_id].append(piece)
    return sequences


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 80), max_size=40), st.integers(1, 12))
def test_heap_based_packing_matches_brute_force(lengths, min_free_space):
    config = PackingConfig(capacity=32, break_even=16, least_room=min_free_space)
    assert list(assign_pieces(lengths, config)) == reference_packing(lengths, config)


def test_balances_costs_better_than_sequential_packing():
    rng = random.Random(0)
    config = PackingConfig(break_even=512)
    lengths = [min(1 + int(rng.expovariate(1 / 120)), 1000) for _ in range(3000)]
    balanced_costs = Counter()
    sequential_costs = Counter()
    position = 0
    for piece in assign_pieces(lengths, config):
        balanced_costs[piece.sequence] += config.cost(piece.length)
    for length in lengths:
        for sequence, piece_length in Counter(
            np.arange(position, position + length) // 1024
        ).items():
            sequential_costs[sequence] += config.cost(piece_length)
        position += length
    assert len(balanced_costs) <= len(sequential_costs) + 1
    assert np.std(list(balanced_costs.values())) < np.std(
        list(sequential_costs.values())
    )


def test_packing_preserves_all_tokens_on_edge_cases(awkward_docs, no_docs):
    path = tokenizer_file(queries.BYTE_VOCABULARY)
    config = PackingConfig(capacity=48, pool_tokens=500)
    packed_df = pack_documents(awkward_docs, path, 0, config)
    tokenizer = Tokenizer(path)
    pieces = packed_df.collect()
    expected = Counter(
        (row["doc_id"], len(ids), *token)
        for row in make_edge_case_rows()
        for ids in [[*tokenizer.ids(row["text"] or ""), 0]]
        for token in enumerate(ids)
    )
    actual = Counter(
        (piece.doc_id, piece.doc_tokens, *token)
        for piece in pieces
        for token in enumerate(np.frombuffer(piece.ids, "<u4").tolist(), piece.start)
    )
    assert actual == expected and "Exchange" not in get_physical_plan(packed_df)

    sequences = validate_and_group_sequences(pieces, config.capacity)
    for row in assemble_sequences(packed_df, 9, config).collect():
        sequence_pieces = sequences.pop(row.sequence_id)
        padding = 0 if row.n_tokens.bit_count() == 1 else config.capacity - row.n_tokens
        assert (
            row.ids
            == b"".join(piece.ids for piece in sequence_pieces)
            + b"\x09\0\0\0" * padding
        )
        assert row.offsets == [piece.offset for piece in sequence_pieces]
    assert not sequences and pack_documents(no_docs, path, 0).collect() == []


def test_sample_is_packed_with_low_padding_overhead(spark, small_dir, sample_docs):
    tokenizer = Tokenizer(tokenizer_file(queries.BYTE_VOCABULARY))
    packed_counts = Counter()
    ids = {
        doc_id: np.array([*tokenizer.ids(row.text), 0], "<u4")
        for doc_id, row in sample_docs.items()
    }
    pieces = sorted(queries.packed_pieces(spark, small_dir).collect())
    for piece in pieces:
        assert piece.start == packed_counts[piece.doc_id] and piece.doc_tokens == len(
            ids[piece.doc_id]
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(tokens) for doc_id, tokens in ids.items()}
    assert packed_counts.total() > 0.99 * 1024 * len(
        validate_and_group_sequences(pieces, 1024)
    )
