"""Packing of documents into training sequences with balanced attention cost.

With attention masked at document boundaries, a piece of n tokens costs ``n + n**2 / break_even``. Sequences with the
same token count can vary widely in cost, and the most expensive one determines the training step time.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwise.llm.batches import sizes_to_offsets, to_binary_array, valid_utf8_text
from heatwise.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer, iter_encoded_pools

PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        break_even: The length at which attention costs as much as the rest of the model: about 12 times its width.
        least_room: Minimum free space that a document may be split to fill. This bounds the padding per sequence.
        pool_tokens: Number of tokens that a task holds in memory and balances at a time.
    """

    capacity: int = 1024
    break_even: float = 8192
    least_room: int = 8
    pool_tokens: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.least_room <= self.capacity
            or min(self.break_even, self.pool_tokens) <= 0
        ):
            raise ValueError(f"Not a valid packing: {self}")

    def cost(self, length: int) -> float:
        return length + length * length / self.break_even


class Piece(NamedTuple):
    """A token span of a document and its offset in a sequence. Document and sequence indices are local to the pool."""

    document: int
    start: int
    length: int
    sequence: int
    offset: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    config: PackingConfig = PackingConfig(),
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and assign every token to exactly one sequence.

    Returns one row per piece. ``start`` is its token offset in the document, ``offset`` is its token offset in the
    sequence, and ``ids`` are little-endian unsigned 32-bit integers. Each input row is a separate document, including
    duplicates and rows with a null id. Null or empty text yields only ``eos_id``, empty input gives empty output,
    and other columns are ignored.

    Partitions are packed independently, so there is no shuffle. Each is first sorted by hash, which randomizes the
    document order and makes task retries deterministic.
    """
    tokenizer = Tokenizer(tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for pool in iter_encoded_pools(batches, tokenizer, eos_id, config.pool_tokens):
            lengths = list(map(len, pool.ids))
            document, start, length, sequence, offset = np.array(
                sorted(assign_pieces(lengths, config))
            ).T
            yield pa.record_batch(
                {
                    "doc_id": pa.array(pool.doc_ids, pa.int64()).take(document),
                    "start": start,
                    "length": length,
                    "ids": to_binary_array(
                        np.concatenate(pool.ids), sizes_to_offsets(length)
                    ),
                    "doc_tokens": np.take(lengths, document),
                    "sequence_id": (pool.partition << 32) + n_sequences + sequence,
                    "offset": offset,
                }
            )
            n_sequences += int(sequence.max()) + 1

    texts = docs.select(F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text"))
    hash_sorted = texts.withColumn(
        "place", F.xxhash64("doc_id", "text")
    ).sortWithinPartitions("place")
    return hash_sorted.withColumn("partition", F.spark_partition_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assign_pieces(lengths: Sequence[int], config: PackingConfig) -> Iterator[Piece]:
    """Greedily assign documents, longest first, to the lowest-cost sequence they fit in. Ties go to the lowest index.

    Starts with the minimum number of sequences that can hold all tokens. A document that fits nowhere is split to
    fill the sequence with the most free space, and the remainder is requeued. A sequence is added only when the
    document does not fit and no sequence has at least ``least_room`` free.
    """
    queue = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(queue)
    n_sequences = -(-sum(lengths) // config.capacity)
    # Lengths never increase, so a sequence stays in the free-space heap until pieces fit, then moves to the cost heap.
    space_heap = [(-config.capacity, 0.0, sequence) for sequence in range(n_sequences)]
    cost_heap = []
    while queue:
        neg_length, document, start = heapq.heappop(queue)
        length = -neg_length
        while space_heap and -space_heap[0][0] >= (
            length if cost_heap else min(length, config.least_room)
        ):
            neg_free_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_free_space))
        if not cost_heap:
            cost_heap.append((0.0, n_sequences, config.capacity))
            n_sequences += 1
        cost, sequence, free_space = heapq.heappop(cost_heap)
        yield Piece(
            document,
            start,
            min(length, free_space),
            sequence,
            config.capacity - free_space,
        )
        if length > free_space:
            heapq.heappush(queue, (free_space - length, document, start + free_space))
        elif length < free_space:
            heapq.heappush(
                space_heap, (length - free_space, cost + config.cost(length), sequence)
            )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, the attention boundary ``offsets`` and the token ``ids``.

    Sequences are padded to capacity unless their token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece.ids))
    padded = F.rpad(
        ids,
        config.capacity * TOKEN_ID_DTYPE.itemsize,
        F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    final_ids = F.when(F.bit_count("n_tokens") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        final_ids.alias("ids"),
    )
