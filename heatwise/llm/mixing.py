"""Weighted mixing of sources in fixed-length blocks of words.

Each source's documents are concatenated and split into blocks. Every output shard samples how many of its slots each
source fills. A pseudorandom permutation maps a source's n-th slot overall to a block index, which is used to join
blocks to slots. A block is repeated only after all other blocks of its source have been sampled.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.llm.batches import sizes_to_offsets
from heatwise.llm.frames import (
    WORD_PATTERN,
    lookup_columns,
    with_start_offsets,
    select_rows_by_key,
    row_key,
    settle,
    text_or_empty,
)
from heatwise.session import create_small_dataframe

# Per-source totals are collected and broadcast, so exceeding this limit raises an error.
MAX_SOURCES = 100_000
SLOT_SCHEMA = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, n_words bigint"
_FEISTEL_STEPS = 6


@dataclass(frozen=True)
class MixConfig:
    """Settings for a source mix.

    Attributes:
        weights: A mapping from source to weight, where missing sources default to 0, or a sequence that is cycled
            over the sources in code point order, nulls last.
        share: Size of the mix as a multiple of the corpus size.
        max_epochs: Maximum times a word can be sampled. A source's shortfall is redistributed to the others by weight.
        block_words: Number of words per block.
        shard_blocks: Number of slots per output shard.
        seed: Random seed. The same seed and input produce the same mix on any cluster.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 8192
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        sizes = (self.max_epochs, self.block_words, self.shard_blocks)
        if (
            min(weights, default=-1) < 0
            or min(self.share, self.seed) < 0
            or min(sizes) < 1
        ):
            raise ValueError(f"Not a valid recipe: {self}")

    def targets(self, sizes: Mapping[str | None, int]) -> dict[str | None, Fraction]:
        """Return the target word count for each source, ordered by source name."""
        sources = sorted(sizes, key=lambda source: (source is None, source or ""))
        by_source = (
            self.weights
            if isinstance(self.weights, Mapping)
            else dict(zip(sources, cycle(self.weights)))
        )
        weights = {
            source: Fraction(by_source[source])
            for source in sources
            if by_source.get(source)
        }
        targets = dict.fromkeys(sources, Fraction(0))
        words_left = Fraction(self.share) * sum(sizes.values())
        weight_left = sum(weights.values())
        for source in sorted(
            weights, key=lambda source: sizes[source] / weights[source]
        ):
            targets[source] = min(
                words_left * weights[source] / weight_left,
                Fraction(self.max_epochs * sizes[source]),
            )
            words_left = words_left - targets[source]
            weight_left = weight_left - weights[source]
        return targets


class SourceMix:
    """A weighted mix of ``docs`` by ``source``. Each source meets its target exactly, rounded to the nearest word.

    Text is split on ASCII whitespace; null or blank text has size 0 and is never sampled. Null is treated as its
    own source. Each row is a separate document, even if its id is null or duplicated. Empty input gives an empty
    mix, and other columns are ignored.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._docs = docs
        self._recipe = config
        self._spark = docs.sparkSession

    def usage(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size``, ``source_size``, source ``target`` and words ``taken``."""
        join_keys = ["source_no", "start", "size"]
        word_counts = (
            self._pieces()
            .groupBy(*join_keys)
            .agg(F.sum(F.col("end") - F.col("first")).alias("taken"))
        )
        joined = self._placed.join(word_counts, join_keys, "left")
        return joined.select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return the ``source``, ``epoch``, ``block`` and ``words`` for each ``shard`` and ``slot``.

        Only a source's final block and the last block sampled from it can be partial.
        """
        texts = lookup_columns(
            self._docs, row_key("source"), self._placed, text_or_empty().alias("text")
        )
        tokenized = texts.withColumn(
            "all", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        )
        words = F.slice(
            "all",
            (F.col("first") + 1).cast("int"),
            (F.col("end") - F.col("first")).cast("int"),
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "words")))["words"]
        spans = self._cut(tokenized).select(
            "source_no", "source", "block", "start", words.alias("words")
        )
        blocks = spans.repartition("source_no", "block").groupBy(
            "source_no", "source", "block"
        )
        sampled = self.slots().join(
            blocks.agg(F.flatten(sorted_spans).alias("words")), ["source_no", "block"]
        )
        trimmed = F.slice("words", 1, F.col("n_words").cast("int")).alias("words")
        return sampled.select("shard", "slot", "source", "epoch", "block", trimmed)

    def documents(self) -> DataFrame:
        """Return the mix as full document rows, with one copy for each time a document's middle word is sampled."""
        middle = F.floor(F.col("size") / 2)
        copies = self._pieces().filter(
            (F.col("first") <= middle) & (middle < F.col("end"))
        )
        return select_rows_by_key(self._docs, row_key("source"), copies)

    def slots(self) -> DataFrame:
        """Return the block assigned to each slot. Shards are sampled independently on the executors."""
        sizes = np.array([source["source_size"] for source in self._sources], np.int64)
        quotas = np.array(
            [round(source["target"]) for source in self._sources], np.int64
        )
        sampler = _SlotSampler(self._recipe, sizes, quotas)

        def sample_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return (
                sampler.slots(shard)
                for batch in batches
                for shard in batch["id"].to_pylist()
            )

        return self._spark.range(sampler.n_shards).mapInArrow(sample_slots, SLOT_SCHEMA)

    @cached_property
    def _sized(self) -> DataFrame:
        size = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size")
        )
        return settle(
            self._docs.select(
                row_key("source").alias("key"), F.col("source").cast("string"), size
            )
        )

    @cached_property
    def _sources(self) -> list[dict]:
        sizes = dict(
            self._sized.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
        )
        if len(sizes) > MAX_SOURCES:
            raise ValueError(
                f"A mix takes at most {MAX_SOURCES} sources; group them first."
            )
        return [
            {
                "source_no": index,
                "name": source,
                "source_size": sizes[source],
                "target": float(target),
            }
            for index, (source, target) in enumerate(
                self._recipe.targets(sizes).items()
            )
        ]

    @cached_property
    def _placed(self) -> DataFrame:
        """Each document's ``start`` offset within its source, in hash order. The prefix sum is split by hash range."""
        schema = "source_no bigint, name string, source_size bigint, target double"
        sources = F.broadcast(
            create_small_dataframe(self._spark, self._sources, schema)
        )
        stripe_bits = int(
            self._spark.conf.get("spark.sql.shuffle.partitions")
        ).bit_length()
        hashed = (
            self._sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("lot", F.xxhash64("key", F.lit(self._recipe.seed)))
            .withColumn("stripe", F.shiftright("lot", 64 - stripe_bits))
        )
        doc_offsets = with_start_offsets(
            hashed, "size", stripe="stripe", order="lot", keys=["source_no"]
        )
        return settle(doc_offsets.drop("name", "lot", "stripe"))

    def _cut(self, doc_offsets: DataFrame) -> DataFrame:
        """Split documents into one row per ``block``, covering words ``first`` (inclusive) to ``end`` (exclusive)."""
        length = self._recipe.block_words
        blocks = F.expr(
            f"sequence(start DIV {length}, (start + size - 1) DIV {length})"
        )
        bounds = {
            "first": F.greatest(self._block_start, F.lit(0)),
            "end": F.least(self._block_start + length, "size"),
        }
        return (
            doc_offsets.filter("size > 0")
            .withColumn("block", F.explode(blocks))
            .withColumns(bounds)
        )

    def _pieces(self) -> DataFrame:
        """Return the document spans covered by the sampled slots."""
        sampled = self._cut(self._placed).join(self.slots(), ["source_no", "block"])
        trimmed = sampled.withColumn(
            "end", F.least("end", self._block_start + F.col("n_words"))
        )
        return trimmed.filter(F.col("first") < F.col("end"))

    @property
    def _block_start(self) -> Column:
        """The block's start offset relative to the document's first word."""
        return F.col("block") * self._recipe.block_words - F.col("start")


class _SlotSampler:
    """Samples the slots of any shard, given each source's size and quota in words."""

    def __init__(self, config: MixConfig, sizes: np.ndarray, quotas: np.ndarray):
        self._recipe = config
        self._sizes = sizes
        self._quotas = quotas
        self._n_blocks = -(-sizes // config.block_words)
        epochs, remainder = np.divmod(quotas, np.maximum(sizes, 1))
        self._n_draws = epochs * self._n_blocks - (-remainder // config.block_words)
        self.n_shards = -(-int(self._n_draws.sum()) // config.shard_blocks)

    def slots(self, shard: int) -> pa.RecordBatch:
        length = self._recipe.block_words
        seed = self._recipe.seed
        offsets, counts = self._counts(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        draw_index = (
            offsets[source] + np.arange(len(source)) - sizes_to_offsets(counts)[source]
        )
        epoch, index = np.divmod(draw_index, self._n_blocks[source])
        size = self._sizes[source]
        # Keep a partial final block last in its epoch, so the number of words preceding any draw is known.
        block = index.copy()
        is_full = index < size // length
        keys = _splitmix64(
            _splitmix64(source.astype(np.uint64) << 32 | epoch.astype(np.uint64)) + seed
        )
        block[is_full] = permute(
            index[is_full], (size // length)[is_full], keys[is_full]
        )
        left_in_epoch = (
            np.minimum(size, self._quotas[source] - epoch * size) - index * length
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([seed, shard]).permutation(len(source)),
                "source_no": source,
                "epoch": epoch,
                "block": block,
                "n_words": np.minimum(left_in_epoch, length),
            }
        )

    def _counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source draw counts for all preceding shards combined and for this shard.

        The shard range is bisected repeatedly with one seeded draw per split, so tasks agree without coordination.
        """
        offsets = np.zeros_like(self._n_draws)
        counts = self._n_draws
        low = 0
        high = self.n_shards
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self._recipe.seed, low, high])
            lower_counts = _capped_multinomial(
                rng, (middle - low) * self._recipe.shard_blocks, counts
            )
            if shard < middle:
                counts, high = lower_counts, middle
            else:
                offsets = offsets + lower_counts
                counts = counts - lower_counts
                low = middle
        return offsets, counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through a keyed permutation of ``range(size)`` without materializing the permutation.

    Uses a Feistel network over the next even number of bits, with cycle walking for out-of-range values.
    """
    values = indices.astype(np.uint64)
    sizes = sizes.astype(np.uint64)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for step in range(_FEISTEL_STEPS):
            left, right = (
                right,
                left ^ _splitmix64(keys[pending] ^ (right << 3 | step)) & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _capped_multinomial(
    rng: np.random.Generator, n: int, capacities: np.ndarray
) -> np.ndarray:
    """Sample ``n`` items in proportion to ``capacities``, resampling any overflow from the remaining capacity."""
    counts = np.zeros_like(capacities)
    while shortfall := n - counts.sum():
        remaining = capacities - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31
