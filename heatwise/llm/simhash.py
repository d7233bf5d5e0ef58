"""SimHash fingerprints (Charikar, 2002) and Hamming distance search (Manku et al., 2007)."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwise.llm.frames import settle, text_or_empty
from heatwise.llm.lanes import salted_join, with_group_aggregates

BITS = 64
TERM_SEPARATOR = r"[^\p{L}\p{N}]+"
MAX_TERM_LENGTH = 16


def simhash(docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return ``keep_cols``, which should be narrow, and a 64-bit ``fingerprint`` of the full text for each row.

    Terms are the distinct lowercased runs of letters and digits. Each fingerprint bit is the weighted majority of
    that bit across the term hashes, with ties set to 0. A term's weight is ``min(length, MAX_TERM_LENGTH) ** 2``.
    Length is a proxy for rarity and, unlike a corpus statistic, keeps fingerprints stable across corpora.

    Text with no terms, including null text, has fingerprint 0. Null and duplicate ids are preserved, and other
    columns are ignored. Weights are aggregated map-side, so only the sums are shuffled.
    """
    text = text_or_empty()
    aliases = [f"kept_{i}" for i in range(len(keep_cols))]
    terms = docs.select(
        *[F.col(name).alias(alias) for name, alias in zip(keep_cols, aliases)],
        F.xxhash64(text).alias("content"),
        F.array_distinct(F.split(F.lower(text), TERM_SEPARATOR)).alias("terms"),
    ).select(*aliases, "content", F.posexplode_outer("terms").alias("place", "term"))
    length = F.least(F.length("term"), F.lit(MAX_TERM_LENGTH))
    bit_sum_exprs = [
        F.expr(f"sum((shiftright(hash, {bit}) & 1) * weight) AS ayes_{bit}")
        for bit in range(BITS)
    ]
    weight_sums = (
        terms.withColumns({"hash": F.xxhash64("term"), "weight": length * length})
        .groupBy(*aliases, "content")
        .agg(
            F.count_if(F.col("place") == 0).alias("n_rows"),
            F.sum("weight").alias("votes"),
            *bit_sum_exprs,
        )
    )
    majority_sql = " | ".join(
        f"if(2 * ayes_{bit} > votes, shiftleft(1L, {bit}), 0L)" for bit in range(BITS)
    )
    result = weight_sums.select(
        *aliases,
        F.explode(F.array_repeat(F.expr(majority_sql), F.col("n_rows").cast("int"))),
    )
    return result.toDF(*keep_cols, "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


@dataclass(frozen=True)
class HammingSearch:
    """Finds all pairs of fingerprints within a given Hamming distance.

    Fingerprints that differ in at most ``radius`` bits match on at least ``n_blocks - radius`` blocks. Each
    combination of that many blocks is the key of one table, equivalent to permuting them to the front, and only
    fingerprints with the same key are compared. Fingerprints are deduplicated and nulls dropped before the search.

    Attributes:
        radius: Maximum Hamming distance.
        n_blocks: Number of blocks per fingerprint. More blocks give longer keys and smaller buckets, but more tables.
        tile_size: Buckets are split into tiles of about this size, and each pair of tiles is a separate unit of work.
    """

    radius: int = 3
    n_blocks: int = 6
    tile_size: int = 256

    def __post_init__(self) -> None:
        if not 0 <= self.radius < self.n_blocks <= BITS or self.tile_size < 1:
            raise ValueError(f"Not a valid search: {self}")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return each pair within ``radius`` once, ordered so that ``fingerprint < other``, with its ``distance``."""
        pairs = self._neighbours(fingerprints).select(
            "fingerprint", F.explode("others").alias("other")
        )
        fingerprint = F.col("fingerprint")
        other = F.col("other")
        return pairs.filter(fingerprint < other).withColumn(
            "distance", hamming_distance(fingerprint, other)
        )

    def with_link_counts(
        self, fingerprints: DataFrame, salt_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Add or replace ``n_links``, the number of other distinct fingerprints within ``radius``.

        Pairs are counted without exploding them into rows. The join is salted on ``salt_cols`` to distribute
        duplicate fingerprints across tasks.
        """
        counts = (
            self._neighbours(fingerprints)
            .groupBy("fingerprint")
            .agg(F.sum(F.size("others")).alias("n_links"))
        )
        joined = salted_join(
            fingerprints.drop("n_links"),
            counts,
            ["fingerprint"],
            spread_by=salt_cols,
            how="left",
        )
        return joined.fillna({"n_links": 0})

    @property
    def _masks(self) -> Column:
        """The bitmasks that extract each table's key from a fingerprint."""
        boundaries = [BITS * i // self.n_blocks for i in range(self.n_blocks + 1)]
        block_masks = [2**high - 2**low for low, high in pairwise(boundaries)]
        masks = [
            sum(key_blocks)
            for key_blocks in combinations(block_masks, self.n_blocks - self.radius)
        ]
        return F.array(
            *[
                F.lit(int.from_bytes(mask.to_bytes(8), signed=True)).cast("bigint")
                for mask in masks
            ]
        )

    def _tiles(self, fingerprints: DataFrame) -> DataFrame:
        """Bucket distinct fingerprints by table and key, drop singleton buckets and split the rest into tiles."""
        distinct = fingerprints.select("fingerprint").dropna().distinct()
        entries = distinct.select(
            "fingerprint", F.posexplode(self._masks).alias("table", "mask")
        ).select(
            "fingerprint",
            "table",
            F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"),
        )
        return (
            with_group_aggregates(
                entries, ["table", "key"], spread_by=["fingerprint"], count=F.count("*")
            )
            .filter(F.col("count") > 1)
            .withColumn("n_tiles", F.ceil(F.col("count") / self.tile_size))
            .withColumn("tile", F.pmod(F.xxhash64("fingerprint"), "n_tiles"))
            .repartition("table", "key", "tile")
            .groupBy("table", "key", "tile", "n_tiles")
            .agg(F.collect_list("fingerprint").alias("members"))
        )

    def _neighbours(self, fingerprints: DataFrame) -> DataFrame:
        """Return rows of ``fingerprint`` and ``others``, a subset of its neighbours within ``radius``.

        To avoid duplicates, a pair is emitted only by the first table in which its keys match.
        """
        tiles = settle(self._tiles(fingerprints)).withColumn(
            "partner", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1))
        )
        candidate_tiles = tiles.selectExpr(
            "table",
            "key",
            "partner AS tile",
            "tile AS partner",
            "members AS candidates",
        )
        joined = tiles.join(
            candidate_tiles, ["table", "key", "tile", "partner"]
        ).withColumn("fingerprint", F.explode("members"))

        def should_emit_pair(other: Column) -> Column:
            diff_bits = other.bitwiseXOR(F.col("fingerprint"))
            key_matches = F.transform(
                self._masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
            )
            first_table = F.array_position(key_matches, True) - 1
            return F.bit_count(diff_bits).between(1, self.radius) & (
                first_table == F.col("table")
            )

        return joined.select(
            "fingerprint", F.filter("candidates", should_emit_pair).alias("others")
        )
