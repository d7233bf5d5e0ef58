"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets form an equivalence *class* with a single representative.
2. A prefix filter with no false negatives collects candidate classes into *groups* within each size band.
3. Groups are split into *tiles* of bounded size. Within each tile pair, hashed bitmaps give an upper bound on each
   overlap, and the remaining candidates are verified by intersecting sorted arrays.

Only step 3 shuffles full shingle sets, and only for classes in a group. Candidate pairs are never shuffled. Joins on
class, bucket, group or component are salted, since any of these keys can be heavily skewed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from heatwise.llm.batches import with_text_annotations
from heatwise.llm.components import connected_components
from heatwise.llm.frames import select_rows_by_key, row_key, settle
from heatwise.llm.lanes import salted_join, with_group_aggregates
from heatwise.llm.shingles import shingle_set, find_similar_pairs
from heatwise.operators.joins import semi_join

GROUP_KEYS = ["leader", "band"]
BANDS_PER_DOUBLING = 2
# Prefixes are extended beyond the required length by the minimum overlap divided by this value.
PREFIX_SLACK_DIVISOR = 8
# Prefixes keep 48 bits of each hash. A collision only adds a false-positive candidate.
_PREFIX_MASK = 2**48 - 1


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching criteria and per-task size limits for the similarity join.

    Attributes:
        width: Number of words per shingle.
        percent: Similarity threshold. Documents match when 100 * intersection >= percent * union.
        tile_sets: Approximate maximum number of sets per tile.
        tile_shingles: Approximate maximum number of shingles per tile, unless a single set is larger.
    """

    width: int = 5
    percent: int = 80
    tile_sets: int = 1024
    tile_shingles: int = 2_000_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.percent, self.tile_sets, self.tile_shingles) < 1
            or self.percent > 100
        ):
            raise ValueError(f"Not a valid similarity: {self}")

    @property
    def threshold(self) -> Fraction:
        return Fraction(self.percent, 100)


class JaccardJoin:
    """Finds near-duplicate documents in ``docs``. The input is scanned twice.

    Text is split on ASCII whitespace, and A-Z is lowercased. A text shorter than the shingle width yields a single
    shingle; null or blank text matches nothing. Each row is a separate document, even if its id is null or
    duplicated. Empty input gives empty output, and other columns are ignored.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._docs, self._similarity = docs, similarity

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

        The component id is the smallest id in the connected component, and is null only if all its ids are null.
        """
        return self._by_component().select("key.doc_id", "n_shingles", "component_id")

    def survivors(self) -> DataFrame:
        """Deduplicate the documents, keeping the full row with the smallest id in each component."""
        sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
        representatives = (
            self._by_component()
            .groupBy("root")
            .agg(F.min_by("key", sort_key).alias("key"))
        )
        return select_rows_by_key(self._docs, row_key(), settle(representatives))

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same set."""
        df = self._per_document(self._classes.select("digest", "class_id"))
        return df.select(
            "key.doc_id",
            "n_shingles",
            F.coalesce("class_id", "key.doc_id").alias("class_id"),
        )

    def links(self) -> DataFrame:
        """Return each matching class pair once: ``class_id``, a greater ``other_id``, ``n_shared`` and ``n_union``."""
        members = self._members.selectExpr(
            "*", "node AS label", "size AS n_open", "true AS is_open"
        )
        tile_pairs = self._cells(self._tile_pairs(members))
        threshold = self._similarity.threshold
        schema = "node bigint, other bigint, n_shared bigint, n_union bigint"
        edges = settle(
            tile_pairs.applyInArrow(
                lambda table: _build_edge_table(threshold, table), schema
            ).distinct()
        )
        class_ids = self._classes.select("node", "class_id")
        with_class_id = salted_join(edges, class_ids, ["node"], spread_by=["other"])
        pairs = salted_join(
            with_class_id,
            class_ids.toDF("other", "other_id"),
            ["other"],
            spread_by=["node"],
        )
        ids = ["class_id", "other_id"]
        return pairs.select(
            F.least(*ids), F.greatest(*ids), "n_shared", "n_union"
        ).toDF(*ids, "n_shared", "n_union")

    @cached_property
    def _sketches(self) -> DataFrame:
        """One sketch per document: a unique ``row`` id and the size, digest and prefix of its shingle set."""
        schema = "n_shingles bigint, digest binary, prefix array<bigint>"
        texts = self._docs.select(row_key().alias("key"), "text")
        sketches = with_text_annotations(
            texts, partial(_compute_sketches, self._similarity), schema
        )
        return settle(
            sketches.drop("text").withColumn("row", F.monotonically_increasing_id())
        )

    @cached_property
    def _classes(self) -> DataFrame:
        """One row per distinct non-empty shingle set, where ``node`` is the row id of its representative."""
        classes = self._sketches.filter("n_shingles > 0").groupBy(
            "digest", "n_shingles"
        )
        locator = F.min_by(F.xxhash64("key"), "row").alias("locator")
        return settle(
            classes.agg(
                F.min("row").alias("node"),
                F.min("key.doc_id").alias("class_id"),
                locator,
            )
        )

    def _telling_shingles(self) -> DataFrame:
        """Return blocking keys as ``node``, ``n_shingles`` and ``shingle``. Matching classes always share a shingle.

        A prefix of ``n - min_overlap + 1`` shingles intersects the prefix of every matching set. Extended by
        ``slack``, the prefixes share ``slack + 1`` shingles, the rarest of which is not among the ``slack`` most
        frequent of either. Dropping those is safe, and removes boilerplate that would group unrelated documents.
        """
        postings = self._sketches.select(
            F.col("row").alias("node"), F.explode("prefix").alias("shingle")
        )
        # Salting would replicate a count for nearly every posting. Rely on AQE to split skewed shingles instead,
        # which only works if there is no aggregation between the shuffle and the join.
        repeated = settle(
            postings.groupBy("shingle").count().filter(F.col("count") > 1)
        ).hint("merge")
        rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
            "shingle"
        ]
        shared = (
            postings.join(repeated, "shingle")
            .groupBy("node")
            .agg(rarest_first.alias("shingles"))
        )
        min_match_size = self._least_overlap(F.col("n_shingles"))
        slack = F.floor(self._least_overlap(min_match_size) / PREFIX_SLACK_DIVISOR)
        pruned = F.slice(
            "shingles", 1, F.greatest(F.size("shingles") - slack, F.lit(0)).cast("int")
        )
        return shared.join(self._classes, "node").select(
            "node", "n_shingles", F.explode(pruned).alias("shingle")
        )

    @cached_property
    def _members(self) -> DataFrame:
        """Candidate group membership: one row per group and ``node``, with the group's ``size``.

        A class is assigned to every band from that of its smallest possible match to its own. Near-duplicates share
        many shingles, so buckets with the same smallest node are merged to avoid repeating comparisons.
        """
        bands = F.sequence(
            _size_band(self._least_overlap(F.col("n_shingles"))),
            _size_band(F.col("n_shingles")),
        )
        entries = settle(
            self._telling_shingles().select(
                "node", "shingle", F.explode(bands).alias("band")
            )
        )
        aggs = {"leader": F.min("node"), "last": F.max("node")}
        buckets = with_group_aggregates(
            entries, ["shingle", "band"], spread_by=["node"], **aggs
        ).filter("leader < last")
        members = buckets.select(*GROUP_KEYS, "node").distinct()
        return settle(
            with_group_aggregates(
                members, GROUP_KEYS, spread_by=["node"], size=F.count("node")
            )
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """The full ``shingles`` set of each ``node`` in a candidate group, recomputed from its text."""
        candidates = self._classes.join(self._members, "node", "left_semi")
        keyed_docs = self._docs.select(
            F.xxhash64(row_key()).alias("locator"), "doc_id", "text"
        )
        texts = semi_join(keyed_docs, candidates, ["locator"], spread_by=["doc_id"])
        sets = with_text_annotations(
            texts,
            partial(_shingle_sets_with_digests, self._similarity),
            "digest binary, shingles binary",
        )
        deduplicated = sets.select("digest", "shingles").dropDuplicates(["digest"])
        return settle(
            deduplicated.join(self._classes, "digest").select("node", "shingles")
        )

    @cached_property
    def _roots(self) -> DataFrame:
        """The connected components of the classes, computed without comparing already connected nodes.

        The first pass compares each tile with itself and with its group's leader. This resolves single-tile groups
        and connects a large group of near-duplicates in linear time. In the remaining groups, a second pass compares
        nodes outside the largest component with all other members.
        """
        tiled = self._members.withColumn("n_tiles", self._n_tiles(F.col("size")))
        own_id = F.array(_tile_id(F.col("n_tiles")))
        all_ids = F.sequence(F.lit(0), F.col("n_tiles") - 1)
        tiles = tiled.withColumn(
            "tile",
            F.explode(
                F.when(F.col("node") == F.col("leader"), all_ids).otherwise(own_id)
            ),
        )
        roots = connected_components(
            self._merges(tiles.selectExpr("*", "tile AS partner", "node AS label"))
        )

        multi_tile = tiled.filter("n_tiles > 1")
        if multi_tile.isEmpty():
            return roots
        labelled = settle(
            multi_tile.join(roots, "node", "left").withColumn(
                "label", F.coalesce("root", "node")
            )
        )
        component_sizes = labelled.groupBy(*GROUP_KEYS, "label").count()
        largest = component_sizes.groupBy(*GROUP_KEYS).agg(
            F.max(F.struct("count", "label")).alias("largest")
        )
        flagged = salted_join(
            labelled, largest, GROUP_KEYS, spread_by=["node"]
        ).withColumns(
            {
                "n_open": F.col("size") - F.col("largest.count"),
                "is_open": F.col("label") != F.col("largest.label"),
            }
        )
        merges = settle(self._merges(self._tile_pairs(flagged.filter("n_open > 0"))))
        return roots if merges.isEmpty() else connected_components(roots.union(merges))

    def _tile_pairs(self, members: DataFrame) -> DataFrame:
        """Tile unresolved (``is_open``) and resolved members separately, and emit all pairs with an unresolved tile."""
        n_open = self._n_tiles(F.col("n_open"))
        n_closed = self._n_tiles(F.col("size") - F.col("n_open"))
        tile = F.when(F.col("is_open"), _tile_id(n_open)).otherwise(
            n_open + _tile_id(n_closed)
        )
        n_partners = F.when(F.col("is_open"), n_open + n_closed).otherwise(n_open)
        return members.withColumn("tile", tile).withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
        )

    def _cells(self, assignments: DataFrame) -> GroupedData:
        """Join in the shingle sets and group them by unordered ``tile`` and ``partner`` pair within each group."""
        pair = [
            F.least("tile", "partner").alias("low"),
            F.greatest("tile", "partner").alias("high"),
        ]
        with_sets = assignments.select(
            *GROUP_KEYS, *pair, "tile", "node", "label"
        ).join(self._sets, "node")
        return with_sets.groupBy(*GROUP_KEYS, "low", "high")

    def _merges(self, assignments: DataFrame) -> DataFrame:
        pairs = self._cells(assignments)
        threshold = self._similarity.threshold
        return pairs.applyInArrow(
            lambda table: _merge_component_labels(threshold, table),
            "node bigint, root bigint",
        )

    def _by_component(self) -> DataFrame:
        """Return each document's ``key`` and ``n_shingles``, with its component's ``root`` row and ``component_id``."""
        classes = self._classes.join(self._roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        components = with_group_aggregates(
            classes, ["root"], spread_by=["node"], component_id=F.min("class_id")
        )
        return self._per_document(
            components.select("digest", "root", "component_id")
        ).withColumns(
            {
                "root": F.coalesce("root", "row"),
                "component_id": F.coalesce("component_id", "key.doc_id"),
            }
        )

    def _per_document(self, per_class: DataFrame) -> DataFrame:
        return salted_join(
            self._sketches, per_class, ["digest"], spread_by=["row"], how="left"
        )

    def _least_overlap(self, size: Column) -> Column:
        return F.ceil(size * self._similarity.percent / 100)

    def _n_tiles(self, n_sets: Column) -> Column:
        max_sets = F.floor(
            self._similarity.tile_shingles
            / F.pow(2, (F.col("band") + 1) / BANDS_PER_DOUBLING)
        )
        return F.ceil(
            n_sets
            / F.greatest(F.least(max_sets, F.lit(self._similarity.tile_sets)), F.lit(1))
        )


def _size_band(size: Column) -> Column:
    return F.floor(F.log2(size) * BANDS_PER_DOUBLING)


def _tile_id(n_tiles: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_tiles)


def _shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> list[np.ndarray]:
    return [
        shingle_set(text, similarity.width)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _compute_sketches(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[list, list, list]:
    def extract_prefix(shingles: np.ndarray) -> np.ndarray:
        min_overlap = -(-len(shingles) * similarity.percent // 100)
        return (
            shingles[
                : len(shingles) - min_overlap + 1 + min_overlap // PREFIX_SLACK_DIVISOR
            ]
            & _PREFIX_MASK
        ).view(np.int64)

    sets = _shingle_sets(similarity, texts)
    return (
        list(map(len, sets)),
        list(map(xxhash.xxh3_128_digest, sets)),
        list(map(extract_prefix, sets)),
    )


def _shingle_sets_with_digests(
    similarity: SimilarityConfig, texts: pa.Array
) -> tuple[list, list]:
    sets = [shingles.tobytes() for shingles in _shingle_sets(similarity, texts)]
    return list(map(xxhash.xxh3_128_digest, sets)), sets


def _iter_tile_pair_edges(
    threshold: Fraction, tile_pair: pa.Table, labels: np.ndarray
) -> Iterator[tuple[int, int, int, int]]:
    """Yield both row indices, the intersection size and the union size for each match in a tile pair."""
    sets = [
        np.frombuffer(shingles, np.uint64)
        for shingles in tile_pair["shingles"].to_pylist()
    ]
    for left, right, n_shared in find_similar_pairs(
        sets, tile_pair["tile"].to_numpy(), labels, threshold
    ):
        yield left, right, n_shared, len(sets[left]) + len(sets[right]) - n_shared


def _merge_component_labels(threshold: Fraction, tile_pair: pa.Table) -> pa.Table:
    """Map each label to the smallest label connected to it, returning only the labels that changed."""
    original = tile_pair["label"].to_numpy()
    labels = original.copy()
    for left, right, _, _ in _iter_tile_pair_edges(threshold, tile_pair, labels):
        smaller, larger = sorted((labels[left], labels[right]))
        labels[labels == larger] = smaller
    return pa.table(
        {"node": original[labels != original], "root": labels[labels != original]}
    )


def _build_edge_table(threshold: Fraction, tile_pair: pa.Table) -> pa.Table:
    nodes = tile_pair["node"].to_numpy()
    left, right, n_shared, n_union = np.fromiter(
        _iter_tile_pair_edges(threshold, tile_pair, nodes), (np.int64, 4)
    ).T
    endpoints = np.sort([nodes[left], nodes[right]], axis=0)
    return pa.table(
        {
            "node": endpoints[0],
            "other": endpoints[1],
            "n_shared": n_shared,
            "n_union": n_union,
        }
    )
