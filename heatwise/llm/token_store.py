"""On-disk storage for token ids, with one compressed wavelet matrix per shard.

``shards/`` contains one self-contained, Zstandard-compressed Parquet file per shard. Its single row holds the
shard's document ids and lengths, the bit planes and their rank directories. ``manifest/`` records each shard's
start offset in the global token stream. Both are written through Spark, so task retries leave no orphaned files.
The manifest is written last, so its presence marks the store as complete.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatwise.llm.batches import sizes_to_offsets, to_binary_array, valid_utf8_text
from heatwise.llm.frames import with_start_offsets
from heatwise.llm.tokenizer import TOKEN_ID_DTYPE, Tokenizer, iter_encoded_pools
from heatwise.llm.wavelet import POSITION_BATCH_SIZE, WaveletMatrix
from heatwise.operators.joins import lookup_join

SHARD_TOKENS = 4_000_000
SHARD_SCHEMA = "shard bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, planes binary, ranks binary"
MANIFEST_SCHEMA = "shard bigint, start bigint, n_tokens bigint"


class Shard(NamedTuple):
    """A loaded shard: its stream offset, document ids and boundaries, and wavelet matrix of token ids."""

    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenStore:
    """A directory that stores a corpus as a single stream of token ids, in ascending ``doc_id`` order."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> None:
        """Tokenize each text in full, append ``end_id`` and write the store. Fails if the store already exists.

        Every row is stored as a document, including duplicates; null or empty text encodes as just ``end_id``.
        Null ids sort first, and ties are broken by text hash. Documents never span shards, so a shard's last
        document may take it over ``shard_tokens``. Empty input produces an empty store. Other columns are ignored.
        """
        tokenizer = Tokenizer(tokenizer_path)
        schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_idx, pool in enumerate(
                iter_encoded_pools(batches, tokenizer, end_id, shard_tokens)
            ):
                matrix = WaveletMatrix.of(np.concatenate(pool.ids))
                lengths = list(map(len, pool.ids))
                row = [
                    pool.partition << 32 | shard_idx,
                    sum(lengths),
                    pool.doc_ids,
                    lengths,
                    *matrix.to_bytes(),
                ]
                yield pa.record_batch([[value] for value in row], schema=schema)

        sort_keys = ["doc_id", F.xxhash64("text")]
        texts = docs.select(
            F.col("doc_id").cast("bigint"), valid_utf8_text().alias("text")
        )
        sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(
            *sort_keys
        )
        shards = sorted_texts.withColumn(
            "partition", F.spark_partition_id()
        ).mapInArrow(build_shards, SHARD_SCHEMA)
        options = {
            "compression": "zstd",
            "maxRecordsPerFile": 1,
            "parquet.enable.dictionary": False,
        }
        shards.write.options(**options).parquet(f"{self.folder}/shards")

        sizes = self._files().select(
            "shard", "n_tokens", F.shiftright("shard", 32).alias("partition")
        )
        manifest = with_start_offsets(
            sizes, "n_tokens", stripe="partition", order="shard"
        )
        manifest.select("shard", "start", "n_tokens").write.parquet(
            f"{self.folder}/manifest"
        )

    def manifest(self) -> DataFrame:
        """Read the manifest, which lists each ``shard`` with its ``start`` offset and ``n_tokens``."""
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and token ``ids`` as little-endian uint32 bytes."""

        def decode_shard(shard: Shard) -> Iterator[list]:
            token_ids = to_binary_array(
                shard.matrix.decode().astype(TOKEN_ID_DTYPE), shard.bounds
            )
            yield [
                shard.doc_ids,
                shard.start + shard.bounds[:-1],
                np.diff(shard.bounds),
                token_ids,
            ]

        return self._ask(
            self.manifest(),
            decode_shard,
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the ``token`` at each stream ``position`` in ``[start, end)`` without decoding entire shards."""

        def read_range(shard: Shard) -> Iterator[list]:
            position_range = range(
                max(start, shard.start), min(end, shard.start + shard.bounds[-1])
            )
            for batch_start in position_range[::POSITION_BATCH_SIZE]:
                positions = np.arange(
                    batch_start,
                    min(batch_start + POSITION_BATCH_SIZE, position_range.stop),
                )
                yield [positions, shard.matrix.access(positions - shard.start)]

        matching_shards = self.manifest().where(
            (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        )
        return self._ask(matching_shards, read_range, "position bigint, token bigint")

    def counts(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``n_occurrences`` for each given ``token``, using two rank queries per bit plane and shard."""
        tokens = sorted(set(tokens))

        def count_occurrences(shard: Shard) -> Iterator[list]:
            yield [tokens, [shard.matrix.count(token) for token in tokens]]

        shard_counts = self._ask(
            self.manifest(), count_occurrences, "token bigint, n bigint"
        )
        return shard_counts.groupBy("token").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every stream ``position`` of a token, with its ``doc_id`` and ``offset`` within that document."""

        def find_occurrences(shard: Shard) -> Iterator[list]:
            for positions in shard.matrix.occurrences(token):
                doc_indices = np.searchsorted(shard.bounds, positions, side="right") - 1
                yield [
                    shard.start + positions,
                    shard.doc_ids.take(doc_indices),
                    positions - shard.bounds[doc_indices],
                ]

        return self._ask(
            self.manifest(),
            find_occurrences,
            "position bigint, doc_id bigint, offset bigint",
        )

    def _files(self) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/shards")

    def _ask(
        self,
        manifest: DataFrame,
        query_fn: Callable[[Shard], Iterator[list]],
        schema_ddl: str,
    ) -> DataFrame:
        """Run ``query_fn`` on each shard in ``manifest`` on the executors and return the columns it yields."""
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_struct_array()):
                planes = row["planes"].as_buffer()
                ranks = row["ranks"].as_buffer()
                matrix = WaveletMatrix.from_bytes(
                    row["n_tokens"].as_py(), planes, ranks
                )
                bounds = sizes_to_offsets(row["lengths"].values.to_numpy())
                for columns in query_fn(
                    Shard(row["start"].as_py(), row["doc_ids"].values, bounds, matrix)
                ):
                    yield pa.record_batch(columns, schema=schema)

        # Literal bounds enable predicate pushdown, so the scan can skip other files using their footer statistics.
        files = self._files().where(
            F.col("shard").between(
                *manifest.agg(F.min("shard"), F.max("shard")).first()
            )
        )
        shards = lookup_join(
            files, manifest.select("shard", "start"), ["shard"], spread_by=["n_tokens"]
        )
        return shards.mapInArrow(query_shards, schema_ddl)
