"""Exact token counting that skips BPE merges for words known to encode as a single token."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from heatwise.llm.batches import with_text_annotations, sizes_to_offsets
from heatwise.llm.tokenizer import ChunkCache, Tokenizer


def single_token_vocab(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the pre-tokens that encode as exactly one token.

    Vocabulary membership is not sufficient: an entry may be unreachable through the merge rules, and entries
    without the end-of-word suffix occur only inside words. Each entry is therefore encoded once up front.
    """
    word_suffix = getattr(tokenizer.library.model, "end_of_word_suffix", None) or ""
    entries = {
        entry.removesuffix(word_suffix)
        for entry in tokenizer.library.get_vocab(with_added_tokens=False)
    }
    return frozenset(entry for entry in entries if len(tokenizer.merge(entry)) == 1)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the tokenizer library's token count for the full text, without a shuffle.

    Null and empty texts have 0 tokens. Rows are processed independently, other columns pass through, and empty
    input returns an empty DataFrame.
    """
    tokenizer = Tokenizer(tokenizer_path)
    single_tokens = single_token_vocab(tokenizer)

    def count_chunk_tokens(chunk: str) -> int:
        pre_tokens = tokenizer.pre_tokens(chunk)
        if pre_tokens is None:
            return len(tokenizer.ids(chunk))
        return sum(
            [
                1 if pre_token in single_tokens else len(tokenizer.merge(pre_token))
                for pre_token in pre_tokens
            ]
        )

    cache = ChunkCache(count_chunk_tokens, pa.int64())

    def count_batch_tokens(texts: pa.Array) -> list[np.ndarray]:
        chunk_counts, text_offsets = tokenizer.map_chunks(texts, cache)
        return [np.diff(sizes_to_offsets(chunk_counts.to_numpy())[text_offsets])]

    return with_text_annotations(docs, count_batch_tokens, "n_tokens bigint")
