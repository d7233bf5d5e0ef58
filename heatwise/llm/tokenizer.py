"""Produce the same token ids as the ``tokenizers`` library at a fraction of the cost of encoding whole texts.

Texts are split into word-sized chunks at boundaries that no token can span, and each distinct chunk is encoded once.
"""

import os
import re
import string
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tokenizers

from heatwise.llm.batches import iter_batch_slices, to_binary_array, flatten_to_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHED_CHUNKS, CACHED_CHUNK_LENGTH = 500_000, 48

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")
_CHUNK_DELIMITERS = " \n.,"
# Covers every kind of chunk boundary and plain word. Chunking is disabled if it changes how this text is encoded.
_PROBE_TEXT = (
    f"It's one, two.\nThree  été.\n\n four... 5,6 x.y,z \tend\nÉ {_LETTERS} a\n"
)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


class ChunkCache(dict):
    """Memoizes a function for short chunks. The cache is cleared when it is full."""

    def __init__(self, compute: Callable[[str], object], value_type: pa.DataType):
        super().__init__()
        self._compute = compute
        self.value_type = value_type

    def __missing__(self, chunk: str) -> object:
        value = self._compute(chunk)
        if len(chunk) <= CACHED_CHUNK_LENGTH:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = value
        return value


class Tokenizer:
    """Wraps a ``tokenizer.json`` file that is read on the driver and serialized to the executors.

    No special tokens, padding or truncation are applied. Special token strings within a text encode as those tokens.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer

    @cached_property
    def merge(self) -> Callable[[str], list]:
        """The function that applies the tokenizer model (e.g. BPE merges) to one pre-token."""
        return self.library.model.tokenize

    @cached_property
    def allows_chunks(self) -> bool:
        """Whether encoding chunk by chunk gives the same ids as encoding the whole text."""
        added_tokens = self.library.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or set(token.content) & set(_CHUNK_DELIMITERS)
            for token in added_tokens
        ):
            return False
        chunks, _ = _split_into_chunks(pa.array([_PROBE_TEXT]))
        return [
            id_ for chunk in chunks.to_pylist() for id_ in self._chunk_ids(chunk)
        ] == self.ids(_PROBE_TEXT)

    def ids(self, text: str) -> list[int]:
        """Encode one text with the underlying tokenizer and return its token ids."""
        return self.library.encode(text, add_special_tokens=False).ids

    def pre_tokens(self, chunk: str) -> list[str] | None:
        """Return the pre-tokens of a chunk, or None if it may contain an added token."""
        if self._added_tokens.search(chunk):
            return None
        if self.allows_chunks and _PLAIN_WORD.fullmatch(chunk):
            return [chunk.translate(self._spelling)]
        return self._split(chunk)

    def map_chunks(
        self, texts: pa.Array, cache: ChunkCache
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the cached value for every chunk of the texts, and each text's offsets into those values."""
        chunks, offsets = (
            _split_into_chunks(texts)
            if self.allows_chunks
            else (texts, np.arange(len(texts) + 1))
        )
        dict_encoded = chunks.dictionary_encode()
        values = [
            cache[chunk]
            for chunk in dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ]
        return pa.array(values, cache.value_type).take(dict_encoded.indices), offsets

    def encode(
        self, texts: pa.Array, eos_id: int, cache: ChunkCache
    ) -> list[np.ndarray]:
        """Return the token ids of each text with ``eos_id`` appended."""
        encoded, text_offsets = self.map_chunks(texts, cache)
        data, chunk_offsets = flatten_to_bytes(encoded)
        end_offsets = chunk_offsets[text_offsets[1:]] // TOKEN_ID_DTYPE.itemsize
        ids = np.insert(data.view(np.uint32), end_offsets, eos_id).astype(
            TOKEN_ID_DTYPE, copy=False
        )
        return np.split(ids, end_offsets + np.arange(1, len(texts) + 1))[:-1]

    def new_cache(self) -> ChunkCache:
        """Create an empty cache for :meth:`encode`."""
        encode_chunk = self._chunk_ids if self.allows_chunks else self.ids
        return ChunkCache(
            lambda chunk: array("I", encode_chunk(chunk)).tobytes(), pa.large_binary()
        )

    @cached_property
    def _added_tokens(self) -> re.Pattern:
        """Regex for chunks that may contain an added token. Tokens matched after normalisation can be in any chunk."""
        added_tokens = self.library.get_added_tokens_decoder().values()
        patterns = [
            "" if token.normalized else re.escape(token.content)
            for token in added_tokens
        ]
        return re.compile("|".join(patterns or ["(?!)"]))

    @cached_property
    def _spelling(self) -> dict[int, str]:
        """Translation table that reproduces the normaliser and pre-tokenizer for each character of a plain word."""
        char_map = {letter: "".join(self._split(letter)) for letter in _LETTERS}
        return str.maketrans(
            char_map | {" ": "".join(self._split(" a")).removesuffix(char_map["a"])}
        )

    def _chunk_ids(self, chunk: str) -> list[int]:
        if _PLAIN_WORD.fullmatch(chunk) and not self._added_tokens.search(chunk):
            return [token.id for token in self.merge(chunk.translate(self._spelling))]
        return self.ids(chunk)

    def _split(self, text: str) -> list[str]:
        normalizer = self.library.normalizer
        pre_tokenizer = self.library.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
        )


class DocumentPool(NamedTuple):
    """Consecutive encoded documents from one partition."""

    partition: int
    doc_ids: list[int | None]
    ids: list[np.ndarray]


def iter_encoded_pools(
    batches: Iterable[pa.RecordBatch], tokenizer: Tokenizer, eos_id: int, pool_size: int
) -> Iterator[DocumentPool]:
    """Encode rows of ``partition``, ``doc_id`` and ``text``, yielding a pool once it reaches ``pool_size`` tokens."""
    pool = None
    n_tokens = 0
    cache = tokenizer.new_cache()
    for batch in batches:
        for row_slice in iter_batch_slices(batch["text"]):
            encoded = tokenizer.encode(batch["text"][row_slice], eos_id, cache)
            for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), encoded):
                pool = pool or DocumentPool(batch["partition"][0].as_py(), [], [])
                pool.doc_ids.append(doc_id)
                pool.ids.append(ids)
                n_tokens += len(ids)
                if n_tokens >= pool_size:
                    yield pool
                    pool, n_tokens = None, 0
    if pool:
        yield pool


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before a run of whitespace, after a single newline, and between a letter and a period or comma."""
    data, offsets = flatten_to_bytes(texts)
    delimiter_idx = np.flatnonzero(
        np.logical_or.reduce([data == byte for byte in _CHUNK_DELIMITERS.encode()])
    )
    padded = np.pad(data, (3, 1))
    prev3, prev2, prev1, delimiter, next_byte = (
        padded[shift:][delimiter_idx] for shift in range(5)
    )

    # In UTF-8, Latin-1 letters, U+00D7 and U+00F7 start with C3. Multibyte whitespace starts with C2, E1, E2 or E3.
    after_letter = _is_ascii_letter(prev1) | (prev2 == 0xC3) & (prev1 != 0x97) & (
        prev1 != 0xB7
    )
    maybe_multibyte_space = (prev2 == 0xC2) | (prev3 >= 0xE1) & (prev3 <= 0xE3)
    after_non_space = (prev1 > 0x20) & ((prev1 < 0x80) | ~maybe_multibyte_space)
    split_before = np.where(delimiter <= 0x20, after_non_space, after_letter)
    split_after = (
        split_before
        & (delimiter == ord("\n"))
        & (_is_ascii_letter(next_byte) | (next_byte == 0xC3))
    )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[delimiter_idx[split_before]] = is_boundary[
        delimiter_idx[split_after] + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries).view(pa.string()), np.searchsorted(
        boundaries, offsets
    )


def _is_ascii_letter(codes: np.ndarray) -> np.ndarray:
    lowered = codes | 0x20
    return (lowered >= ord("a")) & (lowered <= ord("z"))
