"""Tokenize documents into chunks of token ids, using a public tokenizer in the ``tokenizers`` library format."""

import re
from collections.abc import Iterator
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from sheetledger.llm.arrays import lengths_to_offsets, concat_ranges
from sheetledger.llm.tables import text_or_empty
from sheetledger.llm.texts import CachedBroadcast, Words, iter_text_slices

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_SLICE_BYTES = 4 << 20

# Latin and Cyrillic letters whose normalisation does not depend on adjacent characters.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿА-я]+)([.,]?)")
_PLAIN_LETTERS = "".join(
    filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(ord("я") + 1)))
)
_PROBE_TEXT = f" It's  one\ttest,\nof 12 spaced (words).\r\n{_PLAIN_LETTERS}."


class WordEncoder:
    """Encodes each distinct word once and caches up to about ``cache_bytes`` of results.

    The ids match full-text encoding if the tokenizer drops whitespace, uses no context across it, and splits runs of
    letters from punctuation. Such tokenizers spend most of their time on normalisation and pre-tokenization, so words
    of plain letters go through a precomputed per-letter translation table and are passed directly to the model.
    """

    def __init__(self, tokenizer: Tokenizer, cache_bytes: int = 32 << 20):
        self.tokenizer = tokenizer
        self.cache_bytes = cache_bytes
        self.words = pa.array([], pa.string())
        self.ids = pa.array([], _TOKEN_IDS_TYPE)
        normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self.spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in _PLAIN_LETTERS
        }
        self.endings = {
            suffix: tokenizer.encode(suffix, add_special_tokens=False).ids
            for suffix in ("", ".", ",")
        }
        if self(pa.array([_PROBE_TEXT])) != TextEncoder(tokenizer)(
            pa.array([_PROBE_TEXT])
        ):
            raise ValueError(
                "this tokenizer encodes white space or context, so it cannot be applied word by word"
            )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words = Words.of(texts)
        if self.words.nbytes + self.ids.nbytes > self.cache_bytes:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self.words, self.ids = (
                self.words[: len(self.words) // 2],
                self.ids[: len(self.ids) // 2],
            )
        vocab_indices = (
            pc.index_in(self.words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = words.vocabulary.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        self.words = pa.concat_arrays([self.words, uncached_words])
        self.ids = pa.concat_arrays(
            [self.ids, self._encode(uncached_words.to_pylist())]
        )
        encoded = self.ids.take(cache_indices).take(words.ids)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(lengths_to_offsets(words.per_text)), encoded.values
        )

    def _encode(self, words: list[str]) -> pa.ListArray:
        ids = []
        offsets = [0]
        tokenize = self.tokenizer.model.tokenize
        for word in words:
            if match := _PLAIN_WORD_PATTERN.fullmatch(word):
                ids += [
                    token.id for token in tokenize(match[1].translate(self.spelling))
                ]
                ids += self.endings[match[2]]
            else:
                ids += self.tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(offsets, np.int32), np.array(ids, np.uint32)
        )


class TextEncoder:
    """Encodes full texts. Works with any tokenizer, but is several times slower than ``WordEncoder``."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [
                self.tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            _TOKEN_IDS_TYPE,
        )


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str | PathLike,
    max_length: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split the ids into chunks of ``max_length``. The last may be shorter.

    Each chunk has ``doc_id``, ``piece`` (zero-based index), ``start`` (token offset), ``length`` and ``ids``
    (little-endian uint32). A null or empty text yields one chunk containing only ``end_id``. Rows with null or
    duplicate ids are chunked like any other. ``tokenizer_file`` only needs to exist on the driver. See ``WordEncoder``
    for the tokenizers that support ``by_word``.
    """
    tokenizer = Tokenizer.from_str(Path(tokenizer_file).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    broadcast_encoder = CachedBroadcast(
        docs.sparkSession, WordEncoder(tokenizer) if by_word else TextEncoder(tokenizer)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield _chunk_token_ids(
                    batch["doc_id"][row_slice],
                    broadcast_encoder.value(batch["text"][row_slice]),
                    max_length,
                    end_id,
                )

    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", text_or_empty()).mapInArrow(tokenize_batches, schema)


def _chunk_token_ids(
    doc_ids: pa.Array, encoded: pa.ListArray, max_length: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    n_chunks = -(-doc_lengths // max_length)
    row_ids = np.repeat(np.arange(len(doc_lengths)), n_chunks)
    chunk_indices = concat_ranges(0, n_chunks)
    chunk_lengths = np.minimum(
        doc_lengths[row_ids] - chunk_indices * max_length, max_length
    )
    byte_offsets = (ids.itemsize * lengths_to_offsets(chunk_lengths)).astype(np.int32)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(row_ids),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * max_length,
            "length": chunk_lengths,
            "ids": pa.Array.from_buffers(
                pa.binary(),
                len(row_ids),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            ),
        }
    )
