"""Apply vectorised functions to a text column in size-bounded batches, without splitting individual texts."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from sheetledger.llm.arrays import lengths_to_offsets, iter_batch_slices

SLICE_BYTES = 1 << 20


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES, row_bytes: int = 16
) -> Iterator[slice]:
    """Yield row slices of ``texts`` of about ``slice_bytes`` each, counting ``row_bytes`` of overhead per row."""
    return iter_batch_slices(
        pc.binary_length(texts).to_numpy() + row_bytes, slice_bytes
    )


def map_texts(
    text: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    row_bytes: int = 16,
) -> Column:
    """Apply ``func`` as an Arrow UDF returning one ``return_type`` value per text. Null texts are passed as empty."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_text_slices(texts, row_bytes=row_bytes):
                yield func(texts[row_slice])

    return arrow_udf(map_batches, return_type)(coalesce(text, lit("")))


def struct_array(**fields: Any) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hash of each string."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class CachedBroadcast:
    """A bounded-size broadcast object, deserialised once per Python worker so that its caches persist across tasks."""

    def __init__(self, spark: SparkSession, value: Any):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> Any:
        cache = self._broadcast.value
        if "packed" in cache:
            cache["value"] = pickle.loads(cache.pop("packed"))
        return cache["value"]


@dataclass(frozen=True)
class Words:
    """Texts split on ASCII whitespace and dictionary-encoded: each word occurrence is an index into the vocabulary."""

    vocabulary: pa.Array
    ids: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.value_lengths().fill_null(0).to_numpy(),
        )

    @property
    def rows(self) -> np.ndarray:
        """The row index of each word occurrence."""
        return np.repeat(np.arange(len(self.per_text)), self.per_text)


@dataclass(frozen=True)
class Characters:
    """Texts concatenated into one array of code points, with a newline before each text and after the last."""

    codes: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        strings = texts.to_pylist()
        codes = np.frombuffer("\n".join(["", *strings, ""]).encode("utf-32-le"), "<u4")
        return cls(codes, lengths_to_offsets([len(text) + 1 for text in strings]) + 1)

    def translated(
        self, func: Callable[[str], int], dtype: type = np.uint32
    ) -> np.ndarray:
        """Map every character through ``func``, evaluating it once per distinct character."""
        distinct_codes = [
            *range(256),
            *np.unique(self.codes[self.codes > 255]).tolist(),
        ]
        lookup_table = np.zeros(max(distinct_codes) + 1, dtype)
        lookup_table[distinct_codes] = [func(chr(code)) for code in distinct_codes]
        return lookup_table.take(self.codes)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, "right") - 1


def folded(character: str) -> int:
    """Return the case-folded code point of an alphanumeric character, or 0 for any other character."""
    return ord(character.casefold()[0]) if character.isalnum() else 0
