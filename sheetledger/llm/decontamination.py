"""Detect benchmark contamination in a corpus, including reformatted or lightly edited text.

Matching is case-insensitive and considers only letters and digits. Items are split into overlapping passages, whose
index is distributed to the executors, so the corpus is searched in one pass with no shuffle for any benchmark size.
"""

import pickle
import unicodedata
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, pmod, posexplode, xxhash64

from sheetledger.llm.arrays import lengths_to_offsets
from sheetledger.llm.qgram_index import PassageIndex
from sheetledger.llm.tables import checkpoint, document_key, text_or_empty
from sheetledger.llm.texts import (
    Characters,
    CachedBroadcast,
    folded,
    map_texts,
    iter_text_slices,
)
from sheetledger.operators.joins import lookup
from sheetledger.sources.files import FileClient, qualify_path
from sheetledger.sources.scratch import ScratchFolder

# Amount of text a task buffers and searches against one file-backed index before loading the next.
MAX_IN_MEMORY_BYTES = 32 << 20


@dataclass(frozen=True)
class LeakRule:
    """Matching criteria for benchmark leaks. All lengths count only letters and digits.

    An item has leaked if an excerpt of at least ``passage_length``, from any offset, occurs with at most ``edit_rate``
    edits per character, or fewer if a short excerpt would have no intact ``q``-gram. This holds for texts of any
    length. A shorter item must match in full within its edit budget. An item below ``min_length`` would then match by
    chance, so it must match exactly, and start and end at word boundaries.

    Each index holds about ``index_length`` characters of passages, which bounds the broadcast size. A larger benchmark
    uses several indexes, which tasks build in parallel in the shared checkpoint folder and load one at a time.
    """

    edit_rate: float = 0.1
    q: int = 8
    passage_length: int = 80
    min_length: int = 20
    index_length: int = 2_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the leaked spans as ``doc_id``, ``item_id``, ``start``, ``end`` (code points, exclusive) and ``edits``.

    ``benchmark`` must have ``item_id`` and ``text``. Overlapping excerpts of an item are merged into one span with the
    lowest edit count. Null and empty texts and items never match. Spans of duplicate rows are reported once.
    """
    return _search_leaks(docs, benchmark, rule).select(
        "key.doc_id", "item_id", "start", "end", "edits"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``leaks`` for every row, including duplicates and null ids.

    Even a very long text is searched by a single task, which needs tens of bytes of memory per character.
    """
    spans = expr(
        "sort_array(collect_list(struct(start, end, item_id, edits))) AS leaks"
    )
    leaks_by_doc = _search_leaks(docs, benchmark, rule).groupBy("key").agg(spans)
    return lookup(docs.select(document_key()), leaks_by_doc, "key", "left").selectExpr(
        "key.doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(array_size(array_distinct(leaks.item_id)), 0) AS n_items",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, unchanged. The filter does not shuffle ``docs``."""
    indexes = _build_indexes(benchmark, rule)

    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buffer in indexes.value.portions(
            texts[rows] for texts in batches for rows in iter_text_slices(texts)
        ):
            clean_masks = [np.ones(len(texts), bool) for texts in buffer]
            for index in indexes.value:
                for texts, clean_mask in zip(buffer, clean_masks):
                    clean_mask[index.spans(texts)[:, 0]] = False
            yield from map(pa.array, clean_masks)

    return docs.filter(arrow_udf(is_clean, "boolean")(text_or_empty()))


def _search_leaks(docs: DataFrame, benchmark: DataFrame, rule: LeakRule) -> DataFrame:
    indexes = _build_indexes(benchmark, rule)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in indexes.value.portions(
            batch[rows] for batch in batches for rows in iter_text_slices(batch["text"])
        ):
            for index in indexes.value:
                for batch in buffer:
                    row, item, *span = index.spans(batch["text"]).T
                    columns = [batch["key"].take(row), index.item_ids.take(item), *span]
                    yield pa.record_batch(
                        columns, names=["key", "item_id", "start", "end", "edits"]
                    )

    return checkpoint(
        docs.select(document_key(), text_or_empty()).mapInArrow(
            search, _leak_schema(docs, benchmark)
        )
    )


def _leak_schema(docs: DataFrame, benchmark: DataFrame) -> str:
    types = dict(benchmark.dtypes + docs.select(document_key()).dtypes)
    return f"key {types['key']}, item_id {types['item_id']}, start long, end long, edits long"


def _build_indexes(benchmark: DataFrame, rule: LeakRule) -> CachedBroadcast:
    """Build and broadcast ``_BenchmarkIndexes``. Task attempts write separate files; only successful ones are used."""
    spark = benchmark.sparkSession
    passages_col = map_texts(
        col("text"), lambda items: _split_passages(items, rule), "array<string>"
    )
    # Keep an item's passages in one index so their spans can be merged. Only book-length items are split up.
    passages = checkpoint(
        benchmark.select(
            "item_id", xxhash64("text").alias("variant"), passages_col.alias("cut")
        )
        .select("item_id", "variant", posexplode("cut").alias("number", "passage"))
        .selectExpr(
            "item_id", "passage", "xxhash64(item_id, variant, number div 4096) AS lot"
        )
    )
    n_indexes = (
        1
        + (passages.agg(F.sum(F.length("passage"))).first()[0] or 0)
        // rule.index_length
    )
    if n_indexes == 1:
        table = passages.toArrow()
        return CachedBroadcast(
            spark,
            _BenchmarkIndexes([_ItemIndex(table, rule)] if table else [], files=[]),
        )
    folder = qualify_path(spark, ScratchFolder(spark, "benchmark"))

    def write_index(table: pa.Table) -> pa.Table:
        path = f"{folder}/index-{uuid.uuid4().hex}"
        FileClient().write(path, cloudpickle.dumps(_ItemIndex(table, rule)))
        return pa.table({"file": [path]})

    index_files = (
        passages.withColumn("lot", pmod("lot", n_indexes))
        .groupBy("lot")
        .applyInArrow(write_index, "file string")
    )
    return CachedBroadcast(
        spark, _BenchmarkIndexes([], files=[row.file for row in index_files.collect()])
    )


def _split_passages(items: pa.Array, rule: LeakRule) -> pa.Array:
    """Split items into overlapping passages so that any excerpt of up to twice ``passage_length`` fits within one."""
    step = 2 * rule.passage_length

    def split_item(item: str) -> list[str]:
        normalized = "".join(chr(code) for code in map(folded, item) if code)
        return [
            normalized[start : start + 2 * step]
            for start in range(0, max(len(normalized) - step, 1), step)
            if normalized
        ]

    return pa.array(
        [split_item(item) for item in items.to_pylist()], pa.list_(pa.string())
    )


@dataclass(frozen=True)
class _BenchmarkIndexes:
    """A benchmark's indexes, held ``in_memory`` or loaded from ``files`` one at a time."""

    in_memory: list["_ItemIndex"]
    files: list[str]

    def __iter__(self) -> Iterator["_ItemIndex"]:
        yield from self.in_memory
        client = FileClient()
        for path in self.files:
            yield pickle.loads(client.read(path))

    def portions(self, slices: Iterable[pa.Array | pa.RecordBatch]) -> Iterator[list]:
        """Buffer ``slices`` into groups to amortize loading the index files. With no files, each group is one slice."""
        buffer, n_bytes = [], 0
        for texts in slices:
            buffer.append(texts)
            n_bytes += texts.nbytes
            if n_bytes >= MAX_IN_MEMORY_BYTES or not self.files:
                yield buffer
                buffer, n_bytes = [], 0
        if buffer:
            yield buffer


class _ItemIndex:
    """One benchmark shard: a q-gram index of passages and an Aho-Corasick automaton to match short items exactly."""

    def __init__(self, table: pa.Table, rule: LeakRule):
        items = (
            table["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        self.item_ids = items.dictionary
        self.short_items = ahocorasick.Automaton()
        passages, item_indices = [], []
        for item, passage in zip(
            items.indices.to_pylist(), table["passage"].to_pylist()
        ):
            if len(passage) < max(rule.min_length, rule.q):
                self.short_items.add_word(
                    passage,
                    self.short_items.get(passage, frozenset()) | {(item, len(passage))},
                )
            else:
                passages.append(np.frombuffer(passage.encode("utf-32-le"), "<u4"))
                item_indices.append(item)
        self.passages = (
            PassageIndex(passages, rule.q, rule.edit_rate, rule.passage_length)
            if passages
            else None
        )
        self.owners = np.array(item_indices)

    def spans(self, texts: pa.Array) -> np.ndarray:
        """Return the merged match spans as rows of (text index, item index, start, end, edits)."""
        characters = Characters.of(texts)
        symbols = characters.translated(folded, "<u4")
        positions = np.flatnonzero(symbols != 0)
        matches = (
            self._excerpts(characters, symbols, positions).tolist()
            if self.passages
            else []
        )
        if len(self.short_items):
            matches += self._whole_items(characters, symbols, positions)
        merged: list[list[int]] = []
        for span in sorted(matches):
            if merged and merged[-1][:2] == span[:2] and span[2] < merged[-1][3]:
                merged[-1][3:] = max(merged[-1][3], span[3]), min(
                    merged[-1][4], span[4]
                )
            else:
                merged.append(span)
        return np.array(merged, np.int64).reshape(-1, 5)

    def _excerpts(
        self, characters: Characters, symbols: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Find fuzzy passage matches in the concatenated texts, separated by gaps longer than any edit budget."""
        text_starts = np.searchsorted(positions, characters.starts)
        gap = int(self.passages.budgets.max()) + 1
        concatenated = np.insert(symbols[positions], np.repeat(text_starts, gap), 0)
        lengths = np.diff(text_starts)
        passage, start, end, edits = self.passages.occurrences(concatenated).T
        row = (
            np.searchsorted(
                lengths_to_offsets(lengths + gap), (start + end) // 2, "right"
            )
            - 1
        )
        start, last = (
            positions[
                np.clip(
                    offset - gap * (row + 1), text_starts[row], text_starts[row + 1] - 1
                )
            ]
            - characters.starts[row]
            for offset in (start, end - 1)
        )
        return np.column_stack([row, self.owners[passage], start, last + 1, edits])

    def _whole_items(
        self, characters: Characters, symbols: np.ndarray, positions: np.ndarray
    ) -> Iterator[list[int]]:
        def is_word_boundary(offset: int) -> bool:
            """Check for a boundary after ``offset``. Wide characters qualify, as Chinese and Japanese use no spaces."""
            pair = symbols[offset : offset + 2]
            return any(
                not code or unicodedata.east_asian_width(chr(code)) == "W"
                for code in pair
            )

        self.short_items.make_automaton()
        for end_idx, items in self.short_items.iter(
            symbols[positions].tobytes().decode("utf-32-le")
        ):
            for item, length in items:
                first = positions[end_idx - length + 1]
                last = positions[end_idx]
                row, last_row = characters.rows_at([first, last])
                if (
                    row == last_row
                    and is_word_boundary(first - 1)
                    and is_word_boundary(last)
                ):
                    yield [
                        row,
                        item,
                        first - characters.starts[row],
                        last + 1 - characters.starts[row],
                        0,
                    ]
