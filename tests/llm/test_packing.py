import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sheetledger.llm import queries
from sheetledger.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from sheetledger.llm.tokenization import WordEncoder, tokenize_and_chunk
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def tokenizer_file(filename=queries.TOKENIZER_FILE):
    return str(Path(os.environ["TOKENIZER_DIR"], filename))


def expected_pieces(rows, max_length, tokenizer_name=queries.TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            yield doc_id, piece_index, start, len(ids[start : start + max_length]), ids[
                start : start + max_length
            ].tobytes()


def sequence_lengths(pieces):
    """Return the length of each packed sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@pytest.mark.parametrize("max_open", [1, 3, 40])
def test_bitset_packer_matches_naive_best_fit(max_open):
    rng, packer, free_capacities, bin_loads = (
        random.Random(max_open),
        BestFitPacker(100, max_open),
        [],
        Counter(),
    )
    for length in (rng.randint(1, 100) for _ in range(3000)):
        capacity = min(
            (capacity for capacity in free_capacities if capacity >= length),
            default=100,
        )
        if capacity < 100:
            free_capacities.remove(capacity)
        elif len(free_capacities) == max_open and length < 100:
            free_capacities.remove(min(free_capacities))
        free_capacities += [capacity - length] * (capacity > length)
        bin_id, offset = packer.place(length)
        assert (
            offset == 100 - capacity == bin_loads[bin_id]
            and packer.n_open == len(free_capacities) <= max_open
        )
        bin_loads[bin_id] += length


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(0)
    fragments = [
        *"aZ.,,..'s1 \n\t\x0b\x1c\x85\xa0 ̸̌́JΣİẞ中😀<",
        "'re",
        "<|endoftext|>",
        "word",
        "É",
    ]
    texts = [
        "",
        " ",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(3000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = WordEncoder(tokenizer, cache_bytes=20_000)
    actual = [
        ids
        for start in range(0, len(texts), 100)
        for ids in encoder(pa.array(texts)[start : start + 100])
    ]
    assert [ids.as_py() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_whitespace_preserving_tokenizer_uses_full_text_encoding(spark):
    rows = [(1, "  two  spaces\n"), (2, None), (3, generate_text(1))]
    tokenizer_name = "byte_bpe_50k.json"
    with pytest.raises(ValueError, match="white space"):
        tokenize_and_chunk(
            documents(spark, rows), tokenizer_file(tokenizer_name), 50, 0, by_word=True
        )
    actual = tokenize_and_chunk(
        documents(spark, rows), tokenizer_file(tokenizer_name), 50, 0
    ).collect()
    assert [tuple(piece) for piece in actual] == list(
        expected_pieces(rows, 50, tokenizer_name)
    )


def test_sample_packing_is_near_optimal(spark, sample_folder):
    rows = (
        queries.read_table(spark, sample_folder, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.packed_sequences(spark, sample_folder).collect()
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(rows, 2048)
    ]
    assert sorted(
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in actual
    ) == sorted(expected)
    lengths = sequence_lengths(actual)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048


def test_open_bin_limit_changes_packing_with_low_overhead(spark, sample_folder):
    pieces_df = queries.packed_sequences(
        spark, sample_folder.replace("sf0.01", "sf0.1")
    ).select("length")
    bounded, unbounded = (
        pack_pieces(pieces_df, 2048, **options).collect()
        for options in ({}, {"max_open": 10**6})
    )
    assert Counter(bounded) != Counter(unbounded)
    assert (
        len(sequence_lengths(bounded))
        <= 1.005 * sum(piece.length for piece in bounded) / 2048
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    pieces_df = tokenize_and_chunk(
        documents(spark, EDGE_CASE_ROWS), tokenizer_file(), 100, 0, by_word=True
    )
    conflicting_columns_df = pieces_df.selectExpr(
        "*",
        "'extra' AS lane",
        "'extra' AS arrival",
        "'extra' AS offset",
        "'extra' AS row",
    )
    packed_df = pack_pieces(conflicting_columns_df, 100, max_open=2, lane_pieces=2000)
    placements = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(sequence_lengths(placements)) == 100
    unpacked = [
        (*row[:4], sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in placements
    ]
    assert Counter(unpacked) == Counter(expected_pieces(EDGE_CASE_ROWS, 100))


def test_empty_input_and_invalid_piece_lengths(spark):
    assert queries.packing_plan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (5,), (11,), (None,)], "length long"), 10
        )
