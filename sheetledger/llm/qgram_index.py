"""Find approximate matches of passage excerpts in a text using banded q-gram filtering and local alignment.

By the q-gram lemma, an excerpt of m symbols that matches with k edits shares at least m + 1 - q(k + 1) q-grams with the
text, on k + 1 adjacent diagonals. Bands overlap by half, so one band contains the whole alignment. See Rasmussen,
Stoye and Myers, "Efficient q-gram Filters for Finding All Epsilon-matches over a Given Length" (2006).
"""

from collections.abc import Iterator, Sequence

import numpy as np

from sheetledger.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_starts,
    iter_batch_slices,
    sorted_distinct,
)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHUNK_SIZE = 1 << 17
_MAX_HITS = 1 << 21
_BATCH_ROWS = 4096
_SHORT_GRAM_LENGTH = 4
_EDIT_PENALTY = 4


class PassageIndex:
    """Inverted q-gram index over ``passages``, each an array of at least ``q`` non-zero symbols.

    An excerpt is any substring of a passage with at least ``min_length`` symbols. Shorter passages must match in full,
    as must all passages if ``min_length`` is omitted. An excerpt's edit budget is ``edit_rate`` times its length, capped
    so that the q-gram lemma's bound stays positive. An excerpt of twice ``min_length`` always has a half with an equal
    or lower edit rate, so bands only need to be wide enough for shorter excerpts.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        q: int,
        edit_rate: float,
        min_length: int | None = None,
    ):
        self.q, self.edit_rate = q, edit_rate
        self.lengths = np.array([len(passage) for passage in passages])
        excerpt_lengths = np.arange(self.lengths.max() + 1)
        self.min_length = min_length = min_length or int(excerpt_lengths[-1])
        self.shortest, longest = np.minimum(self.lengths, min_length), np.minimum(
            self.lengths, 2 * min_length - 1
        )
        self.budget_by_length = np.minimum(
            (edit_rate * excerpt_lengths + 1e-9).astype(int), excerpt_lengths // q - 1
        )
        min_shared_qgrams = excerpt_lengths + 1 - q * (self.budget_by_length + 1)
        min_shared_qgrams[min_length:] = np.minimum.accumulate(
            min_shared_qgrams[min_length:]
        )
        self.budgets = self.budget_by_length[longest]
        self.needed = min_shared_qgrams[longest]
        self.half_band_bits = int(self.budgets.max()).bit_length()
        self.reach = int(self.lengths.max()) + (2 << self.half_band_bits)
        self.symbols, self.starts = (
            np.concatenate(passages),
            lengths_to_offsets(self.lengths)[:-1],
        )
        self.bucket_bits = min(len(self.symbols).bit_length() + 4, 23)

        passage_ids = np.repeat(np.arange(len(passages)), self.lengths - q + 1)
        positions = concat_ranges(self.starts, self.lengths - q + 1)
        buckets = self._buckets(self.symbols)[positions]
        # Adding a text position to an entry gives the passage id in the high 32 bits and diagonal + reach in the low 32.
        self.entries = (
            (passage_ids << 32) + self.reach - (positions - self.starts[passage_ids])
        )[np.argsort(buckets)]
        self.bucket_starts = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << self.bucket_bits)
        ).astype(np.int32)
        self.occupied = np.diff(self.bucket_starts) > 0

    def occurrences(self, text: np.ndarray) -> np.ndarray:
        """Return matches in ``text`` as rows of (passage id, start, end, edits). Matches may overlap."""
        bands = sorted_distinct(
            np.concatenate([np.zeros(0, np.int64), *self._dense_bands(text)])
        )
        n_half_bands = 1 << 32 - self.half_band_bits
        passage_ids, diagonals = (
            bands // n_half_bands,
            (bands % n_half_bands << self.half_band_bits) - self.reach,
        )
        is_candidate = np.zeros(len(bands), bool)
        for batch in iter_batch_slices(self.lengths[passage_ids], _BATCH_ROWS):
            is_candidate[batch] = self._has_dense_window(
                text, passage_ids[batch], diagonals[batch]
            )
        passage_ids, diagonals = passage_ids[is_candidate], diagonals[is_candidate]
        batches = iter_batch_slices(self.lengths[passage_ids], _BATCH_ROWS)
        alignments = [
            self._align(text, passage_ids[batch], diagonals[batch]) for batch in batches
        ]
        return np.concatenate([np.zeros((0, 4), np.int64), *alignments])

    def _buckets(self, symbols: np.ndarray) -> np.ndarray:
        """Hash the q-gram at each position to a bucket. Collisions only add hits, so they cause no false negatives."""
        hashes = np.zeros(max(len(symbols) - self.q + 1, 0), np.uint32)
        for shift in range(self.q):
            hashes += symbols[shift : shift + len(hashes)]
            hashes *= _HASH_MULTIPLIER
        return hashes >> 32 - self.bucket_bits

    def _dense_bands(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the bands that meet the hit threshold, each identified by its lower half-band.

        The text is scanned in overlapping chunks, which are halved while they produce too many hits.
        """
        pending_chunks = [
            (start, _CHUNK_SIZE) for start in range(0, len(text), _CHUNK_SIZE)
        ]
        while pending_chunks:
            start, size = pending_chunks.pop()
            buckets = self._buckets(text[start : start + size + self.reach])
            positions = np.flatnonzero(self.occupied.take(buckets))
            buckets = buckets[positions]
            entry_starts = self.bucket_starts.take(buckets)
            n_hits = self.bucket_starts.take(buckets + 1) - entry_starts
            if n_hits.sum() > _MAX_HITS and size > self.reach:
                pending_chunks += [(start, size // 2), (start + size // 2, size // 2)]
                continue
            hits = self.entries[concat_ranges(entry_starts, n_hits)] + np.repeat(
                positions + start, n_hits
            )
            hits = np.sort(hits >> self.half_band_bits)
            run_starts = find_run_starts(hits)
            half_bands = hits[run_starts]
            counts = np.diff(run_starts, append=len(hits))
            band_counts = (
                counts
                + np.append(counts[1:] * (np.diff(half_bands) == 1), 0)[: len(counts)]
            )
            min_hits = self.needed[half_bands >> 32 - self.half_band_bits]
            yield half_bands[band_counts >= min_hits]
            yield half_bands[counts >= min_hits] - 1

    def _compare(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return passage ids, passage offsets, text positions and per-diagonal matches for the concatenated band rows."""
        row_counts = self.lengths[passage_ids] + 1
        row_passage_ids = np.repeat(passage_ids, row_counts)
        offsets = concat_ranges(np.zeros_like(row_counts), row_counts)
        text_positions = np.repeat(diagonals, row_counts) + offsets
        text_symbols = text.take(
            text_positions - 1 + np.arange(2 << self.half_band_bits)[:, None],
            mode="clip",
        )
        return (
            row_passage_ids,
            offsets,
            text_positions,
            (text_symbols == self.symbols[self.starts[row_passage_ids] + offsets - 1])
            & (offsets > 0),
        )

    def _has_dense_window(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Check whether each band has an excerpt that also satisfies the q-gram lemma for shorter grams.

        This filters out bands that only share a phrase with the text.
        """
        row_passage_ids, offsets, _, match_mask = self._compare(
            text, passage_ids, diagonals
        )
        for _ in range(_SHORT_GRAM_LENGTH - 1):
            match_mask[:, 1:] = match_mask[:, 1:] & match_mask[:, :-1]
        # Running count of rows with no matching gram, minus those the edit budget allows. A large penalty on each
        # band's first row stops windows from crossing band boundaries.
        excess_misses = np.cumsum(
            ~match_mask.any(axis=0)
            - _SHORT_GRAM_LENGTH * (self.edit_rate - self.reach * (offsets == 0))
        )
        latest_starts = np.arange(len(row_passage_ids)) - self.shortest[row_passage_ids]
        is_dense = (
            excess_misses
            - np.maximum.accumulate(excess_misses).take(latest_starts, mode="clip")
            < _SHORT_GRAM_LENGTH
        )
        return np.logical_or.reduceat(
            is_dense & (offsets >= self.shortest[row_passage_ids]),
            np.flatnonzero(offsets == 0),
        )

    def _align(
        self, text: np.ndarray, passage_ids: np.ndarray, diagonals: np.ndarray
    ) -> np.ndarray:
        """Run banded local alignment of each passage against the text, advancing all bands one edit at a time.

        An alignment is dropped if one with fewer edits and the same start or end scores at least as high. This prevents
        a match from using its remaining edit budget to extend into the surrounding text.
        """
        row_passage_ids, offsets, text_positions, match_mask = self._compare(
            text, passage_ids, diagonals
        )
        min_lengths = self.shortest[row_passage_ids]
        width = len(match_mask)
        rows = np.arange(len(row_passage_ids))
        alignments = []
        best_by_start, best_by_end = np.full((2, len(rows)), -np.inf)
        for edits, cells in zip(
            range(self.budgets[passage_ids].max() + 1),
            _iter_alignment_starts(match_mask, rows[offsets == 0]),
        ):
            starts, lanes = np.divmod(cells.min(axis=0), width)
            ends = np.flatnonzero(
                (rows - starts >= min_lengths)
                & (self.budget_by_length[rows - starts] >= edits)
            )
            starts, lanes = starts[ends], lanes[ends]
            scores = (ends - starts - _EDIT_PENALTY * edits).astype(float)
            is_improved = (scores > best_by_start[starts]) & (
                scores > best_by_end[ends]
            )
            np.maximum.at(best_by_start, starts, scores)
            np.maximum.at(best_by_end, ends, scores)
            is_best = is_improved & (scores == best_by_start[starts])
            starts = starts[is_best]
            lanes = lanes[is_best]
            ends = ends[is_best]
            span = text_positions[starts] + lanes, text_positions[ends] + cells[
                :, ends
            ].argmin(axis=0)
            alignments.append(
                np.column_stack(
                    [row_passage_ids[ends], *span, np.full(len(ends), edits)]
                )
            )
        return np.concatenate(alignments)


def _iter_alignment_starts(
    match_mask: np.ndarray, band_starts: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the start of the longest alignment ending at each lane (band diagonal) and row, for 0, 1, 2, ... edits.

    Each cell encodes its start as ``row * width + lane``. Matching symbols cost nothing, so a run of matches along a
    lane inherits the preceding cell. Alignments never extend back past ``band_starts``, the first row of each band.
    """
    width, n_rows = match_mask.shape
    lanes = np.arange(width, dtype=np.int32)[:, None]
    last_mismatch = np.maximum.accumulate(
        ~match_mask * np.arange(n_rows, dtype=np.int32), axis=1
    )
    cells = last_mismatch * width + lanes
    source_indices = last_mismatch + lanes.astype(np.intp) * n_rows
    while True:
        yield cells
        next_cells = cells.copy()
        np.minimum(next_cells[:, 1:], cells[:, :-1], out=next_cells[:, 1:])
        np.minimum(next_cells[:-1, 1:], cells[1:, :-1], out=next_cells[:-1, 1:])
        np.minimum(next_cells[1:], cells[:-1], out=next_cells[1:])
        next_cells[:, band_starts] = cells[:, band_starts]
        cells = next_cells.take(source_indices)
