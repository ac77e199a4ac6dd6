"""Fuzzy-match words against a lexicon to allow for misspellings.

A Levenshtein automaton state holds the edit distance from the input read so far to each prefix of a term. Intersected
with the lexicon's trie, a state becomes a set of (trie node, edit distance) pairs that covers all terms at once. The
DFA is built lazily as states are first reached, so consuming a letter is one transition table lookup, vectorized over
all input words. See Schulz and Mihov, "Fast String Correction with Levenshtein Automata" (2002).
"""

from collections.abc import Sequence

import numpy as np

from sheetledger.llm.arrays import concat_ranges
from sheetledger.llm.texts import Characters, folded

# Leetspeak digits and the letters they replace.
LEET_SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
# Symbols used to mask a letter inside a word. None means the symbol can replace any letter.
SYMBOL_SUBSTITUTIONS = {"!": "i", "$": "s", "@": "a", "*": None, "#": None, "%": None}

# A term ending in this wildcard is a stem. It matches any suffix, including an empty one, at a cost of one edit.
SUFFIX_WILDCARD = "*"

_DEAD, _START, _UNKNOWN = 0, 1, -1
_OTHER_LETTER = 1
_MAX_STATES = 100_000

State = frozenset[tuple[int, int]]


def plain_letter(character: str) -> int:
    """Return the normalized code point used to compare a character, or 0 for a word separator."""
    return folded(LEET_SUBSTITUTIONS.get(character, character))


class FuzzyLexicon:
    """A lexicon of distinct, normalized ``terms``, each matching words within its own maximum edit distance."""

    def __init__(self, terms: Sequence[str], edit_budgets: Sequence[int]):
        self.budgets = list(edit_budgets)
        self.symbols = {
            ord(letter): symbol_id
            for symbol_id, letter in enumerate(sorted(set("".join(terms))), 2)
        }
        self.children: list[dict[int, int]] = [{}]
        self.allowance = [max(edit_budgets, default=0)]
        self.term_at: dict[int, int] = {}
        for term_id, (term, max_edits) in enumerate(zip(terms, edit_budgets)):
            node = 0
            for letter in term:
                node = self.children[node].setdefault(
                    self.symbols[ord(letter)], len(self.children)
                )
                if node == len(self.children):
                    self.children.append({})
                    self.allowance.append(0)
                self.allowance[node] = max(self.allowance[node], max_edits)
            self.term_at.setdefault(node, term_id)
        self.stem_ends = {
            node
            for node, term_id in self.term_at.items()
            if terms[term_id].endswith(SUFFIX_WILDCARD)
        }
        self._forget_states()

    def match(
        self, characters: Characters
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's start, end, closest term (-1 if none; ties go to the first term) and edit distance.

        Words separated only by ``SYMBOL_SUBSTITUTIONS`` characters are also tried as a single word. If that matches a
        term, the match is reported on the first word, with the end offset of the last.
        """
        if len(self.states) > _MAX_STATES:
            self._forget_states()
        symbols = characters.translated(self._symbol, np.int32)
        letters = np.maximum(symbols, 0)
        starts, ends = (np.flatnonzero(np.diff(letters != 0)) + 1).reshape(-1, 2).T
        matches = self._read(letters, starts)

        mask_positions = np.flatnonzero(symbols < 0)
        gaps = np.flatnonzero(symbols[ends[:-1]] < 0)
        n_masks = np.searchsorted(mask_positions, starts[gaps + 1]) - np.searchsorted(
            mask_positions, ends[gaps]
        )
        masked_gaps = gaps[n_masks == starts[gaps + 1] - ends[gaps]]
        gap_positions = concat_ranges(
            ends[masked_gaps], starts[masked_gaps + 1] - ends[masked_gaps]
        )
        letters[gap_positions] = -symbols[gap_positions]
        first_words, last_words = np.setdiff1d(
            masked_gaps, masked_gaps + 1
        ), np.setdiff1d(masked_gaps + 1, masked_gaps)
        merged = self._read(letters, starts[first_words])
        first_words, last_words, merged = (
            column[merged[:, 0] >= 0] for column in (first_words, last_words, merged)
        )
        matches[concat_ranges(first_words, last_words + 1 - first_words)] = -1, 0
        matches[first_words], ends[first_words] = merged, ends[last_words]
        return starts, ends, *matches.T

    def _read(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a (term id, edit distance) row for the zero-terminated word at each offset in ``starts``."""
        final_states = np.full(len(starts), _DEAD)
        word_indices = np.arange(len(starts))
        positions = starts
        states = np.full(len(starts), _START)
        while len(word_indices):
            letters = symbols.take(positions)
            final_states[word_indices[letters == 0]] = states[letters == 0]
            states = self._advance(states, letters)
            active = np.flatnonzero(states != _DEAD)
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = states[active]
        return self.accepts.take(final_states, axis=0)

    def _symbol(self, character: str) -> int:
        """Return a letter's id in the trie alphabet, the negated id for a mask symbol, or 0 for anything else."""
        if character in SYMBOL_SUBSTITUTIONS:
            return (
                -self._symbol(SYMBOL_SUBSTITUTIONS[character])
                if SYMBOL_SUBSTITUTIONS[character]
                else -_OTHER_LETTER
            )
        code_point = plain_letter(character)
        return code_point and self.symbols.get(code_point, _OTHER_LETTER)

    def _forget_states(self) -> None:
        self.states: list[State] = []
        self.numbers: dict[State, int] = {}
        self.moves = np.zeros((1, len(self.symbols) + 2), np.int32)
        self.accepts = np.zeros((1, 2), np.int32)
        self._number([])
        self._number([(0, 0)])

    def _advance(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        flat_indices = states.astype(np.int64) * self.moves.shape[1] + letters
        for flat_index in np.unique(
            flat_indices[self.moves.take(flat_indices) == _UNKNOWN]
        ).tolist():
            state, letter = divmod(flat_index, self.moves.shape[1])
            frontier = [
                (node, edits + (node not in self.stem_ends))
                for node, edits in self.states[state]
            ]
            for node, edits in self.states[state]:
                frontier += [
                    (child, edits + (symbol != letter))
                    for symbol, child in self.children[node].items()
                ]
            next_state = self._number(frontier) if letter else _DEAD
            self.moves[state, letter] = next_state
        return self.moves.take(flat_indices)

    def _number(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state id for the epsilon closure (skipped term letters) of these (node, edits) pairs."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self.allowance[node] + 1):
                min_edits[node] = edits
                frontier += [
                    (child, edits + 1) for child in self.children[node].values()
                ]
        state = frozenset(min_edits.items())
        state_id = self.numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
            if state_id == len(self.moves):
                self.moves, self.accepts = np.tile(self.moves, (2, 1)), np.tile(
                    self.accepts, (2, 1)
                )
            candidates = (
                (edits, self.term_at[node])
                for node, edits in state
                if node in self.term_at
            )
            edits, term_id = min(
                (pair for pair in candidates if pair[0] <= self.budgets[pair[1]]),
                default=(0, -1),
            )
            self.moves[state_id], self.accepts[state_id] = _UNKNOWN, (term_id, edits)
        return state_id
