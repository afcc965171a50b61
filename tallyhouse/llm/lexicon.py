"""Batched fuzzy lookup of words in a lexicon, by intersecting their Levenshtein automata with its trie."""

from collections.abc import Iterator, Sequence

import numpy as np

from tallyhouse.llm.texts import to_code_points, lengths_to_offsets, concat_ranges

_WORD_BATCH_SIZE = 4096
_CHAR_BITS = 21


class LexiconTrie:
    """A trie of distinct terms, each with its own maximum edit distance.

    A Levenshtein automaton state is a position in the word and an edit count. Traversing the automaton together with
    the trie visits only the prefixes that can still match. State transitions are vectorized over thousands of words.
    """

    def __init__(self, terms: Sequence[str], max_edits: Sequence[int]):
        edges = {}
        terminal_nodes = []
        node_budgets = [max(max_edits, default=0)]
        for term, edit_budget in zip(terms, max_edits):
            node = 0
            for char in term:
                node = edges.setdefault(
                    node << _CHAR_BITS | ord(char), len(node_budgets)
                )
                if node == len(node_budgets):
                    node_budgets.append(0)
                node_budgets[node] = max(node_budgets[node], edit_budget)
            terminal_nodes.append(node)
        self._keys, self._children = (
            np.array(sorted(edges.items()), np.int64).reshape(-1, 2).T.copy()
        )
        self._first_edge = lengths_to_offsets(
            np.bincount(self._keys >> _CHAR_BITS, minlength=len(node_budgets))
        )
        # A per-node edge bitmask, indexed by the character's low bits, rejects most transitions without a search.
        self._edge_bits = np.zeros(len(node_budgets), np.int64)
        np.bitwise_or.at(
            self._edge_bits, self._keys >> _CHAR_BITS, 1 << (self._keys & 63)
        )
        self._slack = np.array(node_budgets)
        self._term = np.full(len(node_budgets), -1)
        self._allowed = np.full(len(node_budgets), -1)
        self._term[terminal_nodes], self._allowed[terminal_nodes] = (
            np.arange(len(terminal_nodes)),
            max_edits,
        )

    def matches(self, words: Sequence[str]) -> np.ndarray:
        """Return sorted (word index, term index, edit distance) rows for all pairs within the term's edit budget.

        Words must not contain the NUL character.
        """
        match_batches = [np.empty((0, 3), np.int64)]
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            match_batches += [
                rows + [start, 0, 0]
                for rows in self._intersect(words[start : start + _WORD_BATCH_SIZE])
            ]
        rows = np.concatenate(match_batches)
        rows = rows[np.lexsort(rows.T[::-1])]
        return rows[np.diff(rows[:, :2], axis=0, prepend=-1).any(axis=1)]

    def _intersect(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        chars = to_code_points("\0".join(words) + "\0").astype(np.int64)
        word_ends = np.flatnonzero(chars == 0)
        positions = np.concatenate([[0], word_ends[:-1] + 1])
        nodes = np.zeros(len(words), np.int64)
        for edits in range(self._slack[0] + 1):
            if edits:
                within_budget = self._slack[nodes] >= edits
                positions, nodes = self._after_one_edit(
                    chars, positions[within_budget], nodes[within_budget]
                )
            positions, nodes = self._with_equal_characters(chars, positions, nodes)
            accepted = (chars[positions] == 0) & (self._allowed[nodes] >= edits)
            word_indices = np.searchsorted(word_ends, positions[accepted])
            yield np.stack(
                [
                    word_indices,
                    self._term[nodes[accepted]],
                    np.full(len(word_indices), edits),
                ],
                axis=1,
            )

    def _with_equal_characters(
        self, chars: np.ndarray, positions: np.ndarray, nodes: np.ndarray
    ) -> list[np.ndarray]:
        """Return the given states and all states reachable from them without an edit."""
        states = [(positions, nodes)]
        while len(positions):
            candidates = np.flatnonzero(
                self._edge_bits[nodes] >> (chars[positions] & 63) & 1 == 1
            )
            positions = positions[candidates]
            keys = nodes[candidates] << _CHAR_BITS | chars[positions]
            edges = np.searchsorted(self._keys[:-1], keys)
            has_edge = self._keys[edges] == keys
            positions = positions[has_edge] + 1
            nodes = self._children[edges[has_edge]]
            states.append((positions, nodes))
        return [np.concatenate(parts) for parts in zip(*states)]

    def _after_one_edit(
        self, chars: np.ndarray, positions: np.ndarray, nodes: np.ndarray
    ) -> list[np.ndarray]:
        fan_out = self._first_edge[nodes + 1] - self._first_edge[nodes]
        children = self._children[concat_ranges(self._first_edge[nodes], fan_out)]
        repeated_positions = np.repeat(positions, fan_out)
        in_word = chars[positions] != 0
        repeated_in_word = np.repeat(in_word, fan_out)
        deletions = (positions[in_word] + 1, nodes[in_word])
        insertions = (repeated_positions, children)
        substitutions = (
            repeated_positions[repeated_in_word] + 1,
            children[repeated_in_word],
        )
        return [
            np.concatenate(parts) for parts in zip(deletions, insertions, substitutions)
        ]
