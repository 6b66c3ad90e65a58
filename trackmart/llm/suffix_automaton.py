"""A generalised word-level suffix automaton over multiple items, stored in flat arrays (Blumer et al., 1985)."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

UNKNOWN = -1
_NO_STATE = -1
_NEVER = np.iinfo(np.int32).max
# The token stream is split into lanes of this many words, which are matched in vectorized steps.
_LANE_WORDS = 128


@dataclass(frozen=True)
class SuffixAutomaton:
    """Matches any contiguous word sequence from the items and tracks which item windows end in each state.

    A *window* is a word n-gram of an item, where n is that item's width. The windows that end in a state, or in
    one of its suffixes, form a linked list that starts at `first_window`.
    """

    vocabulary: dict[bytes, int]
    edges: np.ndarray
    targets: np.ndarray
    suffix_link: np.ndarray
    longest: np.ndarray
    narrowest: np.ndarray
    first_window: np.ndarray
    windows: np.ndarray

    @classmethod
    def build(
        cls, items: Sequence[Sequence[bytes]], widths: Sequence[int]
    ) -> "SuffixAutomaton":
        vocabulary: dict[bytes, int] = {}
        encoded_items = [
            [vocabulary.setdefault(word, len(vocabulary)) for word in words]
            for words in items
        ]
        builder = _AutomatonBuilder()
        for tokens in encoded_items:
            state = 0
            for token in tokens:
                state = builder.extend(state, token)

        windows_by_state: dict[int, list[tuple[int, int]]] = {}
        for item, (tokens, width) in enumerate(zip(encoded_items, widths)):
            for state in set(builder.window_states(tokens, width)):
                windows_by_state.setdefault(state, []).append((width, item))
        num_states = len(builder.moves)
        first_window = [_NO_STATE] * num_states
        min_widths = [_NEVER] * num_states
        windows = []
        for state in sorted(range(1, num_states), key=builder.longest.__getitem__):
            head = first_window[builder.link[state]]
            min_width = min_widths[builder.link[state]]
            for width, item in windows_by_state.get(state, ()):
                windows.append((width, item, head))
                head = len(windows) - 1
                min_width = min(min_width, width)
            first_window[state], min_widths[state] = head, min_width

        edges = [
            state * len(vocabulary) + token
            for state, transitions in enumerate(builder.moves)
            for token in sorted(transitions)
        ]
        targets = [
            transitions[token]
            for transitions in builder.moves
            for token in sorted(transitions)
        ]
        field_values = (
            targets,
            builder.link,
            builder.longest,
            min_widths,
            first_window,
        )
        arrays = (np.array(values, np.int32) for values in field_values)
        edges_with_sentinel = np.array([*edges, np.iinfo(np.int64).max])
        return cls(
            vocabulary,
            edges_with_sentinel,
            *arrays,
            np.array(windows, np.int32).reshape(-1, 3)
        )

    def window_ends(
        self, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token positions where a window ends, with the state and match length at each.

        Matches never cross an `UNKNOWN` token. Lanes overlap by the maximum window width, so they find the same
        windows as a sequential scan.
        """
        overlap = int(self.windows[:, 0].max(initial=0))
        padded = np.pad(tokens, (overlap, _LANE_WORDS), constant_values=UNKNOWN)
        steps = sliding_window_view(padded, overlap + _LANE_WORDS)[::_LANE_WORDS].T
        states = np.zeros(steps.shape, np.int32)
        lengths = np.zeros(steps.shape, np.int32)
        state = np.zeros(steps.shape[1], np.int64)
        length = np.zeros(steps.shape[1], np.int32)
        for step, step_tokens in enumerate(steps):
            self._advance(state, length, np.ascontiguousarray(step_tokens))
            states[step], lengths[step] = state, length
        states = states[overlap:].T.ravel()
        lengths = lengths[overlap:].T.ravel()
        ends = np.flatnonzero(lengths >= self.narrowest[states])
        return ends, states[ends], np.minimum(lengths[ends], overlap)

    def windows_at(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield (width, item) for each window that ends in this state and fits within the match length."""
        window_idx = self.first_window[state]
        while window_idx != _NO_STATE:
            width, item, window_idx = self.windows[window_idx].tolist()
            if width <= length:
                yield width, item

    def _advance(
        self, state: np.ndarray, length: np.ndarray, tokens: np.ndarray
    ) -> None:
        """Advance every lane by one token in place, following suffix links until a transition exists."""
        is_known = tokens != UNKNOWN
        state *= is_known
        length *= is_known
        lanes = np.flatnonzero(is_known)
        while lanes.size:
            edge_keys = state[lanes] * len(self.vocabulary) + tokens[lanes]
            edge_indices = np.searchsorted(self.edges, edge_keys)
            has_edge = self.edges[edge_indices] == edge_keys
            matched_lanes = lanes[has_edge]
            lanes = lanes[~has_edge]
            state[matched_lanes] = self.targets[edge_indices[has_edge]]
            length[matched_lanes] += 1
            state[lanes] = self.suffix_link[state[lanes]]
            length[lanes] = self.longest[state[lanes]]


class _AutomatonBuilder:
    """Builds the automaton incrementally. State 0 is the root and represents the empty match."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.link = [_NO_STATE]
        self.longest = [0]

    def extend(self, last: int, token: int) -> int:
        """Append a token to the item prefix ending in state `last` and return the resulting state."""
        if token in self.moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add({}, 0, self.longest[last] + 1)
        while last != _NO_STATE and token not in self.moves[last]:
            self.moves[last][token] = new_state
            last = self.link[last]
        if last != _NO_STATE:
            self.link[new_state] = self._exact_successor(last, token)
        return new_state

    def window_states(self, tokens: Sequence[int], width: int) -> Iterator[int]:
        state = 0
        for tokens_read, token in enumerate(tokens, 1):
            state = self.moves[state][token]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if tokens_read >= width:
                yield state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the successor whose longest string is exactly one token longer, cloning a state if needed."""
        successor = self.moves[state][token]
        if self.longest[successor] == self.longest[state] + 1:
            return successor
        clone = self._add(
            dict(self.moves[successor]), self.link[successor], self.longest[state] + 1
        )
        self.link[successor] = clone
        while state != _NO_STATE and self.moves[state].get(token) == successor:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.moves) - 1
