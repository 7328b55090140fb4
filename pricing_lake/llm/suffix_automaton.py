"""A suffix automaton of the word sequences that occur more than once in a set of passages.

Every substring of a repeated sequence is also repeated, so states of the full suffix automaton
(Blumer et al., 1985) that occur only once can be pruned without breaking a suffix link. State
zero represents the empty sequence.
"""

from __future__ import annotations

import io
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import chain, compress, count

import numpy as np
import zstandard


def build_automaton(passages: Iterable[tuple[Sequence[bytes], int]]) -> bytes:
    """Build and serialize an automaton from ``(words, occurrence count)`` pairs."""
    symbols: dict[bytes, int] = defaultdict(count().__next__)
    builder = _SuffixAutomatonBuilder()
    # A state is repeated if a prefix of a duplicated passage ends in it, prefixes of two passages
    # do, or a suffix link points to it.
    prefix_states = []
    for words, n_copies in passages:
        prefix_states += builder.add(map(symbols.__getitem__, words)) * min(n_copies, 2)
    links = np.array(builder.links).clip(0)
    is_repeated = (
        np.bincount(np.array(prefix_states, np.int64), minlength=len(links)) > 1
    )
    is_repeated[links] = True

    new_state_ids = np.cumsum(is_repeated, dtype=np.int32) - 1
    transitions = list(compress(builder.moves, is_repeated.tolist()))
    sources = np.repeat(
        np.arange(len(transitions)), np.fromiter(map(len, transitions), np.int64)
    )
    input_symbols = np.fromiter(chain.from_iterable(transitions), np.int64)
    targets = np.fromiter(chain.from_iterable(map(dict.values, transitions)), np.int64)
    buffer = io.BytesIO()
    np.savez(
        buffer,
        words=np.frombuffer(b" ".join(symbols), np.uint8),
        sources=_delta_encode(
            (sources * len(symbols) + input_symbols)[is_repeated[targets]]
        ),
        targets=_delta_encode(new_state_ids[targets[is_repeated[targets]]]),
        links=_delta_encode(new_state_ids[links[is_repeated]]),
        lengths=_delta_encode(np.array(builder.lengths, np.int32)[is_repeated]),
    )
    return zstandard.compress(buffer.getvalue(), 1)


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta- and zigzag-encode integers, with one row per byte position to improve compression."""
    deltas = np.diff(values.astype(np.int64), prepend=0)
    zigzag = (deltas << 1 ^ deltas >> 63).astype("<i8")
    return np.ascontiguousarray(zigzag.view(np.uint8).reshape(-1, 8).T)


def _delta_decode(rows: np.ndarray) -> list[int]:
    """Decode the output of ``_delta_encode``."""
    zigzag = rows.T.flatten().view("<i8")
    return np.cumsum(zigzag >> 1 ^ -(zigzag & 1)).tolist()


class RepeatAutomaton:
    """Matches texts against an automaton serialized by ``build_automaton``."""

    def __init__(self, serialized: bytes):
        with np.load(io.BytesIO(zstandard.decompress(serialized))) as arrays:
            self._symbols = dict(zip(arrays["words"].tobytes().split(), count()))
            self._moves = dict(
                zip(_delta_decode(arrays["sources"]), _delta_decode(arrays["targets"]))
            )
            self._links, self._lengths = map(
                _delta_decode, (arrays["links"], arrays["lengths"])
            )

    def matching_statistics(self, words: Sequence[bytes]) -> list[int]:
        """Return the length of the longest repeated sequence ending at each word."""
        get_transition = self._moves.get
        n_symbols = len(self._symbols)
        state = length = 0
        match_lengths = []
        for symbol in map(self._symbols.get, words):
            target = None
            if symbol is not None:
                while (
                    target := get_transition(state * n_symbols + symbol)
                ) is None and state:
                    state = self._links[state]
                    length = self._lengths[state]
            if target:
                state, length = target, length + 1
            else:
                state = length = 0
            match_lengths.append(length)
        return match_lengths


class _SuffixAutomatonBuilder:
    """Online construction of a generalized suffix automaton over any number of sequences."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]

    def add(self, symbols: Iterable[int]) -> list[int]:
        """Add a sequence and return the state of each of its prefixes."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        last, prefix_states = 0, []
        for length, symbol in enumerate(symbols, 1):
            if symbol in transitions[last]:
                last = self._exact_successor(last, symbol)
            else:
                state, last = last, len(links)
                transitions.append({})
                links.append(0)
                lengths.append(length)
                while (
                    state >= 0 and transitions[state].setdefault(symbol, last) == last
                ):
                    state = links[state]
                if state >= 0:
                    links[last] = self._exact_successor(state, symbol)
            prefix_states.append(last)
        return prefix_states

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state for ``state``'s longest sequence plus ``symbol``, cloning if needed."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        target = transitions[state][symbol]
        length = lengths[state] + 1
        if lengths[target] == length:
            return target
        clone = len(links)
        transitions.append(transitions[target].copy())
        links.append(links[target])
        lengths.append(length)
        links[target] = clone
        while state >= 0 and transitions[state].get(symbol) == target:
            transitions[state][symbol] = clone
            state = links[state]
        return clone
