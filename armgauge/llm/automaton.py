"""Compile regular expressions into a single minimal deterministic finite automaton (DFA) over bytes.

Patterns must be ASCII and may use groups, `(?i:...)`, alternation, character classes and greedy
quantifiers. A negated class or a dot matches one byte. Anchors, lookaround and backreferences are
rejected.
"""

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from re import _parser as syntax

import numpy as np

# This byte never occurs in valid UTF-8 and no pattern matches it, so it can delimit texts.
SENTINEL_BYTE = b"\xff"

_ALL_BYTES = frozenset(range(SENTINEL_BYTE[0]))
_CATEGORIES = {
    syntax.CATEGORY_DIGIT: rb"\d",
    syntax.CATEGORY_NOT_DIGIT: rb"\D",
    syntax.CATEGORY_SPACE: rb"\s",
    syntax.CATEGORY_NOT_SPACE: rb"\S",
    syntax.CATEGORY_WORD: rb"\w",
    syntax.CATEGORY_NOT_WORD: rb"\W",
}
_LANE_BYTES = 512


class _NFA:
    """An NFA built by Thompson's construction, matching patterns forwards or backwards."""

    def __init__(self, backwards: bool):
        self._backwards = backwards
        self.moves: list[tuple[frozenset[int], int] | None] = []
        self.skips: list[list[int]] = []

    def state(self, *predecessors: int) -> int:
        self.moves.append(None)
        self.skips.append([])
        for source in predecessors:
            self.skips[source].append(len(self.moves) - 1)
        return len(self.moves) - 1

    def add(self, sequence, state: int, ignore_case: bool) -> int:
        """Append a parsed pattern after `state` and return its end state."""
        for operator, argument in reversed(sequence) if self._backwards else sequence:
            if operator is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = argument
                group_ignore_case = (
                    ignore_case or add_flags & re.I
                ) and not del_flags & re.I
                state = self.add(subpattern, state, group_ignore_case)
            elif operator is syntax.BRANCH:
                state = self.state(
                    *(self.add(branch, state, ignore_case) for branch in argument[1])
                )
            elif operator is syntax.MAX_REPEAT:
                state = self._repeat(*argument, state, ignore_case)
            else:
                source, state = self.state(state), self.state()
                self.moves[source] = (
                    _build_byte_set(operator, argument, ignore_case),
                    state,
                )
        return state

    def _repeat(
        self, min_count: int, max_count: int, subpattern, state: int, ignore_case: bool
    ) -> int:
        for _ in range(min_count):
            state = self.add(subpattern, state, ignore_case)
        if max_count is syntax.MAXREPEAT:
            loop = self.state(state)
            self.skips[self.add(subpattern, loop, ignore_case)].append(loop)
            return self.state(loop)
        exits = [state]
        for _ in range(max_count - min_count):
            exits.append(self.add(subpattern, exits[-1], ignore_case))
        return self.state(*exits)

    def closure(self, states: Sequence[int]) -> frozenset[int]:
        """Return the epsilon closure of `states`."""
        visited, stack = set(states), list(states)
        while stack:
            unvisited = set(self.skips[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        return frozenset(visited)


def _build_byte_set(operator, argument, ignore_case: bool) -> frozenset[int]:
    if operator is syntax.LITERAL:
        return _build_byte_set(syntax.RANGE, (argument, argument), ignore_case)
    if operator is syntax.RANGE:
        chars = bytes(range(argument[0], argument[1] + 1))
        return _ALL_BYTES.intersection(
            chars + chars.swapcase() if ignore_case else chars
        )
    if operator is syntax.NOT_LITERAL:
        return _ALL_BYTES - _build_byte_set(syntax.LITERAL, argument, ignore_case)
    if operator is syntax.ANY:
        return _ALL_BYTES - {ord("\n")}
    if operator is syntax.CATEGORY:
        return frozenset(b"".join(re.findall(_CATEGORIES[argument], bytes(_ALL_BYTES))))
    if operator is syntax.IN:
        negated = argument[0][0] is syntax.NEGATE
        members = frozenset().union(
            *(_build_byte_set(*item, ignore_case) for item in argument[negated:])
        )
        return _ALL_BYTES - members if negated else members
    raise ValueError(f"an automaton cannot express {str(operator).lower()}")


class Automaton:
    """A table-driven DFA that matches multiple patterns at once. State 0 is the start state.

    `transitions[state, byte_classes[byte]]` is the next state, and `accepts[state, n]` is true if
    the state accepts pattern `n`. Unless `anchored`, a match may begin at any byte.
    """

    def __init__(
        self, patterns: Sequence[str], anchored: bool, backwards: bool = False
    ):
        nfa = _NFA(backwards)
        start = nfa.state()
        parsed = [syntax.parse(pattern.encode("ascii")) for pattern in patterns]
        end_states = [nfa.add(tree, start, tree.state.flags & re.I) for tree in parsed]
        final_states = [nfa.state(end) for end in end_states]
        byte_sets = list({move[0] for move in nfa.moves if move} | {_ALL_BYTES})
        memberships = [
            [byte in byte_set for byte_set in byte_sets] for byte in range(256)
        ]
        classes, representatives = _factorize_rows(np.array(memberships))
        self.byte_classes = bytes(classes.tolist())
        subsets, transitions = _determinize(
            nfa, representatives.tolist(), [] if anchored else [start]
        )
        accepts = np.array(
            [[final in subset for final in final_states] for subset in subsets], bool
        )
        self.transitions, self.accepts = _minimize_dfa(transitions, accepts)

    @cached_property
    def _rows(self) -> list[list[int]]:
        return self.transitions.tolist()

    @cached_property
    def _accepting(self) -> np.ndarray:
        return self.accepts.any(axis=1)

    @cached_property
    def _dead(self) -> set[int]:
        is_sink = (self.transitions.T == np.arange(len(self.transitions))).all(axis=0)
        return set(np.flatnonzero(is_sink & ~self._accepting).tolist())

    def match_ends(self, data: bytes, start: int) -> Iterator[int]:
        """Yield the end offsets of the matches that begin at `start`, in ascending order."""
        state, position = 0, start
        while state not in self._dead:
            if self._accepting[state]:
                yield position
            if position == len(data):
                return
            state = self._rows[state][self.byte_classes[data[position]]]
            position += 1

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the position of each match's last byte, and which patterns match there.

        The data is split into lanes that all advance one byte per vectorized operation. Each lane
        speculatively begins in the start state. If the previous lane ended in a different state,
        the lane is rescanned until the two scans converge, which usually takes a byte or two.
        """
        classes = (data + SENTINEL_BYTE * (-len(data) % _LANE_BYTES)).translate(
            self.byte_classes
        )
        steps = np.frombuffer(classes, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        table = self.transitions.ravel()
        num_classes = self.transitions.shape[1]
        lanes = np.empty(steps.shape, table.dtype)
        current = np.zeros(steps.shape[1], table.dtype)
        for step, column in zip(steps, lanes):
            current = table.take(current * num_classes + step, out=column, mode="clip")
        states = lanes.T.ravel()
        states_view, rows = memoryview(states), self._rows
        for position in (
            np.flatnonzero(current[:-1]) * _LANE_BYTES + _LANE_BYTES
        ).tolist():
            while position < len(classes):
                state = rows[states_view[position - 1]][classes[position]]
                if state == states_view[position]:
                    break
                states_view[position] = state
                position += 1
        positions = np.flatnonzero(self._accepting.take(states[: len(data)]))
        return positions, self.accepts[states[positions]]


def _determinize(
    nfa: _NFA, representatives: list[int], restart_states: list[int]
) -> tuple[list[frozenset[int]], np.ndarray]:
    """Convert the NFA to a DFA by subset construction, using one representative per byte class."""
    subsets = [nfa.closure([0])]
    state_ids = {subsets[0]: 0}
    transitions = []
    for subset in subsets:
        moves = [nfa.moves[state] for state in subset if nfa.moves[state]]
        row = []
        for byte in representatives:
            next_subset = nfa.closure(
                [target for byte_set, target in moves if byte in byte_set]
                + restart_states
            )
            if next_subset not in state_ids:
                state_ids[next_subset] = len(subsets)
                subsets.append(next_subset)
            row.append(state_ids[next_subset])
        transitions.append(row)
    return subsets, np.array(transitions)


def _minimize_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent DFA states using Moore's partition refinement."""
    blocks = np.zeros(len(transitions), int)
    num_blocks = 0
    while True:
        blocks, representatives = _factorize_rows(
            np.column_stack([accepts, blocks, blocks[transitions]])
        )
        if len(representatives) == num_blocks:
            return (
                blocks[transitions[representatives]].astype(np.int32),
                accepts[representatives],
            )
        num_blocks = len(representatives)


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's code, assigned in order of appearance, and the first index of each code."""
    _, first_indices, inverse = np.unique(
        rows, axis=0, return_index=True, return_inverse=True
    )
    return np.argsort(np.argsort(first_indices))[inverse.ravel()], np.sort(
        first_indices
    )
