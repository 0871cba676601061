"""One deterministic automaton for many search patterns.

Patterns are read into a shared nondeterministic automaton over bytes, turned
into a deterministic one by subset construction and minimised. What is left is
a transition array: one lookup for each byte of text tells which patterns have
a match ending there. Supported are literals, classes, groups, alternatives and
repeats over ASCII; anything else raises ValueError when it is compiled.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from re import _constants as op
from re import _parser as parser

import numpy as np

LANES = 4096


class _Graph:
    """Nondeterministic automaton: moves on byte sets and moves on nothing."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, fold: bool) -> int:
        """Append a parsed pattern behind `start`; returns its last state."""
        for kind, value in items:
            if kind is op.LITERAL or kind is op.IN:
                after = self.state()
                self.moves[start].append((_accepted(kind, value, fold), after))
                start = after
            elif kind is op.SUBPATTERN:
                _, on, off, inner = value
                start = self.add(inner, start, (fold or bool(on & re.IGNORECASE)) and not off & re.IGNORECASE)
            elif kind is op.BRANCH:
                after = self.state()
                for choice in value[1]:
                    self.free[self.add(choice, start, fold)].append(after)
                start = after
            elif kind is op.MAX_REPEAT:
                least, most, inner = value
                for _ in range(least):
                    start = self.add(inner, start, fold)
                if most is op.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    self.free[self.add(inner, loop, fold)].append(loop)
                    start = loop
                else:
                    after = self.state()
                    for _ in range(most - least):
                        self.free[start].append(after)
                        start = self.add(inner, start, fold)
                    self.free[start].append(after)
                    start = after
            else:
                raise ValueError(f"pattern element {kind} is not supported")
        return start

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for after in self.free[todo.pop()]:
                if after not in seen:
                    seen.add(after)
                    todo.append(after)
        return frozenset(seen)


def _accepted(kind, value, fold: bool) -> frozenset[int]:
    found: set[int] = set()
    for part, what in [(kind, value)] if kind is op.LITERAL else value:
        if part is op.LITERAL:
            found.add(what)
        elif part is op.RANGE:
            found.update(range(what[0], what[1] + 1))
        else:
            raise ValueError(f"class element {part} is not supported")
    if any(b > 127 for b in found):
        raise ValueError("only ASCII patterns are supported")
    if fold:
        found |= {ord(c) for b in found for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


class Automaton:
    """Finds where matches of the patterns end in texts.

    `steps[state * symbols + symbol]` is the next state times `symbols`; `hits`
    has a bit for each pattern that has a match ending in a state. The last
    symbol stands for a text boundary and leads back to the first state.
    """

    def __init__(self, patterns: Sequence[str]):
        graph = _Graph()
        root = graph.state()
        finals = {}
        for i, pattern in enumerate(patterns):
            begin = graph.state()
            graph.free[root].append(begin)
            finals[graph.add(parser.parse(pattern), begin, False)] = 1 << i
        sets = {s for moves in graph.moves for s, _ in moves}
        kinds: dict[tuple[bool, ...], int] = {}
        ordered = sorted(sets, key=sorted)
        self.symbol = np.array(
            [kinds.setdefault(tuple(b in s for s in ordered), len(kinds)) for b in range(256)], dtype=np.uint8
        )
        sample = [int(np.argmax(self.symbol == k)) for k in range(len(kinds))]

        # Where each state leads by symbol, moves on nothing included.
        onward = [
            [graph.closure({to for accepted, to in moves if byte in accepted}) if moves else frozenset() for byte in sample]
            for moves in graph.moves
        ]
        first = graph.closure({root})
        numbers, queue, table = {first: 0}, [first], []
        for states in queue:
            row = []
            moving = [onward[s] for s in states if graph.moves[s]]
            for symbol in range(len(sample)):
                after = first.union(*[to[symbol] for to in moving])
                if after not in numbers:
                    numbers[after] = len(numbers)
                    queue.append(after)
                row.append(numbers[after])
            table.append(row)
        hits = np.array([sum({finals[s] for s in states if s in finals}) for states in queue], dtype=np.uint32)
        self._minimise(np.array(table), hits)

    def _minimise(self, table: np.ndarray, hits: np.ndarray) -> None:
        """Merge states that no further text can tell apart."""
        _, group = np.unique(hits, return_inverse=True)
        while True:
            classes: dict[bytes, int] = {}
            rows = np.column_stack((group, group[table])).astype(np.int32)
            finer = np.array([classes.setdefault(row.tobytes(), len(classes)) for row in rows])
            if finer.max() == group.max():
                break
            group = finer
        _, member = np.unique(group, return_index=True)
        reduced = np.column_stack((group[table[member]], np.full(len(member), group[0])))
        self.symbols = reduced.shape[1]
        self.steps = (reduced * self.symbols).astype(np.int32).ravel()
        self.hits = hits[member]
        self.start = int(group[0]) * self.symbols

    def ends(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where matches end, in order, and the bits of the patterns that do.

        Places count the bytes of all texts in a row, with one more between two texts, so
        neighbouring places always lie in the same text.

        The bytes are read once, in lanes that advance together. A lane starts
        as if a text began there; where the lane before it ends in another
        state, its first bytes are read again until both readings agree.
        """
        tape = np.insert(self.symbol[data], bounds[1:], self.symbols - 1)
        width = -(-len(tape) // LANES) or 1
        tape = np.concatenate((tape, np.full(width * LANES - len(tape), self.symbols - 1, np.uint8)))
        rows = np.ascontiguousarray(tape.reshape(LANES, width).T)
        trail = np.empty((width, LANES), dtype=np.int32)
        state = np.full(LANES, self.start, dtype=np.int32)
        for i in range(width):
            state = self.steps[state + rows[i]]
            trail[i] = state
        wrong = np.flatnonzero(trail[-1][:-1] != self.start) + 1
        while len(wrong):
            state, lanes, ended = trail[-1][wrong - 1], wrong, []
            for i in range(width):
                state = self.steps[state + rows[i][lanes]]
                differs = trail[i][lanes] != state
                lanes, state = lanes[differs], state[differs]
                if not len(lanes):
                    break
                trail[i][lanes] = state
            else:
                ended = lanes
            wrong = np.array([lane + 1 for lane in ended if lane + 1 < LANES], dtype=np.int64)
        bits = self.hits[trail // self.symbols]
        at, lane = np.nonzero(bits)
        places, found = lane * width + at, bits[at, lane]
        order = np.argsort(places)
        return places[order], found[order]
