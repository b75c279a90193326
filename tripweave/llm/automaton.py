"""Regular expressions as one deterministic automaton over bytes.

Supported syntax: literal characters, ``\\`` escapes, ``[...]`` sets with
ranges, groups, ``|``, and the repeats ``?``, ``*``, ``+``, ``{n}``, ``{n,}``
and ``{n,m}``. Expressions are ASCII; matches are the longest ones.
"""

from __future__ import annotations

import re

import numpy as np

_REPEATS = {"?": (0, 1), "*": (0, None), "+": (1, None)}


class Network:
    """States joined by byte sets and by free moves (Thompson's construction)."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def join(self, a: int, b: int, on: frozenset[int] | None = None) -> None:
        if on is None:
            self.free[a].append(b)
        else:
            self.moves[a].append((on, b))

    def closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for b in self.free[todo.pop()]:
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        return frozenset(seen)


class Expression:
    """A parsed expression that can be laid into a network forwards or backwards."""

    def __init__(self, source: str, ignore_case: bool = False):
        self.rest = re.findall(r"\\x[0-9A-Fa-f]{2}|\\.|\{\d+(?:,\d*)?\}|.", source, re.S)
        self.ignore_case = ignore_case
        self.tree = self._choice()
        if self.rest:
            raise ValueError(f"unexpected {self.rest[0]!r} in {source!r}")

    def _choice(self):
        options = [[]]
        while self.rest and self.rest[0] != ")":
            if self.rest[0] == "|":
                self.rest.pop(0)
                options.append([])
            else:
                options[-1].append(self._repeated())
        return ("choice", [("chain", o) for o in options])

    def _repeated(self):
        item = self._item()
        while self.rest and (self.rest[0] in _REPEATS or self.rest[0][0] == "{"):
            mark = self.rest.pop(0)
            least, _, most = mark.strip("{}").partition(",")
            span = _REPEATS.get(mark) or (int(least), int(most) if most else None if "," in mark else int(least))
            item = ("repeat", item, *span)
        return item

    def _item(self):
        mark = self.rest.pop(0)
        if mark == "(":
            inner = self._choice()
            self.rest.pop(0)
            return inner
        if mark != "[":
            return ("bytes", self._cased({self._code(mark)}))
        codes: set[int] = set()
        while (mark := self.rest.pop(0)) != "]":
            first = self._code(mark)
            if self.rest[0] == "-" and self.rest[1] != "]":
                self.rest.pop(0)
                codes |= set(range(first, self._code(self.rest.pop(0)) + 1))
            else:
                codes.add(first)
        return ("bytes", self._cased(codes))

    def _cased(self, codes: set[int]) -> frozenset[int]:
        return frozenset(codes | ({ord(f(chr(c))) for c in codes for f in (str.lower, str.upper)} if self.ignore_case else set()))

    @staticmethod
    def _code(mark: str) -> int:
        return int(mark[2:], 16) if mark.startswith("\\x") else ord(mark[-1])

    def lay(self, net: Network, start: int, backwards: bool = False, tree=None) -> int:
        """Lay the expression from ``start``; returns the state reached at its end."""
        kind, *parts = tree or self.tree
        if kind == "bytes":
            net.join(start, end := net.state(), parts[0])
        elif kind == "chain":
            end = start
            for part in reversed(parts[0]) if backwards else parts[0]:
                end = self.lay(net, end, backwards, part)
        elif kind == "choice":
            ends = []
            for part in parts[0]:
                net.join(start, first := net.state())
                ends.append(self.lay(net, first, backwards, part))
            end = net.state()
            for e in ends:
                net.join(e, end)
        else:
            inner, least, most = parts
            for _ in range(least):
                start = self.lay(net, start, backwards, inner)
            end = net.state()
            net.join(start, end)
            if most is None:
                net.join(start, loop := net.state())
                last = self.lay(net, loop, backwards, inner)
                net.join(last, loop)
                net.join(last, end)
            for _ in range((most or least) - least):
                start = self.lay(net, start, backwards, inner)
                net.join(start, end)
        return end


class Automaton:
    """The minimal deterministic automaton of several expressions at once.

    ``steps[state, byte_class[byte]]`` is the next state and ``found[state]``
    a bit set of the expressions that end there. States that find something
    come last, from ``first_found`` on. With ``anywhere`` a match may start at
    every byte; else only at the first, and state ``dead`` has no way on.
    """

    def __init__(self, expressions: list[Expression], backwards: bool = False, anywhere: bool = False):
        net = Network()
        root = net.state()
        ends = {}
        for k, e in enumerate(expressions):
            net.join(root, first := net.state())
            ends[e.lay(net, first, backwards)] = 1 << k
        self.byte_class, samples = self._classes(net)
        fresh = net.closure([root])
        names, todo, steps = {fresh: 0}, [fresh], []
        for states in todo:
            row = []
            for byte in samples:
                after = net.closure({b for a in states for on, b in net.moves[a] if byte in on})
                after = after | fresh if anywhere else after
                if after not in names:
                    names[after] = len(names)
                    todo.append(after)
                row.append(names[after])
            steps.append(row)
        found = np.array([sum(bit for end, bit in ends.items() if end in s) for s in todo], np.int64)
        self._minimise(np.array(steps, np.int64), found)

    @staticmethod
    def _classes(net: Network) -> tuple[np.ndarray, list[int]]:
        """Bytes that no move tells apart share a class; returns each byte's class and one byte of each."""
        sets = sorted({on for moves in net.moves for on, _ in moves}, key=sorted)
        kinds: dict[tuple, int] = {}
        samples = []
        classes = np.zeros(256, np.uint8)
        for byte in range(256):
            kind = tuple(byte in s for s in sets)
            if kind not in kinds:
                kinds[kind] = len(kinds)
                samples.append(byte)
            classes[byte] = kinds[kind]
        return classes, samples

    def _minimise(self, steps: np.ndarray, found: np.ndarray) -> None:
        """Merge states that no continuation tells apart, by refining groups until none splits."""
        group = np.unique(found, return_inverse=True)[1]
        while True:
            finer = np.unique(np.column_stack([group, group[steps]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == group.max():
                break
            group = finer
        one = np.unique(group, return_index=True)[1]
        order = np.argsort(found[one] > 0, kind="stable")
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        self.steps = rank[group[steps[one[order]]]]
        self.found = found[one[order]]
        self.start = int(rank[group[0]])
        self.first_found = int((self.found == 0).sum())
        stuck = (self.steps == np.arange(len(order))[:, None]).all(axis=1) & (self.found == 0)
        self.dead = int(np.flatnonzero(stuck)[0]) if stuck.any() else -1

    def longest(self, text: bytes, at: int) -> int:
        """End of the longest match that starts at ``at``; -1 if there is none."""
        rows, classes, state, end = self.rows, self.classes, self.start, at if self.found[self.start] else -1
        for k in range(at, len(text)):
            state = rows[state][classes[text[k]]]
            if state >= self.first_found:
                end = k + 1
            elif state == self.dead:
                break
        return end

    def __getattr__(self, name: str):
        # Plain lists are faster than arrays for one byte at a time; made when first needed.
        if name in ("rows", "classes"):
            self.rows, self.classes = self.steps.tolist(), self.byte_class.tolist()
            return self.__dict__[name]
        raise AttributeError(name)
