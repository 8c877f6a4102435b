"""Pre-tokenisation without regular expressions.

Each code point gets a class from a table.  A small automaton reads the classes and tells
before which characters a new piece starts.  Its transition functions compose associatively,
so the states are found by a scan: blocks of characters are advanced side by side, the
blocks' functions are combined by doubling, and every character then looks its state up.
"""

from __future__ import annotations

import unicodedata
from functools import cached_property, lru_cache

import numpy as np

LETTER, NUMBER, OTHER, INNER_SPACE, LAST_BLANK, LAST_SPACE, SHORT_SUFFIX, LONG_SUFFIX = range(8)
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_SPACES, AFTER_BLANK, ONE_MORE, TWO_MORE = range(8)
#: Code points with the Unicode property White_Space.
WHITE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(maxsize=1)
def classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or INNER_SPACE of every code point."""
    kind = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000)
    table[WHITE] = INNER_SPACE
    return table


def symbols(points: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The automaton's input: classes that also tell what follows, plus 8 where a text starts.

    ``first`` marks the first character of each text.
    """
    out = classes()[points]
    n = len(points)
    same = np.zeros(n, bool)  # the next character belongs to the same text
    same[:-1] = ~first[1:]
    space = out == INNER_SPACE
    last = space & same
    last[:-1] &= ~space[1:]
    out[last] = LAST_SPACE
    out[last & (points == 0x20)] = LAST_BLANK
    quote = np.flatnonzero((points == 0x27) & same)
    after = points[quote + 1]
    out[quote[np.isin(after, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    two = quote + 2 < n
    quote, after = quote[two], after[two]
    then = np.where(same[quote + 1], points[quote + 2], 0)
    out[quote[((after == ord("r")) | (after == ord("v"))) & (then == ord("e")) | (after == ord("l")) & (then == ord("l"))]] = LONG_SUFFIX
    return out + np.uint8(8) * first


class Splitter:
    """An automaton over the symbols above.

    ``step(state, symbol)`` gives the next state and whether a piece starts at the symbol.
    """

    def __init__(self, step):
        pairs = [[step(CLOSED if x >= 8 else s, x % 8) for x in range(16)] for s in range(8)]
        self.next = np.array([[p[0] for p in row] for row in pairs], np.uint8)
        self.starts = np.array([[p[1] for p in row] for row in pairs], bool)

    @cached_property
    def functions(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every function from state to state that some text causes; the composition of two; of one and a symbol."""
        seen = {tuple(range(8)): 0}
        todo = list(seen)
        for f in todo:
            for x in range(16):
                g = tuple(int(self.next[s, x]) for s in f)
                if g not in seen:
                    seen[g] = len(seen)
                    todo.append(g)
        then = np.array([[seen[tuple(g[s] for s in f)] for g in todo] for f in todo], np.int32)
        symbol = np.array([[seen[tuple(int(self.next[s, x]) for s in f)] for x in range(16)] for f in todo], np.int32)
        return np.array(todo, np.uint8), then, symbol

    def piece_starts(self, symbol: np.ndarray, width: int = 256) -> np.ndarray:
        """Whether a piece starts at each character."""
        apply, then, push = self.functions
        n = len(symbol)
        if not n:
            return np.zeros(0, bool)
        count = -(-n // width)
        grid = np.zeros(count * width, np.uint8)
        grid[:n] = symbol
        grid = np.ascontiguousarray(grid.reshape(count, width).T)
        inside = np.empty((width, count), np.int32)
        f = np.zeros(count, np.int32)
        for t in range(width):
            inside[t] = f
            f = push.ravel()[f * 16 + grid[t]]
        jump = 1
        while jump < count:  # f becomes the function of all characters up to the block's end
            f[jump:] = then[f[:-jump], f[jump:]]
            jump *= 2
        enter = np.r_[np.uint8(CLOSED), apply[f[:-1], CLOSED]]
        state = apply.ravel()[inside * 8 + enter]
        return self.starts.ravel()[state.astype(np.int32) * 16 + grid].T.ravel()[:n]


def _suffix(state: int, symbol: int) -> tuple[int, bool] | None:
    if state == TWO_MORE:
        return ONE_MORE, False
    if state == ONE_MORE:
        return CLOSED, False
    return None


def _blank_joins_next(state: int, symbol: int) -> tuple[int, bool]:
    """Runs of letters, of numbers and of other characters, each with one blank before it; 's 't 'm 'd 're 've 'll; white space."""
    if (out := _suffix(state, symbol)) is not None:
        return out
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (IN_OTHERS, AFTER_BLANK):
            return IN_OTHERS, False
        return (ONE_MORE if symbol == SHORT_SUFFIX else TWO_MORE), True
    if symbol == LAST_BLANK:
        return AFTER_BLANK, True
    if symbol == LAST_SPACE:
        return CLOSED, True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS, INNER_SPACE: IN_SPACES}[symbol]
    return run, state != run and (state != AFTER_BLANK or symbol == INNER_SPACE)


def _blank_divides(state: int, symbol: int) -> tuple[int, bool]:
    """Runs of letters and of other characters; single numbers; 's 't 'm 'd 're 've 'll; white space stands alone."""
    if (out := _suffix(state, symbol)) is not None:
        return out
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX):
        return (IN_OTHERS, False) if state == IN_OTHERS else ((ONE_MORE if symbol == SHORT_SUFFIX else TWO_MORE), True)
    if symbol in (NUMBER, INNER_SPACE, LAST_BLANK, LAST_SPACE):
        return CLOSED, True
    run = {LETTER: IN_LETTERS, OTHER: IN_OTHERS}[symbol]
    return run, state != run


BLANK_JOINS_NEXT, BLANK_DIVIDES = Splitter(_blank_joins_next), Splitter(_blank_divides)
