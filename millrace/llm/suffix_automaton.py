"""A generalised suffix automaton over sequences of word ids (Blumer et al., 1987), stored in flat arrays.

The automaton accepts every substring of every item. A single pass over a text finds the longest item
substring that ends at each word. An item's *windows* are its substrings of selected lengths (n-grams), and
matching one is a hit. Each state lists the windows that are suffixes of its substrings, longest first.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain
from typing import NamedTuple

_NONE = -1


class SuffixAutomaton(NamedTuple):
    """An array-backed automaton of about 60 bytes per indexed word. It can be broadcast as a plain tuple."""

    # Per state: length of its longest substring, suffix link, first arc and longest window.
    longest: array
    link: array
    first_arc: array
    first_window: array
    # Per arc, sorted by state and then by word.
    arc_word: array
    arc_target: array
    # Per window, shortest first: length, next shorter suffix window, and offset of its items in `owners`.
    window_length: array
    shorter_window: array
    first_owner: array
    owners: array

    def match(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and the length of the longest item substring ending at each word."""
        longest, link, first_arc, _, arc_word, arc_target = self[:6]
        state = length = 0
        for word in words:
            while True:
                end = first_arc[state + 1]
                arc = bisect_left(arc_word, word, first_arc[state], end)
                if arc < end and arc_word[arc] == word:
                    state, length = arc_target[arc], length + 1
                    break
                if not state:
                    break
                state = link[state]
                length = longest[state]
            yield state, length

    def hits(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield (exclusive end offset, longest window, match length) at each position where a window ends."""
        first_window = self.first_window
        window_length = self.window_length
        for end, (state, length) in enumerate(self.match(words), 1):
            window = first_window[state]
            while window != _NONE and window_length[window] > length:
                window = self.shorter_window[window]
            if window != _NONE:
                yield end, window, length

    def owners_of(self, windows: Iterable[int]) -> set[int]:
        """Return the items that contain any of these windows, or a shorter window that is a suffix of one."""
        seen, items = set(), set()
        for window in windows:
            while window != _NONE and window not in seen:
                seen.add(window)
                items.update(
                    self.owners[self.first_owner[window] : self.first_owner[window + 1]]
                )
                window = self.shorter_window[window]
        return items


class _AutomatonBuilder:
    """Builds the automaton incrementally, one word at a time. State 0 represents the empty sequence."""

    def __init__(self) -> None:
        self.longest = array("i", [0])
        self.link = array("i", [_NONE])
        self.arcs = [{}]

    def _new_state(self, max_length: int, link: int, arcs: dict[int, int]) -> int:
        self.longest.append(max_length)
        self.link.append(link)
        self.arcs.append(arcs)
        return len(self.arcs) - 1

    def _exactly_after(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning one if needed."""
        target = self.arcs[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.longest[state] + 1, self.link[target], dict(self.arcs[target])
        )
        self.link[target] = clone
        while state != _NONE and self.arcs[state].get(word) == target:
            self.arcs[state][word] = clone
            state = self.link[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        if word in self.arcs[state]:
            return self._exactly_after(state, word)
        new_state = self._new_state(self.longest[state] + 1, 0, {})
        while state != _NONE and word not in self.arcs[state]:
            self.arcs[state][word] = new_state
            state = self.link[state]
        if state != _NONE:
            self.link[new_state] = self._exactly_after(state, word)
        return new_state


def build_automaton(
    items: Sequence[Sequence[int]], widths: Sequence[Iterable[int]]
) -> SuffixAutomaton:
    """Build a suffix automaton over `items`, where `widths[i]` lists the window lengths for item i."""
    builder = _AutomatonBuilder()
    for item in items:
        state = 0
        for word in item:
            state = builder.extend(state, word)
    longest = builder.longest
    link = builder.link
    arcs = builder.arcs

    owners = defaultdict(list)
    for item_id, width in (
        (item_id, width)
        for item_id, item_widths in enumerate(widths)
        for width in item_widths
    ):
        state = 0
        for end, word in enumerate(items[item_id], 1):
            state = arcs[state][word]
            while longest[link[state]] >= width:
                state = link[state]
            if end >= width and owners[width, state][-1:] != [item_id]:
                owners[width, state].append(item_id)

    windows = sorted(owners)
    windows_by_state = defaultdict(list)
    for window, (_, state) in enumerate(windows):
        windows_by_state[state].append(window)
    first_window = array("i", [_NONE]) * len(arcs)
    shorter_window = array("i", [_NONE]) * len(windows)
    for state in sorted(range(1, len(arcs)), key=longest.__getitem__):
        first_window[state] = first_window[link[state]]
        for window in windows_by_state.get(state, ()):
            shorter_window[window], first_window[state] = first_window[state], window

    return SuffixAutomaton(
        longest=longest,
        link=link,
        first_arc=array("i", accumulate(map(len, arcs), initial=0)),
        first_window=first_window,
        arc_word=array("i", chain.from_iterable(map(sorted, arcs))),
        arc_target=array(
            "i", (outgoing[word] for outgoing in arcs for word in sorted(outgoing))
        ),
        window_length=array("i", (width for width, _ in windows)),
        shorter_window=shorter_window,
        first_owner=array(
            "i", accumulate((len(owners[window]) for window in windows), initial=0)
        ),
        owners=array("i", chain.from_iterable(owners[window] for window in windows)),
    )
