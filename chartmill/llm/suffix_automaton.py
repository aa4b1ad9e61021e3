"""A generalised suffix automaton that finds windows of test items in a stream of words."""

from array import array
from bisect import bisect_left
from collections.abc import Hashable, Iterable, Iterator, Sequence, Sized
from itertools import accumulate, chain


class WindowAutomaton:
    """Suffix automaton that accepts every word-level substring of any item and reports windows.

    A window is `width` consecutive words of an item, or the entire item if it is shorter. A state
    represents the substrings with the same end positions, all suffixes of its longest one. Its
    suffix link points to the state of the next shorter suffix. There are at most two states per
    item word.

    The automaton is stored in flat 32-bit integer arrays, about 50 bytes per item word. A state's
    transitions and windows, and a window's items, are contiguous slices located by offset arrays.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[int]]], width: int):
        items = list(items)
        self._ids = [item_id for item_id, _ in items]
        builder = _AutomatonBuilder([words for _, words in items], width)
        self._link = array("i", builder.link)
        self._length = array("i", builder.length)
        self._nearest = array("i", builder.nearest_with_window())

        self._move_cuts = _part_offsets(builder.moves)
        self._move_words = array("i")
        self._targets = array("i")
        for transitions in builder.moves:
            words = sorted(transitions)
            self._move_words.extend(words)
            self._targets.extend(map(transitions.__getitem__, words))

        windows = [builder.windows.get(state, {}) for state in range(len(builder.link))]
        postings = [
            item_indices for by_size in windows for item_indices in by_size.values()
        ]
        self._window_cuts = _part_offsets(windows)
        self._sizes = array("i", chain.from_iterable(windows))
        self._item_cuts = _part_offsets(postings)
        self._items = array("i", chain.from_iterable(postings))

    def windows_in(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, set]]:
        """Yield (end, window size, longest match length, item ids) for each window occurrence."""
        link = self._link
        length = self._length
        nearest = self._nearest
        offsets = self._window_cuts
        state = match_length = 0
        for end, word in enumerate(words, start=1):
            while not (target := self._move(state, word)) and state:
                state = link[state]
                match_length = length[state]
            state = target
            match_length = match_length + 1 if target else 0
            window_state = nearest[state]
            while window_state:
                for window in range(offsets[window_state], offsets[window_state + 1]):
                    if self._sizes[window] <= match_length:
                        yield end, self._sizes[window], match_length, self._items_with(
                            window
                        )
                window_state = nearest[link[window_state]]

    def _move(self, state: int, word: int) -> int:
        """Return the target of the transition from `state` on `word`, or 0 if there is none."""
        end = self._move_cuts[state + 1]
        index = bisect_left(self._move_words, word, self._move_cuts[state], end)
        return (
            self._targets[index]
            if index < end and self._move_words[index] == word
            else 0
        )

    def _items_with(self, window: int) -> set:
        item_indices = self._items[
            self._item_cuts[window] : self._item_cuts[window + 1]
        ]
        return set(map(self._ids.__getitem__, item_indices))


def _part_offsets(parts: Iterable[Sized]) -> array:
    return array("i", accumulate(map(len, parts), initial=0))


class _AutomatonBuilder:
    """Mutable automaton used during construction, with a transition dictionary per state."""

    def __init__(self, items: list[Sequence[int]], width: int):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # state -> window size -> indices of the items that contain that window
        self.windows: dict[int, dict[int, list[int]]] = {}
        for item_index, words in enumerate(items):
            size, state = min(width, len(words)), 0
            for n_read, word in enumerate(words, start=1):
                state = self.moves[state][word]
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                if n_read >= size:
                    item_indices = self.windows.setdefault(state, {}).setdefault(
                        size, []
                    )
                    if item_indices[-1:] != [item_index]:
                        item_indices.append(item_index)

    def nearest_with_window(self) -> list[int]:
        """Return the first state with a window on each state's suffix link path, or 0 if none."""
        nearest = [0] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            nearest[state] = (
                state if state in self.windows else nearest[self.link[state]]
            )
        return nearest

    def _extend(self, last: int, word: int) -> int:
        """Get or create the state for the longest substring of `last` followed by `word`."""
        if word in self.moves[last]:
            return self._exact_target(last, word)
        state = self._add_state({}, 0, self.length[last] + 1)
        suffix = last
        while suffix >= 0 and word not in self.moves[suffix]:
            self.moves[suffix][word] = state
            suffix = self.link[suffix]
        if suffix >= 0:
            self.link[state] = self._exact_target(suffix, word)
        return state

    def _exact_target(self, source: int, word: int) -> int:
        """Return the transition's target, cloning it if it also represents longer substrings."""
        target = self.moves[source][word]
        length = self.length[source] + 1
        if self.length[target] == length:
            return target
        clone = self._add_state(dict(self.moves[target]), self.link[target], length)
        self.link[target] = clone
        while source >= 0 and self.moves[source].get(word) == target:
            self.moves[source][word] = clone
            source = self.link[source]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1
