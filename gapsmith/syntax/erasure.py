"""Removes every occurrence of each comment's text from a file, one comment at a time.

An earlier deletion may destroy an occurrence of a later comment, or create one by joining the adjacent text.
Running a full-text replace per comment would take time quadratic in the file size. Instead, the text is
scanned once with an automaton built from all its comments (Aho and Corasick, "Efficient string matching",
1975), and the state is cached at every character. After a deletion, the text is rescanned from the gap only
until the state matches the cached one, since all later states are unchanged.
"""

from array import array
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_ROOT = 0


class _AhoCorasickAutomaton:
    """A compact trie with failure links that uses a few bytes per character.

    The nodes added for a comment are numbered consecutively, so only the first needs an entry in
    ``branches``. ``longest`` maps each node to the node of the longest comment that is a suffix of it, if any.
    """

    def __init__(self, comments: Iterable[str]):
        self.onward: list[str | None] = [None]
        self.branches: dict[tuple[int, str], int] = {}
        self.nodes = {
            comment: self._add(comment)
            for comment in sorted(set(comments), key=len, reverse=True)
        }
        self.failure, self.longest = (
            array("i", [_ROOT]) * len(self.onward) for _ in range(2)
        )
        for node in self.nodes.values():
            self.longest[node] = node
        self._link()

    def _add(self, comment: str) -> int:
        node = _ROOT
        for depth, char in enumerate(comment):
            is_next = self.onward[node] == char
            node = (
                node + 1
                if is_next
                else self.branches.setdefault((node, char), len(self.onward))
            )
            if node == len(self.onward):
                self.onward += [*comment[depth + 1 :], None]
                return len(self.onward) - 1
        return node

    def _link(self) -> None:
        """Build the failure links breadth-first, since each one points to a shallower node."""
        next_chars = self.onward
        failure = self.failure
        longest = self.longest
        cursors = [
            [comment, self.branches[_ROOT, comment[0]]] for comment in self.nodes
        ]
        depth = 1
        while cursors:
            if len(cursors[-1][0]) == depth:
                cursors.pop()
                continue
            for cursor in cursors:
                char, parent = cursor[0][depth], cursor[1]
                cursor[1] = node = (
                    parent + 1
                    if next_chars[parent] == char
                    else self.branches[parent, char]
                )
                if failure[parent] or char == "/":
                    failure[node] = self.step(failure[parent], char)
                    longest[node] = longest[node] or longest[failure[node]]
            depth += 1

    def step(self, node: int, char: str) -> int:
        while self.onward[node] != char:
            if (node, char) in self.branches or node == _ROOT:
                return self.branches.get((node, char), _ROOT)
            node = self.failure[node]
        return node + 1


class _ErasureState:
    """Tracks the deleted ranges of a text and the end positions of the current comment matches.

    Each position is indexed only under the longest comment that ends there. ``longer`` maps each comment
    to the comments that have it as a suffix and have positions under them, so lookups skip empty subtrees.
    """

    def __init__(self, text: str, comments: Iterable[str]):
        self.text = text
        self.automaton = _AhoCorasickAutomaton(comments)
        self.alive = bytearray(b"\x01") * len(text)
        self.states = array("i", [_ROOT]) * (len(text) + 1)
        # Linked-list pointers across deleted ranges. Position -1 precedes the text and uses the extra state slot.
        self.before: dict[int, int] = {}
        self.after: dict[int, int] = {}
        self.places: dict[int, list[int]] = defaultdict(list)
        self.longer: dict[int, set[int]] = defaultdict(set)
        position = 0
        while (position := text.find("/", position)) >= 0:
            position = self._read_from(position) + 1

    def _file(self, position: int) -> None:
        longest = self.automaton.longest
        failure = self.automaton.failure
        node = longest[self.states[position]]
        self.places[node].append(position)
        while node and node not in self.longer[suffix_node := longest[failure[node]]]:
            self.longer[suffix_node].add(node)
            node = suffix_node

    def _read_from(self, pos: int) -> int:
        """Update the cached states starting at ``pos`` and return the first position whose state is unchanged."""
        text = self.text
        states = self.states
        next_positions = self.after
        automaton = self.automaton
        next_chars = automaton.onward
        longest = automaton.longest
        state = states[self.before.get(pos, pos - 1)]
        while pos < len(text):
            char = text[pos]
            state = (
                state + 1 if next_chars[state] == char else automaton.step(state, char)
            )
            if state == states[pos]:
                break
            states[pos] = state
            if longest[state]:
                self._file(pos)
            pos = next_positions.get(pos, pos + 1)
        return pos

    def _take_places(self, comment: str) -> list[int]:
        longest = self.automaton.longest
        match_ends = set()
        nodes = [self.automaton.nodes[comment]]
        for node in nodes:
            nodes += self.longer.pop(node, ())
            match_ends.update(
                i
                for i in self.places.pop(node, ())
                if self.alive[i] and longest[self.states[i]] == node
            )
        return sorted(match_ends)

    def _moved(self, position: int, distance: int) -> int:
        """Return the position ``distance`` characters away, skipping deleted characters."""
        if (
            self.alive.find(
                0, *sorted((position, position + distance + (distance > 0)))
            )
            < 0
        ):
            return position + distance
        neighbours, direction = (self.after, 1) if distance > 0 else (self.before, -1)
        for _ in range(abs(distance)):
            position = neighbours.get(position, position + direction)
        return position

    def delete(self, comment: str) -> None:
        match_ends = self._take_places(comment)
        rescan_starts = []
        min_next_end = 0
        scanned_to = 0
        for last in match_ends:
            if last >= min_next_end:
                first = self._moved(last, 1 - len(comment))
                min_next_end = self._moved(last, len(comment))
                left = self.before.get(first, first - 1)
                right = self.after.get(last, last + 1)
                self._clear(first, last, len(comment))
                self.after[left], self.before[right] = right, left
                rescan_starts.append(right)
        for position in rescan_starts:
            if scanned_to <= position < len(self.text) and self.alive[position]:
                scanned_to = self._read_from(position)
        for position in match_ends:
            if self.alive[position]:
                self._file(position)

    def _clear(self, first: int, last: int, count: int) -> None:
        if last - first + 1 == count:
            self.alive[first : last + 1] = bytes(count)
            return
        for _ in range(count):
            self.alive[first], first = 0, self.after.get(first, first + 1)


def erase(text: str, comments: Sequence[str]) -> str:
    """Apply the equivalent of ``text.replace(comment, "")`` for each comment in order. Each must start with a slash."""
    state = _ErasureState(text, comments)
    for comment in comments:
        state.delete(comment)
    return "".join(compress(text, state.alive))


def erased(text: Column, comments: Column) -> Column:
    """Apply ``erase`` to columns using an Arrow UDF. Null text stays null."""

    @arrow_udf("string")
    def erase_comments(texts: pa.Array, comment_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), comment_lists.to_pylist())
        return pa.array(
            [
                erase(source, patterns) if patterns else source
                for source, patterns in rows
            ],
            pa.string(),
        )

    return erase_comments(text, comments)
