"""Finding lexicon terms in running text, misspelled ones included.

Terms stand in a trie.  A Levenshtein automaton for the word being read moves over
that trie: it keeps every place that the letters so far can lead to with the edits a
term allows (a letter missing, added, wrong, or two swapped).  Sets of places are
numbered as they turn up, so reading a letter is a table lookup, and most words end
in no place after a few letters.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Term:
    """``text`` as a whole word, or with any ending if it is a ``stem``; ``doubtful`` if harmless texts use it too."""

    text: str
    stem: bool = False
    doubtful: bool = False

    @property
    def edits(self) -> int:
        """Short and doubtful terms must match exactly; their neighbours are too often other words."""
        return int(len(self.text) >= 5 and not self.doubtful)


#: The place that stays once a misspelled stem has been read, whatever follows.
_PASSED = (-1, 1, "")


class LexiconAutomaton:
    """Tells for a word whether it is a term (0), a misspelled term (1), begins with a misspelled stem (2) or none of these (None)."""

    def __init__(self, terms: list[Term]):
        self._children: list[dict[str, int]] = [{}]
        self._room = [0]  # edits that some term below a node allows
        self._words: dict[int, Term] = {}
        self._stems: dict[int, int] = {}  # the edits that each allows
        for term in terms:
            node = 0
            self._room[0] = max(self._room[0], term.edits)
            for letter in term.text:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._room.append(0)
                node = self._children[node][letter]
                self._room[node] = max(self._room[node], term.edits)
            if term.stem:
                self._stems[node] = term.edits
            else:
                self._words[node] = term
        start = self._closed({(0, 0, "")})
        self._states = [frozenset(), start]
        self._ends = [False, False]  # whether an exact stem has been read
        self._numbers = {frozenset(): 0, start: 1}
        self._steps: list[dict[str, int]] = [{}, {}]

    def _closed(self, places: set[tuple[int, int, str]]) -> frozenset:
        """``places`` and those reached by leaving out letters of a term; a place is (node, edits, letter still due from a swap)."""
        todo, seen = list(places), set(places)
        while todo:
            node, edits, due = todo.pop()
            if not due and node >= 0:
                for child in self._children[node].values():
                    place = (child, edits + 1, "")
                    if edits < self._room[child] and place not in seen:
                        seen.add(place)
                        todo.append(place)
        return frozenset(seen)

    def _step(self, state: int, letter: str) -> int:
        places = set()
        for node, edits, due in self._states[state]:
            if node < 0:
                places.add(_PASSED)
                continue
            if due:
                if letter == due:
                    places.add((node, edits, ""))
                    if self._stems.get(node):
                        places.add(_PASSED)
                continue
            children = self._children[node]
            if letter in children:
                places.add((children[letter], edits, ""))
                if edits and self._stems.get(children[letter]):
                    places.add(_PASSED)
            if edits < self._room[node]:
                places.add((node, edits + 1, ""))
            for first, child in children.items():
                if edits < self._room[child]:
                    places.add((child, edits + 1, ""))
                    if letter in self._children[child]:
                        places.add((self._children[child][letter], edits + 1, first))
        reached = self._closed(places)
        if reached not in self._numbers:
            self._numbers[reached] = len(self._states)
            self._states.append(reached)
            self._steps.append({})
            self._ends.append(any(n in self._stems and not e and not d for n, e, d in reached))
        number = self._steps[state][letter] = self._numbers[reached]
        return number

    def match(self, word: str) -> int | None:
        state, steps = 1, self._steps
        for letter in word:
            following = steps[state].get(letter)
            state = self._step(state, letter) if following is None else following
            if not state:
                return None
            if self._ends[state]:
                return 0
        places = self._states[state]
        whole = min((e for n, e, d in places if not d and n in self._words and e <= self._words[n].edits), default=None)
        if whole is None and any(n < 0 or (self._stems.get(n) and not d) for n, _, d in places):
            return 2
        return whole
