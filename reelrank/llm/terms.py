"""Single-pass multi-pattern string matching."""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick

WILDCARD = "*"


class TermMatcher:
    """An Aho-Corasick automaton with word boundary checks.

    A term matches only when it is not adjacent to a letter, so ``bet`` matches in ``bet-365`` but not in
    ``alphabet``. A leading or trailing ``*`` disables the boundary check on that side.
    """

    def __init__(self, terms: Sequence[str]):
        entries_by_keyword = defaultdict(list)
        for index, term in enumerate(terms):
            if not term.strip(WILDCARD):
                raise ValueError("A term cannot be empty.")
            entries_by_keyword[term.strip(WILDCARD).lower()].append(
                (index, term.startswith(WILDCARD), term.endswith(WILDCARD))
            )
        self.automaton = ahocorasick.Automaton()
        for keyword, entries in entries_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), entries))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[int]:
        """Yield the term index of each case-insensitive match."""
        if not len(self.automaton):
            return
        text = text.lower()
        for end_index, (length, entries) in self.automaton.iter(text):
            letter_before = end_index >= length and text[end_index - length].isalpha()
            letter_after = text[end_index + 1 : end_index + 2].isalpha()
            for index, leading_wildcard, trailing_wildcard in entries:
                if (leading_wildcard or not letter_before) and (
                    trailing_wildcard or not letter_after
                ):
                    yield index
