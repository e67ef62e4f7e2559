"""Longest common subsequence (LCS) of word lists, using the Allison-Dix bit-parallel algorithm."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence


class SubsequenceMatcher:
    """Computes the LCS length of many word lists against a single ``pattern``."""

    def __init__(self, pattern: Sequence[Hashable]):
        self._length = len(pattern)
        self._places: dict[Hashable, int] = defaultdict(int)
        for position, word in enumerate(pattern):
            self._places[word] |= 1 << position

    def common(self, words: Sequence[Hashable]) -> int:
        """Return the length of the LCS of ``words`` and the pattern."""
        unmatched = full_mask = (1 << self._length) - 1
        for word_mask in filter(None, map(self._places.get, words)):
            matches = unmatched & word_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self._length - unmatched.bit_count()

    def best_span(
        self, words: Sequence[Hashable], width: int, at_least: int
    ) -> tuple[int, range]:
        """Find the window of ``width`` consecutive ``words`` with the longest LCS with the pattern.

        Windows advance by a stride of ``width / 8`` and are widened to cover the skipped positions.
        Returns the LCS length and the span; a length below ``at_least`` may be reported as zero.
        """
        best_length = 0
        best_window = range(0)
        stride = max(width // 8, 1)
        upper_bound = self.common(words)
        for start in (
            range(0, max(len(words) - width, 0) + 1, stride)
            if upper_bound >= at_least
            else ()
        ):
            window = range(start, min(start + width + stride - 1, len(words)))
            if (length := self.common(words[window.start : window.stop])) > best_length:
                best_length, best_window = length, window
            if best_length == upper_bound:
                break
        return best_length, best_window


def contains_phrase(words: list, phrase: list) -> bool:
    """Return whether ``phrase`` is non-empty and occurs contiguously in ``words``."""
    starts = (
        position for position, word in enumerate(words) if phrase and word == phrase[0]
    )
    return any(words[start : start + len(phrase)] == phrase for start in starts)
