"""Per-word codes, computed once for each spelling."""

from __future__ import annotations

from collections.abc import Callable


class WordCodes(dict):
    """A dict from words to codes that fills itself; it starts anew at ``size`` words, so its memory is bounded."""

    def __init__(self, code: Callable[[str], int], size: int = 1 << 19):
        super().__init__()
        self.code, self.size = code, size

    def __missing__(self, word: str) -> int:
        if len(self) >= self.size:
            self.clear()
        made = self[word] = self.code(word)
        return made
