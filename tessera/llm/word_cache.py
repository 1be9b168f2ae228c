"""A bounded memo of what is worked out once for each distinct word."""

from __future__ import annotations

from collections.abc import Callable


class WordCache(dict):
    """``cache[word]`` is ``make(word)``; ``most`` words are held at most.

    When half as many are new, the others are forgotten, save those asked for since.
    """

    def __init__(self, make: Callable, most: int = 1 << 19):
        super().__init__()
        self.make, self.most, self.older = make, most, {}

    def __missing__(self, word):
        if len(self) >= self.most // 2:
            self.older = dict(self)
            self.clear()
        value = self[word] = self.older[word] if word in self.older else self.make(word)
        return value
