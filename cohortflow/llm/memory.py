"""What operators remember inside a Python worker between tasks, and when it is let go."""

from __future__ import annotations

from collections.abc import Callable, Iterable

LONGEST = 24  # letters of a word that is worth remembering
_kept: dict[tuple, object] = {}


def worker_memory(key: tuple, make: Callable[[], object]):
    """What ``make`` builds, kept by this worker from task to task until another key is asked for.

    Workers outlive the stages they serve.  Holding one operator's memory at a time
    keeps a chain of stages as small as its largest one.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


class WordMemory(dict):
    """Results by word within a bound of bytes.

    Only words of at most ``LONGEST`` letters stay, so an entry takes about ``each`` bytes
    and the number of entries bounds the whole.  ``trim`` drops longer words, and everything
    once the bound is passed; callers trim between texts, never while they use a result.
    """

    def __init__(self, max_bytes: int, each: int = 160):
        super().__init__()
        self.most = max_bytes // each

    def trim(self, used: Iterable[str]) -> None:
        """Let go of the long words among ``used``, or of all words when they are too many."""
        if len(self) > self.most:
            self.clear()
            return
        for word in used:
            if len(word) > LONGEST:
                self.pop(word, None)
