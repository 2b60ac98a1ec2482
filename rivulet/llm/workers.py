"""What the tasks of one Python worker share."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[str, Any] = {}


def kept(name: str, make: Callable[[], Any]) -> Any:
    """The object made under ``name`` by an earlier task of this worker, else a new one in its place.

    Only one is held, so a worker's memory does not grow with the jobs it has served.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]


class Remembered(dict):
    """Results of ``make`` by text, within a bound of bytes.

    When the results fill half of ``most_bytes`` they become the older half, and
    the older half before them is forgotten.  What is asked for again moves to
    the newer half, so frequent texts stay however many rare ones pass by.
    """

    ENTRY_BYTES = 200  # two Python objects and their place in the dictionary

    def __init__(self, make: Callable[[str], bytes | int], most_bytes: int = 384 << 20):
        super().__init__()
        self.make, self.half = make, most_bytes // 2
        self.older: dict = {}
        self.size = 0

    def __missing__(self, text: str) -> Any:
        found = self.older.pop(text, None)
        if found is None:
            found = self.make(text)
        cost = self.ENTRY_BYTES + len(text) + (len(found) if isinstance(found, bytes) else 0)
        if cost > self.half:
            return found
        if self.size + cost > self.half:
            self.older = dict(self)
            self.clear()
            self.size = 0
        self.size += cost
        self[text] = found
        return found
