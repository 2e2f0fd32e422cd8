"""A bounded memory of computed values that keeps what is still in use."""

from __future__ import annotations

from collections.abc import Callable, Iterable


class Recent(dict):
    """Values by key. When ``size`` of them are held, they become the older half, of which only those asked for again are kept."""

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def ensure(self, keys: set[str], compute: Callable[[list[str]], Iterable]) -> None:
        """Hold the values of all ``keys``; ``compute`` gives those of new ones, in their order."""
        if len(self) > self.size:
            self.older = dict(self)
            self.clear()
        missing = keys.difference(self)
        # a set's own intersection would go through all that is held
        known = {k: self.older[k] for k in missing if k in self.older}
        self.update(known)
        if new := list(missing.difference(known)):
            self.update(zip(new, compute(new)))
