"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest.mock import patch

from quarterlight.sources.store import Change, Store


class InjectedFailure(RuntimeError):
    """A failure raised deliberately by a test."""


@contextmanager
def stop_when_writing(is_fatal: Callable[[Change], bool]) -> Iterator[None]:
    """Fail a commit right after a matching change's files are written, before they are published."""
    original_write = Store._write

    def write_then_fail(store: Store, entry: dict | None, change: Change):
        result = original_write(store, entry, change)
        if is_fatal(change):
            raise InjectedFailure(f"stopped after writing {change.name}")
        return result

    with patch.object(Store, "_write", write_then_fail):
        yield


def reopen_store(store: Store) -> Store:
    """Reopen the store to simulate a process restart."""
    return Store(store.spark, store.root)
