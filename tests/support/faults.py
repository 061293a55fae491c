"""Fault injection helpers that simulate an application crash at a chosen commit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from reelrank.sources import pointer
from reelrank.sources.store import Snapshot, Store


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def watching_commits(
    store: Store, watch: Callable[[Snapshot, Callable], None]
) -> Iterator[None]:
    """Intercept each commit, passing ``watch`` the pending snapshot and a callback to commit it."""
    original_write = pointer.write

    def patched_write(spark, folder: str, state: dict) -> None:
        if folder.startswith(store.root):
            watch(
                Snapshot(spark, store.root, **state),
                lambda: original_write(spark, folder, state),
            )
        else:
            original_write(spark, folder, state)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pointer, "write", patched_write)
        yield


@contextmanager
def power_cut(
    store: Store, when: Callable[[Snapshot], bool] = bool, after_commit: bool = False
) -> Iterator[None]:
    """Inject a crash at the first commit matching ``when`` and assert that the block raises.

    The crash occurs just before the commit, or just after it if ``after_commit`` is set.
    """

    def inject_crash(snapshot: Snapshot, commit: Callable) -> None:
        should_crash = when(snapshot)
        if after_commit or not should_crash:
            commit()
        if should_crash:
            raise SimulatedCrash("power cut")

    with watching_commits(store, inject_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="power cut"
        ):
            yield


def writes_version(version: int) -> Callable[[Snapshot], bool]:
    """Return a predicate matching the commit that writes the given store version."""
    return lambda snapshot: snapshot.version == version


def ends_batch(stream: str, batch_id: int) -> Callable[[Snapshot], bool]:
    """Return a predicate matching the commit of the given micro-batch of a stream."""
    return lambda snapshot: snapshot.positions.get(f"stream of {stream}") == batch_id
