"""Fault injection for simulating a job crash at a chosen step."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest


class InjectedFailure(Exception):
    """Raised by a test to simulate a crash."""


@contextmanager
def crash_at(
    owner: object, function: str, when: Callable[..., bool] = lambda *_: True
) -> Iterator[None]:
    """Fail the first ``owner.function`` call whose positional args satisfy ``when`` and expect the block to raise."""
    original = getattr(owner, function)

    def inject_failure(*args: object, **kwargs: object) -> object:
        if when(*args):
            raise InjectedFailure(f"crash in {function}")
        return original(*args, **kwargs)

    # Streaming queries wrap micro-batch errors in their own exception type, so match on the message only.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=f"crash in {function}"
    ):
        patch.setattr(owner, function, inject_failure)
        yield
