"""Fault injection to simulate a job crashing at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ledeline.sources.files import SharedPath


@contextmanager
def crash_at_commit(number: int = 1, committed: bool = False) -> Iterator[None]:
    """Inject and expect a crash before the ``number``-th table commit (after, if ``committed``)."""
    original_publish = SharedPath.publish_text
    calls = []

    def publish_or_crash(path: SharedPath, text: str) -> None:
        calls.append(path)
        should_crash = len(calls) == number
        if committed or not should_crash:
            original_publish(path, text)
        if should_crash:
            raise OSError("crash staged by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="crash staged"
    ):
        patch.setattr(SharedPath, "publish_text", publish_or_crash)
        yield
