"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from sensorweave.sources.folders import Folder


@contextmanager
def stop_before_mark(ending: str) -> Iterator[None]:
    """Inject a failure just before writing a marker whose path contains ``ending``, and assert that the job raises."""
    original_mark = Folder.mark

    def failing_mark(folder: Folder, name: str) -> None:
        if ending in f"{folder.path}/{name}":
            raise OSError("stopped by the test")
        original_mark(folder, name)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "mark", failing_mark)
        yield
