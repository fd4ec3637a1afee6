"""Fault injection for interrupting a job at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from wagemill.storage import files


@contextmanager
def stopped_before_writing(table: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between writing and publishing the table, and assert that the block raises it.

    The first `after` writes to the table are allowed to succeed.
    """
    original_touch = files.touch
    write_counter = count()

    def touch_or_fail(spark, path):
        if f"/{table}/_published/" in path and next(write_counter) >= after:
            raise InterruptedError("stopped by the test")
        original_touch(spark, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(files, "touch", touch_or_fail)
        yield
