"""Fault injection that fails a job after it writes its output files but before it commits them."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from patronage.sources.folders import HadoopFolder


@contextmanager
def stopped_before_commit(table: str, version: int = 1) -> Iterator[None]:
    """Inject and expect a failure when a stored table commits ``version`` or an export next runs."""
    original_create_text = HadoopFolder.create_text

    def create_text_or_fail(folder: HadoopFolder, name: str, text: str) -> None:
        is_target_commit = (
            folder.uri().endswith(f"/{table}/_commits")
            and name == f"v{version:08d}.json"
        )
        if is_target_commit or f"/_exports/{table}/" in folder.uri():
            raise InterruptedError("stopped on purpose")
        original_create_text(folder, name, text)

    with patch.object(HadoopFolder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
