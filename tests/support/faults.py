"""Fault injection helpers that fail a job at a given step or corrupt files it must not read."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.support.results import list_data_files


@contextmanager
def stop_at(owner, name: str, *, after: bool = False) -> Iterator[None]:
    """Patch a function to raise and assert that the block fails with that error. With ``after``, run it first."""
    original = getattr(owner, name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("planned stop")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned stop"
    ):
        patch.setattr(owner, name, inject_failure)
        yield


def corrupt_data_files(directory: Path) -> None:
    """Overwrite a directory's data files with placeholder text so that reading them fails."""
    files = list_data_files(directory)
    assert files
    for file in files:
        file.write_text("no longer Parquet")
