"""Shared data and configuration fixtures for the corpus tests."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from logweir.llm.buckets import TILE_MEMBERS_SETTING
from logweir.llm.components import TASK_LINKS_SETTING
from logweir.llm.workspace import Workspace
from logweir.session import settings
from tests.llm.support import EDGE_CASE_ROWS, make_docs_df, add_conflicting_columns


@pytest.fixture
def odd_documents(spark):
    """Return null, empty, blank, very long and duplicate rows, with extra columns that clash with internal names."""
    return add_conflicting_columns(make_docs_df(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_documents(spark):
    return make_docs_df(spark, [])


@pytest.fixture
def crowded(spark):
    """Simulate a large corpus: disable auto-broadcast and make a few dozen near-duplicates exceed per-task limits."""
    overrides = {
        TILE_MEMBERS_SETTING: 8,
        TASK_LINKS_SETTING: 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def held_files(monkeypatch) -> list[dict[Path, list[str]]]:
    """Snapshot the intermediate files on disk, and their columns, after each Workspace.store call."""
    original_store = Workspace.store
    columns_by_path = {}
    snapshots = []

    def store_spy(workspace, df):
        stored_df = original_store(workspace, df)
        columns_by_path.update(
            {
                Path(urlparse(file).path): stored_df.columns
                for file in stored_df.inputFiles()
            }
        )
        snapshots.append(
            {
                path: columns
                for path, columns in columns_by_path.items()
                if path.exists()
            }
        )
        return stored_df

    monkeypatch.setattr(Workspace, "store", store_spy)
    return snapshots
