"""Tests for path resolution, shared scratch storage and deletion safeguards."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from rowpress.storage import (
    ManagedFolder,
    resolve_location,
    create_scratch_folder,
    get_shared_root,
)


@pytest.mark.parametrize("prefix", ["", "file:", "file://"])
def test_local_path_and_file_uris_resolve_to_same_location(spark, tmp_path, prefix):
    location = resolve_location(spark, f"{prefix}{tmp_path}/a 100%25 b/")
    assert (location.path, location.uri) == (
        f"{tmp_path}/a 100%25 b",
        f"file://{tmp_path}/a 100%25 b",
    )


def test_scratch_tables_use_session_checkpoint_dir(spark):
    with create_scratch_folder(spark) as scratch_folder:
        assert Path(scratch_folder.location.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
        assert scratch_folder.table(spark.range(3)).count() == 3
    assert not scratch_folder.location.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_managed_folder_refuses_to_delete_external_files(spark, tmp_path):
    (tmp_path / "theirs").touch()
    with ManagedFolder(
        resolve_location(spark, tmp_path), "mine"
    ) as managed_folder, pytest.raises(ValueError):
        managed_folder.remove_file("../theirs")
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]
