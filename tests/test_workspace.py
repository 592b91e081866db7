"""Where jobs keep their work files."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from hirelake.sources.workspace import new_work_dir, shared_root


def test_work_folders_are_new_and_below_the_shared_one(spark):
    folders = {new_work_dir(spark, "x") for _ in range(3)}
    assert len(folders) == 3 and all(f.startswith(shared_root(spark)) for f in folders)


def test_a_cluster_needs_a_shared_folder():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)
