"""Where jobs may keep their work files."""

from types import SimpleNamespace

import pytest

from tarmac.session import work_dir


def test_cluster_needs_a_shared_work_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(session)
