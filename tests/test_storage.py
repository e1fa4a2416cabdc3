import re
import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from doublebill.sources import paths
from doublebill.sources.scratch import materialize, create_scratch_folder, scratch_scope
from tests.helpers import rows


def list_data_files(folder):
    return set(folder.rglob("*.parquet"))


def get_buckets(files):
    return {re.search(r"_bucket=\d+", str(file))[0] for file in files}


def test_count_sequential_paths_uses_logarithmic_lookups(spark, tmp_path):
    lookups = []

    def get_path(index):
        lookups.append(index)
        return f"{tmp_path}/{index}"

    for n in (0, 1, 2, 3, 4, 7, 8, 9, 3000):
        for index in range(n):
            (tmp_path / str(index)).touch()
        lookups.clear()
        assert paths.count_sequential_paths(spark, get_path) == n
        assert len(lookups) <= 2 * n.bit_length() + 1


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
