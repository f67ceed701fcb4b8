import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from loomstat.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    yield build_session("local[8]", shuffle_partitions=8, checkpoint_dir=str(tmp_path_factory.mktemp("shared")))


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


def files_df(spark, docs):
    """A small corpus: ``docs`` is a list of (file_id, shard, path, text)."""
    return spark.createDataFrame(docs, "file_id bigint, shard string, path string, text string")
