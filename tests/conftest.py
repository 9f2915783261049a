import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


@pytest.fixture(scope="session")
def spark():
    from trigrove.session import build_session, ship_package

    session = build_session(
        "trigrove-tests",
        master="local[4]",
        spark__ui__enabled="false",
        spark__ui__showConsoleProgress="false",
        spark__sql__shuffle__partitions="4",
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trigrove-test-ckpt-"))
    ship_package(session)
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """The folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def lines_df(spark, texts, shard="s1"):
    """Corpus lines (shard, line_no, line) from a list of line texts."""
    rows = [(shard, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "shard string, line_no bigint, line string")


# The golden corpus: merging years, a trailing space, a tie, a pair in both
# positions, a repeated word and non-ASCII text.
GOLDEN = [
    "danny went home\t1990\t3\t2\t1",
    "danny went home\t1991\t2\t2\t2",
    "danny went out \t1990\t2\t1\t1",
    "danny went away\t1990\t2\t1\t1",
    "she went home\t1990\t4\t3\t1",
    "went home early\t1992\t1\t1\t1",
    "ha ha ha\t1990\t2\t1\t1",
    "él comió pan\t1990\t7\t5\t3",
]
