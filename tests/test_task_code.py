import subprocess
import sys

import pytest
from pyspark import cloudpickle

from basketloom.operators import lattice, sparse_blocks

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = "import pickle, sys; sys.modules['basketloom'] = None; pickle.load(sys.stdin.buffer)"


@pytest.mark.parametrize(
    "function",
    [lattice.best_edges, sparse_blocks.cluster_sums, sparse_blocks.merge_pieces],
)
def test_executor_functions_unpickle_without_package(function):
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        input=cloudpickle.dumps(function),
        check=True,
    )
