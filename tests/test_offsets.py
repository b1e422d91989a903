import pytest

from basketloom.jobs.replay import replay_unread
from basketloom.plans import messages
from basketloom.sources.tables import table_path
from tests.support import at, write_tables


@pytest.fixture(scope="module")
def log_dir(tmp_path_factory):
    committed_offsets = {"low": 5, "mid": 15, "high": 99}
    return write_tables(
        tmp_path_factory.mktemp("log"),
        order_messages=[
            ("orders", 0, offset, None, "{}", None, at(offset))
            for offset in range(10, 20)
        ],
        offset_commits=[
            (group_id, "orders", 0, offset, at(0))
            for group_id, offset in committed_offsets.items()
        ],
    )


@pytest.mark.parametrize(
    ("options", "unread"),
    [
        ({"group_id": "mid"}, 5),
        ({"group_id": "mid", "ignore_stored": True}, 0),
        ({"group_id": "mid", "ignore_stored": True, "reset": "earliest"}, 10),
        ({"group_id": "stranger", "reset": "earliest"}, 10),
        ({}, 0),
        ({"reset": "earliest"}, 10),
        ({"start_offsets": {("orders", 0): 18}}, 2),
        ({"start_offsets": {}}, 0),
    ],
)
def test_replay_resolves_starting_offsets(spark, log_dir, options, unread):
    source_paths = table_path(log_dir, "order_messages"), table_path(
        log_dir, "offset_commits"
    )
    assert replay_unread(spark, *source_paths, **options).count() == unread


def test_replay_rejects_unknown_offset_reset_policy(spark, log_dir):
    with pytest.raises(ValueError, match="middle"):
        replay_unread(spark, table_path(log_dir, "order_messages"), reset="middle")
