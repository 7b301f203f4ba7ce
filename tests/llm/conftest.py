import pytest

from tamiz.operators.broadcasts import BROADCAST_SETTING
from tamiz.operators.skew import ROWS_PER_SALT_SETTING


@pytest.fixture
def as_if_huge(configured):
    """Simulate large inputs by disabling broadcasts and lowering the hot-key salting threshold."""
    no_broadcast_conf = {
        BROADCAST_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with configured(no_broadcast_conf | {ROWS_PER_SALT_SETTING: "12"}):
        yield
