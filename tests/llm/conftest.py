import pytest

from tests.llm.corpora import LARGE_CORPUS_CONF
from tests.support import session_settings


@pytest.fixture(params=["usual", "as_if_huge"])
def either_route(request, spark):
    """Run a test once with default settings, and once with many shards, small blocks, salted joins and no broadcasts."""
    with session_settings(
        spark, LARGE_CORPUS_CONF if request.param == "as_if_huge" else {}
    ):
        yield
