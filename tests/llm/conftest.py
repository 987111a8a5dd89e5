import pytest

from patronage.llm.piece_model import PieceModel
from patronage.llm.shards import SHARD_BYTES
from tests.llm.made_up_corpus import EDGE_CASE_ROWS, documents, with_conflicting_columns


@pytest.fixture(scope="session")
def piece_model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def small_shards(configure):
    configure(SHARD_BYTES.key, 30_000)
