import pytest

from ridelens.joins import BROADCAST_LIMIT_SETTING
from ridelens.llm import queries
from ridelens.llm.lattice import PieceModel
from ridelens.llm.token_tree import Vocabulary


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load(queries.get_tokenizer_path(queries.PIECE_MODEL_FILE))


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(queries.get_tokenizer_path(queries.RANK_FILE))


@pytest.fixture
def no_broadcasts(setting):
    setting(BROADCAST_LIMIT_SETTING, "0")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
