import os

import pytest
from tokenizers import Tokenizer

from fungo.llm.tables import load_standard_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_standard_vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture(scope="session")
def large_tables(medium_tables) -> str:
    """Return the path of the smallest dataset whose 20% holdout split has more than a few toxic documents."""
    return os.path.join(os.path.dirname(medium_tables), "sf0.1")
