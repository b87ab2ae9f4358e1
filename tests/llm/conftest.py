import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from foldwise.llm.vocabulary import DEFAULT_FILE


@pytest.fixture(scope="session")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))
