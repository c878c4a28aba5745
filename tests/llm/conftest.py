import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from flatlake.llm.tokenizing import DEFAULT_TOKENIZER


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    return str(sample_dir / "sf0.001")


@pytest.fixture(scope="session")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="session")
def ids_of(tokenizer_file):
    """Provide a function that encodes a whole text to token IDs in one tokenizer call."""
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
