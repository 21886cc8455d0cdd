import os
from pathlib import Path

import pytest

from tests.conftest import get_sample_folder


@pytest.fixture(scope="session")
def small_corpus() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    """Return the path to a corpus with enough labelled documents to measure classifier accuracy."""
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.exit(
            "Set TOKENIZER_DIR to the folder that holds the tokenizer files.",
            returncode=4,
        )
    return Path(os.environ["TOKENIZER_DIR"])
