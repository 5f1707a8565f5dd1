"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from cardsift.llm.joins import BROADCAST_ROWS_SETTING


@pytest.fixture
def without_broadcasts(configure) -> None:
    """Disable broadcast joins to simulate lookup tables that are too large to broadcast."""
    configure(BROADCAST_ROWS_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Directory of public tokenizer vocabulary files."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabulary files")
    return Path(os.environ["TOKENIZER_DIR"])
