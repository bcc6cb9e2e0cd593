"""Tokenizer files for the tests, from the folder that TOKENIZER_DIR names."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
