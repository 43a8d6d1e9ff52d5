import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_folder():
    """The tokenizer model directory. Dependent tests are skipped if `TOKENIZER_DIR` is not set."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
