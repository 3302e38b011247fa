import os

import pytest
from tokenizers import Tokenizer


@pytest.fixture(scope="session")
def encode():
    """Return a reference encoder that tokenizes a text and appends the end-of-text token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
