"""Fixtures for the corpus operators. TOKENIZER_DIR is the directory containing the rank file."""

import base64

import pytest
import tiktoken

from helpgauge.llm.bpe import Vocabulary
from helpgauge.llm.queries import RANK_FILE


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read(RANK_FILE)


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    lines = map(bytes.split, vocabulary.rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
