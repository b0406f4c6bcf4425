import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from filmstrata.llm.vocabulary import read_tokenizer, tokenizer_path
from filmstrata.sources.dataset import table_path


@pytest.fixture(scope="session")
def sample_texts(sample):
    """Return the sample corpus texts keyed by document ID."""
    table = pq.read_table(table_path(sample, "documents"))
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def byte_vocabulary():
    return read_tokenizer(tokenizer_path("byte_bpe_50k.json"))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes texts using `tokenizers` and a named tokenizer file."""

    def encode(name, texts):
        tokenizer = Tokenizer.from_file(str(tokenizer_path(name)))
        encodings = tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    return encode
