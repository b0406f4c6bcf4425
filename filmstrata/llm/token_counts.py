"""Compute exact token counts without materializing the tokens.

Most pre-tokens in real text encode to a single token. Vocabulary membership does not guarantee
this, since BPE merges may apply in a different order, so each vocabulary string is encoded once
before the job starts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from filmstrata.llm.documents import empty_if_null
from filmstrata.llm.pre_tokens import TOKEN_ID_DTYPE, map_in_slices
from filmstrata.llm.vocabulary import Vocabulary


def find_single_token_strings(vocabulary: Vocabulary) -> pa.Array:
    """Return the vocabulary strings that encode to exactly one token on their own."""
    strings = pc.unique(vocabulary.spellings)
    return strings.filter(_count_bpe_tokens(strings, vocabulary) == 1)


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Count the tokens in the full text, without adding BOS or EOS. Null or empty text gives 0."""
    single_token_strings = find_single_token_strings(vocabulary)

    def count_tokens(texts: pa.Array) -> pa.Array:
        pre_tokens = vocabulary.pre_tokens(texts)
        is_single_token = pc.is_in(pre_tokens.distinct, single_token_strings).to_numpy(
            zero_copy_only=False
        )
        counts = np.ones(len(is_single_token), np.int64)
        counts[~is_single_token] = _count_bpe_tokens(
            pre_tokens.distinct.filter(~is_single_token), vocabulary
        )
        return pa.array(pre_tokens.totals(counts))

    return map_in_slices(count_tokens, empty_if_null(text), "bigint")


def with_token_counts(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048
) -> DataFrame:
    """Add `n_bytes`, `n_tokens` and `over_limit` to every row of `docs`, including duplicates.

    Existing columns with these names are overwritten. Null text is treated as empty.
    """
    size_columns = {
        "n_bytes": octet_length(empty_if_null()).cast("bigint"),
        "n_tokens": token_count("text", vocabulary),
    }
    return docs.withColumns(size_columns).withColumn(
        "over_limit", col("n_tokens") > limit
    )


def _count_bpe_tokens(pieces: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    return (
        pc.binary_length(vocabulary.encode_pieces(pieces)).to_numpy()
        // TOKEN_ID_DTYPE.itemsize
    )
