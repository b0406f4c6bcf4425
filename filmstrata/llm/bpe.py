"""Byte-level BPE encoding and decoding as column expressions.

Rows are processed independently, so no shuffle is required, and extra columns, duplicate rows and
empty tables need no special handling. The BPE merge algorithm is implemented in `merge_tree`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length

from filmstrata.llm.documents import empty_if_null
from filmstrata.llm.pre_tokens import TOKEN_ID_DTYPE, map_in_slices
from filmstrata.llm.ragged import to_bytes_and_offsets, concat_row_parts
from filmstrata.llm.vocabulary import Vocabulary


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode text as little-endian uint32 token IDs packed into a single binary value.

    No BOS or EOS token is added. Null or empty text produces no IDs.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        pre_tokens = vocabulary.pre_tokens(texts)
        return pre_tokens.joined(vocabulary.encode_pieces(pre_tokens.distinct))

    return map_in_slices(encode_batch, empty_if_null(text), "binary")


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs from `encode` into bytes. Null input produces empty bytes.

    The result is binary because a token sequence may begin or end inside a multi-byte character.
    An out-of-vocabulary ID raises an error.
    """
    token_bytes = vocabulary.spellings

    def decode_batch(packed_ids: pa.Array) -> pa.Array:
        data, offsets = to_bytes_and_offsets(packed_ids)
        if np.any(offsets % TOKEN_ID_DTYPE.itemsize):
            raise ValueError("token ids must be whole 32-bit integers")
        return concat_row_parts(
            token_bytes, data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        )

    return map_in_slices(decode_batch, coalesce(token_ids, lit(b"")), "binary")


def count_token_ids(token_ids: Column | str) -> Column:
    """Count the token IDs in a value produced by `encode`."""
    return (octet_length(token_ids) / TOKEN_ID_DTYPE.itemsize).cast("bigint")
