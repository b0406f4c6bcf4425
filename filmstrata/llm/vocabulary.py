"""Load byte-level BPE vocabularies from tiktoken and `tokenizers` JSON files.

Files are read on the driver. The vocabulary has a fixed size and is shipped to the executors with
the job.
"""

import base64
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from filmstrata.llm.merge_tree import MergeTable
from filmstrata.llm.pre_tokens import BYTE_LEVEL_PATTERN, TOKEN_ID_DTYPE, PreTokens
from filmstrata.llm.ragged import to_binary_array, to_bytes_and_offsets

# Split pattern for vocabularies that use an end-of-word suffix and drop whitespace.
WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# The matching normalizer config, as serialized in a tokenizer file.
_WORD_END_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}

# Latin text is split with `regex`, which is ten times faster. Other text falls back to `tokenizers`
# because the set of letters depends on the Unicode version, and `regex` uses a newer one.
_NON_LATIN_PATTERN = f"[^{chr(0)}-{chr(0x24F)}]"


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Resolve `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables and rules for encoding text to token ids and decoding them.

    `spellings` maps each id to its bytes, without any end-of-word suffix. `byte_ids` and
    `last_byte_ids` map each byte to its id inside and at the end of a pre-token, respectively. A
    pre-token that matches a token in `fixed_ids` encodes to that token regardless of the merges.
    """

    spellings: pa.Array
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    fixed_ids: np.ndarray
    merges: MergeTable
    split: Callable[[str], list[str]]
    splits_by_word: bool = True

    def pre_tokens(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize an array of non-null texts."""
        return PreTokens.of(texts, self.split, self.splits_by_word)

    def encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Encode each pre-token as packed token ids."""
        data, offsets = to_bytes_and_offsets(pieces)
        symbols = self.byte_ids[data]
        last_byte_idx = offsets[1:][np.diff(offsets) > 0] - 1
        symbols[last_byte_idx] = self.last_byte_ids[data[last_byte_idx]]
        token_ids, token_offsets = self.merges.merge(symbols, offsets)
        fixed_encodings = to_binary_array(
            self.fixed_ids, np.arange(len(self.fixed_ids) + 1)
        )
        match_idx = pc.index_in(pieces, self.spellings.take(self.fixed_ids))
        return pc.coalesce(
            fixed_encodings.take(match_idx),
            to_binary_array(token_ids.astype(TOKEN_ID_DTYPE), token_offsets),
        )


def read_ranks(path: str | Path, pattern: str = BYTE_LEVEL_PATTERN) -> Vocabulary:
    """Load a `.tiktoken` file. Adjacent tokens merge by their concatenation's rank, lowest first."""
    entries = map(bytes.split, Path(path).read_bytes().strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    merges = (
        (ranks[token[:split_idx]], ranks[token[split_idx:]], rank, rank)
        for token, rank in ranks.items()
        for split_idx in range(1, len(token))
        if token[:split_idx] in ranks and token[split_idx:] in ranks
    )
    byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return Vocabulary(
        spellings=_build_decode_table({rank: token for token, rank in ranks.items()}),
        byte_ids=byte_ids,
        last_byte_ids=byte_ids,
        fixed_ids=np.array(list(ranks.values()), TOKEN_ID_DTYPE),
        merges=MergeTable(merges),
        split=_compile_matcher(pattern),
        splits_by_word=pattern == BYTE_LEVEL_PATTERN,
    )


def read_tokenizer(path: str | Path) -> Vocabulary:
    """Load a byte-level BPE from a `tokenizers` JSON file, with or without an end-of-word suffix.

    As in `tokenizers`, a special token's string in the input text is encoded as that token.
    """
    config = json.loads(Path(path).read_bytes())
    model = config.pop("model")
    if model["type"] != "BPE" or any(
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ):
        raise ValueError(f"{path} is not a plain BPE model")
    pre_tokenizer = _PreTokenizer(config)
    token_to_id = model["vocab"]
    suffix = model.get("end_of_word_suffix") or ""
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merges = (
        (token_to_id[left], token_to_id[right], rank, token_to_id[left + right])
        for rank, (left, right) in enumerate(pairs)
    )
    special_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_id: _token_to_bytes(token.removesuffix(suffix))
        for token, token_id in token_to_id.items()
    }
    return Vocabulary(
        spellings=_build_decode_table(id_to_bytes | special_tokens),
        byte_ids=np.array([token_to_id[char] for char in _BYTE_ENCODER], np.int32),
        last_byte_ids=np.array(
            [token_to_id[char + suffix] for char in _BYTE_ENCODER], np.int32
        ),
        fixed_ids=np.array(list(special_tokens), TOKEN_ID_DTYPE),
        merges=MergeTable(merges),
        split=pre_tokenizer,
    )


def _compile_matcher(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of `pattern` in a text."""
    compiled = regex.compile(pattern)
    fallback_splitter = Split(Regex(pattern), "removed", invert=True)
    fallback_pattern = re.compile(_NON_LATIN_PATTERN if not compiled.groups else "")

    def find_matches(text: str) -> list[str]:
        if fallback_pattern.search(text):
            return [piece for piece, _ in fallback_splitter.pre_tokenize_str(text)]
        return compiled.findall(text)

    return find_matches


class _PreTokenizer:
    """Split a word into pre-tokens according to a tokenizer config."""

    def __init__(self, config: dict):
        special_tokens = config["added_tokens"]
        if any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in special_tokens
        ):
            raise ValueError(
                "special tokens that hold or absorb white space are not supported"
            )
        special_strings = sorted(
            (token["content"] for token in special_tokens), key=len, reverse=True
        )
        special_pattern = "|".join(map(re.escape, special_strings)) or "(?!)"
        self._special = re.compile(f"({special_pattern})")
        self._needs_library = re.compile(f"{_NON_LATIN_PATTERN}|{special_pattern}")
        self._pattern = regex.compile(_split_pattern(config))
        self._normalizes = config["normalizer"] is not None
        empty_model_config = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(config | empty_model_config))
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def __call__(self, word: str) -> list[str]:
        if not self._needs_library.search(word):
            return self._pattern.findall(word.lower() if self._normalizes else word)
        pieces = []
        for i, part in enumerate(self._special.split(word)):
            pieces += [part] if i % 2 else self._split_by_library(part)
        return pieces

    def _split_by_library(self, text: str) -> list[str]:
        text = self._normalizer.normalize_str(text) if self._normalizes else text
        pieces_with_offsets = self._pre_tokenizer.pre_tokenize_str(text)
        return [_token_to_bytes(piece).decode() for piece, _ in pieces_with_offsets]


def _split_pattern(config: dict) -> str:
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    match pre_tokenizer_config.get("pretokenizers", [pre_tokenizer_config]):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            if config["normalizer"] is None:
                return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            if (
                pattern == WORD_END_PATTERN
                and config["normalizer"] == _WORD_END_NORMALIZER
            ):
                return pattern
    raise ValueError(
        "this tokenizer normalizes or splits text in a way that is not supported"
    )


def _bytes_to_unicode() -> list[str]:
    """Map bytes to tokenizer characters: visible bytes to themselves, the rest to U+0100 onward."""
    unused_code_points = iter(range(256, 512))
    visible_flags = (
        chr(byte).isprintable() and byte != ord(" ") for byte in range(256)
    )
    return [
        chr(byte if is_visible else next(unused_code_points))
        for byte, is_visible in enumerate(visible_flags)
    ]


_BYTE_ENCODER = _bytes_to_unicode()
_BYTE_DECODER = {ord(char): byte for byte, char in enumerate(_BYTE_ENCODER)}


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_BYTE_DECODER).encode("latin-1")


def _build_decode_table(id_to_bytes: dict[int, bytes]) -> pa.Array:
    token_ids = range(max(id_to_bytes) + 1)
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in token_ids], pa.large_binary()
    )
