"""Byte-level BPE encoder that skips merges for pre-tokens verified to encode as a single token."""

import json
import os
import re
import string
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from millspark.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# Larger batches have a smaller proportion of distinct fragments to encode.
ENCODER_BATCH_BYTES = 6 << 20

# Limits on each encoder's cache of encoded fragments.
_MAX_CACHED_FRAGMENTS = 500_000
_MAX_CACHED_FRAGMENT_LENGTH = 48


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(byte_values, np.uint8))


_LETTER_MASK = _byte_mask(string.ascii_letters.encode())
_PUNCTUATION_MASK = _byte_mask(string.punctuation.encode())
_WHITESPACE_MASK = _byte_mask(string.whitespace.encode())
# Second-to-last bytes of non-ASCII whitespace characters, such as U+00A0 and U+2003.
_UNICODE_SPACE_MASK = _byte_mask(b"\xc2\x9a\x80\x81")

# A matching fragment is a single pre-token: Latin letters with an optional leading space.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")


def _bytes_to_unicode() -> list[int]:
    """Map bytes to vocabulary code points: unchanged if visible in Latin-1, else U+0100 and up."""
    invisible = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        256 + invisible.index(byte) if byte in invisible else byte
        for byte in range(256)
    ]


_BYTES_TO_UNICODE = _bytes_to_unicode()


def resolve_tokenizer_path(path: str | None = None) -> str:
    """Return `path` if given, otherwise the path of the default tokenizer in TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _validate_tokenizer(definition: dict) -> None:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    context_flags = ("lstrip", "rstrip", "single_word")
    if (
        model["type"] != "BPE"
        or model.get("dropout")
        or definition["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in context_flags
        )
    ):
        raise ValueError(
            "the tokenizer must be a plain byte-level BPE without a normalizer"
        )


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition and the vocabulary entries that encode as a single token.

    Vocabulary membership is not sufficient, because the BPE merges may never produce an entry. Each
    entry is therefore verified against the merges once, before any text is read.
    """

    definition: str
    whole_tokens: dict[str, int]

    @classmethod
    def prove(cls, path: str | None = None) -> "Vocabulary":
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(path))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        definition = tokenizer.to_str()
        tokenize = tokenizer.model.tokenize
        _validate_tokenizer(json.loads(definition))
        entries = tokenizer.get_vocab(with_added_tokens=False).items()
        return cls(
            definition, {s: i for s, i in entries if [t.id for t in tokenize(s)] == [i]}
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level pre-tokenizer splits in any context.

    No pre-token continues from a letter to punctuation, or from non-whitespace to whitespace.
    """
    is_space = _WHITESPACE_MASK[data]
    may_end_space = is_space.copy()
    may_end_space[1:] |= _UNICODE_SPACE_MASK[data[:-1]] & (data[1:] >= 0x80)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = (is_space[1:] & ~may_end_space[:-1]) | (
        _LETTER_MASK[data[:-1]] & _PUNCTUATION_MASK[data[1:]]
    )
    return split_mask


class Encoder:
    """Produces the same token ids as the `tokenizers` library, without adding special tokens.

    Texts are split into roughly word-sized fragments, and each distinct fragment is encoded once.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = self._tokenizer.model.tokenize
        self._whole_tokens = vocabulary.whole_tokens
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._special = [token.content.encode() for token in added_tokens]
        self._has_special = re.compile(
            b"|".join(map(re.escape, self._special)) or b"(?!)"
        ).search
        self._remembered: dict[bytes, bytes] = {}

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        encoded, fragment_indices, text_offsets = self._fragments(texts)
        lengths = np.diff(flatten_to_bytes(encoded)[1]) // ID_TYPE.itemsize
        return np.diff(
            lengths_to_offsets(lengths[fragment_indices.to_numpy()])[text_offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        encoded, fragment_indices, text_offsets = self._fragments(texts)
        data, offsets = flatten_to_bytes(encoded.take(fragment_indices))
        return data.view(ID_TYPE), offsets[text_offsets] // ID_TYPE.itemsize

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
        """Return token ids per distinct fragment, dictionary indices and text offsets into them."""
        data, offsets = flatten_to_bytes(texts)
        split_mask = _find_safe_split_points(data)
        self._keep_special_strings_whole(data.tobytes(), split_mask)
        split_mask[offsets] = True
        bounds = np.flatnonzero(split_mask)
        fragments = to_binary_array(data, bounds).dictionary_encode()
        distinct = fragments.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._remembered.get
        encoded = [
            get_cached(fragment) or self._encode_fragment(fragment)
            for fragment in distinct
        ]
        return (
            pa.array(encoded, pa.large_binary()),
            fragments.indices,
            np.searchsorted(bounds, offsets),
        )

    def _keep_special_strings_whole(self, data: bytes, split_mask: np.ndarray) -> None:
        for special_token in self._special:
            start = data.find(special_token)
            while start >= 0:
                split_mask[start + 1 : start + len(special_token)] = False
                start = data.find(special_token, start + 1)

    def _encode_fragment(self, fragment: bytes) -> bytes:
        encoded = array("I", self._ids(fragment)).tobytes()
        if len(fragment) <= _MAX_CACHED_FRAGMENT_LENGTH:
            if len(self._remembered) >= _MAX_CACHED_FRAGMENTS:
                self._remembered.clear()
            self._remembered[fragment] = encoded
        return encoded

    def _ids(self, fragment: bytes) -> list[int]:
        text = fragment.decode()
        if self._has_special(fragment):
            return self._tokenizer.encode(text, add_special_tokens=False).ids
        if _PLAIN_WORD_PATTERN.fullmatch(text):
            return self._pre_token_ids(
                fragment.decode("latin-1").translate(_BYTES_TO_UNICODE)
            )
        return [
            i
            for pre_token, _ in self._split(text)
            for i in self._pre_token_ids(pre_token)
        ]

    def _pre_token_ids(self, pre_token: str) -> list[int]:
        token_id = self._whole_tokens.get(pre_token)
        return (
            [token.id for token in self._merge(pre_token)]
            if token_id is None
            else [token_id]
        )
