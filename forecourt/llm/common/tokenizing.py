"""Tokenization with ``tokenizers`` vocabulary files, cached per distinct pre-token."""

import codecs
import json
import os
import re
import weakref
from array import array
from pathlib import Path

import numpy as np
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forecourt.llm.common.tasks import WordCache, release_unused_memory

# The split pattern that is built into the library's byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Character classes for Latin, Greek, Cyrillic and punctuation are stable across regex engines.
# Text with any other character is split by the library, whose Unicode tables may differ from ours.
_NON_FAST_PATH_CHARACTER = re.compile(r"[^\x00-\u052f\u1e00-\u205f]")
_CHARACTER_CLASS = re.compile(r"\[(?:\\.|[^\]])*\]|\\[pP]\{\w+\}|\\[sSwWdD]")

# Normalizers whose effect on a Latin letter does not depend on the surrounding characters.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_FIRST_COMBINING_MARK = 0x300
_NON_LATIN_CHARACTER = re.compile(r"[^\x00-\u02ff]")

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextTokenizer:
    """Matches the output of ``tokenizers``, without added special tokens, truncation or padding.

    For byte-level vocabularies with a regex pre-tokenizer, text is split into pre-tokens.
    Other vocabularies are also supported, but each text is treated as a single pre-token.
    """

    def __init__(self, definition: str):
        self._library = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self.id_type = np.min_scalar_type(max(tokenizer.get_vocab().values()))

        self._added = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        longest_first = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_token = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        pattern = _get_pre_token_pattern(json.loads(definition))
        self._pattern = _compile_fast_path_pattern(pattern) if pattern else None
        # For Latin text, str.lower is much faster than an equivalent normalizer.
        self._only_lowers = self._pattern is not None and all(
            self._split(self._normalize(letters)) == self._split(letters.lower())
            for letters in (
                2 * chr(code_point) for code_point in range(_FIRST_COMBINING_MARK)
            )
        )
        # Avoid a reference cycle so the vocabulary and cache are freed as soon as the tokenizer is.
        weak_self = weakref.proxy(self)
        self._ids = WordCache(
            lambda pre_token: weak_self._encode_pre_token(pre_token), capacity=170_000
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Split text into pre-tokens, which are encoded independently."""
        if self._pattern is None:
            return [text]
        tokens = []
        for index, part in enumerate(self._added_token.split(text)):
            if index % 2:
                tokens.append(part)
            elif self._only_lowers and _is_latin(lowercased := part.lower()):
                tokens += self._pattern.findall(lowercased)
            else:
                tokens += self._split(self._normalize(part))
        return tokens

    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens that a pre-token encodes to."""
        if self._pattern is None or pre_token in self._added:
            return len(self._library.encode(pre_token, add_special_tokens=False))
        return len(self._pieces(pre_token))

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids, reusing cached pre-token encodings."""
        ids = b"".join(map(self._ids.__getitem__, self.pre_tokens(text)))
        return np.frombuffer(ids, self.id_type)

    def _normalize(self, text: str) -> str:
        return self._normalizer.normalize_str(text) if self._normalizer else text

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NON_FAST_PATH_CHARACTER.search(text):
            return self._pattern.findall(text)
        parts = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in parts]

    def _encode_pre_token(self, pre_token: str) -> bytes:
        if self._pattern is None or pre_token in self._added:
            ids = self._library.encode(pre_token, add_special_tokens=False).ids
        else:
            ids = [piece.id for piece in self._pieces(pre_token)]
        return array(self.id_type.char, ids).tobytes()

    def _pieces(self, pre_token: str) -> list:
        byte_level_text, _ = codecs.charmap_decode(
            pre_token.encode(), "strict", _BYTE_ALPHABET
        )
        return self._model.tokenize(byte_level_text)


class SharedTokenizer:
    """A tokenizer definition that is broadcast from the driver and loaded once per worker."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def load(self) -> TextTokenizer:
        """Return this worker's tokenizer, whose cache persists across tasks."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = TextTokenizer(worker_state["definition"])
            release_unused_memory()
        return worker_state["tokenizer"]


def _is_latin(text: str) -> bool:
    return text.isascii() or not _NON_LATIN_CHARACTER.search(text)


def _compile_fast_path_pattern(pattern: str) -> re.Pattern:
    """Expand the pattern's Unicode classes so it can be compiled with the faster ``re`` module."""
    fast_path_chars = _NON_FAST_PATH_CHARACTER.sub("", "".join(map(chr, range(2**16))))

    def expand_class(class_match: re.Match) -> str:
        chars = "".join(regex.findall(class_match[0], fast_path_chars))
        return f"[{re.escape(chars)}]" if chars else r"[^\s\S]"

    return re.compile(_CHARACTER_CLASS.sub(expand_class, pattern))


def _get_pre_token_pattern(definition: dict) -> str | None:
    """Return the regex that matches pre-tokens, or None if the tokenizer has no supported one."""
    normalizers = [definition["normalizer"]] if definition["normalizer"] else []
    if any(
        step not in _LOCAL_NORMALIZERS
        for outer in normalizers
        for step in outer.get("normalizers", normalizers)
    ):
        return None
    unsupported_flags = (
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] if normalizers else []),
    )
    if any(
        token[flag]
        for token in definition["added_tokens"]
        for flag in unsupported_flags
    ):
        return None
    match definition["pre_tokenizer"]:
        case {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}:
            return BYTE_LEVEL_PATTERN
        case {
            "pretokenizers": [
                {"pattern": {"Regex": pattern}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "use_regex": False, "add_prefix_space": False},
            ]
        }:
            return pattern
    return None
