"""Open vocabulary for n-gram models, identifying each token by a 64-bit hash of its text.

A token is a run of letters and digits, or a run of other non-whitespace characters.
"""

import re
from array import array
from collections.abc import Callable, Iterable
from functools import partial

from xxhash import xxh3_64_intdigest

from forecourt.llm.common.tasks import WordCache

START, END = 0, 1

SHORT_IDS = range(END + 1, 2**16)
"""Compact ids that replace the hashes of frequent tokens to reduce shuffle size."""

_WORD_CACHE_SIZE = 2**17
_TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")


def token_encoder(common: Iterable[int] = ()) -> Callable[[str | None], bytes]:
    """Return a function that encodes text as 64-bit token ids, caching the result per word.

    A token's id is its hash or, if the hash is in ``common``, the short id at the same index.
    """
    cache = WordCache(
        partial(_encode_word, dict(zip(common, SHORT_IDS))), _WORD_CACHE_SIZE
    )
    return lambda text: b"".join(map(cache.__getitem__, (text or "").split()))


def _encode_word(short_ids: dict[int, int], word: str) -> bytes:
    tokens = [word] if word.isalpha() else _TOKEN_PATTERN.findall(word)
    hashes = [
        max(xxh3_64_intdigest(token.encode()), SHORT_IDS.stop) for token in tokens
    ]
    return array("Q", map(short_ids.get, hashes, hashes)).tobytes()
