"""Dense document-level features for toxicity classification."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.llm.common.tasks import WordCache
from forecourt.llm.toxic_lexicon import INSULTS, deobfuscate_word, extract_terms

FEATURES = (
    "abusive_words",
    "abuse_density",
    "listed_insult_density",
    "learnt_term_density",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_abuse_rate",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    """you your yours yourself u ur du dich dir dein deine euch tu toi ton vous votre tú usted
    ustedes vosotros""".split()
)

_LISTED, _LEARNT, _ADDRESS, _CAPITALS, _PUNCTUATED, _EXCLAIMED, _DISGUISED = range(7)


class FeatureExtractor:
    """Extracts text features using the built-in insult list and a learnt lexicon."""

    def __init__(self, lexicon: frozenset[str]):
        self._lexicon = lexicon
        self._traits = WordCache(self._traits_of)

    def measure(self, text: str | None) -> list[float]:
        """Return the ``FEATURES`` of a text. Densities and rates are normalised by word count."""
        bitmasks = np.frombuffer(
            bytes(map(self._traits.__getitem__, (text or "").split())), np.uint8
        )
        flags = np.unpackbits(bitmasks[None], axis=0, bitorder="little")
        n_words = max(len(bitmasks), 1)
        rates = (flags.sum(axis=1) / n_words).tolist()
        abuse_positions = np.flatnonzero(flags[_LISTED] | flags[_LEARNT])
        return [
            len(abuse_positions),
            len(abuse_positions) / n_words,
            rates[_LISTED],
            rates[_LEARNT],
            rates[_ADDRESS],
            _proximity(abuse_positions, np.flatnonzero(flags[_ADDRESS])),
            rates[_CAPITALS],
            rates[_PUNCTUATED],
            rates[_EXCLAIMED],
            rates[_DISGUISED],
            int(flags[_DISGUISED, abuse_positions].sum()) / n_words,
        ]

    def _traits_of(self, word: str) -> int:
        variants, is_obfuscated = deobfuscate_word(word)
        return (
            (not INSULTS.isdisjoint(variants)) << _LISTED
            | (not self._lexicon.isdisjoint(extract_terms(variants))) << _LEARNT
            | (not SECOND_PERSON.isdisjoint(variants)) << _ADDRESS
            | (len(word) > 1 and word.isupper()) << _CAPITALS
            | (not word.isalnum()) << _PUNCTUATED
            | ("!" in word) << _EXCLAIMED
            | is_obfuscated << _DISGUISED
        )


def features(text: Column | str, lexicon: frozenset[str]) -> Column:
    """Return the ``FEATURES`` of ``text`` as an array column."""

    @F.arrow_udf("array<double>")
    def featurize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = FeatureExtractor(lexicon)
        for texts in batches:
            yield pa.array(
                [extractor.measure(value.as_py()) for value in texts],
                pa.list_(pa.float64()),
            )

    return featurize(text)


def _proximity(abuse_positions: np.ndarray, pronoun_positions: np.ndarray) -> float:
    """Return the inverse minimum word distance from an abusive word to a second-person pronoun.

    The result is 0 if either is absent.
    """
    if not len(abuse_positions) or not len(pronoun_positions):
        return 0.0
    next_indices = pronoun_positions.searchsorted(abuse_positions)
    nearest = pronoun_positions.take([next_indices - 1, next_indices], mode="clip")
    return 1 / max(int(np.abs(nearest - abuse_positions).min()), 1)
