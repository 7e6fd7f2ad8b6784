"""The toxicity lexicon: a short built-in insult list, plus words and stems learnt from labels.

A *term* is either a whole word with a trailing space, or a stem (the first few letters of a word).
Stems let a few labelled examples generalise to all inflections of an insult, in any language.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import chain, islice
from string import punctuation

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.common.tasks import WordCache, map_rows

# Common English insults.
INSULTS = frozenset(
    """asshole bastard bitch clown cretin degenerate dimwit disgusting dumb dumbass fool freak
    halfwit idiot idiotic idiots imbecile jerk loser losers lowlife moron moronic morons pathetic
    scum scumbag stupid trash twit vermin vile worthless""".split()
)

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi")
_QUOTES = "«»„“”‘’…¿¡"
_LEADING_PUNCTUATION = punctuation.replace("$", "").replace("@", "") + _QUOTES
_LETTERS = re.compile(r"[^\W\d_]+")
_STRETCHED = re.compile(r"(.)\1\1+")

_STEM_LENGTHS = (3, 4, 5, 6)
_MIN_PRECISION = 0.9
_MAX_P_VALUE = 3e-4
"""Maximum probability that a harmless term looks this toxic by chance. At this level, false-positive
terms match about one in 500 clean texts, regardless of the number of examples."""

TermOccurrences = Mapping[str, tuple[frozenset[int], frozenset[int]]]
"""Maps each candidate term to the ids of the toxic and the clean examples that contain it."""


def deobfuscate_word(word: str) -> tuple[set[str], bool]:
    """Return a word's normalised lower-case variants and whether it is obfuscated."""
    stripped = word.lstrip(_LEADING_PUNCTUATION).rstrip(punctuation + _QUOTES).lower()
    if stripped.isalpha() and not _STRETCHED.search(stripped):
        return {stripped}, False
    if not (parts := _LETTERS.findall(stripped)):
        return set(), False
    decoded = "".join(_LETTERS.findall(stripped.translate(_LEETSPEAK_TABLE)))
    return {
        *parts,
        _STRETCHED.sub(r"\1", decoded),
        _STRETCHED.sub(r"\1\1", decoded),
    }, True


def extract_terms(words: set[str]) -> list[str]:
    """Return the stems and whole-word terms for ``words``."""
    stems = [
        word[:length]
        for word in words
        for length in _STEM_LENGTHS
        if length <= len(word)
    ]
    return stems + [f"{word} " for word in words]


def find_term_occurrences(examples: DataFrame, max_terms: int) -> TermOccurrences:
    """Build an inverted index of the ``max_terms`` terms most associated with ``label`` 1."""

    def with_terms(rows: Iterator[tuple]) -> Iterator[tuple]:
        term_cache = WordCache(
            lambda word: tuple(extract_terms(deobfuscate_word(word)[0])),
            capacity=80_000,
        )
        for doc_id, label, text in rows:
            yield doc_id, label == 1, set().union(
                *map(term_cache.__getitem__, set(text.split()))
            )

    def count_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        documents = with_terms(rows)
        for first in documents:
            total_counts, toxic_counts = Counter(), Counter()
            for _, is_toxic, terms in chain([first], islice(documents, 1000)):
                total_counts.update(terms)
                toxic_counts.update(terms if is_toxic else ())
            yield from (
                (term, toxic_counts.get(term, 0), total)
                for term, total in total_counts.items()
            )

    examples = examples.select("doc_id", "label", "text")
    partial_counts = map_rows(
        examples, count_documents, "term string, toxic long, total long"
    )
    toxic_margin = F.sum(2 * F.col("toxic") - F.col("total")).alias("lead")
    counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), toxic_margin
    )
    eligible = counts.filter((F.col("toxic") > 1) & (F.col("lead") >= 0))
    candidates = {
        row.term for row in eligible.orderBy(F.desc("lead"), "term").take(max_terms)
    }

    def emit_postings(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, is_toxic, terms in with_terms(rows):
            yield from ((term, doc_id, is_toxic) for term in terms & candidates)

    by_term = map_rows(
        examples, emit_postings, "term string, doc_id long, toxic boolean"
    ).groupBy("term")
    class_filters = F.col("toxic"), ~F.col("toxic")
    ids = (
        F.collect_list(F.when(condition, F.col("doc_id")))
        for condition in class_filters
    )
    return {
        term: (frozenset(toxic), frozenset(clean))
        for term, toxic, clean in by_term.agg(*ids).collect()
    }


def choose_terms(
    hits: TermOccurrences, toxic_share: float, left_out: frozenset[int] = frozenset()
) -> frozenset[str]:
    """Select the terms that predict toxicity with high precision and statistical significance.

    ``toxic_share`` is the fraction of all examples that are toxic. Ids in ``left_out`` are ignored.
    """

    def is_abusive(n_toxic: int, n_clean: int) -> bool:
        log_p_value = math.log(
            math.comb(n_toxic + n_clean, n_clean)
        ) + n_toxic * math.log(toxic_share)
        return n_toxic >= _MIN_PRECISION * (
            n_toxic + n_clean
        ) and log_p_value <= math.log(_MAX_P_VALUE)

    return frozenset(
        term
        for term, ids_by_class in hits.items()
        if is_abusive(*(len(ids - left_out) for ids in ids_by_class))
    )
