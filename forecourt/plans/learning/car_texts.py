"""Learn canonical brands, models and colours from the feed and use them to repair car texts.

There is no reference list of cars. Most texts are correct, so the vocabulary is derived from the
feed: the most frequent spelling is canonical, and a rare phrase may be a common one with a typo or
extra words. A rare phrase that recurs is treated as a distinct name, however frequent the similar
name is, unless it looks like a free-text comment. Learning runs on distinct texts, not sales rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.car_text import color_of, label_of, format_car_text
from forecourt.functions.text import fingerprint, normalize_separators
from forecourt.operators.edit_distance import find_similar_pairs
from forecourt.operators.joins import lookup
from forecourt.operators.sizes import shuffle_partitions
from forecourt.sources.layer import Layer
from forecourt.sources.scratch import materialize
from forecourt.tables import RAW_SALES

VOCABULARY = "vocabulary"
"""Each canonical ``name`` with its ``kind`` (brand, model or color), brand and sales count."""

REPAIRS = "repairs"
"""Each distinct car text with its parts, its ``repaired_auto`` and its ``status``."""

# A second word belongs to the brand if it nearly always follows the first, rarely ends the label,
# and is followed by more than one distinct word. SERIES_WORDS always start the model instead.
MIN_SECOND_WORD_SHARE = 0.9
SERIES_WORDS = ("class", "model", "series", "type")

# A phrase is rare relative to another if it has at most this share of the other's sales, plus a
# noise allowance for small feeds. It recurs if it exceeds MAX_NOISE_SALES or has multiple buyers.
MAX_CORRUPT_SHARE = 0.01
MAX_NOISE_SALES = 2

MIN_SALES_PER_TYPO = 20
"""Minimum sales of a name for a non-recurring term at edit distance 1 to count as its typo."""

REMARK_WORDS = 3
"""Minimum extra lowercase words that indicate a comment rather than a trim level or shade."""

_PARTS = ("brand", "model", "color")
_TERM_KEY = ["kind", "brand_key", "key"]
_CANDIDATE_JOIN_KEY = ["kind", "brand_key", "run"]


def repair_car_texts(raw: DataFrame, layer: Layer) -> None:
    """Publish the ``vocabulary``, the ``repairs`` and a copy of the feed with repaired texts.

    A text is ``intact``, ``repaired``, or ``incomplete`` if a part of it cannot be recovered.
    Incomplete texts are left unchanged.
    """
    buyer_hash = fingerprint("person_name", "phone")
    text_stats = raw.groupBy("auto").agg(
        F.count("*").alias("sales"),
        F.min(buyer_hash).alias("one_buyer"),
        F.max(buyer_hash).alias("other_buyer"),
    )
    with layer.transaction():
        texts = materialize(_split_into_phrases(materialize(text_stats)))
        names = materialize(_learn_canonical_names(texts))
        repairs = layer.replace(
            REPAIRS, _repair_texts(texts.select("auto", "sales", *_PARTS), names)
        )

        changes = materialize(repairs.filter(F.col("status") == "repaired"))
        repaired = with_repairs(raw, changes).withColumn(
            "auto", F.coalesce("repaired_auto", "auto")
        )
        vocabulary = names.groupBy("kind", "brand_key", "name").agg(
            F.sum("sales").alias("sales")
        )
        layer.replace_all(
            {RAW_SALES.name: repaired.select(raw.columns), VOCABULARY: vocabulary}
        )


def with_repairs(raw: DataFrame, repairs: DataFrame) -> DataFrame:
    """Left-join the sales to ``repairs`` on the car text, using null-safe equality."""
    return lookup(raw, repairs.drop("sales"), "auto", "left", nulls_equal=True)


def _split_into_phrases(texts: DataFrame) -> DataFrame:
    """Parse each text into normalized brand, model and colour phrases."""
    words = F.split(F.lower("label"), " ")
    tokenized = texts.withColumn(
        "label", normalize_separators(label_of("auto"), r"\s_")
    ).withColumns(
        {
            name: F.get(words, index)
            for index, name in enumerate(("first", "second", "third"))
        }
    )
    flagged = lookup(
        tokenized, _find_two_word_brands(tokenized), ["first", "second"], "left"
    )
    two_words, one_word = (F.substring_index("label", " ", count) for count in (2, 1))
    brand = F.when(F.col("is_brand"), two_words).otherwise(one_word)
    return flagged.select(
        *texts.columns,
        brand.alias("brand"),
        F.substr("label", F.length(brand) + 2).alias("model"),
        normalize_separators(color_of("auto")).alias("color"),
    )


def _find_two_word_brands(tokenized: DataFrame) -> DataFrame:
    prefix_stats = (
        tokenized.dropna(subset="second")
        .groupBy("first", "second")
        .agg(
            F.sum("sales").alias("sales"),
            F.sum(F.when(F.isnotnull("third"), F.col("sales"))).alias("continued"),
            F.count_distinct("third").alias("continuations"),
        )
    )
    totals = prefix_stats.groupBy("first").agg(F.sum("sales").alias("total"))
    return (
        prefix_stats.filter(
            (F.col("continuations") > 1) & ~F.col("second").isin(*SERIES_WORDS)
        )
        .join(totals, "first")
        .filter(F.col("continued") >= MIN_SECOND_WORD_SHARE * F.col("total"))
        .select("first", "second", F.lit(True).alias("is_brand"))
    )


def _learn_canonical_names(texts: DataFrame) -> DataFrame:
    """Map each term (``kind``, ``brand_key``, lowercase ``key``) to its canonical ``name``."""
    phrases = [
        F.struct(*_term_key_columns(part), F.col(part).alias("phrase"))
        for part in _PARTS
    ]
    has_multiple_buyers = F.min("one_buyer") != F.max("other_buyer")
    # A text with no comma merges model and colour, so frequency alone doesn't make it recurring.
    recurs = F.bool_or("has_comma") & (
        has_multiple_buyers | (F.sum("sales") > MAX_NOISE_SALES)
    )
    terms = materialize(
        texts.select("*", F.inline(F.array(*phrases)))
        .filter(F.col("phrase") != "")
        .groupBy(*_TERM_KEY, "phrase")
        .agg(
            F.sum("sales").alias("sales"),
            F.min("one_buyer").alias("one_buyer"),
            F.max("other_buyer").alias("other_buyer"),
            F.bool_or(F.col("auto").contains(",")).alias("has_comma"),
        )
        .groupBy(_TERM_KEY)
        .agg(
            F.max_by("phrase", F.struct("sales", "phrase")).alias("name"),
            F.sum("sales").alias("sales"),
            recurs.alias("recurs"),
        )
    )
    joined = terms.join(_find_corrupted_terms(terms), _TERM_KEY, "left")
    return joined.select(*_TERM_KEY, F.coalesce("meant", "name").alias("name"), "sales")


def _find_corrupted_terms(terms: DataFrame) -> DataFrame:
    """Find rare variants of common, valid terms, returning the longest match as ``meant``."""
    candidates = terms.select(*_TERM_KEY, "name", "sales").toDF(
        *_CANDIDATE_JOIN_KEY, "meant", "support"
    )
    noise_allowance = F.least(F.lit(MAX_NOISE_SALES), F.col("support") / 2)
    is_rare = F.col("sales") <= MAX_CORRUPT_SHARE * F.col("support") + noise_allowance
    matches = _match_padded_terms(terms, candidates).unionByName(
        _match_misspelled_terms(terms, candidates)
    )
    corrupted = materialize(matches.filter(is_rare))
    corrupted_keys = corrupted.select(_TERM_KEY).toDF(*_CANDIDATE_JOIN_KEY).distinct()
    return (
        lookup(corrupted, corrupted_keys, _CANDIDATE_JOIN_KEY, "left_anti")
        .groupBy(_TERM_KEY)
        .agg(
            F.max_by("meant", F.struct(F.length("run"), "support", "run")).alias(
                "meant"
            )
        )
    )


def _match_padded_terms(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match non-recurring or comment-like terms to the candidates they contain as word n-grams."""
    # Only a phrase with at least two sales can make another look rare. There are few distinct word
    # counts, so they are safe to collect.
    word_counts = (
        candidates.filter("support > 1").select(F.size(F.split("run", " "))).distinct()
    )
    sizes = [size for (size,) in word_counts.collect()] or [1]
    # Long phrases are small but explode into many n-grams, so repartition across all tasks first.
    repartitioned = terms.repartition(shuffle_partitions(terms), "key")
    tokenized = repartitioned.withColumn("words", F.split("key", " "))
    ngrams = tokenized.select(
        *terms.columns, F.explode(_word_ngrams("words", sizes)).alias("run")
    )

    term_lowercase_count, candidate_lowercase_count = (
        F.regexp_count(name, F.lit(r"(^| )\p{Ll}")) for name in ("name", "meant")
    )
    is_remark = (
        term_lowercase_count - candidate_lowercase_count >= REMARK_WORDS
    ) | F.col("name").contains('"')
    return lookup(ngrams, candidates, _CANDIDATE_JOIN_KEY).filter(
        ~F.col("recurs") | is_remark
    )


def _match_misspelled_terms(terms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match terms to candidates that differ by a transposition or a non-recurring single edit.

    Digits and short words must match exactly, since ``X3`` and ``X5`` are different models.
    """
    masked_key = F.regexp_replace("key", r"\p{L}{3,}", "_")
    blocked = terms.withColumns(
        {
            "id": fingerprint(*_TERM_KEY),
            "block": F.concat_ws("/", "kind", "brand_key", masked_key),
        }
    )
    pairs = materialize(find_similar_pairs(blocked, "id", "block", "key"))
    symmetric_pairs = pairs.union(pairs.select("other_id", "id", "distance"))
    keyed_candidates = candidates.select(
        fingerprint(*_CANDIDATE_JOIN_KEY).alias("other_id"), "run", "meant", "support"
    )
    joined = symmetric_pairs.join(blocked, "id").join(keyed_candidates, "other_id")

    term_chars, candidate_chars = (
        F.sort_array(F.split(column, "")) for column in ("key", "run")
    )
    is_typo = (
        (F.col("distance") == 1)
        & ~F.col("recurs")
        & (F.col("support") >= MIN_SALES_PER_TYPO)
    )
    misspelled = joined.filter((term_chars == candidate_chars) | is_typo)
    return misspelled.select(*terms.columns, "run", "meant", "support")


def _repair_texts(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Replace each text's phrases with canonical names and add ``repaired_auto`` and ``status``."""

    def canonicalize(df: DataFrame, part: str) -> DataFrame:
        joined = lookup(
            df.select("*", *_term_key_columns(part)),
            names.drop("sales"),
            _TERM_KEY,
            "left",
        )
        # A model seen under a misspelled brand may have no entry under the corrected brand.
        name = F.coalesce("name", F.nullif(part, F.lit("")))
        return joined.withColumn(part, name).drop(*_TERM_KEY, "name")

    with_models = canonicalize(
        canonicalize(texts, "brand").withColumn("phrase", F.col("model")), "model"
    )
    # If the comma is missing, the text after the model may be the colour.
    after_model = F.substr("phrase", F.length("model") + 2)
    color = F.when(F.col("auto").contains(","), F.col("color")).otherwise(after_model)
    canonicalized = canonicalize(
        with_models.withColumn("color", color).drop("phrase"), "color"
    )
    repaired_text = format_car_text("brand", "model", F.concat(F.lit(" "), "color"))
    status = (
        F.when(repaired_text.isNull(), "incomplete")
        .when(repaired_text == F.col("auto"), "intact")
        .otherwise("repaired")
    )
    return canonicalized.select(
        "*", repaired_text.alias("repaired_auto"), status.alias("status")
    )


def _term_key_columns(part: str) -> list[Column]:
    """Return the key columns that identify a term. Only models are scoped by brand."""
    brand_key = F.lower("brand") if part == "model" else F.lit("")
    return [
        F.lit(part).alias("kind"),
        brand_key.alias("brand_key"),
        F.lower(part).alias("key"),
    ]


def _word_ngrams(words: str, sizes: list[int]) -> Column:
    """Return the distinct n-grams of the ``words`` array column for each n in ``sizes``."""

    def ngrams_at(_: Column, index: Column) -> Column:
        valid_sizes = F.filter(F.lit(sizes), lambda n: index + n <= F.size(words))
        return F.transform(
            valid_sizes, lambda n: F.array_join(F.slice(words, index + 1, n), " ")
        )

    return F.array_distinct(F.flatten(F.transform(words, ngrams_at)))
