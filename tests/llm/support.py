"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key id row count score features label cluster block rank rate copies kept model trusted "
    "ids start length pool posteriors probe site _word _bits"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "It's   THEY'LL we'Ve  x\n\n y \n",
    "a<|endoftext|>b <|endoftext|> <|ENDOFTEXT|> <|startoftext|><|endof",
    "ΟΔΟΣ İstanbul straße e\u0301 \u0301e 12,345.67 ٣٤ Ⅷ ½",
    "日本語のテキスト 🚗👩‍👩‍👧 \U00031350 \U0010ffff",
    "no\u00a0break\u2003em\u2028line\x1c\x1d\x85 \u3000 \x00 end",
]


def generate_random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 9))) for _ in range(count)]


def with_conflicting_columns(df):
    """Add columns with conflicting names, which operators must pass through unchanged."""
    extra_columns = {
        name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES if name not in df.columns
    }
    return df.withColumns({**extra_columns, "a.b": F.create_map(F.lit(1), F.lit(2))})


def create_documents_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), schema).coalesce(2)
    )


def compute_component_ids(node_ids, edges):
    """Map each node ID to the smallest ID in its connected component."""
    components = {node: {node} for node in node_ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
