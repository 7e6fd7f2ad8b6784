"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input directory, from which it
can read the ``labels`` table. All stages except the last preserve the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import queries
from forecourt.llm.mixing import Mixture, mix_documents
from forecourt.llm.quality import drop_low_quality
from forecourt.llm.text_dedup import drop_near_duplicates
from forecourt.sources.files import literal_path
from forecourt.sources.scratch import new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Nothing is dropped unless both classes have labels."""
    return queries.train_toxicity_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop high-perplexity documents. Languages without trusted text are not filtered."""
    labels = queries.read_table(spark, sf_dir, "labels")
    return drop_low_quality(docs, queries.trusted_documents(labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, plus all documents with no words."""
    return drop_near_duplicates(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented languages. Never upsample, as that reintroduces duplicates."""
    language_labels = queries.labelled_languages(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return mix_documents(
        docs, language_labels, Mixture(queries.LANGUAGE_WEIGHTS, max_rate=1.0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and return their chunks, each assigned to a sequence."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, writing each result as Parquet for the next to read.

    Results go to ``<output_dir>/<stage>``, by default in the cluster's shared directory. Each
    stage's operator defines how it handles null, empty or very long texts, null or duplicate ids
    and extra columns. Empty input produces empty output.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    df = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, df, sf_dir).write.parquet(f"{output_dir}/{name}")
        df = spark.read.parquet(literal_path(f"{output_dir}/{name}"))
    return df
