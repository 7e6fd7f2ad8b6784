"""Runs the text and vector operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.common.tokenizing import tokenizer_file
from forecourt.llm.mixing import Mixture, plan_mixture
from forecourt.llm.packing import pack_documents
from forecourt.llm.quality import score_quality
from forecourt.llm.text_dedup import find_near_duplicates
from forecourt.llm.token_counts import count_tokens
from forecourt.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from forecourt.llm.url_filter import ALLOW, BLOCK, classify_urls
from forecourt.llm.vector_dedup import find_similar_vectors
from forecourt.sources.files import literal_path

# The host, path and verdict of each URL rule.
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}
COUNTING_VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by the longest rule that matches its URL."""
    rule = F.explode(F.lit([list(rule) for rule in URL_RULES])).alias("rule")
    rules = (
        spark.range(1, numPartitions=1)
        .select(rule)
        .selectExpr("rule[0]", "rule[1]", "rule[2]")
    )
    return classify_urls(
        read_table(spark, sf_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document for toxicity, and flag those held out of training."""
    documents = read_table(spark, sf_dir, "documents")
    scores = train_toxicity_model(documents, read_table(spark, sf_dir, "labels")).score(
        documents
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, and return each piece's placement."""
    return pack_with_checksums(read_table(spark, sf_dir, "documents")).drop("ids")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster the embeddings within each label by cosine similarity."""
    return find_similar_vectors(read_table(spark, sf_dir, "embeddings"), within="label")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's perplexity, and flag those that resemble trusted text as kept."""
    labels = read_table(spark, sf_dir, "labels")
    return score_quality(
        read_table(spark, sf_dir, "documents"), trusted_documents(labels)
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed ``TOKEN_LIMIT``."""
    documents = read_table(spark, sf_dir, "documents")
    counts = count_tokens(documents, tokenizer_file(COUNTING_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def language_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document sampling rates that give each language its target share of tokens."""
    documents = read_table(spark, sf_dir, "documents")
    labelled = labelled_languages(documents, read_table(spark, sf_dir, "labels"))
    plan = plan_mixture(documents, labelled, Mixture(LANGUAGE_WEIGHTS))
    posteriors = (
        F.zeroifnull(plan.posteriors[lang]).alias(f"p_{lang}")
        for lang in LANGUAGE_WEIGHTS
    )
    return plan.select("doc_id", "n_tokens", *posteriors, "rate", "copies")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{literal_path(str(data_dir))}/{name}.parquet")


def train_toxicity_model(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out a third of the labels as a test set."""
    return ToxicityModel.fit(documents, labels.filter(~_is_held_out()))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return labels.filter(F.col("quality") == 1).select("doc_id")


def labelled_languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the language of each manually labelled document as ``domain``."""
    languages = documents.select("doc_id", F.col("lang").alias("domain"))
    return languages.join(labels.select("doc_id"), "doc_id", "left_semi")


def pack_with_checksums(documents: DataFrame) -> DataFrame:
    """Pack the documents and add a CRC-32 checksum of each piece's token ids."""
    pieces = pack_documents(
        documents, tokenizer_file(PACKING_VOCABULARY), end_id=END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def _is_held_out() -> Column:
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % 3, F.lit(1))
