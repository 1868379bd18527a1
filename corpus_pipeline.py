"""Corpus preprocessing pipeline: language filtering, exact and near dedup, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the corpus directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.bpe import WordTokenizer, encode_and_decode
from quartercast.llm.exact_dedup import drop_exact_duplicates
from quartercast.llm.frames import unique_column_name, stage
from quartercast.llm.language import LanguageModel
from quartercast.llm.mixing import Mix
from quartercast.llm.near_dedup import drop_near_duplicates
from quartercast.llm.queries import MIX_SETTINGS, SOURCE_WEIGHTS, read_corpus_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents it cannot identify.

    Texts that are null or contain no letters are dropped. Unlabelled documents can still pass the
    filter. If no document is labelled, all documents that contain a letter are kept.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each connected component."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the source weights, in shuffled order."""
    sort_cols = [
        unique_column_name(docs, "shard"),
        unique_column_name(docs, "position"),
    ]
    mixed_df = Mix(docs, SOURCE_WEIGHTS, MIX_SETTINGS).rows(*sort_cols)
    return mixed_df.sortWithinPartitions(*sort_cols).drop(*sort_cols)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with packed token ids, a token count and the decoded text's SHA-256."""
    encoded_df = encode_and_decode(docs, WordTokenizer.from_file())
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "text", "decoded"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("bpe_encode", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result."""
    docs = read_corpus_table(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
