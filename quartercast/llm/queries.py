"""Named queries over the ``documents``, ``pages`` and ``embeddings`` tables of a corpus folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.archive import Archive, describe_records
from quartercast.llm.bpe import WordTokenizer, encode_and_decode
from quartercast.llm.exact_dedup import fold_ascii_case, mark_exact_duplicates
from quartercast.llm.knn import quantise, top_inner_products
from quartercast.llm.language import LanguageModel
from quartercast.llm.line_dedup import drop_duplicate_lines
from quartercast.llm.mixing import Mix, MixSettings
from quartercast.llm.near_dedup import mark_near_duplicates
from quartercast.llm.sharding import Ring, assign_shards
from quartercast.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_url_rules
from quartercast.sources.scratch import create_scratch_folder
from quartercast.sources.tables import get_table_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SETTINGS = MixSettings(volume=1.5, max_epochs=2)
SHARD_RING = Ring(shards=16)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in a corpus folder."""
    return spark.read.parquet(get_table_path(data_dir, name))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduplicated = drop_duplicate_lines(read_corpus_table(spark, data_dir))
    return deduplicated.select("doc_id", "text", "lines", "lines_removed")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every page to a content-addressed archive and read back the record metadata."""
    archive = Archive(spark, output_dir or create_scratch_folder(spark, "archive"))
    archive.store_pages(read_corpus_table(spark, data_dir, "pages"))
    return describe_records(archive.records()).drop("url", "record_id")


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and predict on all of them."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(1))
    model = LanguageModel.fit(docs.filter(~F.col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def token_digests(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return encode_and_decode(docs, WordTokenizer.from_file(vocabulary)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each ``vec_id`` divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding")).alias("embedding")
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    results = apply_url_rules(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return results.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources by weight and return the number of words each document contributes."""
    return Mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, MIX_SETTINGS).usage()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document in its group of exact duplicates."""
    digest = F.sha2(fold_ascii_case("text"), 256)
    marked = mark_exact_duplicates(
        read_corpus_table(spark, data_dir).withColumn("text_sha256", digest)
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the document to keep."""
    marked = mark_near_duplicates(read_corpus_table(spark, data_dir))
    return marked.select("doc_id", "class_id", "class_size", "kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards whose row counts differ by at most one."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_stats = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(doc_stats, SHARD_RING).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )
