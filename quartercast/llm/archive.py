"""A content-addressed web archive from which the original WARC records can be reconstructed.

An archive is a directory with two Parquet tables. ``payloads`` stores each distinct payload once,
keyed by its SHA-256 ``address``. ``heads`` stores each record's raw header bytes and payload
address. Payloads are deduplicated by comparing bytes rather than digests, and their hashes are
verified on every read. ``heads`` is written last, so its presence marks the archive as complete.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quartercast.llm.frames import column, freeing_shuffles, stage
from quartercast.llm.warc import REVISIT, build_record_header, header_field, sha1_base32
from quartercast.operators.joins import salted_join

UNKNOWN_DATE = "1970-01-01T00:00:00Z"


class DigestCollision(RuntimeError):
    """Raised when two different payloads hash to the same content address."""


class Archive:
    """A write-once archive in a directory shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._heads = f"{path.rstrip('/')}/heads"
        self._payloads = f"{path.rstrip('/')}/payloads"

    def store_records(self, records: DataFrame) -> None:
        """Store existing WARC records, such as those returned by ``read_warc_files``.

        Preserves ``file`` and ``position`` if present. Null payloads are stored as empty bytes.
        """
        records = records.withColumn("payload", F.coalesce("payload", F.lit(b"")))
        lineage_cols = [
            name for name in ("file", "position") if name in records.columns
        ]
        self._store_payloads(records.select("payload"))
        headers = records.select(
            *lineage_cols, "head", _address(F.col("payload")).alias("address")
        )
        headers.write.parquet(self._heads)

    def store_pages(
        self,
        pages: DataFrame,
        id_column: str = "page_id",
        url_column: str = "url",
        html_column: str = "html",
        min_revisit_bytes: int = 0,
        date: str = UNKNOWN_DATE,
    ) -> None:
        """Store one WARC record per row, with the UTF-8 HTML as its payload (empty if null).

        Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the
        largest (id, URL) becomes the response record and the rest become revisit records that
        refer to it. Null ids sort first, and null URLs are written as ``about:blank``. Duplicate
        rows produce duplicate records, other columns are ignored, and empty input produces an
        empty archive.
        """
        payload = F.coalesce(column(html_column), F.lit("")).cast("binary")
        capture = F.struct(
            column(id_column).alias("page_id"),
            column(url_column).alias("url"),
            sha1_base32(payload).alias("sha1"),
            F.octet_length(payload).alias("length"),
        )
        self._store_payloads(pages.select(payload.alias("payload")))
        captures = stage(
            pages.select(capture.alias("capture"), _address(payload).alias("address"))
        )
        originals = (
            captures.filter(F.col("capture.length") >= min_revisit_bytes)
            .groupBy("address")
            .agg(F.max("capture").alias("original"))
        )
        current = F.col("capture")
        original = F.coalesce("original", "capture")
        headers = salted_join(captures, originals, ["address"]).select(
            build_record_header(current, original, date).alias("head"),
            F.when(current == original, F.col("address")).alias("address"),
        )
        headers.write.parquet(self._heads)

    def records(self) -> DataFrame:
        """The stored records, byte for byte. Reading a lost or altered payload is an error."""
        hash_matches = _address(F.col("payload")) == F.col("address")
        payloads = self._spark.read.parquet(self._payloads).filter(hash_matches)
        error_message = F.concat(
            F.lit("Lost or altered payload: "), F.lower(F.hex("address"))
        )
        payload = F.coalesce("payload", F.raise_error(error_message).cast("binary"))
        return (
            salted_join(self._spark.read.parquet(self._heads), payloads, ["address"])
            .withColumn(
                "payload", F.when(F.col("address").isNull(), b"").otherwise(payload)
            )
            .drop("address")
        )

    def _store_payloads(self, payloads: DataFrame) -> None:
        deduped_df = payloads.distinct().withColumn(
            "address", _address(F.col("payload"))
        )
        with freeing_shuffles(self._spark):
            deduped_df.write.parquet(self._payloads, compression="zstd")
        address_counts = (
            self._spark.read.parquet(self._payloads).groupBy("address").count()
        )
        if collision := address_counts.filter(F.col("count") > 1).first():
            raise DigestCollision(
                f"Different payloads share the address {collision.address.hex()}"
            )


def describe_records(records: DataFrame) -> DataFrame:
    """Return each record's capture metadata, with the length and SHA-1 of its full payload.

    Both values are computed from the payload bytes. A revisit inherits them from the referenced
    record, whose page id is ``refers_to``. They are null if that record is missing from the input.
    """
    header = F.col("head")
    payload_stats = F.struct(
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    metadata_df = stage(
        records.select(
            header_field(header, "WARC-Record-ID").alias("record_id"),
            header_field(header, "WARC-Type").alias("record_type"),
            header_field(header, "WARC-Target-URI").alias("url"),
            header_field(header, "WARC-Refers-To").alias("original_id"),
            header_field(header, "Page-ID").try_cast("bigint").alias("page_id"),
            payload_stats.alias("content"),
        )
    )
    is_revisit = F.col("record_type") == REVISIT
    originals = (
        metadata_df.filter(~is_revisit)
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(F.max(F.struct("page_id", "content")).alias("original"))
    )
    resolved_stats = F.when(is_revisit, F.col("original.content")).otherwise(
        F.col("content")
    )
    return salted_join(metadata_df, originals, ["original_id"]).select(
        "page_id",
        resolved_stats["payload_bytes"].alias("payload_bytes"),
        resolved_stats["payload_digest"].alias("payload_digest"),
        "record_type",
        F.when(is_revisit, F.col("original.page_id")).alias("refers_to"),
        "url",
        "record_id",
    )


def _address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))
