"""Token counts, computed once per distinct text and tokenizer and cached across runs."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.batches import apply_text_udf
from thermocast.llm.columns import column, text_or_empty
from thermocast.llm.vocabulary import Vocabulary
from thermocast.operators.skew import join_skewed
from thermocast.sources.paths import escape_glob
from thermocast.sources.workspace import materialize, resolve_output_folder

CACHE_SCHEMA = "content_digest BINARY, n_tokens BIGINT, tokenizer_digest STRING"


def token_count(text: Column, vocabulary: Vocabulary) -> Column:
    """Count tokens without using the cache. ``text`` must not be null."""
    return apply_text_udf(
        lambda texts: vocabulary.encode(texts).value_lengths().cast(pa.int64()),
        "bigint",
        text,
    )


class TokenCountCache:
    """Token count cache backed by one tokenizer's partition of a Parquet table.

    Entries never become stale, so partial or duplicate appends are safe.
    """

    def __init__(self, spark: SparkSession, cache_dir: str, vocabulary: Vocabulary):
        self._spark = spark
        self._folder = cache_dir
        self._tokenizer_digest = vocabulary.digest
        spark.createDataFrame([], CACHE_SCHEMA).limit(0).write.parquet(
            cache_dir, "ignore", "tokenizer_digest"
        )

    def read(self) -> DataFrame:
        """Return the cached ``content_digest`` and ``n_tokens`` rows. Digests may be duplicated."""
        entries = self._spark.read.schema(CACHE_SCHEMA).parquet(
            escape_glob(self._folder)
        )
        return entries.filter(F.col("tokenizer_digest") == self._tokenizer_digest).drop(
            "tokenizer_digest"
        )

    def append(self, counts: DataFrame) -> None:
        """Append ``content_digest`` and ``n_tokens`` rows to the cache."""
        entries = counts.withColumn("tokenizer_digest", F.lit(self._tokenizer_digest))
        entries.write.parquet(self._folder, "append", "tokenizer_digest")


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row.

    Counts are read from the cache in ``cache_dir`` (a new cache by default), keyed by the SHA-256 of the normalised
    text and the SHA-256 of the tokenizer file and library version. Each distinct cache miss is first tokenized once
    and appended. If there are no misses, texts are read once and never shuffled.

    Null text is treated as empty, with zero bytes and tokens. Long texts are not truncated. Every row is returned,
    including duplicates and rows with null ids. Empty input returns no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    cache = TokenCountCache(spark, resolve_output_folder(spark, cache_dir), vocabulary)
    text = text_or_empty(text_col)
    # The digest is never null. Coalesce marks it non-nullable so that Spark does not recompute it for a null check.
    digest = F.coalesce(F.unhex(F.sha2(vocabulary.normalized(text), 256)), F.lit(b""))
    hashed_docs = docs.select(
        column(id_col).alias("doc_id"),
        F.octet_length(text).cast("bigint").alias("n_bytes"),
        digest.alias("content_digest"),
        text.alias("text"),
    )
    doc_keys = materialize(hashed_docs.drop("text"))
    cache_misses = materialize(
        doc_keys.select("content_digest")
        .distinct()
        .join(cache.read(), "content_digest", "anti")
    )
    if not cache_misses.isEmpty():
        # Duplicates are dropped map-side. Spark pushes the join below the shuffle if the misses can be broadcast.
        distinct_texts = hashed_docs.select("content_digest", "text").dropDuplicates(
            ["content_digest"]
        )
        uncached_texts = distinct_texts.join(cache_misses, "content_digest", "semi")
        cache.append(
            uncached_texts.select(
                "content_digest",
                token_count(F.col("text"), vocabulary).alias("n_tokens"),
            )
        )
    counts = (
        cache.read().groupBy("content_digest").agg(F.min("n_tokens").alias("n_tokens"))
    )
    return join_skewed(doc_keys, counts, ["content_digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )
