"""Jobs that run each operator on a full table in a data folder, using production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.columns import text_or_empty
from thermocast.llm.dimension_scan import build_inverted_lists
from thermocast.llm.metric_tree import build_metric_trees, quantize_vector
from thermocast.llm.mixing import (
    calibrate_mixture,
    compute_smoothed_targets,
    text_profile,
)
from thermocast.llm.packing import SEQUENCE_TOKENS, pack_pieces, tokenize_into_pieces
from thermocast.llm.pii import find_personal_data
from thermocast.llm.quality import MIN_SCORE, fit_quality_model, is_held_out
from thermocast.llm.sharding import assign_shards
from thermocast.llm.simhash import find_near_duplicate_groups
from thermocast.llm.token_counts import count_tokens
from thermocast.llm.vocabulary import DEFAULT_TOKENIZER, Vocabulary
from thermocast.llm.warc import extract_page_metadata, read_archives, write_archives
from thermocast.operators.skew import repartition_small_scan
from thermocast.sources.paths import join_path, escape_glob
from thermocast.sources.workspace import materialize, resolve_output_folder

MIXTURE_COLUMNS = ("source", "lang", "topic")
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(join_path(escape_glob(folder), f"{name}.parquet"))


def document_shards(spark: SparkSession, folder: str, n_shards: int = 8) -> DataFrame:
    """Return each document's shard, slot, size (byte length plus one) and text checksum."""
    text_bytes = text_or_empty("text").cast("binary")
    size = F.octet_length(text_bytes).cast("bigint") + 1
    docs = read_table(spark, folder, "documents")
    summaries = docs.select(
        "doc_id", size.alias("size"), F.crc32(text_bytes).alias("text_crc32")
    )
    # Shards are balanced by row count, so adding a shard reassigns all rows.
    sharded = assign_shards(summaries.withColumn("law", F.lit("rows")), n_shards)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def build_checksummed_pieces(
    docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Split documents into pieces of at most 2048 tokens and add the CRC-32 of each piece's token ids."""
    return tokenize_into_pieces(
        docs, Vocabulary(docs.sparkSession, tokenizer)
    ).withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(
    spark: SparkSession, folder: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return each piece's placement in a 2048-token sequence, with a checksum instead of its token ids."""
    return pack_pieces(
        build_checksummed_pieces(
            repartition_small_scan(read_table(spark, folder, "documents")), tokenizer
        ).drop("ids")
    )


def build_balanced_mixture(
    docs: DataFrame, keep_cols: list[str], tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return ``keep_cols``, ``topic``, ``n_tokens`` and sampling results for a mixture balanced on ``MIXTURE_COLUMNS``."""
    profile = text_profile(
        text_or_empty("text"), Vocabulary(docs.sparkSession, tokenizer)
    )
    profiles = materialize(
        docs.select(*keep_cols, profile.alias("profile")).select(
            *keep_cols, "profile.*"
        )
    )
    return calibrate_mixture(
        profiles, compute_smoothed_targets(profiles, MIXTURE_COLUMNS)
    )


def source_mixture(
    spark: SparkSession, folder: str, tokenizer: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return each document's sampling probability and outcome in a mixture balanced by source, language and topic."""
    docs = repartition_small_scan(read_table(spark, folder, "documents"))
    return build_balanced_mixture(docs, ["doc_id", "source", "lang"], tokenizer)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        repartition_small_scan(read_table(spark, folder, "documents"))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def largest_inner_products(
    spark: SparkSession, folder: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the exact top ``k`` neighbours by inner product for every ``query_every``-th id, quantizing to 1/1024."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_vector(F.col("embedding"), 1024).alias("embedding")
    )
    return build_metric_trees(vectors).search(
        vectors.filter(F.col("vec_id") % query_every == 0), k
    )


LARGEST_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS steps
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.steps, other.steps)::BIGINT AS score
    FROM vectors AS query JOIN vectors AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def nearest_neighbours(
    spark: SparkSession, folder: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours by cosine similarity for every ``query_every``-th id."""
    embeddings = read_table(spark, folder, "embeddings")
    return build_inverted_lists(embeddings).search(
        embeddings.filter(F.col("vec_id") % query_every == 0), k
    )


def archive_round_trip(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``archive_dir``, then read them back and return their metadata."""
    archive_dir = resolve_output_folder(spark, archive_dir)
    write_archives(read_table(spark, folder, "pages"), archive_dir)
    return extract_page_metadata(read_archives(spark, archive_dir))


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
), referred AS (
    SELECT *, CASE WHEN payload_bytes >= 100 THEN nullif(min(page_id) OVER copies, page_id) END AS refers_to
    FROM payloads WINDOW copies AS (PARTITION BY payload_digest)
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM referred
"""


def document_token_counts(
    spark: SparkSession,
    folder: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents longer than a training sequence."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), Vocabulary(spark, tokenizer), cache_dir
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: email, IP, card and phone counts, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(
        repartition_small_scan(read_table(spark, folder, "documents"))
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(
    spark: SparkSession, folder: str, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return each document's quality score, predicted label at threshold ``min_score``, and holdout flag."""
    docs = repartition_small_scan(read_table(spark, folder, "documents"))
    scored = fit_quality_model(docs, read_table(spark, folder, "labels")).score(docs)
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", predicted
    )
