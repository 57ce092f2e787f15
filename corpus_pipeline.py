"""Five-stage pipeline that turns raw documents into token ids for packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last return only ``DOCUMENT_COLUMNS``: any other columns are dropped, regardless of name. Texts are
never truncated, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocast.llm.jobs import (
    build_checksummed_pieces,
    build_balanced_mixture,
    read_table,
)
from thermocast.llm.mixing import replicate_sampled_rows
from thermocast.llm.packing import pack_pieces
from thermocast.llm.pii import mask_personal_data
from thermocast.llm.quality import fit_quality_model
from thermocast.llm.simhash import drop_near_duplicates
from thermocast.operators.skew import repartition_small_scan
from thermocast.session import get_session
from thermocast.sources.paths import join_path
from thermocast.sources.store import table_exists, read_saved, save
from thermocast.sources.workspace import resolve_output_folder

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Null and empty texts are dropped.

    Only the text is scored, so duplicate rows are kept or dropped together. Nulls in other columns are preserved.
    """
    docs = repartition_small_scan(docs.select(DOCUMENT_COLUMNS))
    return fit_quality_model(docs, read_table(spark, sf_dir, "labels")).keep_good(docs)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per group of exact or near duplicates.

    Null and empty texts count as duplicates of each other, and null ids sort last.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def mask_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` for changed texts. All rows are kept, including nulls and duplicates."""
    masked = mask_personal_data(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original"))
    )
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample about 60% of the tokens without replacement to better balance sources, languages and topics.

    A null source or language is its own category, a null text has no tokens, and rows with the same id share a
    random draw.
    """
    return replicate_sampled_rows(
        build_balanced_mixture(docs, DOCUMENT_COLUMNS)
    ).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the pieces of all rows, including duplicates, into sequences of at most 2048 tokens.

    Null texts are treated as empty. The pieces keep their token ids, which ``packing.assemble_sequences``
    concatenates into full sequences.
    """
    return pack_pieces(build_checksummed_pieces(docs))


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_documents),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each stage's output to Parquet and reading it back.

    Outputs are stored by stage name in ``out_dir``, which defaults to a new directory on shared storage. Completed
    stages are skipped, so an interrupted job resumes where it left off, and a new corpus needs a new directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    out_dir = resolve_output_folder(spark, out_dir)
    for name, stage in PIPELINE_STAGES:
        path = join_path(out_dir, name)
        docs = (
            read_saved(spark, path)
            if table_exists(spark, path)
            else save(stage(spark, docs, sf_dir), path)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="folder of documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--out-dir",
        required=True,
        help="folder for the results; finished stages in it are reused",
    )
    args = parser.parse_args(argv)
    spark = get_session("thermocast corpus pipeline")
    run_pipeline(spark, args.data_dir, args.out_dir)
    for name, _ in PIPELINE_STAGES:
        print(
            f"{name}: {read_saved(spark, join_path(args.out_dir, name)).count()} rows"
        )


if __name__ == "__main__":
    main()
