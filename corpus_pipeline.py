"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes the full output
of the previous stage. All stages except the last preserve the columns of ``docs``, including extra columns with any
name. Every stage processes texts without truncation and returns an empty DataFrame for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import Folder, create_temp_folder
from fleetlens.llm.decontamination import drop_contaminated
from fleetlens.llm.packing import pack_token_pieces
from fleetlens.llm.pii import mask_pii
from fleetlens.llm.queries import (
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    read_corpus_table,
)
from fleetlens.llm.simhash import drop_near_duplicates
from fleetlens.llm.weak_labels import drop_low_quality, fit_quality_model
from fleetlens.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the documents and drop those it rejects.

    Texts that are null or contain no words are dropped. Duplicate rows get the same prediction and are not
    deduplicated.
    """
    return drop_low_quality(docs, fit_quality_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Exact duplicate rows are also deduplicated. Texts that are null or contain no words form a single group, and
    null ids sort last.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing an item from the corpus benchmark. Null texts, empty texts and duplicates are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    return mask_pii(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    A null or empty text yields a single-token chunk. Duplicate rows are packed separately; extra columns are dropped.
    """
    return pack_token_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii", mask_private_spans),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the corpus, checkpointing each stage's output as Parquet on shared storage.

    Checkpoints are temporary unless ``work_dir`` is given. Each output is written to a staging directory and renamed
    to the stage name only once complete, so an interrupted run resumes after the last completed stage. Use a separate
    ``work_dir`` for each corpus.
    """
    checkpoint_root = (
        Folder(spark, work_dir) if work_dir else create_temp_folder(spark, "pipeline")
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        checkpoint_dir = checkpoint_root / name
        if not checkpoint_dir.exists():
            staging_dir = checkpoint_root / f"draft-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            staging_dir.move_to(checkpoint_dir)
        docs = spark.read.parquet(checkpoint_dir.path)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "work", help="folder for the stages' results; give the same one again to resume"
    )
    args = parser.parse_args(argv)
    run(build_session(), args.corpus, args.work)


if __name__ == "__main__":
    main()
