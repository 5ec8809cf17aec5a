"""Queries that run each corpus operator with its standard settings on the full tables of a corpus folder.

The folder contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each stored as ``<table>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import materialize, create_temp_folder
from fleetlens.llm.decontamination import with_benchmark_matches
from fleetlens.llm.kneser_ney import train_language_model, with_perplexity
from fleetlens.llm.line_rules import (
    remove_frequent_lines,
    compute_text_metrics,
    is_too_short_or_repetitive,
)
from fleetlens.llm.main_text import with_main_text
from fleetlens.llm.packing import pack_pieces
from fleetlens.llm.pii import find_pii_spans
from fleetlens.llm.simhash import find_near_duplicate_groups
from fleetlens.llm.tokens import tokenize_into_pieces
from fleetlens.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    cross_fit_toxicity_model,
    text_sampling_hash,
    with_toxicity,
    with_verdict,
)
from fleetlens.llm.warc import read_warc, sha1_base32, with_response, write_warc
from fleetlens.llm.weak_labels import fit_quality_model, with_quality

SEQUENCE_TOKENS = 2048
TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a trigram model trained on six of seven folds; the other is marked ``held_out``."""
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", _is_in_fold(2, of=7).alias("held_out"), "text"
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return with_perplexity(documents, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count, best match and all ``matches``."""
    documents = read_corpus_table(spark, folder, "documents")
    benchmark = read_corpus_table(spark, folder, "benchmark")
    best_match = F.get("matches", 0)
    return with_benchmark_matches(documents.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(best_match["similarity"], F.lit(0.0)).alias("similarity"),
        *(
            best_match[field].alias(field)
            for field in ("item_id", "first_word", "n_words")
        ),
        "matches",
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and return each page's payload size and digest."""
    archive_dir = create_temp_folder(spark, "archives").path
    write_warc(read_corpus_table(spark, folder, "pages"), archive_dir)
    records = read_warc(spark, archive_dir).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        sha1_base32("payload").alias("payload_digest"),
    )
    return with_response(
        materialize(records), ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "response.payload_bytes",
        "response.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("response.page_id")).alias(
            "refers_to"
        ),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity. Labels in the ``held_out`` fold (one of five) are never used.

    All other labels calibrate the thresholds for ``flagged``, using out-of-fold scores for the training texts;
    ``predicted`` uses the default threshold. A document with multiple labels is toxic if any of them is positive.
    """
    held_out = _is_in_fold(0, of=5)
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "text", "lang"
    )
    labels = (
        read_corpus_table(spark, folder, "labels")
        .filter(~held_out)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    model, out_of_fold = cross_fit_toxicity_model(documents, labels)
    scored = materialize(
        with_toxicity(documents, model)
        .withColumn("lot", text_sampling_hash())
        .drop("text")
    )
    labelled = scored.join(labels, "doc_id").join(
        F.broadcast(out_of_fold), "lot", "left"
    )
    thresholds = materialize(
        calibrate_thresholds(
            labelled.withColumn("score", F.coalesce("unseen_score", "score"))
        )
    )
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    return with_verdict(scored, thresholds).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "threshold",
        "flagged",
    )


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII ``spans``, with counts and a digest for the four most common kinds."""
    kinds = ["email", "ip", "card", "phone"]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    documents = read_corpus_table(spark, folder, "documents")
    return documents.select("doc_id", find_pii_spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return text metrics per document, marked ``kept`` unless short, repetitive or mostly its source's boilerplate."""
    documents = read_corpus_table(spark, folder, "documents").select(
        "doc_id", "source", "text"
    )
    failed = is_too_short_or_repetitive(F.col("measures"))
    return remove_frequent_lines(
        documents.withColumn("measures", compute_text_metrics("text"))
    ).select(
        "doc_id",
        "measures.*",
        failed.alias("base_failed"),
        (~failed & ~F.col("depleted")).alias("kept"),
        "n_removed_lines",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a quality classifier trained on the unlabelled corpus."""
    documents = read_corpus_table(spark, folder, "documents")
    return with_quality(documents, fit_quality_model(documents)).select(
        "doc_id", "quality_score", "kept"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = with_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_pieces(
        tokenize_with_checksums(read_corpus_table(spark, folder, "documents")).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def tokenize_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize ``documents`` into pieces with a CRC32 of their ids. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(documents, tokenizer_path, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % of == fold, F.lit(False)
    )
