"""Quality rules: remove boilerplate lines repeated across a host's documents, then check the remaining text.

Only line hashes and sizes are shuffled. Lines shared by an entire host are counted with partial
aggregation, and no step collects all documents for a given host or line.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.llm.arrays import hash_columns, prefix_sums
from fleetlens.llm.columns import (
    as_struct,
    look_up,
    map_texts,
    unique_column_name,
    text_or_empty,
)
from fleetlens.llm.words import Words, hash_strings


@dataclass(frozen=True)
class LineFrequencyLimits:
    """A line is removed if it appears in more than ``max_documents`` or more than ``max_share`` of a host's documents.

    ``max_share`` only applies to lines found in at least ``min_documents`` documents. A document is flagged as
    ``depleted`` if less than ``min_kept_share`` of its words remain.
    """

    max_documents: int = 20
    max_share: float = 0.05
    min_documents: int = 4
    min_kept_share: float = 0.25


def compute_text_metrics(text: Column | str) -> Column:
    """Return a struct of text metrics, all 0 for null. Words are split on ASCII whitespace and compared exactly.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (occurrences of ``#*$%&|<>``),
    ``n_dup_lines`` (non-blank duplicates of an earlier line) and ``n_repeat_words`` (words in repeated trigrams).
    """
    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(text, _compute_batch_metrics, schema)


def is_too_short_or_repetitive(
    metrics: Column, min_words: int = 50, max_repeat_percent: int = 50
) -> Column:
    n_words = metrics["n_words"]
    return (n_words < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
    )


def remove_frequent_lines(
    documents: DataFrame,
    limits: LineFrequencyLimits = LineFrequencyLimits(),
    *,
    doc_id: str = "doc_id",
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Add ``clean_text``, ``n_removed_lines`` and ``depleted`` columns, replacing any with the same name.

    Line matching ignores case, punctuation and spacing, and treats all numbers as equal. Lines without a letter or
    digit are kept. Null text is treated as empty, and text without words is flagged as ``depleted``. Null hosts form
    one group. Rows with the same id, host and text count as one document and get the same result.
    """
    doc_key = F.struct(
        F.col(doc_id).alias("id"),
        F.xxhash64(F.isnull(host), host, text).alias("content"),
    )
    line_metadata = map_texts(
        text, _describe_lines, "array<struct<place:int,line:long,n_words:long>>"
    )
    doc_lines = documents.select(
        doc_key.alias("document"),
        F.col(host).alias("host"),
        line_metadata.alias("lines"),
    )
    doc_lines = materialize(doc_lines.dropDuplicates(["document"]))

    host_counts = doc_lines.groupBy("host").count()
    line_hashes = doc_lines.select(
        "host", F.explode(F.array_distinct("lines.line")).alias("line")
    )
    line_counts = line_hashes.groupBy("host", "line").agg(F.count("*").alias("holders"))
    doc_frequency = F.col("holders")
    line_counts = line_counts.filter(
        doc_frequency >= min(limits.min_documents, limits.max_documents + 1)
    )
    frequent_lines = look_up(line_counts, F.col("host"), host_counts, "of").filter(
        (doc_frequency > limits.max_documents)
        | (doc_frequency > limits.max_share * F.col("of"))
    )

    line_key = F.struct("host", "line")
    total_words = F.aggregate(
        "lines.n_words", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    lines = doc_lines.withColumn("all_words", total_words).select(
        "document", "host", "all_words", F.inline("lines")
    )
    removal_summary = F.struct(
        F.collect_list("place").alias("places"),
        (F.sum("n_words") > (1 - limits.min_kept_share) * F.max("all_words")).alias(
            "depleted"
        ),
    )
    removals = (
        look_up(
            lines,
            line_key,
            materialize(frequent_lines.select(line_key.alias("key"), F.lit(True))),
            "frequent",
        )
        .filter("frequent")
        .groupBy("document")
        .agg(removal_summary)
    )

    removal_col = unique_column_name(documents, "removal")
    is_blank_col = unique_column_name(documents, "wordless")
    removed_indices = F.col(removal_col)["places"]
    with_removals = look_up(
        documents.withColumn(is_blank_col, ~text_or_empty(text).rlike(r"\S")),
        doc_key,
        removals,
        removal_col,
    )
    return with_removals.withColumns(
        {
            "clean_text": F.coalesce(
                _remove_lines_at(F.col(text), removed_indices), text_or_empty(text)
            ),
            "n_removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
                "long"
            ),
            "depleted": F.coalesce(F.col(removal_col)["depleted"], F.col(is_blank_col)),
        }
    ).drop(removal_col, is_blank_col)


def _remove_lines_at(text: Column, indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), indices
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        indices.isNotNull(),
        F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0],
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lines and the index of the text each line came from."""
    lines_per_text = pc.split_pattern(texts, "\n")
    return lines_per_text.flatten(), np.repeat(
        np.arange(len(texts)), pc.list_value_length(lines_per_text)
    )


def _describe_lines(texts: pa.Array) -> pa.Array:
    lines, text_indices = _split_lines(texts)
    words = Words.split(lines).folded()
    word_hashes = hash_strings(
        pc.replace_substring_regex(words.vocabulary, r"\pN+", "0")
    )[words.codes]
    word_positions = (np.arange(len(words.codes)) - words.bounds[words.owners]).astype(
        np.uint64
    )
    nonempty_indices = np.flatnonzero(words.lengths)
    line_metadata = as_struct(
        place=(
            nonempty_indices
            - np.searchsorted(text_indices, text_indices[nonempty_indices])
        ).astype(np.int32),
        line=np.add.reduceat(
            hash_columns([word_hashes, word_positions]), words.bounds[nonempty_indices]
        ).view(np.int64),
        n_words=words.lengths[nonempty_indices],
    )
    offsets = prefix_sums(
        np.bincount(text_indices[nonempty_indices], minlength=len(texts))
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), line_metadata)


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    lines, text_indices = _split_lines(texts)
    line_words = Words.split(lines)
    words = line_words._replace(
        bounds=line_words.bounds[
            np.searchsorted(text_indices, np.arange(len(texts) + 1))
        ]
    )
    line_keys = np.sort(
        (text_indices * len(lines) + lines.dictionary_encode().indices.to_numpy())[
            line_words.lengths > 0
        ]
    )
    return as_struct(
        n_words=words.lengths,
        word_chars=words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        n_symbols=words.count_characters("#*$%&|<>"),
        n_dup_lines=np.bincount(
            line_keys[1:][np.diff(line_keys) == 0] // len(lines), minlength=len(texts)
        ),
        n_repeat_words=words.total(words.in_repeated_window(3)),
    )
