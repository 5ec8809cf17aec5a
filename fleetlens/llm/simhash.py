"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.llm.arrays import from_bits, prefix_sums, concat_ranges, to_bits
from fleetlens.llm.columns import look_up, map_texts, unique_column_name
from fleetlens.llm.pigeonhole import find_hamming_edges
from fleetlens.llm.words import Words, concat_strings
from fleetlens.operators.graph import with_component

_SHINGLE_SEED = 42


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a 64-bit SimHash as a signed long, by strict bitwise majority vote over the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Words in a shingle are joined by one space, and
    shingles are weighted by frequency. A text with fewer than ``shingle_words`` words forms a single shingle.
    Null texts and texts without words have fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words), "long", batch_bytes=1 << 20
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Groups are connected components, with edges between fingerprints that differ in at most ``max_distance`` bits.
    Texts without words form one group. Duplicate rows are preserved, and ``component_id`` is null only if
    every id in the group is null.
    """
    fingerprints = documents.select(
        F.col(doc_id).alias("doc_id"), simhash(text, shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints)
    clusters = materialize(
        _cluster_fingerprints(fingerprints, F.col("doc_id"), max_distance)
    )
    component_ids = look_up(
        clusters,
        F.col("component"),
        clusters.groupBy("component").agg(F.min("least")),
        "name",
    )
    return look_up(
        fingerprints,
        F.col("fingerprint"),
        component_ids.select("fingerprint", "name"),
        "component_id",
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`find_near_duplicate_groups` group, preserving all columns.

    Ties on id are broken by a hash of the text, and identical rows are deduplicated.
    """
    row_key = F.struct(
        F.isnull(doc_id).alias("unnamed"),
        F.col(doc_id).alias("id"),
        F.xxhash64(text).alias("text"),
    )
    fingerprints = documents.select(
        row_key.alias("identity"), simhash(text, shingle_words).alias("fingerprint")
    )
    min_keys = (
        _cluster_fingerprints(fingerprints, F.col("identity"), max_distance)
        .groupBy("component")
        .agg(F.min("least").alias("least"))
    )
    join_key = unique_column_name(documents, "identity")
    # Match the other side's exact key type so the join needs no cast and reuses the deduplication shuffle.
    deduplicated = documents.withColumn(
        join_key, row_key.cast(min_keys.schema["least"].dataType)
    ).dropDuplicates([join_key])
    return deduplicated.join(
        min_keys.select(F.col("least").alias(join_key)), join_key, "left_semi"
    ).drop(join_key)


def _cluster_fingerprints(
    fingerprints: DataFrame, sort_key: Column, max_distance: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum sort key (``least``) and connected ``component``.

    Identical fingerprints are deduplicated here, before the Hamming distance search.
    """
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )
    return with_component(
        distinct,
        "fingerprint",
        find_hamming_edges(distinct.select("fingerprint"), max_distance),
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts))
    tokens = words.vocabulary.take(words.codes)
    buffer = concat_strings(tokens, b" ")
    offsets = prefix_sums(pc.binary_length(tokens).to_numpy() + 1)

    shingle_counts = np.maximum(words.lengths - shingle_words + 1, words.lengths > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = np.minimum(starts + shingle_words, words.bounds[1:][text_indices])
    shingles = map(
        buffer.__getitem__,
        map(slice, offsets[starts].tolist(), (offsets[stops] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)),
        np.uint64,
        len(starts),
    )

    # Deriving bit counts from byte histograms takes one eighth of the work of counting bits directly.
    byte_to_bits = to_bits(np.arange(256))[:, :8].astype(np.float64)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        from_bits(2 * np.hstack(bit_counts) > shingle_counts[:, None]).view(np.int64)
    )
