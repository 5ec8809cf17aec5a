"""Tokenize documents and split the token ids into pieces that fit in a training sequence."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.arrays import prefix_sums, concat_ranges
from fleetlens.llm.columns import iter_text_batches
from fleetlens.llm.words import Words

# A worker clears its cache of words and their token ids once it exceeds this size.
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 2000
# Sample text used to detect whether whitespace or neighbouring words affect a tokenizer's output.
_PROBE_TEXT = " Don't  stop:\tthe 12,5 cafés\n\nof the\vNew York\f\r\nof the end. "


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    max_length: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each full text without adding special tokens, append ``end_id``, and split every ``max_length`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian 32-bit integers.
    A null text is treated as empty and yields only ``end_id``. Rows are processed independently, regardless of id.
    ``tokenizer_file`` is read on the driver, so executors do not need access to it.
    """
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # The broadcast value outlives the task, so later tasks on this worker reuse the encoder's cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = _Encoder(state["definition"])
        for batch in batches:
            row_offset = 0
            for texts in iter_text_batches(batch["text"], 8 << 20):
                ids, offsets = state["encoder"].encode(texts)
                yield _split_into_pieces(
                    batch["doc_id"].slice(row_offset, len(texts)),
                    ids,
                    offsets,
                    max_length,
                    end_id,
                )
                row_offset += len(texts)
            pa.default_memory_pool().release_unused()

    texts = documents.select(
        F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")
    )
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


class _Encoder:
    """Caches token ids per distinct word if the tokenizer ignores whitespace; otherwise encodes full texts."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        ids_by_word = self._encode_words(_PROBE_TEXT.split())
        ids_by_text = self._encode_texts([_PROBE_TEXT])
        self._word_by_word = ids_by_word.flatten().equals(ids_by_text.flatten())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets delimiting each text."""
        if not self._word_by_word:
            encoded = self._encode_texts(texts.to_pylist())
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy().astype(
                np.int64
            )
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        words = Words.split(texts.cast(pa.string()))
        vocab_indices = (
            pc.index_in(self._words, value_set=words.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode_words(batch.to_pylist()) for batch in batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        encoded = self._ids.take(cache_indices[words.codes])
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings],
            pa.list_(pa.uint32()),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.uint32())
        )


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    max_length: int,
    end_id: int,
) -> pa.RecordBatch:
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    n_pieces = -(-doc_lengths // max_length)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(
        doc_lengths[doc_indices] - piece_indices * max_length, max_length
    )
    buffers = [
        None,
        pa.py_buffer((prefix_sums(lengths) * ids.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(lengths), buffers),
        }
    )
