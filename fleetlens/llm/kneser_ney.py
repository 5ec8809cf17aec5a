"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained on a full corpus.

Text is lowercased (A-Z only), split on ASCII whitespace and terminated with one end token. Null text is
treated as empty and yields only the end token. N-grams are not pruned and rows are not deduplicated.

Training takes one shuffle for the vocabulary and one per order. Each n-gram shard is written as a sorted
hash array and emits the inputs for the next lower order: continuation counts for the n-gram suffixes
and successor statistics for their contexts. Scoring tasks memory-map the arrays.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import Folder, materialize, create_temp_folder
from fleetlens.llm.arrays import hash_columns
from fleetlens.llm.columns import (
    as_struct,
    map_texts,
    unique_column_name,
    iter_text_batches,
    text_or_empty,
    with_struct_fields,
)
from fleetlens.llm.files import open_file, write_file
from fleetlens.llm.hash_arrays import (
    BLOCK_SCHEMA,
    PrefetchedTable,
    ShardedHashTable,
    reduce_shards,
    sum_by_key,
    partition_into_blocks,
)
from fleetlens.llm.words import Words, hash_strings
from fleetlens.session import session_settings

# Word ids: 0 is the unknown token, 1 is the start token, and vocabulary ids begin at 2.
_START, _FIRST_WORD = 1, 2
# A lower-order n-gram stores its count, its total successor count, and the number of successors with count 1, 2 and 3+.
_LOWER_ORDER_FIELDS = 5
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = [0.0, 0.5, 1.0, 1.5]
# A batch has about one distinct word for every eight tokens.
_TOKENS_PER_DISTINCT_WORD = 8
_SCORE_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: the storage location of its hash arrays and its global statistics."""

    uri: str
    order: int
    shards: int
    size_bytes: int = 0
    train_tokens: int = 0
    vocabulary_size: int = 0
    discounts: list[list[float]] | None = None
    empty_context: list[int] | None = None

    def vocabulary(self) -> ShardedHashTable:
        """Return the table that maps each word to its count and id."""
        return ShardedHashTable(
            f"{self.uri}/words",
            self.shards // _TOKENS_PER_DISTINCT_WORD + 1,
            2,
            np.uint64,
        )

    def grams(self, n: int) -> ShardedHashTable:
        return ShardedHashTable(
            f"{self.uri}/{n}-grams",
            self.shards,
            1 if n == self.order else _LOWER_ORDER_FIELDS,
        )

    def tables(self) -> list[ShardedHashTable]:
        return [self.vocabulary(), *(self.grams(n) for n in range(1, self.order + 1))]


def train_language_model(
    documents: DataFrame,
    path: str | None = None,
    *,
    text: str = "text",
    order: int = 3,
    shard_bytes: int = 4 << 20,
) -> LanguageModel:
    """Train a model on all ``documents`` and write it to the new folder ``path``, or to a shared temporary folder.

    One shard is created per ``shard_bytes`` of text, which bounds task memory regardless of corpus size.
    A model trained on no documents has an empty vocabulary and assigns probability 1 to the unknown token.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = documents.sparkSession
    texts = documents.select(text_or_empty(text).alias("text"))
    folder = (
        Folder(spark, path) if path else create_temp_folder(spark, "language-model")
    )
    if folder.make().names():
        raise FileExistsError(f"{folder.path} is not empty")
    corpus_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    model = LanguageModel(folder.uri, order, corpus_bytes // shard_bytes + 1)

    vocabulary = model.vocabulary()
    blocks = _count_batches(texts, partial(_count_words, vocabulary))
    _execute_step(
        reduce_shards(
            blocks,
            vocabulary.shards,
            (1, 1),
            partial(_write_vocabulary_shard, vocabulary),
        )
    )
    blocks = _count_batches(texts, partial(_count_ngrams, model, vocabulary))
    for n in range(order, 0, -1):
        table = model.grams(n)
        blocks = reduce_shards(
            blocks,
            table.shards,
            (n, table.fields),
            partial(_write_ngram_shard, table, n),
        )
    _execute_step(blocks)

    model = _with_count_statistics(spark, replace(model, size_bytes=folder.size()))
    write_file(f"{model.uri}/model.json", [json.dumps(asdict(model)).encode()])
    return model


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    uri = Folder(spark, path).uri
    with open_file(f"{uri}/model.json") as metadata_file:
        return LanguageModel(**json.loads(metadata_file.read()) | {"uri": uri})


def with_perplexity(
    documents: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    max_mapped_bytes: int = 64 << 30,
) -> DataFrame:
    """Score the full text of each row and add these columns, replacing any with the same name:

    ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (log10 probability of the text),
    ``perplexity``, and ``base_score`` (log10 probability under a unigram baseline with add-one smoothing).

    Models up to ``max_mapped_bytes`` are fully memory-mapped by every task, so set it to what a worker can cache.
    For larger models, lookups are shuffled to tasks that map a few shards each. Both paths give the same scores.
    """
    if model.size_bytes > max_mapped_bytes:
        return _score_by_shuffle(documents, model, text)
    return with_struct_fields(
        documents,
        map_texts(text, partial(_score_texts, model, model.tables()), _SCORE_SCHEMA),
    )


def _score_by_shuffle(
    documents: DataFrame, model: LanguageModel, text: str
) -> DataFrame:
    row_id_col = unique_column_name(documents, "number")
    scores_col = unique_column_name(documents, "scores")
    documents = materialize(
        documents.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    tables = model.tables()
    entry_cols = [f"entries_{n}" for n in range(model.order + 1)]

    def compute_lookup_hashes(
        n: int, batch: pa.Array, *vocab_entries: pa.Array
    ) -> pa.Array:
        hashes, stream, starts = _tokenize(batch, model.order)
        keys = (
            _lookup_counts_and_ids(
                PrefetchedTable(*vocab_entries, tables[0].fields), hashes
            )[1]
            if n
            else hashes
        )
        lookup_hashes = _hash_ngrams(keys[stream], max(n, 1)).view(np.int64)
        return pa.ListArray.from_arrays(
            np.append(starts, len(stream)).astype(np.int32), lookup_hashes
        )

    def fetch_entries(n: int, df: DataFrame) -> DataFrame:
        lookup_hashes = map_texts(
            "text",
            partial(compute_lookup_hashes, n),
            "array<long>",
            beside=df.columns[2:],
        )
        requests = df.select(
            "owner", F.explode(F.array_distinct(lookup_hashes)).alias("hash")
        )
        return tables[n].fetch(requests).toDF("owner", entry_cols[n])

    def score_batch(batch: pa.Array, *entries: pa.Array) -> pa.Array:
        return _score_texts(
            model,
            [
                PrefetchedTable(fetched, table.fields)
                for fetched, table in zip(entries, tables)
            ],
            batch,
        )

    texts = documents.select(
        F.col(row_id_col).alias("owner"), F.col(text).alias("text")
    )
    with_entries = with_vocab = materialize(
        texts.join(fetch_entries(0, texts), "owner")
    )
    for n in range(1, model.order + 1):
        with_entries = with_entries.join(fetch_entries(n, with_vocab), "owner")
    scored = with_entries.select(
        "owner", map_texts("text", score_batch, _SCORE_SCHEMA, beside=entry_cols)
    ).toDF(row_id_col, scores_col)
    return with_struct_fields(
        documents.join(scored, row_id_col), F.col(scores_col)
    ).drop(row_id_col, scores_col)


def _execute_step(df: DataFrame) -> None:
    """Execute ``df`` for the files it writes as a side effect, and clean up its shuffle files immediately."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        df.write.format("noop").mode("append").save()


def _count_batches(
    texts: DataFrame, count_fn: Callable[[pa.Array], pa.RecordBatch]
) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_fn(chunk)
            for batch in batches
            for chunk in iter_text_batches(batch["text"])
        )

    return texts.mapInArrow(count_partition, BLOCK_SCHEMA)


def _tokenize(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, a flat stream of indices into them, and the start offset of each text.

    Each text is left-padded with ``order - 1`` start tokens, which have index -1.
    """
    words = Words.split(pc.ascii_lower(texts))
    # Words are never empty, so the empty string can represent the end token.
    hashes = np.append(hash_strings(words.vocabulary), hash_strings(pa.array([""])))
    offsets = words.bounds + order * np.arange(len(texts) + 1)
    stream = np.full(offsets[-1], -1)
    stream[np.arange(len(words.codes)) + order * words.owners + order - 1] = words.codes
    stream[offsets[1:] - 1] = len(hashes) - 1
    return hashes, stream, offsets[:-1]


def _lookup_counts_and_ids(
    vocabulary: ShardedHashTable, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and id of each distinct token, with the start token appended last."""
    counts, ids = vocabulary.look_up(hash_columns([hashes]))
    return np.append(counts, np.uint64(0)), np.append(ids, np.uint64(_START))


def _count_words(vocabulary: ShardedHashTable, texts: pa.Array) -> pa.RecordBatch:
    hashes, stream, _ = _tokenize(texts, order=1)
    return partition_into_blocks(
        np.vstack([hashes, np.bincount(stream).astype(np.uint64)]), 1, vocabulary.shards
    )


def _write_vocabulary_shard(
    vocabulary: ShardedHashTable, shard: int, entries: np.ndarray
) -> None:
    hashes, (_, counts) = sum_by_key(entries, 1)
    # Frequent words get small ids, which compress well.
    ranks = np.argsort(np.argsort(counts, kind="stable")[::-1]).astype(np.uint64)
    vocabulary.write(
        shard,
        hashes,
        np.vstack([counts, ranks * vocabulary.shards + shard + _FIRST_WORD]),
    )


def _count_ngrams(
    model: LanguageModel, vocabulary: ShardedHashTable, texts: pa.Array
) -> pa.RecordBatch:
    hashes, stream, _ = _tokenize(texts, model.order)
    ids = _lookup_counts_and_ids(vocabulary, hashes)[1][stream]
    ngram_ends = np.flatnonzero(stream >= 0)
    entries = np.ones((model.order + 1, len(ngram_ends)), np.uint64)
    for position in range(model.order):
        entries[position] = ids[ngram_ends - model.order + 1 + position]
    return partition_into_blocks(entries, model.order, model.shards)


def _write_ngram_shard(
    table: ShardedHashTable, n: int, shard: int, entries: np.ndarray
) -> pa.RecordBatch | None:
    """Write a shard of order ``n`` and return its partial counts for the next lower order.

    Singleton successors are not counted explicitly: they are the context total minus the repeated successors' counts.
    A highest-order context occurs as often as it ends an n-gram, so its total is carried in the suffix entries.
    Most n-grams are singletons and therefore emit one entry instead of two.
    """
    hashes, entries = sum_by_key(entries, n)
    is_highest_order = table.fields == 1
    if not is_highest_order:
        entries[n + 2] = entries[n + 1] - entries[n + 2]
    if n == 1:
        return table.write(shard, hashes, entries[1:])
    # Two start tokens indicate a padded shorter n-gram. Nothing can precede it, so the lower order uses its raw count.
    is_unpadded = entries[1] != _START
    counts = entries[n]
    table.write(shard, hashes[is_unpadded], entries[n:, is_unpadded])

    adds_to_total = (entries[n - 2] == _START) | (not is_highest_order)
    emits_context = is_unpadded & (adds_to_total | (counts > 1))
    lower_entries = np.zeros(
        (n - 1 + _LOWER_ORDER_FIELDS, len(is_unpadded) + emits_context.sum()), np.uint64
    )
    suffixes = lower_entries[:, : len(is_unpadded)]
    contexts = lower_entries[:, len(is_unpadded) :]
    suffixes[: n - 1], suffixes[n - 1], suffixes[n] = (
        entries[1:n],
        np.where(is_unpadded, 1, counts),
        counts * is_highest_order,
    )
    counts = counts[emits_context]
    contexts[: n - 1], contexts[n] = (
        entries[: n - 1, emits_context],
        counts * adds_to_total[emits_context],
    )
    contexts[n + 1], contexts[n + 2], contexts[n + 3] = (
        counts * (counts > 1),
        counts == 2,
        counts > 2,
    )
    return partition_into_blocks(lower_entries, n - 1, table.shards)


def _with_count_statistics(spark: SparkSession, model: LanguageModel) -> LanguageModel:
    """Return ``model`` with statistics derived from each table's total count and counts of counts (1 to 4 and 5+)."""

    def summarise_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = model.tables()
        sums = np.zeros((len(tables), 6), np.int64)
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            for row, table in zip(sums, tables):
                if shard < table.shards:
                    counts = table.first_field(shard).astype(np.int64)
                    row += [
                        counts.sum(),
                        *np.bincount(np.minimum(counts, 5), minlength=6)[1:],
                    ]
        yield pa.record_batch({"place": np.arange(sums.size), "value": sums.ravel()})

    sums = (
        spark.range(model.shards)
        .mapInArrow(summarise_shards, "place long, value long")
        .groupBy("place")
        .sum("value")
    )
    vocab_stats, *ngram_stats = np.reshape(
        [value for _, value in sorted(sums.collect())], (-1, 6)
    ).tolist()
    return replace(
        model,
        train_tokens=vocab_stats[0],
        vocabulary_size=sum(vocab_stats[1:]),
        discounts=[_estimate_discounts(*row[1:5]) for row in ngram_stats],
        empty_context=[*ngram_stats[0][:3], sum(ngram_stats[0][3:])],
    )


def _estimate_discounts(*counts_of_counts: int) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not all(counts_of_counts):
        return _FALLBACK_DISCOUNTS
    scale = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    estimates = [
        k - (k + 1) * scale * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    ]
    return [0.0, *estimates] if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _hash_ngrams(ids: np.ndarray, n: int) -> np.ndarray:
    """Return the hash of the n-gram ending at each position of a token stream."""
    return hash_columns(np.roll(ids, shift) for shift in reversed(range(n)))


def _score_texts(
    model: LanguageModel,
    tables: list[ShardedHashTable | PrefetchedTable],
    texts: pa.Array,
) -> pa.Array:
    hashes, stream, starts = _tokenize(texts, model.order)
    word_counts, word_ids = _lookup_counts_and_ids(tables[0], hashes)
    ids = word_ids[stream]
    n_outcomes = model.vocabulary_size + 1

    probability = 1 / n_outcomes
    context_stats = model.empty_context
    for n, (table, discounts) in enumerate(
        zip(tables[1:], np.array(model.discounts)), start=1
    ):
        if n == 1:
            counts, *next_context_stats = table.look_up(hash_columns([word_ids]))[
                :, stream
            ]
        else:
            counts, *next_context_stats = table.look_up(_hash_ngrams(ids, n))
        total, *successor_counts = context_stats
        backoff_mass = sum(
            discount * n_successors
            for discount, n_successors in zip(discounts[1:], successor_counts)
        )
        interpolated = (
            counts - discounts[np.minimum(counts, 3)] + backoff_mass * probability
        ) / np.maximum(total, 1)
        probability = np.where(np.greater(total, 0), interpolated, probability)
        context_stats = [np.roll(field, 1) for field in next_context_stats]

    def sum_per_text(values: np.ndarray | int) -> np.ndarray:
        return np.add.reduceat(np.where(stream >= 0, values, 0), starts)

    n_tokens = sum_per_text(1)
    score = sum_per_text(np.log10(probability))
    return as_struct(
        n_tokens=n_tokens,
        n_known=sum_per_text((word_counts > 0)[stream]),
        base_score=sum_per_text(
            np.log10((word_counts + 1) / (model.train_tokens + n_outcomes))[stream]
        ),
        score=score,
        perplexity=10 ** (-score / n_tokens),
    )
