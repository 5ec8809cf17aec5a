import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetlens.llm.packing import assemble_sequences, pack_pieces, plan_best_fit
from fleetlens.llm.tokens import tokenize_into_pieces
from tests.helpers import sort_rows, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_prose


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_plan_matches_reference_best_fit(histogram):
    loads = Counter()
    for run in plan_best_fit(histogram, 24):
        for piece_index in range(run.pieces):
            sequence_id = run.first_sequence + piece_index // run.per_sequence
            assert (
                loads[sequence_id]
                == run.first_offset + piece_index % run.per_sequence * run.length
            )
            loads[sequence_id] += run.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == reference_best_fit(
        list(Counter(histogram).elements()), 24
    )


def test_plan_size_is_bounded_and_oversized_pieces_are_rejected():
    rng = random.Random(1)
    assert (
        len(
            plan_best_fit(
                {length: rng.randrange(10**12) for length in range(1, 2049)}, 2048
            )
        )
        < 20_000
    )
    with pytest.raises(ValueError):
        plan_best_fit({2049: 1}, 2048)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_piece_token_ids_match_full_text_tokenization(spark, name):
    rng = random.Random(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        "it",
        "'s",
        "Σ",
        "İ",
        "42",
        "!",
        " ",
        " ",
        "\n",
        "\N{COMBINING ACUTE ACCENT}",
        "\x85",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(60)]
    texts += [*EDGE_CASE_TEXTS, "a " * 15, "a " * 16, generate_prose(rng, 9000)]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 16):
            expected.append(
                (
                    doc_id,
                    start // 16,
                    start,
                    len(ids[start:][:16]),
                    ids[start:][:16].tobytes(),
                )
            )
    documents_df = make_documents_df(spark, texts).withColumn("piece", F.lit("mine"))
    assert collect_sorted(tokenize_into_pieces(documents_df, path, 16)) == expected


def test_each_piece_gets_unique_slot_despite_ties_duplicates_and_skew(spark):
    rng = random.Random(3)
    doc_lengths = (
        [(doc_id, rng.randint(1, 32)) for doc_id in range(300)]
        + [(7, 5)] * 200
        + [(None, 9)] * 2
    )
    rows = [
        (doc_id, 0, length, bytes([length]) * 4 * length, "mine", "old")
        for doc_id, length in doc_lengths
    ]
    schema = (
        "doc_id long, piece int, length long, ids binary, count string, offset string"
    )
    packed_df = pack_pieces(spark.createDataFrame(rows, schema), 32)
    assert collect_sorted(
        packed_df, "doc_id", "piece", "length", "ids", "count"
    ) == sort_rows(row[:5] for row in rows)

    sequences = assemble_sequences(packed_df).collect()
    assert sorted(len(row.ids) // 4 for row in sequences) == reference_best_fit(
        [length for _, length in doc_lengths], 32
    )
    for row in sequences:
        for start, stop in zip(row.offsets, [*row.offsets[1:], len(row.ids) // 4]):
            assert set(row.ids[4 * start : 4 * stop]) == {stop - start}
