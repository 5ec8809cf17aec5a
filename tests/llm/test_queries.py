"""End-to-end query tests on the sample corpus, an empty corpus and an edge-case corpus."""

import base64
import hashlib
import html
import random
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import pytest

import corpus_pipeline
from fleetlens.folders import materialize
from fleetlens.llm import queries
from tests.helpers import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, read_rows, write_corpus
from tests.llm.test_line_rules import reference_metrics
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_fingerprint

ROW_PRESERVING_QUERIES = [
    queries.language_model_scores,
    queries.benchmark_contamination,
    queries.warc_round_trip,
    queries.toxicity_scores,
    queries.personal_data_report,
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.page_texts,
    queries.packed_pieces,
    queries.near_duplicates,
]


def run_all(spark, corpus_dir: str, jobs: list) -> dict:
    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(jobs, pool.map(lambda job: job(spark, corpus_dir).collect(), jobs))
        )


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    return run_all(spark, sample_dir, ROW_PRESERVING_QUERIES)


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict:
    return {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}


@pytest.fixture(scope="module")
def labels(sample_dir) -> dict:
    return {row["doc_id"]: row for row in read_rows(sample_dir, "labels")}


def test_empty_tables_produce_no_rows(spark, tmp_path):
    assert not any(
        run_all(
            spark,
            write_corpus(tmp_path),
            [corpus_pipeline.run, *ROW_PRESERVING_QUERIES],
        ).values()
    )


def test_preserves_rows_with_nulls_and_duplicates(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, None),
        (1, "same id"),
        (-(2**63), "least id"),
    ] * 2
    pages = [(page_id, None, text) for page_id, text in rows]
    labels = [(None, 1, 1), (1, None, None), (3, 1, 1), (3, 0, 0), (4, 0, 0)]
    corpus_dir = write_corpus(
        tmp_path, documents=rows, benchmark=rows, pages=pages, labels=labels
    )
    for query, result in run_all(spark, corpus_dir, ROW_PRESERVING_QUERIES).items():
        assert sorted(str(row[0]) for row in result) == sorted(
            str(row[0]) for row in rows
        ), query.__name__


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(results):
    rows = results[queries.language_model_scores]
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_known for row in rows if not row.held_out)
    }
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_contamination_flags_match_documents_containing_benchmark_items(
    results, texts, sample_dir
):
    items = [row["text"].casefold() for row in read_rows(sample_dir, "benchmark")]
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text.casefold() for item in items)
    }
    assert (
        {
            row.doc_id
            for row in results[queries.benchmark_contamination]
            if row.contaminated
        }
        == expected_ids
        != set()
    )


def test_reports_every_benchmark_match_with_its_offset(spark, tmp_path):
    rng = random.Random(2)
    item_a = generate_prose(rng, 20)
    item_b = generate_prose(rng, 30)
    documents = [
        (1, f"{generate_prose(rng, 5)} {item_a} {generate_prose(rng, 40)} {item_b}"),
        (2, generate_prose(rng, 50)),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=documents, benchmark=[(7, item_a), (8, item_b)]
    )
    actual = {
        row.doc_id: row.matches
        for row in queries.benchmark_contamination(spark, corpus_dir).collect()
    }
    assert actual == {1: [(1.0, 8, 65, 30), (1.0, 7, 5, 20)], 2: []}


def test_warc_payload_digests_match_source_pages(results, sample_dir):
    payloads = {
        row["page_id"]: row["html"].encode() for row in read_rows(sample_dir, "pages")
    }
    assert {row.page_id: row[1:] for row in results[queries.warc_round_trip]} == {
        page_id: (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "response",
            None,
        )
        for page_id, payload in payloads.items()
    }


def test_toxicity_recall_per_class_on_held_out_labels(results, labels):
    labeled_rows = [
        row
        for row in results[queries.toxicity_scores]
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((1, 0.8), (0, 0.98)):
        correct = [
            row.predicted == label
            for row in labeled_rows
            if labels[row.doc_id]["toxic"] == label
        ]
        assert sum(correct) / len(correct) >= min_recall


def test_quality_accuracy_on_unseen_labels(results, labels):
    labeled_rows = [
        row for row in results[queries.quality_scores] if row.doc_id in labels
    ]
    correct = [row.kept == labels[row.doc_id]["quality"] for row in labeled_rows]
    assert sum(correct) / len(correct) > 0.98


def test_pii_digests_text_metrics_and_fingerprints_match_reference(results, texts):
    for row in results[queries.personal_data_report]:
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:5] == tuple(
            serialized_spans.count(kind) for kind in ("email", "ip", "card", "phone")
        )
    for row in results[queries.quality_rule_verdicts]:
        assert row[1:6] == reference_metrics(texts[row.doc_id]) and not (
            row.kept and row.base_failed
        )
    for row in results[queries.near_duplicates]:
        assert (
            row.fingerprint
            == f"{reference_fingerprint(texts[row.doc_id]) % 2**64:016x}"
        )


def test_page_texts_match_article_content(results, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", page.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article(row["html"])
        for row in read_rows(sample_dir, "pages")
    }
    assert {row.page_id: row.text for row in results[queries.page_texts]} == expected


def test_packed_sequences_are_nearly_full(results):
    pieces = results[queries.packed_pieces]
    assert (
        sum(row.length for row in pieces) / len({row.sequence_id for row in pieces})
        > 0.99 * queries.SEQUENCE_TOKENS
    )


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(1)
    benchmark_item = generate_prose(rng, 30)
    clean_texts = [generate_prose(rng, 400) for _ in range(60)]
    # The spam texts and the email address are synthetic.
    dirty_texts = ["BUY!! NOW!! " * 40, "$$$ | " * 70, None, clean_texts[0].lower()]
    dirty_texts += [f"{clean_texts[1][:500]} {benchmark_item}", "Write to a@b.co now."]
    rows = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in enumerate(clean_texts + dirty_texts)
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=rows + rows[:2], benchmark=[(1, benchmark_item)]
    )

    documents_df, ids_by_stage = (
        queries.read_corpus_table(spark, corpus_dir, "documents"),
        [],
    )
    for _, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        input_dtypes, documents_df = documents_df.dtypes, materialize(
            stage(spark, documents_df, corpus_dir)
        )
        assert documents_df.dtypes == input_dtypes
        ids_by_stage.append(
            [
                doc_id
                for doc_id, in collect_sorted(documents_df, "doc_id")
                if not 2 <= doc_id < 60
            ]
        )
    assert ids_by_stage == [
        [0, 0, 1, 1, 63, 64, 65],
        [0, 1, 64, 65],
        [0, 1, 65],
        [0, 1, 65],
    ]
    assert collect_sorted(documents_df.filter("doc_id = 65"), "text", "n_chars") == [
        ("Write to [EMAIL] now.", 21)
    ]
    packed_df = corpus_pipeline.run(spark, corpus_dir)
    pieces_df = queries.tokenize_with_checksums(documents_df)
    assert collect_sorted(packed_df, *pieces_df.columns) == collect_sorted(pieces_df)
    assert all(
        zlib.crc32(token_ids) == checksum
        for token_ids, checksum in collect_sorted(packed_df, "ids", "ids_crc32")
    )
