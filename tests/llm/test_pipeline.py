"""End-to-end tests for the five pipeline stages, using synthetic documents with one injected case per stage."""

import base64
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gapsmith.llm import quality, queries
from gapsmith.session import staged
from gapsmith.sources.store import read_published
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_random_text,
    collect_tuples,
)

pytestmark = pytest.mark.filterwarnings(
    "ignore:No rated document", "ignore:.*surrogates follow from a public key"
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: " ".join(make_random_text(doc_id, 120)) for doc_id in range(60)}
    low_quality = {
        doc_id: " ".join(f"{word.upper()}!!" for word in make_random_text(doc_id, 120))
        for doc_id in range(100, 130)
    }
    benchmark_text = " ".join(make_random_text(500, 30))
    email = "made.up@mail.example.com"
    injected = {200: clean[1], 201: f"{clean[2]} more"}
    injected |= {
        202: f"{clean[3][:99]} {benchmark_text}",
        203: f"{clean[4][:299]} {email}",
    }
    labelled_ids = [*range(40), *range(100, 120)]
    labels = {
        "doc_id": labelled_ids,
        "quality": [int(n < 100) for n in labelled_ids],
        "toxic": [0] * len(labelled_ids),
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs_df = make_documents_df(
        spark, [*(clean | low_quality | injected).items(), *EDGE_CASE_ROWS]
    ).selectExpr("*", "0L AS n_chars")
    input_dtypes, dropped_ids = docs_df.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids, docs_df = set(collect_tuples(docs_df, "doc_id")), staged(
            stage(spark, docs_df, str(tmp_path)), name
        )
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in input_ids - set(collect_tuples(docs_df, "doc_id"))
                if (doc_id or 0) > 0
            }
        )
        assert docs_df.dtypes == input_dtypes
    assert dropped_ids == [set(low_quality), {200, 201}, {202}, set()]
    texts = dict(
        collect_tuples(
            docs_df.where("doc_id >= 0 AND n_chars = length(text)"), "doc_id", "text"
        )
    )
    assert email not in texts.pop(203) and texts == clean
    sequences_df = corpus_pipeline.pack_sequences(spark, docs_df, str(tmp_path))
    assert set(collect_tuples(sequences_df.selectExpr("explode(doc_ids)"))) == set(
        collect_tuples(docs_df, "doc_id")
    )


def test_published_sequences_decode_to_published_texts(spark, small_tables, tmp_path):
    token_bytes = [
        base64.b64decode(line.split()[0])
        for line in queries.default_vocabulary().ranks.splitlines()
    ] + [b""]
    chunks, decoded = [], defaultdict(bytes)
    for _, tokens, ends, doc_ids, token_starts in collect_tuples(
        corpus_pipeline.run(spark, small_tables, str(tmp_path))
    ):
        chunks += zip(
            doc_ids,
            token_starts,
            (tokens[start:end] for start, end in pairwise([0, *ends])),
        )
    for doc_id, _, tokens in sorted(chunks):
        decoded[doc_id] += b"".join(token_bytes[token] for token in tokens)
    cleaned = collect_tuples(
        read_published(spark, f"{tmp_path}/personal_data"), "doc_id", "text"
    )
    assert (
        decoded == {doc_id: text.encode() for doc_id, text in cleaned}
        and len(cleaned) > 100
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, small_tables, stage):
    assert (
        dict(corpus_pipeline.STAGES)[stage](
            spark, make_documents_df(spark, []), small_tables
        ).count()
        == 0
    )


def test_classifiers_meet_accuracy_thresholds_on_held_out_labels(spark, tables):
    docs_df = queries.read(spark, tables, "documents")
    labels_df = queries.read(spark, tables, "labels")
    held_out_df = queries.toxicity_scores(spark, tables).where("held_out")
    toxicity_rows = collect_tuples(
        held_out_df.join(labels_df, "doc_id"), "predicted", "toxic"
    )
    assert (
        sum(predicted == label for predicted, label in toxicity_rows)
        >= 0.9 * len(toxicity_rows)
        and (1, 1) in toxicity_rows
    )
    graded_df = quality.grade_documents(
        docs_df, queries.quality_model(docs_df, labels_df.where("doc_id % 4 > 0"))
    )
    quality_rows = collect_tuples(
        graded_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"), "kept", "quality"
    )
    assert sum(predicted == label for predicted, label in quality_rows) >= 0.95 * len(
        quality_rows
    )
