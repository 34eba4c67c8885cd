from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chartlake.sources.scratch import materialize
from tests.builders import make_df
from tests.llm.corpus import (
    mutate_text,
    make_edge_case_corpus,
    generate_text,
    unpacked,
    add_conflicting_columns,
    encode_word_ids,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus_export(spark, export_dir, texts: list, labels: list) -> str:
    rows = [
        (n, text, None, f"site{n % 3}", len(text or "")) for n, text in enumerate(texts)
    ]
    add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{export_dir}/documents.parquet"
    )
    labels_df = make_df(spark, "doc_id long, quality int, toxic int", labels)
    labels_df.write.parquet(f"{export_dir}/labels.parquet")
    return str(export_dir)


def test_each_stage_removes_its_injected_bad_data(spark, tmp_path):
    # Synthetic clean text, plus low-quality and toxic variants generated for this test.
    clean = [generate_text(seed, 100 + seed % 90) for seed in range(100, 220)]
    low_quality = [
        generate_text(seed, 120).upper().replace(" ", "!! ") for seed in range(300, 340)
    ]
    toxic = [
        generate_text(seed, 150).replace(" ", " nitwit ", 3) for seed in range(400, 440)
    ]
    passage = generate_text(500, 55)
    overlapping = [f"{generate_text(seed, 90)}. {passage}" for seed in (501, 502)]
    duplicates = [clean[0], mutate_text(clean[1], 1, 1), *overlapping]
    texts = [*clean, *low_quality, *toxic, *duplicates, None, ""]
    labels = [(n, int(not 120 <= n < 160), int(n >= 160)) for n in range(200) if n % 4]
    export_dir = write_corpus_export(spark, tmp_path, texts, labels)

    docs_df, stage_outputs = spark.read.parquet(f"{export_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs_df = docs_df.columns, materialize(
            stage(spark, docs_df, export_dir)
        )
        assert docs_df.columns == columns
        stage_outputs.append({row.doc_id: row.text for row in docs_df.collect()})
    assert set(stage_outputs[0]) == {*range(120), *range(200, 204)}
    assert set(stage_outputs[1]) == {*range(120), 202, 203}
    assert stage_outputs[2] == stage_outputs[1] | {
        203: stage_outputs[2][203]
    } and generate_text(502, 90).startswith(stage_outputs[2][203])
    assert docs_df.filter(F.col("n_chars") != F.length("text")).isEmpty()

    placements = corpus_pipeline.run(
        spark, export_dir, f"{export_dir}/sequences"
    ).collect()
    sequence_rows = (
        spark.read.parquet(f"{export_dir}/sequences")
        .select("sequence_id", "ids")
        .collect()
    )
    sequences = {sequence_id: unpacked(ids) for sequence_id, ids in sequence_rows}
    tokens_by_doc = defaultdict(list)
    for row in sorted(placements):
        tokens_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert tokens_by_doc == {
        doc_id: encode_word_ids(text, 0) for doc_id, text in stage_outputs[2].items()
    }
    assert sum(map(len, sequences.values())) == sum(map(len, tokens_by_doc.values()))


def make_documents_df(spark, *rows: tuple):
    return add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, "en", "site", 0) for row in rows])
    )


def test_texts_sharing_an_id_are_filtered_independently(spark, tmp_path):
    # The low-quality texts are synthesized from clean text for this test.
    texts = [
        generate_text(n, 120) if n % 3 else generate_text(n, 120).upper() + "!" * 99
        for n in range(92)
    ]
    export_dir = write_corpus_export(
        spark, tmp_path, [], [(n, int(n % 3 > 0), 0) for n in range(90)]
    )
    docs_df = make_documents_df(
        spark, *enumerate(texts[:90]), (99, texts[90]), (99, texts[91]), (99, None)
    )
    filtered_df = corpus_pipeline.keep_good_documents(spark, docs_df, export_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.text for row in filtered_df.filter("doc_id = 99").collect()] == [
        texts[91]
    ]


def test_removes_duplicates_but_keeps_distinct_texts_sharing_an_id(spark):
    a, b, c = (generate_text(seed, 80) for seed in (1, 2, 3))
    expected = [(1, a), (1, b), (2, c), (3, None), (4, "alone")]
    docs_df = make_documents_df(
        spark, *expected, (2, c), (2, c), (3, None), (5, a), (9, b), (None, "no id")
    )
    deduped_df = corpus_pipeline.keep_one_of_each_group(spark, docs_df, "")
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(deduped_df.select("doc_id", "text").collect()) == Counter(expected)


@pytest.mark.parametrize("texts", [[], make_edge_case_corpus()])
def test_every_stage_handles_edge_case_and_empty_input(spark, tmp_path, texts):
    export_dir = write_corpus_export(spark, tmp_path, texts, [])
    docs_df = spark.read.parquet(f"{export_dir}/documents.parquet")
    *filtered_dfs, placements_df = (
        stage(spark, docs_df, export_dir) for _, stage in corpus_pipeline.STAGES
    )
    valid_rows, deduped_rows, stripped_rows = (
        sorted(df.select("doc_id", "text").collect()) for df in filtered_dfs
    )
    assert valid_rows == [
        (n, text) for n, text in enumerate(texts) if (text or "").strip()
    ]
    assert deduped_rows == stripped_rows == list(enumerate(texts))[:-1]
    token_counts = sorted(placements_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == [
        (n, len(encode_word_ids(text, 0))) for n, text in enumerate(texts)
    ]
