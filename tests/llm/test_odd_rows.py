"""Test every query against tables with each row duplicated and one all-null row."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from chartlake.llm import queries
from tests.builders import make_df
from tests.llm.corpus import mutate_text, generate_text, add_conflicting_columns

TEXTS = [
    generate_text(1, 90),
    mutate_text(generate_text(1, 90), 1, 1),
    f"{generate_text(2, 60)} {generate_text(1, 40)}",
    None,
]
VECTORS = [[1.0, 0.0], [1.0, 0.01], [0.0, 1.0], None]


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> tuple[str, str]:
    """Return the paths of a clean export and one with duplicate and all-null rows."""
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            [(n, text, "en", "site", 0) for n, text in enumerate(TEXTS)],
        ),
        "embeddings": (
            "vec_id long, embedding array<float>, label int",
            [(20 * n, vector, 0) for n, vector in enumerate(VECTORS)],
        ),
        "labels": ("doc_id long, quality int, toxic int", [(0, 1, 0)]),
    }
    clean_dir, dirty_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("plain", "odd")
    )
    for name, (schema, rows) in tables.items():
        make_df(spark, schema, rows).write.parquet(f"{clean_dir}/{name}.parquet")
        dirty_df = make_df(spark, schema, [*rows, *rows, {}])
        add_conflicting_columns(dirty_df).write.parquet(f"{dirty_dir}/{name}.parquet")
    return clean_dir, dirty_dir


@pytest.mark.parametrize(
    "query, times, placed_by",
    [
        (queries.near_duplicate_documents, 2, []),
        (queries.byte_bpe_round_trip, 2, []),
        (queries.repeated_passages, 2, []),
        (queries.document_token_counts, 2, []),
        (queries.near_duplicate_embeddings, 2, []),
        (queries.nearest_neighbours, 1, []),
        (queries.packed_sequences, 2, ["sequence_id", "offset"]),
        (queries.stored_token_ids, 2, ["start"]),
        (corpus_pipeline.run, 1, ["sequence_id", "offset"]),
    ],
)
def test_duplicate_rows_get_identical_results(spark, exports, query, times, placed_by):
    clean, dirty = (
        Counter(query(spark, path).drop(*placed_by).collect()) for path in exports
    )
    assert clean and dirty == dict.fromkeys(clean, times)


def test_duplicate_rows_are_counted_and_scored_twice(spark, exports):
    clean, dirty = (
        sorted(queries.language_model_scores(spark, path).collect()) for path in exports
    )
    assert dirty[::2] == dirty[1::2] and [row.doc_id for row in dirty[::2]] == [
        0,
        1,
        2,
        3,
    ]
    assert np.greater(
        [row.log_score for row in dirty[:6:2]], [r.log_score for r in clean[:3]]
    ).all()


def test_document_quality_classifies_every_row(spark, exports):
    row_counts = Counter(
        queries.document_quality(spark, exports[1]).select("doc_id", "kept").collect()
    )
    assert row_counts == {
        (0, True): 2,
        (1, True): 2,
        (2, True): 2,
        (3, False): 2,
        (None, False): 1,
    }
