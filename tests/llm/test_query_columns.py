"""Check the queries' counts, digests and checksums against independently computed values."""

from __future__ import annotations

import struct
from hashlib import sha256
from itertools import accumulate, batched
from zlib import crc32

import pytest

from chartlake.llm import queries
from tests.builders import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    library_tokenizer,
    generate_text,
    encode_word_ids,
)
from tests.llm.test_repeats import reference_remove_repeats
from tests.llm.test_tokens import by_tiktoken

TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1, 3000),
    f"{generate_text(2, 9)} {generate_text(1, 30)}",
    " a" * 1024,
    " a" * 1025,
]


@pytest.fixture(scope="module")
def export(spark, tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("export")
    documents(spark, TEXTS).write.parquet(f"{export_dir}/documents.parquet")
    return str(export_dir)


def pack_token_ids(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def digest(content: bytes) -> str:
    return sha256(content).hexdigest()


def test_round_trip_digests(spark, export):
    encoded = [
        (by_tiktoken().encode_ordinary(text or ""), (text or "").encode())
        for text in TEXTS
    ]
    expected = [
        (n, len(ids), digest(pack_token_ids(ids)), digest(raw))
        for n, (ids, raw) in enumerate(encoded)
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, export), expected)


def test_passage_digests(spark, export):
    reference = enumerate(reference_remove_repeats(TEXTS, 50))
    expected = [
        (n, size, size - len(deduped), spans, digest(deduped))
        for n, (size, spans, deduped) in reference
    ]
    assert_rows(queries.repeated_passages(spark, export), expected)


def test_packed_documents_end_with_eos_id_zero(spark, export):
    expected = [
        (n, chunk_index, 2048 * chunk_index, len(ids), crc32(pack_token_ids(ids)))
        for n, text in enumerate(TEXTS)
        for chunk_index, ids in enumerate(batched(encode_word_ids(text, 0), 2048))
    ]
    assert_rows(
        queries.packed_sequences(spark, export).drop("sequence_id", "offset"), expected
    )


def test_2048_empty_texts_fill_one_sequence(spark):
    placements_df = queries.pack_documents(documents(spark, [""] * 2048))
    assert_rows(
        placements_df.select("sequence_id", "offset"), [(0, n) for n in range(2048)]
    )


def test_stored_documents_end_with_eos_id_one(spark, export):
    encoded = [encode_word_ids(text, 1) for text in TEXTS]
    offsets = [0, *accumulate(map(len, encoded))]
    expected = [
        (n, offsets[n], len(ids), crc32(pack_token_ids(ids)))
        for n, ids in enumerate(encoded)
    ]
    assert_rows(queries.stored_token_ids(spark, export), expected)


def test_flags_only_documents_over_1024_tokens(spark, export):
    tokenizer = library_tokenizer("byte_bpe_50k.json")
    token_counts = [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in TEXTS
    ]
    byte_counts = [len((text or "").encode()) for text in TEXTS]
    expected = [
        (n, byte_counts[n], count, count > 1024) for n, count in enumerate(token_counts)
    ]
    assert token_counts[-2:] == [1024, 1025]
    assert_rows(queries.document_token_counts(spark, export), expected)
