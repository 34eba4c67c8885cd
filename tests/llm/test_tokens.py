"""Test byte-level encoding and token counts against tiktoken and Hugging Face tokenizers."""

from __future__ import annotations

import base64
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from chartlake.llm import byte_bpe, chunks
from chartlake.llm.chunks import tokenizer_file
from chartlake.llm.token_counts import count_tokens, load_counter
from chartlake.llm.word_tokens import WordTokenizer
from tests.builders import make_df
from tests.llm.corpus import collect_by_id, documents, make_edge_case_corpus, unpacked

RANKS = "byte_bpe_50k.tiktoken"
MERGES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [*"aelrsvt'01.=é日 \n\t  ́", "  ", "the", "ing", "<|endoftext|>"]
edge_case_text = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
property_test_settings = settings(max_examples=300, deadline=None, database=None)


@cache
def content(name: str) -> bytes:
    return Path(tokenizer_file(name)).read_bytes()


@cache
def by_tiktoken(name: str = RANKS) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content(name).splitlines())
    }
    pattern = byte_bpe.SPLIT_PATTERN.pattern
    return tiktoken.Encoding(
        name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


@cache
def word_tokenizer() -> WordTokenizer:
    return WordTokenizer(tokenizer_file(WORDS), end_id=7)


def test_encoding_matches_tiktoken_and_round_trips(spark):
    texts = make_edge_case_corpus()
    encoded_df = byte_bpe.encode_documents(
        documents(spark, texts), tokenizer_file(RANKS), True
    )
    expected = [
        (by_tiktoken().encode_ordinary(t or ""), (t or "").encode()) for t in texts
    ]
    assert [
        (unpacked(i), bytes(d)) for i, d in collect_by_id(encoded_df, "ids", "decoded")
    ] == expected
    decoded_df = byte_bpe.decode_documents(encoded_df, tokenizer_file(RANKS))
    assert collect_by_id(decoded_df, "decoded") == [text for _, text in expected]


@property_test_settings
@given(st.lists(edge_case_text, min_size=1, max_size=4))
def test_chunking_preserves_tokenization(texts):
    batch = pa.array([text.encode() for text in texts])
    ids, offsets = chunks.encode_by_chunks(
        batch, byte_bpe.load_encoder(content(RANKS)).memo
    )
    word_ids, word_offsets = word_tokenizer().encode(batch)
    text_chunks, chunk_offsets = chunks.split_into_chunks(batch)
    counts = (
        load_counter(content(MERGES))
        .memo(text_chunks.dictionary)
        .take(text_chunks.indices)
        .to_numpy()
    )
    for i, text in enumerate(texts):
        assert ids[
            offsets[i] : offsets[i + 1]
        ].tolist() == by_tiktoken().encode_ordinary(text)
        expected = library(WORDS).encode(text, add_special_tokens=False).ids
        assert word_ids[word_offsets[i] : word_offsets[i + 1]].tolist() == [
            *expected,
            7,
        ]
        expected = library(MERGES).encode(text, add_special_tokens=False).ids
        assert counts[chunk_offsets[i] : chunk_offsets[i + 1]].sum() == len(expected)


@property_test_settings
@given(
    edge_case_text,
    st.lists(st.tuples(st.floats(0, 1), st.integers(0, 4), edge_case_text), max_size=4),
)
def test_incremental_appends_and_edits_match_tiktoken(text, edits):
    encoded_text = byte_bpe.EncodedText(byte_bpe.load_encoder(content(RANKS)), text)
    for relative_position, length, new_text in edits:
        start = round(relative_position * len(text))
        end = min(start + length, len(text))
        encoded_text.replace(start, end, new_text[:4])
        encoded_text.append(new_text[4:])
        text = text[:start] + new_text[:4] + text[end:] + new_text[4:]
        assert encoded_text.ids() == by_tiktoken().encode_ordinary(text)


def test_append_does_not_reencode_entire_text():
    encoded_text = byte_bpe.EncodedText(
        byte_bpe.load_encoder(content(RANKS)), "one more word " * 50
    )
    prefix_pieces, encoded_text._pieces[:-3] = encoded_text._pieces[:-3], [None] * (
        len(encoded_text._pieces) - 3
    )
    encoded_text.append("and another")
    encoded_text._pieces[: len(prefix_pieces)] = prefix_pieces
    assert encoded_text.ids() == by_tiktoken().encode_ordinary(encoded_text.text)


def test_multilingual_vocabulary_matches_tiktoken(spark):
    name = "byte_bpe_multi_50k.tiktoken"
    texts = make_edge_case_corpus()
    encoded_df = byte_bpe.encode_documents(
        documents(spark, texts), tokenizer_file(name)
    )
    expected = [by_tiktoken(name).encode_ordinary(text or "") for text in texts]
    assert [unpacked(ids) for ids in collect_by_id(encoded_df, "ids")] == expected


def test_edit_documents_encodes_edited_text(spark):
    schema = "doc_id long, text string, changes array<struct<start:int,end:int,replacement:string>>"
    rows = [(0, "a tokeniser", [(8, 9, "z"), (11, 11, "'s job")]), (1, None, None)]
    edited_df = byte_bpe.edit_documents(
        make_df(spark, schema, rows), tokenizer_file(RANKS)
    )
    expected = [by_tiktoken().encode_ordinary("a tokenizer's job"), []]
    assert [unpacked(ids) for ids in collect_by_id(edited_df, "ids")] == expected


def test_counts_match_tokenizers_library(spark):
    texts = make_edge_case_corpus()
    counts_df = count_tokens(documents(spark, texts), tokenizer_file(MERGES))
    assert collect_by_id(counts_df, "n_bytes", "n_tokens") == [
        (
            len(text.encode()),
            len(library(MERGES).encode(text, add_special_tokens=False).ids),
        )
        for text in (text or "" for text in texts)
    ]


def test_chunk_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(chunks, "_MEMO_BYTES", 40)
    chunk_cache = chunks.ChunkCache(
        lambda misses: pa.array([len(chunk) for chunk in misses], pa.int64())
    )
    for words in (["a", "bb"], ["bb", "ccc", "a"], ["dddd", "a"], []):
        assert chunk_cache(pa.array(words, pa.large_binary())).to_pylist() == [
            len(w) for w in words
        ]


def test_rejects_incompatible_tokenizers(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["a"]), tokenizer_file(WORDS))
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(tokenizer_file(MERGES), 0)


def test_handles_empty_input_and_duplicate_rows(spark):
    for docs_df, expected_count in [
        (documents(spark, []), 0),
        (documents(spark, [None]), 2),
    ]:
        assert (
            count_tokens(docs_df.union(docs_df), tokenizer_file(MERGES)).count()
            == expected_count
        )
        encoded_df = byte_bpe.encode_documents(
            docs_df.union(docs_df), tokenizer_file(RANKS), True
        )
        assert encoded_df.count() == expected_count
