"""Test sequence packing and the token store."""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartlake.llm.chunks import tokenizer_file
from chartlake.llm.packing import (
    Capacity,
    assemble_sequences,
    best_fit,
    pack_pieces,
    split_into_token_pieces,
)
from chartlake.llm.token_store import read_token_store, write_token_store
from chartlake.llm.word_tokens import WordTokenizer
from tests.builders import make_df
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_edge_case_corpus,
    generate_text,
    unpacked,
    add_conflicting_columns,
)

END_TOKEN_ID = 3


@pytest.fixture(scope="module")
def tokenizer() -> WordTokenizer:
    return WordTokenizer(tokenizer_file("word_bpe_49k.json"), END_TOKEN_ID)


def expected_ids(texts: list) -> list[list[int]]:
    hf_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    return [
        [*hf_tokenizer.encode(text or "", add_special_tokens=False).ids, END_TOKEN_ID]
        for text in texts
    ]


def test_packs_each_token_once_with_near_optimal_sequence_count(spark, tokenizer):
    texts = [
        *make_edge_case_corpus(),
        *(generate_text(seed, seed * 7 % 300) for seed in range(400)),
    ]
    pieces_df = split_into_token_pieces(documents(spark, texts), tokenizer, 256)
    packed_df = pack_pieces(pieces_df, Capacity(tokens=256), shard_pieces=500)
    sequences = {
        row.sequence_id: unpacked(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    ids_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == len(ids_by_doc[row.doc_id]) == 256 * row.piece
        ids_by_doc[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert list(ids_by_doc.values()) == expected_ids(texts)
    assert max(map(len, sequences.values())) <= 256
    assert len(sequences) <= 1.02 * sum(map(len, ids_by_doc.values())) / 256


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_best_fit_respects_all_capacity_limits(rule):
    lengths = -np.sort(-np.random.default_rng(0).integers(1, 60, 500))
    capacity = Capacity(100, 4, 4000, (1.0, 1.0, 1.0), rule)
    bins, offsets = best_fit(lengths, capacity)
    loads = np.array([np.bincount(bins, load) for load in (lengths, None, lengths**2)])
    assert (loads.max(axis=1) <= [100, 4, 4000]).all()
    assert loads.shape[1] <= 1.15 * (loads.sum(axis=1) / [100, 4, 4000]).max()
    for bin_id in range(loads.shape[1]):
        assert [0, *accumulate(lengths[bins == bin_id])][:-1] == offsets[
            bins == bin_id
        ].tolist()


def reference_best_fit(lengths: list[int], capacity: Capacity) -> list[tuple[int, int]]:
    """Return each piece's bin and offset using an exhaustive search of the open bins."""

    def compute_utilization(pieces: list[int]) -> list[Fraction]:
        loads = sum(pieces), len(pieces), sum(n * n for n in pieces)
        return [
            Fraction(load, int(limit)) for load, limit in zip(loads, capacity.limits)
        ]

    def compute_cost(pieces: list[int]) -> Fraction:
        dimensions = zip(
            map(Fraction, capacity.weights),
            compute_utilization(pieces),
            compute_utilization(pieces[-1:]),
        )
        if capacity.rule == "residual_norm":
            return sum(
                weight * (1 - bin_load) ** 2 for weight, bin_load, _ in dimensions
            )
        return -sum(
            weight * bin_load * piece_load
            for weight, bin_load, piece_load in dimensions
        )

    bins, placements = [], []
    for length in lengths:
        feasible_bins = [
            n
            for n, contents in enumerate(bins)
            if max(compute_utilization([*contents, length])) <= 1
        ]
        best_bin = min(
            feasible_bins,
            key=lambda n: compute_cost([*bins[n], length]),
            default=len(bins),
        )
        bins += [[]] * (best_bin == len(bins))
        placements.append((best_bin, sum(bins[best_bin])))
        bins[best_bin].append(length)
    return placements


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
@pytest.mark.parametrize("weights", [(1, 0, 0), (1, 1, 1), (0.25, 2, 1)])
def test_best_fit_matches_reference(rule, weights):
    lengths = np.random.default_rng(2).integers(1, 60, 150)
    capacity = Capacity(128, 4, 4096, weights, rule)
    assert list(zip(*best_fit(lengths, capacity))) == reference_best_fit(
        lengths.tolist(), capacity
    )


def test_weights_determine_bin_selection():
    lengths = np.array([7, 4, 1, 1])
    token_weighted_bins = best_fit(
        np.array([6, 5, 2, 2, 1]), Capacity(10, weights=(1, 0, 0))
    )[0]
    assert token_weighted_bins.tolist() == [0, 1, 0, 0, 1]
    assert (
        best_fit(lengths[[1, 1, 0, 2]], Capacity(10, 4, weights=(0, 1, 0)))[0][-1] == 0
    )
    assert (
        best_fit(lengths[[1, 1, 0, 2]], Capacity(10, 4, weights=(0, 0, 1)))[0][-1] == 1
    )
    with pytest.raises(ValueError, match="does not fit"):
        best_fit(lengths, Capacity(10, attention=40))


def test_packing_preserves_columns_and_handles_empty_input(spark, tokenizer):
    pieces_df = add_conflicting_columns(
        split_into_token_pieces(documents(spark, [None, None]), tokenizer)
    )
    repacked_df = pack_pieces(pack_pieces(pieces_df))
    assert repacked_df.columns == [*pieces_df.columns, "sequence_id", "offset"]
    assert collect_by_id(repacked_df, "offset") == [0, 1]
    assert (
        pack_pieces(split_into_token_pieces(documents(spark, []), tokenizer)).count()
        == 0
    )


def test_token_store_round_trip(spark, tokenizer, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        *make_edge_case_corpus(),
        *(generate_text(seed, 40) for seed in range(600)),
    ]
    store_dir = str(tmp_path / "a store")
    ids = expected_ids(texts)
    write_token_store(documents(spark, texts), tokenizer, store_dir)
    stored = collect_by_id(
        read_token_store(spark, store_dir), "start", "n_tokens", "ids"
    )
    starts = [0, *accumulate(map(len, ids))]
    assert [(s, n, unpacked(i)) for s, n, i in stored] == list(
        zip(starts, map(len, ids), ids)
    )
    filtered_rows = read_token_store(
        spark, store_dir, documents(spark, texts).filter("doc_id = 77")
    ).collect()
    assert [unpacked(row.ids) for row in filtered_rows] == [ids[77]]
    assert len(list(Path(store_dir).glob("shard-*.bin"))) > 1


def test_dictionary_improves_compression_of_short_documents(spark, tokenizer, tmp_path):
    docs_df = documents(spark, [generate_text(seed, 40) for seed in range(600)])
    sizes = []
    for name, sample_size in [("plain", 1), ("shared", 300)]:
        write_token_store(
            docs_df, tokenizer, str(tmp_path / name), sample_docs=sample_size
        )
        sizes.append(
            sum(path.stat().st_size for path in (tmp_path / name).glob("shard-*"))
        )
    assert sizes[1] < 0.9 * sizes[0]
    # Deliberately overwrite the dictionary with dummy bytes to force a mismatch.
    (tmp_path / "shared" / "dictionary.zdict").write_bytes(b"another")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_store(spark, str(tmp_path / "shared"))
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, tokenizer, str(tmp_path / "plain"))


def test_trains_dictionary_from_few_long_texts(spark, tokenizer, tmp_path):
    texts = [generate_text(seed, 6000) for seed in range(4)]
    store_dir = tmp_path / "store"
    write_token_store(documents(spark, texts), tokenizer, str(store_dir))
    assert (store_dir / "dictionary.zdict").stat().st_size > 1000
    stored = collect_by_id(read_token_store(spark, str(store_dir)), "ids")
    assert list(map(unpacked, stored)) == expected_ids(texts)


def test_texts_with_same_id_are_stored_in_byte_order(spark, tokenizer, tmp_path):
    docs_df = make_df(
        spark, "doc_id long, text string", [(1, "b"), (1, "c"), (0, "d"), (1, "a")]
    )
    write_token_store(docs_df, tokenizer, str(tmp_path / "store"))
    stored = read_token_store(spark, str(tmp_path / "store")).orderBy("start").collect()
    assert [unpacked(row.ids) for row in stored] == expected_ids([*"dabc"])


@pytest.mark.parametrize("count", [0, 1, 40])
def test_token_store_handles_all_null_texts(spark, tokenizer, tmp_path, count):
    write_token_store(
        documents(spark, [None] * count), tokenizer, str(tmp_path / "store")
    )
    stored = collect_by_id(
        read_token_store(spark, str(tmp_path / "store")), "start", "ids"
    )
    assert [(start, unpacked(ids)) for start, ids in stored] == [
        (n, [END_TOKEN_ID]) for n in range(count)
    ]
