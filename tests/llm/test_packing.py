"""Tests for tokenization and sequence packing: exact token ids, plan completeness and round trips."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from redress.llm.kernels import subwords
from redress.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack,
    plan_patterns,
    tokenizer_file,
)
from redress.llm.queries import pack_documents
from tests.helpers import make_df, read_records
from tests.llm.corpus import DOCUMENT_DDL, make_documents_df, with_conflicting_columns

FRAGMENTS = [
    *"  \n\t\xa0 \x85aé1.,'",
    "the",
    "'s",
    "'ll",
    "\U0001f620",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(monkeypatch, name):
    monkeypatch.setattr(subwords, "MAX_REMEMBERED_IDS", 200)
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    encoder = subwords.Encoder(
        tokenizer_json, subwords.token_byte_lengths(tokenizer_json)
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1
        )
    )
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(texts))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == [encode_token_ids(reference_tokenizer, text) for text in texts]

    assert_matches_reference()


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_worst_fit_decreasing(histogram):
    bin_loads = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if bin_loads and bin_loads[0] + length <= 24:
            bin_loads[0] += length
        else:
            bin_loads.append(length)
        bin_loads.sort()

    packs = [
        pattern
        for pattern, n_packs in plan_patterns(histogram, 24)
        for _ in range(n_packs)
    ]
    assert (
        sorted(sum(length * n for length, n in pattern) for pattern in packs)
        == bin_loads
    )
    assert sum((Counter(dict(pattern)) for pattern in packs), Counter()) == histogram


def test_sample_documents_are_fully_packed_with_little_padding(
    spark, medium_dir, tokenizer
):
    docs = read_records(medium_dir, "documents")
    ids_by_doc = {
        row["doc_id"]: np.array([*encode_token_ids(tokenizer, row["text"]), 0], "<u4")
        for row in docs
    }
    pieces = pack_documents(spark, medium_dir).collect()
    packed_per_doc = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_per_doc[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
        packed_per_doc[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length

    assert packed_per_doc == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) == 1024
    )
    assert sequence_lengths.total() > 0.99 * 1024 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, tokenizer, many_partitions
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a <|endoftext|> b"),
        (4, "é word. " * 9_000),
    ]
    rows += [(5, "a repeated row")] * 40
    docs_df = with_conflicting_columns(make_df(spark, DOCUMENT_DDL, rows))
    packed_df = pack(
        with_conflicting_columns(tokenize_and_split(docs_df, tokenizer_file(), 48)), 48
    )
    sequences = {
        r.sequence_id: np.frombuffer(r.ids, "<u4")
        for r in assemble_sequences(packed_df, 48).collect()
    }

    reconstructed = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        reconstructed[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    expected = {
        n: [*encode_token_ids(tokenizer, text), 0] * rows.count((n, text))
        for n, text in rows
    }
    assert reconstructed == expected
    assert {len(ids) for ids in sequences.values()} <= {1, 2, 4, 8, 16, 32, 48}
    assert (
        packed_df.select("sequence_id", "offset").distinct().count()
        == packed_df.count()
    )


def test_document_copies_are_packed_into_separate_sequences(spark):
    pieces_df = make_df(
        spark, "doc_id long, length long", [(n, 2) for n in range(20)] * 3
    )
    packed = pack(pieces_df, 8).collect()
    assert len({(row.sequence_id, row.doc_id) for row in packed}) == 60
    expected_positions = [
        (sequence_id, offset) for sequence_id in range(15) for offset in (0, 2, 4, 6)
    ]
    assert sorted((row.sequence_id, row.offset) for row in packed) == expected_positions


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack(make_df(spark, "length long", [(9,), (None,), (8,)]), 8)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack(
            tokenize_and_split(make_documents_df(spark, []), tokenizer_file())
        ).collect()
        == []
    )
