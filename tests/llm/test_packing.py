import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gridtally.llm.cutting_stock import plan_patterns, solve_relaxation
from gridtally.llm.packing import assemble_sequences, pack_documents
from gridtally.llm.queries import report_packed_pieces
from gridtally.llm.tokenizing import get_tokenizer_path
from tests.llm import corpora


@pytest.fixture(scope="module")
def tokenizer_path():
    return get_tokenizer_path("byte_bpe_50k.json")


def expected_pieces(tokenizer_path, rows, sequence_length):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), sequence_length):
            yield doc_id, start, len(ids), ids[
                start : start + sequence_length
            ].tobytes()


def get_checked_sequence_lengths(pieces):
    """Return unpadded sequence lengths, asserting that sequence ids and pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30) | st.integers(1, 10**11)))
def test_patterns_cover_histogram_exactly(histogram):
    packed_counts = Counter()
    for n_bins, items in plan_patterns(histogram, 40):
        assert (
            n_bins > 0 and sum(length * count for length, count in items.items()) <= 40
        )
        packed_counts.update(
            {length: n_bins * count for length, count in items.items()}
        )
    assert packed_counts == histogram


def test_column_generation_beats_first_fit():
    # First-fit decreasing needs 11,000 bins here; the optimum is 9,000 with no waste.
    histogram = {51: 6_000, 27: 6_000, 26: 6_000, 23: 12_000}
    assert sum(pattern.bins for pattern in plan_patterns(histogram, 100)) == 9_000


def test_dual_bound_matches_lp_optimum_when_waste_is_unavoidable():
    lengths = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    relaxation = solve_relaxation(lengths, demand, 100)
    assert relaxation.amounts.sum() == pytest.approx(452.25)
    assert relaxation.lower_bound == pytest.approx(452.25)


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer_path):
    rows = corpora.make_edge_case_documents() + [
        (30, " a" * 63),
        (31, " a" * 64),
        (32, "a<|endoftext|>b"),
    ]
    docs = corpora.with_clashing_columns(
        corpora.documents(spark, rows), "length", "ids"
    )
    packed_df = pack_documents(docs, tokenizer_path, sequence_length=64)
    pieces = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 64, 7).collect()
    }

    def read_piece(piece):
        return bytes(
            sequences[piece.sequence_id].ids[4 * piece.offset :][: 4 * piece.length]
        )

    actual = [
        (piece.doc_id, piece.start, piece.doc_tokens, read_piece(piece))
        for piece in pieces
    ]
    assert Counter(actual) == Counter(expected_pieces(tokenizer_path, rows, 64))
    for sequence_id, length in enumerate(get_checked_sequence_lengths(pieces)):
        assert sum(sequences[sequence_id].lengths) == length <= 64
        assert np.frombuffer(sequences[sequence_id].ids, "<u4")[length:].tolist() == [
            7
        ] * (64 - length)


def test_empty_table(spark, tokenizer_path):
    assert pack_documents(corpora.documents(spark, []), tokenizer_path).collect() == []


def test_sample_corpus_has_little_padding(spark, sample_tables, tokenizer_path):
    pieces = report_packed_pieces(spark, sample_tables).collect()
    expected = expected_pieces(
        tokenizer_path, corpora.read_sample_documents(sample_tables), 1024
    )
    assert sorted(
        (p.doc_id, p.start, p.doc_tokens, p.ids_crc32) for p in pieces
    ) == sorted((*metadata, zlib.crc32(ids)) for *metadata, ids in expected)
    lengths = get_checked_sequence_lengths(pieces)
    assert max(lengths) <= 1024 and np.mean(lengths) > 0.99 * 1024
