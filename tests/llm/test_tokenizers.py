import json
import random
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridtally.llm.byte_pairs import BytePairModel, count_tokens
from gridtally.llm.queries import encode_with_sentencepiece, count_document_tokens
from gridtally.llm.sentence_pieces import (
    SentencePieceModel,
    decode_pieces,
    encode_pieces,
)
from gridtally.llm.tokenizing import get_tokenizer_path
from gridtally.sources.generated import from_rows
from tests.llm import corpora

PIECE_MODEL = "piece_bpe_32k.model"
WORD_MODEL = "word_bpe_49k.json"


def build_edge_case_texts():
    rng = random.Random(0)
    unicode_chars = [
        chr(code_point)
        for code_point in range(0, 0x30000, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    fragments = [rng.choice([c, f"a{c}", f"{c}1", f" {c} "]) for c in unicode_chars]
    mixed_texts = ["".join(rng.sample(fragments, 50)) for _ in range(300)]
    padded_texts = [" " * n + "x" for n in range(70)]
    return [
        *corpora.make_edge_case_texts(4_000),
        *mixed_texts,
        *padded_texts,
        "a" * 20_001,
        " " * 700 + "x",
        "",
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", WORD_MODEL])
@pytest.mark.parametrize("remembered_bytes", [0, 2**20])
def test_bpe_ids_match_reference_tokenizer(monkeypatch, name, remembered_bytes):
    monkeypatch.setattr("gridtally.llm.tokenizing.REMEMBERED_BYTES", remembered_bytes)
    model = BytePairModel(get_tokenizer_path(name))
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    for texts in (
        build_edge_case_texts()[::2],
        build_edge_case_texts(),
        ["<|endoftext|>"],
        [""],
        [" "],
        [],
    ):
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert (
            corpora.ragged_to_lists(model.encode(corpora.make_ragged(texts)))
            == expected
        )


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path(WORD_MODEL)).read_text(encoding="utf-8")
    )
    (tmp_path / "other.json").write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="unsupported pre-tokenizer"):
        BytePairModel(str(tmp_path / "other.json"))


def test_token_counts_match_reference_on_edge_case_documents(spark):
    docs_df = corpora.documents(spark, corpora.make_edge_case_documents())
    docs_df = corpora.with_clashing_columns(docs_df, "n_tokens")
    counts_df = count_tokens(docs_df, get_tokenizer_path(WORD_MODEL))
    corpora.assert_preserves_clashing_columns(counts_df)
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_MODEL))
    rows = counts_df.collect()
    assert len(rows) == len(corpora.make_edge_case_documents())
    for row in rows:
        assert row.n_bytes == len((row.text or "").encode())
        assert row.n_tokens == len(
            reference.encode(row.text or "", add_special_tokens=False)
        )
    plan = corpora.get_executed_plan(counts_df.where("n_tokens > 5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_token_counts_match_reference_on_sample_data(spark, sample_tables):
    reference = Tokenizer.from_file(get_tokenizer_path(WORD_MODEL))
    rows = corpora.read_sample_documents(sample_tables)
    counts = map(
        len,
        reference.encode_batch([text for _, text in rows], add_special_tokens=False),
    )
    assert sorted(count_document_tokens(spark, sample_tables).collect()) == sorted(
        (doc_id, len(text.encode()), n, n > 2048)
        for (doc_id, text), n in zip(rows, counts)
    )


def test_viterbi_matches_reference_ids_for_bpe_model():
    path = get_tokenizer_path(PIECE_MODEL)
    texts = build_edge_case_texts()
    model = SentencePieceModel(path)
    reference = SentencePieceProcessor(model_file=path)
    ids = model.encode([text.encode() for text in texts])
    assert corpora.ragged_to_lists(ids) == reference.encode(texts)
    assert model.decode(ids) == [text.replace("\u2581", " ") for text in texts]


def test_viterbi_matches_reference_score_for_unigram_model(tmp_path):
    model_pb2 = pytest.importorskip("sentencepiece.sentencepiece_model_pb2")
    # Reuse the BPE vocabulary with synthetic scores.
    proto = model_pb2.ModelProto()
    rng = random.Random(0)
    proto.ParseFromString(Path(get_tokenizer_path(PIECE_MODEL)).read_bytes())
    proto.trainer_spec.model_type = model_pb2.TrainerSpec.UNIGRAM
    for piece in proto.pieces:
        piece.score = -rng.uniform(1, 12)
    (path := tmp_path / "unigram.model").write_bytes(proto.SerializeToString())

    model = SentencePieceModel(str(path))
    reference = SentencePieceProcessor(model_file=str(path))
    texts = corpora.make_edge_case_texts(2_000) + [
        corpora.make_random_text(seed, 20) for seed in range(200)
    ]
    ids = model.encode([text.encode() for text in texts])
    assert model.decode(ids) == [text.replace("\u2581", " ") for text in texts]
    # Compare sorted IDs: tied paths through a repeated character use the same pieces in a different order.
    assert list(map(sorted, corpora.ragged_to_lists(ids))) == list(
        map(sorted, reference.encode(texts))
    )


def test_sentencepiece_round_trips_edge_case_documents(spark):
    path = get_tokenizer_path(PIECE_MODEL)
    rows = [*corpora.make_edge_case_documents(), (40, "a\u2581b")]
    docs_df = corpora.with_clashing_columns(corpora.documents(spark, rows), "ids")
    encoded_df = encode_pieces(docs_df, path).withColumnRenamed("text", "original")
    decoded_df = decode_pieces(encoded_df, path)
    corpora.assert_preserves_clashing_columns(decoded_df)
    results = decoded_df.collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.text == (row.original or "").replace("\u2581", " ")
        assert (row.n_tokens, row.lossless) == (len(row.ids), row.doc_id != 40)


def test_decode_handles_special_and_invalid_ids(spark):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    valid_id_lists = [
        [],
        [1, 264, 2],
        [35, 264],
        [229, 153, 264],
        [28705, 28705, 264],
        [0, 264],
    ]
    id_lists = [*valid_id_lists, None, [None], [-5], [2**40]]
    ids_df = from_rows(spark, enumerate(id_lists), "n int, ids array<bigint>")
    decoded = (
        decode_pieces(ids_df, get_tokenizer_path(PIECE_MODEL)).orderBy("n").collect()
    )
    expected = [reference.decode(ids) for ids in [*valid_id_lists, [], [0], [0], [0]]]
    assert [row.text for row in decoded] == expected


def test_sentencepiece_ids_match_reference_on_sample_data(spark, sample_tables):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))
    encoded_df = (
        encode_with_sentencepiece(spark, sample_tables)
        .where("lossless")
        .select("doc_id", "ids")
    )
    rows = corpora.read_sample_documents(sample_tables)
    assert dict(encoded_df.collect()) == {
        doc_id: reference.encode(text) for doc_id, text in rows
    }


def test_empty_tables(spark):
    docs_df = corpora.documents(spark, [])
    path = get_tokenizer_path(PIECE_MODEL)
    assert count_tokens(docs_df, get_tokenizer_path(WORD_MODEL)).collect() == []
    assert decode_pieces(encode_pieces(docs_df, path), path).collect() == []
