"""Test the prefix-table encoder and the decoder against SentencePiece and naive BPE."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from cartcast.llm import prefix_table
from cartcast.llm.corpus import PIECE_MODEL_FILE
from cartcast.llm.piece_model import NORMAL, PieceModel, load_piece_model
from cartcast.llm.prefix_table import PrefixTableEncoder
from cartcast.llm.tokenization import Decoder, decode_ids, encode_texts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

REPEATED_CHAR_STRATEGY = st.builds(
    str.__mul__, st.sampled_from(" ▁a-=\n\r"), st.integers(1, 40)
)
TOKEN_ID_STRATEGY = (
    st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 31_999) | st.just(28_705)
)


@pytest.fixture(scope="module")
def model(tokenizer_folder):
    return load_piece_model(PIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_folder):
    return sentencepiece.SentencePieceProcessor(
        os.path.join(tokenizer_folder, PIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def encoder(model):
    return PrefixTableEncoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@settings(max_examples=500, deadline=None)
@given(st.lists(REPEATED_CHAR_STRATEGY | st.text(max_size=8) | st.integers(0, 31_999)))
def test_encoder_matches_sentencepiece(model, encoder, library, parts):
    text = "".join(
        model.pieces[part] if isinstance(part, int) else part for part in parts
    )
    assert encoder.encode(text).tolist() == library.encode(text)


@settings(max_examples=500, deadline=None)
@given(st.lists(TOKEN_ID_STRATEGY, min_size=1))
def test_decoder_matches_sentencepiece(decoder, library, token_ids):
    assert decoder.decode(pa.array([token_ids])).to_pylist() == [
        library.decode(token_ids)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-4, 0), min_size=5
    ),
    st.text("ab", min_size=8),
)
def test_encoder_matches_naive_bpe_with_tied_scores(merge_scores, text):
    scores = {"a": 0, "b": 0} | merge_scores
    model = PieceModel(
        list(scores), list(scores.values()), [NORMAL] * len(scores), False
    )
    symbols = list(text)
    while merges := [
        (-scores[pair], i)
        for i in range(len(symbols) - 1)
        if (pair := symbols[i] + symbols[i + 1]) in scores
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    assert [
        model.pieces[token_id] for token_id in PrefixTableEncoder(model).encode(text)
    ] == symbols


def test_cache_eviction_does_not_change_token_ids(model, library, monkeypatch):
    monkeypatch.setattr(prefix_table, "REMEMBERED_CHARACTERS", 30)
    monkeypatch.setattr(prefix_table, "REMEMBERED_STEPS", 30)
    assert PrefixTableEncoder(model).encode(
        generate_text(300)
    ).tolist() == library.encode(generate_text(300))


def test_edge_case_rows_round_trip(spark, model, library):
    docs_df = with_conflicting_columns(table(spark, EDGE_CASE_ROWS))
    actual = collect_sorted_rows(
        decode_ids(encode_texts(docs_df, model), model), "doc_id", "ids", "decoded"
    )
    assert_same_rows(
        actual,
        [
            (doc_id, library.encode(text or ""), text or "")
            for doc_id, text in EDGE_CASE_ROWS
        ],
    )
    assert decode_ids(encode_texts(table(spark, []), model), model).isEmpty()


def test_null_ids_decode_to_null_and_out_of_range_ids_raise(spark, model):
    def decode_lists(*id_lists):
        ids_df = table(spark, list(enumerate(id_lists)), "doc_id long, ids array<int>")
        return collect_by_doc_id(decode_ids(ids_df.coalesce(1), model), "decoded")

    assert decode_lists(None, [264, None], [], [264]) == [None, None, "", "a"]
    with pytest.raises(Exception, match="out of bounds"):
        decode_lists([32_000])


def test_rejects_non_bpe_model(tokenizer_folder, tmp_path):
    # Append trainer settings to a copy of the model to override its type to unigram.
    model_bytes = Path(tokenizer_folder, PIECE_MODEL_FILE).read_bytes()
    (tmp_path / "unigram.model").write_bytes(model_bytes + b"\x12\x02\x18\x01")
    with pytest.raises(ValueError, match="another type than BPE"):
        load_piece_model("unigram.model", str(tmp_path))
