"""Tests comparing byte-level BPE and unigram token counts with reference libraries on full texts."""

from __future__ import annotations

import base64
from hashlib import sha256
from pathlib import Path

import pytest
import regex
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import byte_bpe, queries
from rollbook.llm.corpus import BPE_RANKS, PIECE_MODEL, read_table, get_tokenizer_path
from rollbook.llm.token_counts import count_tokens
from rollbook.operators.columns import create_literal_df
from tests.comparing import get_physical_plan, collect_sorted_rows
from tests.llm.odd_rows import collect_results_by_text, in_order, create_text_df
from tests.llm.piece_models import generate_tie_break_texts, write_unigram_model


@pytest.fixture(scope="module")
def encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split, Path(get_tokenizer_path(BPE_RANKS)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    pattern = byte_bpe.SPLIT_PATTERN
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def unigram_count():
    """Return a function that counts the tokens in a full text using the ``tokenizers`` library."""
    model = sentencepiece.SentencePieceProcessor(
        model_file=get_tokenizer_path(PIECE_MODEL)
    )
    pieces = [
        (model.id_to_piece(token_id), model.get_score(token_id))
        for token_id in range(len(model))
    ]
    unigram = tokenizers.models.Unigram(pieces, model.unk_id(), byte_fallback=True)
    return lambda text: len(unigram.tokenize(model.normalize(text or "")))


@settings(deadline=None, derandomize=True, database=None, max_examples=400)
@given(st.text("as't1 \n\t\x1c\x85 .-東の。é🙂", max_size=60), st.integers(1, 9))
def test_chunks_split_only_at_pretoken_boundaries(text, chunk_size):
    chunks = list(byte_bpe.split_at_safe_boundaries(text, chunk_size))
    pretokens = [
        pretoken
        for chunk in chunks
        for pretoken in regex.findall(byte_bpe.SPLIT_PATTERN, chunk)
    ]
    assert pretokens == regex.findall(byte_bpe.SPLIT_PATTERN, text)


def test_bpe_query_matches_tiktoken(spark, sample_data, encoding):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = encoding.encode_ordinary(text)
        ids_csv = ",".join(map(str, token_ids))
        return (
            doc_id,
            len(token_ids),
            sha256(ids_csv.encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    docs = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    result_df = queries.bpe_round_trip(spark, sample_data)
    assert collect_sorted_rows(result_df) == [build_expected_row(*doc) for doc in docs]
    assert (
        "Exchange" not in get_physical_plan(result_df)
        and get_physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def test_encodes_and_decodes_edge_case_rows(odd, encoding):
    encoded_df = byte_bpe.encode(odd, get_tokenizer_path(BPE_RANKS))
    for text, token_ids in collect_results_by_text(encoded_df, "token_ids").items():
        assert token_ids == encoding.encode_ordinary(text or "")
    decoded = collect_results_by_text(
        byte_bpe.decode(encoded_df, get_tokenizer_path(BPE_RANKS)), "decoded"
    )
    assert decoded == {text: (text or "").encode() for text in decoded}
    assert (
        byte_bpe.round_trip(odd.limit(0), get_tokenizer_path(BPE_RANKS)).collect() == []
    )


def test_round_trip_handles_no_split_boundaries_and_invalid_utf8(spark):
    texts = [" " * 1_100_000 + "x", "ab" * 200_000]
    docs_df = create_text_df(spark, texts).union(
        spark.sql("SELECT 2, CAST(X'61FF' AS string)")
    )
    decoded = in_order(
        byte_bpe.round_trip(docs_df, get_tokenizer_path(BPE_RANKS)), "decoded"
    )
    assert decoded == [text.encode() for text in [*texts, "a�"]]


def test_decode_returns_raw_bytes_or_null(spark, encoding):
    partial_utf8_ids = [encoding.encode_single_token(b"\xc3")]
    token_id_lists = [partial_utf8_ids, None, [1, None], [10**6], [-5]]
    tokens_df = create_literal_df(
        spark, enumerate(token_id_lists), "doc_id bigint, token_ids array<int>"
    )
    decoded_df = byte_bpe.decode(tokens_df, get_tokenizer_path(BPE_RANKS))
    assert in_order(decoded_df, "decoded") == [b"\xc3", b"", None, None, None]


def test_token_count_query_matches_tokenizers_library(
    spark, sample_data, unigram_count
):
    texts = in_order(read_table(spark, sample_data, "documents"), "text")
    counts = in_order(queries.unigram_token_counts(spark, sample_data), "n_tokens")
    assert counts == list(map(unigram_count, texts))


def test_counts_tokens_in_edge_case_rows(odd, unigram_count):
    counts = collect_results_by_text(
        count_tokens(odd, get_tokenizer_path(PIECE_MODEL)), "n_tokens"
    )
    assert (
        counts == {text: unigram_count(text) for text in counts} and counts[None] == 0
    )
    assert count_tokens(odd.limit(0), get_tokenizer_path(PIECE_MODEL)).collect() == []


@pytest.mark.parametrize("more_pieces", [{}, {"b▁a": -3.0}])
def test_tie_breaking_and_unknown_characters_match_sentencepiece(
    spark, tmp_path, more_pieces
):
    pieces = {
        piece: -float(len(piece)) for piece in "▁ a b ab ba aab bbab ▁ab ▁▁ ca".split()
    }
    model = write_unigram_model(tmp_path / "tied.model", pieces | more_pieces)
    texts = generate_tie_break_texts()
    counts_df = count_tokens(create_text_df(spark, texts), str(tmp_path / "tied.model"))
    assert in_order(counts_df, "n_tokens") == [
        len(model.encode(text)) for text in texts
    ]
