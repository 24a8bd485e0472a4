"""Tests for succinct sequences and the sharded n-gram model, using list and dict references."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from math import log10
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import ngram_model, queries
from rollbook.llm.arrays import unique_with_inverse
from rollbook.llm.corpus import read_table
from rollbook.llm.ngram_model import DISCOUNT, NgramModel
from rollbook.llm.ngram_shards import tokenise
from rollbook.llm.ngram_trie import LOG10_COST_SCALE, save_arrays
from rollbook.llm.parcels import unpack_matrices
from rollbook.llm.succinct import EliasFano, PackedInts
from tests.comparing import collect_sorted_rows
from tests.llm.odd_rows import EDGE_CASE_ROWS, in_order, create_text_df
from tests.volumes import count_shuffled_rows


class ReferenceKneserNeyModel:
    """Dict-based interpolated Kneser-Ney model. Each text is padded with None at both ends."""

    def __init__(self, texts, order: int = 3):
        self.order = order
        self.after = defaultdict(Counter)
        ngrams = Counter(ngram for text in texts for ngram in self.grams(text))
        self.words = Counter(ngram[-1] for ngram in ngrams.elements())
        self.mass = self.words.total() + 0.5 * (len(self.words) + 1)
        for _ in range(order - 1):
            for ngram, count in ngrams.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            ngrams = Counter(ngram[1:] for ngram in ngrams)
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        padded = [None] * (self.order - 1) + words + [None]
        return [tuple(padded[i : i + self.order]) for i in range(len(words) + 1)]

    def chance(self, ngram: tuple) -> float:
        if len(ngram) == 1:
            return (self.words[ngram[0]] + 0.5) / self.mass
        if not (next_word_counts := self.after.get(ngram[:-1])):
            return self.chance(ngram[1:])
        discounted_prob = (
            max(next_word_counts[ngram[-1]] - DISCOUNT, 0) / self.totals[ngram[:-1]]
        )
        return discounted_prob + self.backoff(ngram[:-1]) * self.chance(ngram[1:])

    def backoff(self, context: tuple) -> float:
        next_word_counts = self.after.get(context)
        return (
            DISCOUNT * len(next_word_counts) / self.totals[context]
            if next_word_counts
            else 1
        )

    def steps(self, ngram: tuple) -> int:
        """Return the quantized log10 probability, rounding each stored factor separately."""
        if len(ngram) == 1 or ngram[-1] in self.after.get(ngram[:-1], ()):
            return round(log10(self.chance(ngram)) * LOG10_COST_SCALE)
        return round(log10(self.backoff(ngram[:-1])) * LOG10_COST_SCALE) + self.steps(
            ngram[1:]
        )

    def scores(self, text: str | None) -> tuple:
        ngrams = self.grams(text)
        return (
            len(ngrams),
            sum(ngram[-1] in self.words for ngram in ngrams),
            pytest.approx(
                sum(log10(self.chance(ngram[-1:])) for ngram in ngrams), rel=1e-9
            ),
            sum(map(self.steps, ngrams)) / LOG10_COST_SCALE,
        )


@settings(deadline=None, derandomize=True, database=None)
@given(*[st.lists(st.integers(0, 40) | st.integers(0, 2**63 - 1), max_size=80)] * 2)
def test_elias_fano_indexing_and_search_match_sorted_array(values, targets):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    sequence = EliasFano(EliasFano.of(values).words.copy())
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert (
        sequence.successors(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )
    assert (sequence.find(targets) >= 0).tolist() == np.isin(targets, values).tolist()


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 40), max_size=80), st.sampled_from([0, 50, 51, 57]))
def test_unique_with_inverse_handles_small_and_large_keys(values, shift):
    keys = np.array(values, np.int64) << shift
    unique_keys, inverse = unique_with_inverse(keys)
    assert (
        unique_keys.tolist() == sorted(set(keys))
        and unique_keys[inverse].tolist() == keys.tolist()
    )


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**20, 2**14))
    assert EliasFano.of(values).words.nbytes * 8 / len(values) < 8.1


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKneserNeyModel(["a b a c", "b a c c", ""])
    for context in [(None, None), (b"b", b"a"), (b"x", b"c"), (b"a", b"x")]:
        assert sum(
            model.chance((*context, w)) for w in [*model.words, b"x"]
        ) == pytest.approx(1)


def test_query_matches_reference_model(spark, sample_data):
    docs = collect_sorted_rows(
        read_table(spark, sample_data, "documents"), "doc_id", "text"
    )
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in docs}
    reference = ReferenceKneserNeyModel(
        [text for doc_id, text in docs if not held_out[doc_id]]
    )
    scored_df = queries.ngram_scores(spark, sample_data)
    columns = (
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )
    train_tokens = reference.words.total()
    assert collect_sorted_rows(scored_df, *columns) == [
        (k, held_out[k], train_tokens, *reference.scores(t)) for k, t in docs
    ]


@pytest.mark.parametrize(("order", "ranked"), [(2, 0), (3, 12), (4, 1000)])
def test_sharding_and_hot_key_splitting_preserve_scores(spark, tmp_path, order, ranked):
    rng = Random(order)
    words = [f"w{n}" for n in range(150)]
    weights = [(n + 1) ** -1.5 for n in range(150)]
    texts = [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 12))) for _ in range(500)
    ]
    texts += ["hot pair " * 200, "w0 hot w9 unseen hot pair"]
    train_texts = texts[100:-1]
    fit_params = {"order": order, "shard_tokens": 150, "ranked_words": ranked}
    NgramModel.fit(
        create_text_df(spark, train_texts), str(tmp_path / "model"), **fit_params
    )
    model = NgramModel(spark, str(tmp_path / "model"))
    reference = ReferenceKneserNeyModel(train_texts, order)
    assert model.layout.shards > 20
    scored_df = model.score(create_text_df(spark, texts)).drop("perplexity")
    assert collect_sorted_rows(scored_df) == [
        (doc_id, *reference.scores(text)) for doc_id, text in enumerate(texts)
    ]


def test_scores_edge_case_rows(odd):
    reference = ReferenceKneserNeyModel([text for _, text, _ in EDGE_CASE_ROWS])
    expected = sorted(
        [(doc_id, *reference.scores(text)) for doc_id, text, _ in EDGE_CASE_ROWS],
        key=lambda row: (row[0] or 0, row[1]),
    )
    model = NgramModel.fit(odd)
    assert collect_sorted_rows(model.score(odd).drop("perplexity")) == expected
    assert model.score(odd.limit(0)).collect() == []


def test_fit_accepts_empty_corpus_and_rejects_existing_directory(spark, odd, tmp_path):
    scored_df = NgramModel.fit(odd.limit(0)).score(create_text_df(spark, ["a b", None]))
    assert in_order(scored_df, "perplexity") == [1, 1]
    with pytest.raises(FileExistsError):
        NgramModel.fit(odd, str(tmp_path))


def test_batched_scoring_matches_single_batch(spark, odd, monkeypatch):
    model = NgramModel.fit(odd)
    docs_df = odd.select("doc_id", "text").union(
        spark.range(100, 300).selectExpr("id", "string(id)")
    )
    single_batch_df = model.score(docs_df)
    monkeypatch.setattr(ngram_model, "ONE_LOT_BYTES", 0)
    batched_df = model.score(docs_df)
    assert collect_sorted_rows(batched_df) == collect_sorted_rows(single_batch_df)
    assert (
        0
        < count_shuffled_rows(batched_df, "variant")
        < 0.7 * count_shuffled_rows(single_batch_df, "variant")
    )


def test_elias_fano_search_reads_few_values_on_skewed_data(monkeypatch):
    dense_values = np.arange(4096)
    read_counts = []
    original_getitem = PackedInts.__getitem__
    sequence = EliasFano.of(np.append(dense_values, 2**40))

    def spy_getitem(self, indices):
        read_counts.append(len(indices))
        return original_getitem(self, indices)

    monkeypatch.setattr(PackedInts, "__getitem__", spy_getitem)
    assert sequence.successors(dense_values).tolist() == dense_values.tolist()
    assert sum(read_counts) < 3 * len(dense_values)


def test_word_hashes_do_not_collide():
    # Synthetic words that differ only in null bytes, length or fragment order.
    rng = Random(0)
    fragments = [
        "a",
        "A",
        "\0",
        "\0" * 8,
        "abcdefgh",
        "12345678",
        "É",
        "é",
        "\x08",
        "\x0e",
        "\xa0",
    ]
    fragments += [" ", "\t", "\x0b\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(5000)]
    words_per_text = [
        re.findall(rb"[^\x20\x09-\x0d]+", text.encode().lower()) for text in texts
    ]
    hashes, offsets = tokenise(pa.array(texts))
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    pairs = set(
        zip(
            (word for words in words_per_text for word in words),
            hashes.tolist(),
            strict=True,
        )
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.tolist()))


def test_lookup_requests_contain_only_key_and_ngram_when_keys_are_unique(spark):
    docs_df = create_text_df(spark, ["a b c", "b c"])
    model = NgramModel.fit(docs_df)
    assert count_shuffled_rows(model.score(docs_df), "variant") == 0
    batch = pa.record_batch({"id": [7], "text": ["a b"]})
    requests = next(
        ngram_model._build_lookup_requests(
            spark.sparkContext.broadcast(model.layout), iter([batch])
        )
    )
    assert [
        matrix.shape
        for matrix in unpack_matrices(pa.table(requests, ["shard", "parcel"]))
    ] == [(4, 3)]


def test_rejects_model_with_incompatible_word_hashes(spark, tmp_path):
    arrays = dict.fromkeys(
        ["sizes", "ranked_hashes", "ranked_counts"], np.ones(5, np.int64)
    )
    save_arrays((tmp_path / "layout.arrow").as_uri(), arrays)
    with pytest.raises(ValueError, match="fit it again"):
        NgramModel(spark, str(tmp_path))
