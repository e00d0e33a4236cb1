"""Test token counts and stored IDs against `tokenizers`, and the wavelet matrix against NumPy."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, models

from gridlake.llm import queries, vocabularies
from gridlake.llm.encoding import PieceEncoder
from gridlake.llm.token_counts import (
    count_tokens,
    make_piece_counter,
    find_single_token_strings,
)
from gridlake.llm.token_store import TokenStore, write_tokens
from gridlake.llm.vocabularies import Vocabulary
from gridlake.llm.wavelet import BitPlane, WaveletMatrix
from gridlake.sources.datasets import read_dataset
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import documents, edge_case_rows, random_text

VOCABULARY_FILES = (queries.COUNTING_VOCABULARY, queries.TRAINING_VOCABULARY)


def reference_token_ids(vocabulary_file: str, texts) -> list[list[int]]:
    encode = Vocabulary.read(vocabulary_file).tokenizer().encode_batch_fast
    return [
        encoding.ids
        for encoding in encode([text or "" for text in texts], add_special_tokens=False)
    ]


def tokenizer_edge_case_rows() -> list[tuple]:
    rng = random.Random(5)
    fragments = [*"   \n\t\r\x1c\x85\xa0   　́'sSdΣéあ1.!🌫", "<|endoftext|>"]
    return edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=30))) for n in range(100, 1600)
    ]


def load_document_rows(spark, data_root) -> list[tuple]:
    docs_df = read_dataset(spark, str(data_root / "sf0.01"), "documents")
    return sorted(collect_rows(docs_df.select("doc_id", "text")))


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_counts_match_reference_tokenizer_on_edge_cases(spark, name):
    rows = tokenizer_edge_case_rows()
    vocabulary = Vocabulary.read(name)
    counts = map(len, reference_token_ids(name, [text for _, text in rows]))
    expected = [
        (i, len((text or "").encode()), n) for (i, text), n in zip(rows, counts)
    ]
    assert vocabulary.cuts_after_words
    assert_same_rows(count_tokens(documents(spark, rows), vocabulary), expected)
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_token_counts_query_matches_reference_tokenizer(spark, data_root):
    rows = load_document_rows(spark, data_root)
    counts = map(
        len, reference_token_ids(VOCABULARY_FILES[0], [text for _, text in rows])
    )
    expected = [
        (i, len(text.encode()), n, n > 2048) for (i, text), n in zip(rows, counts)
    ]
    assert_same_rows(queries.token_counts(spark, str(data_root / "sf0.01")), expected)


def test_single_token_strings_exclude_entries_unreachable_by_merges(spark, tmp_path):
    entries = ["a", "b", "c", " ", "ab", "bc", "abc", "c "]
    merges = [("a", "b"), ("b", "c"), ("a", "bc"), ("c", " ")]
    tokenizer = Tokenizer(
        models.BPE({entry: n for n, entry in enumerate(entries)}, merges)
    )
    assert find_single_token_strings(tokenizer) == set(entries) - {"abc"}

    tokenizer.save(str(tmp_path / "joining.json"))
    vocabulary = Vocabulary.read("joining.json", str(tmp_path))
    counts_df = count_tokens(
        documents(spark, [(1, "abc"), (2, "c c c "), (3, "")]), vocabulary
    )
    assert_same_rows(counts_df, [(1, 3, 2), (2, 6, 3), (3, 0, 0)])
    # Wrongly marking "abc" as a single token changes its count, so marked pre-tokens do skip BPE.
    assert make_piece_counter(vocabulary, frozenset(["abc"]))(
        pa.array(["abc"])
    ).to_pylist() == [1]


def test_pieces_reconstruct_text_across_window_boundaries(monkeypatch):
    monkeypatch.setattr(vocabularies, "WINDOW_BYTES", 60)
    texts = [
        [""],
        ["a b, c", "", " b\n\nd. "],
        [""],
        [random_text(1, 20), "é, b"],
        [""],
    ]
    batches = (pa.record_batch({"text": batch_texts}) for batch_texts in texts)
    split_batches = Vocabulary.read(VOCABULARY_FILES[1]).map_pieces(
        batches, lambda unique_pieces: unique_pieces
    )
    reconstructed = [
        ["".join(pieces[start:end].to_pylist()) for start, end in pairwise(offsets)]
        for _, pieces, offsets in split_batches
    ]
    assert reconstructed == texts


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_piece_encoder_matches_reference_tokenizer_on_unicode(name):
    pieces = [
        f"{space}{chr(code)}a{chr(code)}"
        for code in range(0x500)
        for space in ("", " ")
    ]
    encoded = PieceEncoder(Vocabulary.read(name), end_id=0)(pa.array(pieces))
    assert encoded.to_pylist() == reference_token_ids(name, pieces)


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("ids", [1, 2, 300, 65_536, 200_000])
def test_wavelet_matrix_access_rank_and_select_match_numpy(length, ids):
    tokens = (np.random.default_rng(length).random(length) ** 4 * ids).astype(np.uint32)
    planes = [
        BitPlane.from_bytes(plane.to_bytes())
        for plane in WaveletMatrix.of(tokens).planes
    ]
    matrix = WaveletMatrix(length, planes)
    query_ids = np.array([-1, 0, 1, *tokens[:5], 2**40])
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == tokens.tolist()
    )
    for end in (0, length // 2, length):
        assert matrix.rank(query_ids, end).tolist() == [
            np.sum(tokens[:end] == i) for i in query_ids
        ]
    for token_id in query_ids.tolist():
        positions = np.flatnonzero(tokens == token_id)
        assert (
            matrix.select(token_id, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_token_store_round_trips_edge_case_rows_in_order(spark, tmp_path, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = tokenizer_edge_case_rows() + [(7, "a hot id")] * 800
    vocabulary = Vocabulary.read(VOCABULARY_FILES[1])
    output_dir = str(tmp_path / "tokens")
    write_tokens(
        documents(spark, rows[::-1]),
        vocabulary,
        output_dir,
        end_id=9,
        shard_tokens=5000,
    )
    stored = collect_rows(TokenStore(spark, output_dir).documents().orderBy("start"))
    doc_ids, starts, lengths, contents = zip(*stored)
    assert list(doc_ids) == sorted(doc_ids, key=lambda i: (i is None, i or 0))
    assert starts == (0, *accumulate(lengths[:-1]))
    expected = (
        np.array([*ids, 9], "<u4")
        for ids in reference_token_ids(VOCABULARY_FILES[1], [t for _, t in rows])
    )
    assert Counter(zip(doc_ids, contents)) == Counter(
        (doc_id, ids.tobytes()) for (doc_id, _), ids in zip(rows, expected)
    )


def test_token_shards_query_matches_reference_tokenizer(spark, data_root):
    doc_ids, texts = zip(*load_document_rows(spark, data_root))
    ids = [
        np.array([*token_ids, 0], "<u4")
        for token_ids in reference_token_ids(VOCABULARY_FILES[1], texts)
    ]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(doc_ids, starts, map(len, ids), map(zlib.crc32, ids))
    assert_same_rows(queries.token_shards(spark, str(data_root / "sf0.01")), expected)


def test_token_lookup_counts_and_occurrences_across_shards(spark, tmp_path):
    texts = [random_text(n, 30) for n in range(100)]
    docs_df = documents(spark, enumerate(texts))
    vocabulary = Vocabulary.read(VOCABULARY_FILES[1])
    store = write_tokens(
        docs_df, vocabulary, str(tmp_path / "tokens"), shard_tokens=1000
    )
    files = list(tmp_path.glob("tokens/*.parquet"))
    assert len(files) > 5 and {pq.read_metadata(file).num_rows for file in files} == {1}

    doc_tokens = enumerate(reference_token_ids(VOCABULARY_FILES[1], texts))
    token_rows = [
        (token, n, offset)
        for n, ids in doc_tokens
        for offset, token in enumerate([*ids, 0])
    ]
    counts = Counter(token for token, *_ in token_rows)
    valid_positions = [0, 999, 1000, 4321, len(token_rows) - 1]
    assert_same_rows(
        store.tokens_at([-1, *valid_positions, len(token_rows)]),
        [(p, token_rows[p][0]) for p in valid_positions],
    )
    for token in (0, counts.most_common(1)[0][0], 50_000):
        assert collect_rows(store.counts([token])) == [(token, counts[token])]
        expected = [
            (position, *location)
            for position, (token_id, *location) in enumerate(token_rows)
            if token_id == token
        ]
        assert_same_rows(store.occurrences(token), expected)


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    args = (
        documents(spark, []),
        Vocabulary.read(VOCABULARY_FILES[1]),
        str(tmp_path / "tokens"),
    )
    store = write_tokens(*args)
    assert store.documents().isEmpty() and store.tokens_at([0]).isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(*args)
