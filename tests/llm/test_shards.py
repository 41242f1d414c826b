"""Test the wavelet matrix against NumPy arrays and token stores against the reference tokenizer."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from cinetally.llm import queries
from cinetally.llm.common.tokenizer_files import resolve_tokenizer_path
from cinetally.llm.shards import encoder
from cinetally.llm.shards.store import TokenStore, write_shards
from cinetally.llm.shards.wavelet import WaveletMatrix, build_bit_planes
from cinetally.llm.tables import WORD_TOKENIZER_FILE, read_documents
from tests.helpers import collect_tuples
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows


def expected_documents(rows, tokenizer_file=WORD_TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_file)))
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )
    ids_per_doc = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for _, text in rows
    ]
    starts = accumulate(map(len, ids_per_doc), initial=0)
    return [(row[0], start, ids) for row, start, ids in zip(rows, starts, ids_per_doc)]


@pytest.mark.parametrize(
    ("length", "top"), [(0, 1), (1, 1), (512, 2), (1025, 9), (5000, 70_000)]
)
def test_wavelet_matrix_queries_match_numpy(length, top):
    values = np.random.default_rng(length).zipf(1.3, length) % top
    matrix = WaveletMatrix(build_bit_planes(values), length)
    assert np.array_equal(matrix.values(), values)
    assert np.array_equal(matrix.access(np.arange(length)), values)
    for value in {*values[:30].tolist(), -1, 0, top - 1, top, 2**40}:
        assert np.array_equal(matrix.locate(value), np.flatnonzero(values == value))
        assert matrix.count(value, 64, 700) == np.sum(values[64:700] == value)


@pytest.mark.parametrize("name", [WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_documents_round_trip_in_order(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(encoder, "_MEMO_BYTES", 200)
    rows = make_edge_case_rows()
    path = str(tmp_path / "store")
    write_shards(
        documents(spark, rows), path, resolve_tokenizer_path(name), 2, shard_bytes=200
    )
    assert to_multiset(TokenStore(spark, path).documents()) == to_multiset(
        expected_documents(rows, name)
    )
    assert len(list(tmp_path.glob("store/shards/*.zstd.parquet"))) > 8


def test_store_supports_range_occurrence_and_count_queries(spark, tmp_path):
    rows = make_edge_case_rows()
    path = str(tmp_path / "store")
    store = write_shards(
        documents(spark, rows),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
        200,
    )
    tokens = [
        (start + offset, token, doc_id, offset)
        for doc_id, start, ids in expected_documents(rows)
        for offset, token in enumerate(ids)
    ]
    query_tokens = [2, tokens[5000][1], 49_407, 99_999]
    assert to_multiset(store.tokens(3, 400)) == to_multiset(tokens[3:400])
    assert to_multiset(store.tokens(len(tokens) - 2, len(tokens) + 9)) == to_multiset(
        tokens[-2:]
    )
    assert to_multiset(store.occurrences(query_tokens)) == to_multiset(
        [row for row in tokens if row[1] in query_tokens]
    )
    assert dict(collect_tuples(store.counts(query_tokens))) == {
        token: sum(row[1] == token for row in tokens) for token in query_tokens
    }


def test_empty_input_writes_empty_store_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path / "store"),
        resolve_tokenizer_path(WORD_TOKENIZER_FILE),
        2,
    )
    store = write_shards(*args)
    assert store.documents().count() == store.tokens(0, 9).count() == 0
    with pytest.raises(FileExistsError):
        write_shards(*args)


def test_token_shards_query_checksums_match_reference_tokenizer(spark, small_dir):
    rows = collect_tuples(read_documents(spark, small_dir).select("doc_id", "text"))
    assert sorted(collect_tuples(queries.token_shards(spark, small_dir))) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        for doc_id, start, ids in expected_documents(rows)
    ]
