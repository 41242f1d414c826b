"""Test SentencePiece encoding of deduplicated chunks against the library's full-text output."""

import random
from hashlib import sha256
from unittest import mock

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cinetally.llm import pieces, queries
from cinetally.llm.common.tokenizer_files import resolve_tokenizer_path
from cinetally.llm.tables import SENTENCEPIECE_MODEL_FILE, read_documents
from tests.helpers import create_df, collect_tuples
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def codec(spark):
    return pieces.SentencePieceCodec(
        spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    )


@pytest.mark.parametrize(
    ("add_bos", "add_eos"), [(True, True), (False, True), (False, False)]
)
def test_encode_and_decode_match_library_on_edge_cases(
    spark, codec, library, add_bos, add_eos
):
    rng = random.Random(2)
    random_texts = [
        "".join(rng.choices("ab  ▁\né日😀", k=rng.randint(1, 40))) for _ in range(200)
    ]
    rows = [*make_edge_case_rows(), *enumerate(random_texts, 100)]
    options = {"add_bos": add_bos, "add_eos": add_eos}
    encoded_df = codec.encode(
        documents(spark, rows), **options, block_bytes=3_000, bucket_records=900
    )
    expected = [
        (doc_id, library.encode(text or "", **options)) for doc_id, text in rows
    ]
    assert to_multiset(
        encoded_df.withColumn("text", codec.decode("ids"))
    ) == to_multiset(
        [(doc_id, ids, library.decode(ids) or "") for doc_id, ids in expected]
    )


def test_routes_to_many_buckets_with_far_fewer_messages(spark, codec, library):
    rows = [(n, " ".join(f"w{n * 2_000 + i}" for i in range(4_000))) for n in range(6)]
    with mock.patch.object(pieces, "word_parcels", wraps=pieces.word_parcels) as spy:
        encoded_df = codec.encode(
            documents(spark, rows), block_bytes=1, bucket_records=40
        )
    blocks, num_buckets = spy.call_args.args
    assert (num_buckets, pieces.word_parcels(blocks, num_buckets).count()) == (
        600,
        6 * 25,
    )
    assert to_multiset(encoded_df) == to_multiset(
        [(n, [1, *library.encode(text), 2]) for n, text in rows]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_encodes_input_without_chunks(spark, codec, rows):
    assert to_multiset(codec.encode(documents(spark, rows))) == to_multiset(
        [(row[0], [1, 2]) for row in rows]
    )


def test_null_ids_decode_to_null(spark, codec):
    ids_df = create_df(spark, [(None,), ([],)], "ids array<int>")
    assert collect_tuples(ids_df.select(codec.decode("ids"))) == [(None,), ("",)]


def test_rejects_model_with_pieces_crossing_word_boundaries(spark):
    piece_patch = mock.patch.object(
        SentencePieceProcessor, "id_to_piece", return_value=["a▁b"]
    )
    with piece_patch, pytest.raises(ValueError, match="crosses"):
        pieces.SentencePieceCodec(
            spark, resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
        )


def test_query_digests_match_library_output(spark, small_dir, library):
    expected = []
    for row in read_documents(spark, small_dir).collect():
        ids = library.encode(row.text, add_bos=True, add_eos=True)
        payloads = np.array(ids, "<u4").tobytes(), library.decode(ids).encode()
        expected.append(
            (row.doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert to_multiset(queries.piece_round_trip(spark, small_dir)) == to_multiset(
        expected
    )
