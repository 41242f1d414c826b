"""Test the token-counting transducer against the reference tokenizer."""

import json
import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cinetally.llm.__main__ import main
from cinetally.llm.common.tokenizer_files import resolve_tokenizer_path
from cinetally.llm.tables import WORD_TOKENIZER_FILE, read_documents
from cinetally.llm.token_counts import transducer
from cinetally.llm.token_counts.counting import count_batch_tokens, count_tokens
from cinetally.llm.token_counts.merges import MergeTransducer
from tests.helpers import collect_tuples
from tests.llm.corpora import to_multiset, documents, make_edge_case_rows


@pytest.fixture(scope="module")
def definition():
    return resolve_tokenizer_path(WORD_TOKENIZER_FILE).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


@pytest.fixture(scope="module")
def machine(definition):
    return transducer.CountingTransducer(definition)


def assert_token_counts_match(counting_transducer, tokenizer, texts, chunk_bytes):
    actual_counts = count_batch_tokens(
        counting_transducer, pa.array(texts), chunk_bytes
    )
    expected_counts = [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
    ]
    assert [
        text
        for text, actual, expected in zip(texts, actual_counts, expected_counts)
        if actual != expected
    ] == []


def expected_row(tokenizer, doc_id, text):
    count = len(tokenizer.encode(text or "", add_special_tokens=False))
    return doc_id, len((text or "").encode()), count, count > 2048


@pytest.mark.parametrize("chunk_bytes", [1, 3, 128])
def test_counts_are_independent_of_chunk_boundaries(machine, library, chunk_bytes):
    assert_token_counts_match(
        machine,
        library,
        [(text or "")[:9_000] for _, text in make_edge_case_rows()],
        chunk_bytes,
    )


def test_counts_match_for_all_short_contraction_strings(machine, library):
    texts = ["".join(chars) for chars in product("'slre!1 ", repeat=5)]
    assert_token_counts_match(machine, library, texts, 4)


def test_counts_match_for_concatenated_vocabulary_tokens(machine, library):
    rng = random.Random(6)
    tokens = sorted(token.removesuffix("</w>") for token in library.get_vocab())
    assert_token_counts_match(
        machine, library, ["".join(rng.sample(tokens, 3)) for _ in range(1_500)], 16
    )


def test_counts_match_for_random_unicode(machine, library):
    rng = random.Random(7)
    ranges = [
        (0, 0x250),
        (0x300, 0x600),
        (0x1100, 0x1200),
        (0x1C80, 0x3100),
        (0xA640, 0xAD00),
    ]
    ranges += [(0xF900, 0x12000), (0x1F300, 0x1F700), (0xE000, 0x110000)]
    chars = "".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(13_500))
    assert_token_counts_match(
        machine, library, [chars[i : i + 9] for i in range(0, len(chars), 9)], 16
    )


def test_counts_match_after_state_cache_eviction(machine, library, monkeypatch):
    monkeypatch.setattr(transducer, "_REMEMBERED_STATES", 3)
    for _ in range(2):
        assert_token_counts_match(
            machine, library, ["They're unbelievably tokenized"], 8
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, library, rows):
    rows = rows and [*rows, (90, "a " * 2048), (91, "a " * 2049)]
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER_FILE)
    )
    assert to_multiset(counts_df) == to_multiset(
        [expected_row(library, *row) for row in rows]
    )


def test_rejects_unsupported_tokenizers(spark, definition):
    with pytest.raises(ValueError, match="not a word-level BPE"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="too early"):
        MergeTransducer(
            json.loads(definition)["model"] | {"merges": [["th", "e"], ["t", "h"]]}
        )


def test_cli_counts_match_reference_tokenizer(spark, small_dir, library, tmp_path):
    main(["token-counts", "--data-dir", small_dir, "--save", str(tmp_path / "counts")])
    rows = collect_tuples(read_documents(spark, small_dir).select("doc_id", "text"))
    expected = [expected_row(library, *row) for row in rows]
    assert to_multiset(spark.read.parquet(str(tmp_path / "counts"))) == to_multiset(
        expected
    )
