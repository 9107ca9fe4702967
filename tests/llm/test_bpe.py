import hashlib
import random
import struct
from itertools import pairwise, product
from unittest.mock import Mock

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from skymart.llm.bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    _build_pretokenizer,
    decode,
    encode,
    read_ranks,
)
from skymart.llm.queries import VOCABULARY_FILE, token_digests
from tests.llm.support import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import make_df, collect_sorted, read_table_rows

BYTE_RANKS = {bytes([value]): value for value in range(256)}
RANKS = read_ranks(VOCABULARY_FILE)
TOKENIZER = Tokenizer(RANKS)
REFERENCE_TOKENIZER = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def naive_bpe_merge(ranks, data):
    parts = [bytes([value]) for value in data]
    while True:
        pairs = [
            (ranks[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]
        if not pairs:
            return "".join(chr(ranks[part]) for part in parts)
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@settings(deadline=None, max_examples=300)
@given(
    st.text(st.characters(exclude_categories=["Cn", "Cs"])) | st.text(" \n\t\x1c'sa1=")
)
def test_token_ids_match_tiktoken(text):
    ids = TOKENIZER.ids_of(text)
    assert ids.tolist() == REFERENCE_TOKENIZER.encode_ordinary(text)
    assert TOKENIZER.bytes_of(ids) == text.encode()


@pytest.mark.parametrize(
    "unit", ["a", " ", "ab", "=", "1234567890", "遅", "<|endoftext|>"]
)
def test_long_runs_with_misaligned_halves_match_tiktoken(unit):
    text = " " + unit * 5001
    assert TOKENIZER.ids_of(text).tolist() == REFERENCE_TOKENIZER.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(20))
def test_join_is_associative_with_shuffled_ranks(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: rank for rank, token in enumerate(rng.sample(tokens, 35), 256)
    }
    tokenizer = Tokenizer(ranks)
    for _ in range(50):
        parts = [bytes(rng.choices(b"ab", k=rng.randrange(25))) for _ in range(3)]
        left, middle, right = map(tokenizer.reduce, parts)
        expected = naive_bpe_merge(ranks, b"".join(parts))
        assert tokenizer.join(tokenizer.join(left, middle), right) == expected
        assert tokenizer.join(left, tokenizer.join(middle, right)) == expected


def test_pretoken_in_vocabulary_encodes_as_single_token():
    assert Tokenizer(BYTE_RANKS | {b"abc": 256}).ids_of("abc,abcd").tolist() == [
        256,
        *b",abcd",
    ]


def test_rejects_vocabulary_missing_single_bytes():
    with pytest.raises(ValueError, match="each single byte"):
        Tokenizer({b"a": 0})


def test_edge_case_rows_round_trip(spark):
    docs_df = make_edge_case_documents(spark)
    round_trip_df = decode(encode(docs_df, TOKENIZER), TOKENIZER)
    assert round_trip_df.columns == [*docs_df.columns, "decoded"]
    rows = round_trip_df.collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.token_ids == REFERENCE_TOKENIZER.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert encode(documents(spark, []), TOKENIZER).collect() == []


def test_invalid_ids_decode_to_null(spark):
    id_lists = [[0], [], None, [0, None], [-1], [len(RANKS)]]
    df = make_df(spark, "place int, token_ids array<int>", enumerate(id_lists))
    decoded = [
        value for _, value in collect_sorted(decode(df, TOKENIZER), "place", "decoded")
    ]
    assert decoded == [
        REFERENCE_TOKENIZER.decode_bytes([0]),
        b"",
        None,
        None,
        None,
        None,
    ]


def test_token_digests_match_reference(spark, folders):
    def compute_digests(row):
        ids = REFERENCE_TOKENIZER.encode_ordinary(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    expected = sorted(
        map(compute_digests, read_table_rows(folders["medium"], "documents"))
    )
    assert collect_sorted(token_digests(spark, folders["medium"])) == expected


def test_pretokenizer_splits_bmp_characters_without_regex_fallback():
    fallback_pattern = regex.compile(SPLIT_PATTERN)
    fallback_spy = Mock(wraps=fallback_pattern, pattern=SPLIT_PATTERN)
    pretokenize = _build_pretokenizer(fallback_spy)
    text = "".join(
        f"a{char}1{char}!{char}  {char}'{char}'re" for char in map(chr, range(2**16))
    )
    assert pretokenize(text) == fallback_pattern.findall(text)
    fallback_spy.findall.assert_not_called()
    assert pretokenize("a\U00020000!") == ["a\U00020000", "!"]


def test_short_windows_are_merged_without_a_heap(monkeypatch):
    monkeypatch.setattr("skymart.llm.bpe.heappop", None)
    text = " unscheduledness Verspätungsminuten"
    assert Tokenizer(RANKS).ids_of(
        text
    ).tolist() == REFERENCE_TOKENIZER.encode_ordinary(text)


def test_id_in_vocabulary_gap_decodes_to_null():
    tokenizer = Tokenizer(BYTE_RANKS | {b"ab": 300})
    assert tokenizer.bytes_of(np.array([300, 99] * 1000)) == b"abc" * 1000
    assert tokenizer.bytes_of(np.array([300, 99] * 1000 + [299])) is None
