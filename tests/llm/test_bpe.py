from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
import tiktoken
from pyspark.sql.functions import lit

from sectorwatch.llm.bpe import decode_documents, encode_documents, encode_word
from sectorwatch.llm.pretokens import SPLIT_PATTERN, Pretokenizer
from sectorwatch.llm.queries import production_ranks, read_table, token_round_trip
from tests.llm.corpus import collect_by_id, documents, get_executed_plan, generate_text


@pytest.fixture(scope="module")
def ranks():
    return production_ranks()


@pytest.fixture(scope="module")
def encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, encoding):
    rng = random.Random(1)
    fragments = [
        *"ab  \n\t\r'1é漢😀\u00a0\u0085\u2028\x1c\x00\u0301٣!",
        "'s",
        "'LL",
        "<|endoftext|>",
        " the",
    ]
    texts = [None, "", " ", generate_text(1, 30_000), "a" * 20_000, " " * 5000 + "x"]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(300)]
    tokens = encode_documents(
        documents(spark, texts), ranks, shards=5, block_chars=3000
    )
    rows = collect_by_id(decode_documents(tokens, ranks))
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].ids == encoding.encode_ordinary(text or ""), text
        assert rows[doc_id].decoded == (text or "").encode()


def test_pretokenization_matches_tiktoken_across_unicode_planes(spark, ranks, encoding):
    """An apostrophe is grouped with the preceding character unless that is a letter, a digit or whitespace."""
    code_points = [cp for cp in range(0, 0x110000, 7) if not 0xD800 <= cp < 0xE000]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[i : i + 500])
        for i in range(0, len(code_points), 500)
    ]
    rows = collect_by_id(encode_documents(documents(spark, texts), ranks))
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if rows[doc_id].ids != encoding.encode_ordinary(text)
    ] == []


def test_custom_split_patterns():
    assert Pretokenizer(r"\[|\p{N}{1,3}|[^\]\p{N}]++|\]")("[12345é😀]") == [
        "[",
        "123",
        "45",
        "é😀",
        "]",
    ]
    assert Pretokenizer(r"\p{Gothic}+|a")("ab") == ["a"]
    with pytest.raises(ValueError, match="capturing"):
        Pretokenizer(r"(\p{L})+")


def test_tied_ranks_merge_left_to_right():
    assert encode_word(b"aaaaa", {b"a": 0, b"aa": 1, b"aaaa": 2}) == (2, 0)


def test_round_trip_job_returns_digests_of_token_ids_and_decoded_bytes(
    spark, sample_dir, encoding
):
    rows = collect_by_id(token_round_trip(spark, sample_dir))
    docs = read_table(spark, sample_dir, "documents").collect()
    assert len(rows) == len(docs)
    for doc in docs:
        ids = encoding.encode_ordinary(doc.text or "")
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text or "")
        ]
        assert list(rows[doc.doc_id])[1:] == [len(ids), *digests]


def test_pretokenizes_once_and_handles_duplicate_and_null_ids(spark, ranks, encoding):
    rows = [(1, "one"), (1, "one"), (1, "two"), (None, "three"), (None, None)]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    tokens = encode_documents(
        docs.withColumns({name: lit(0) for name in ("ids", "route", "block")}), ranks
    )
    actual = Counter((row.doc_id, *row.ids) for row in tokens.collect())
    assert actual == Counter(
        (doc_id, *encoding.encode_ordinary(text or "")) for doc_id, text in rows
    )
    assert "ReusedExchange" in get_executed_plan(tokens)
    assert (
        decode_documents(encode_documents(documents(spark, []), ranks), ranks).count()
        == 0
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    ids = [[ranks[b"a"], ranks[b"\xff"]], [], None, [None], [-1], [len(ranks)]]
    rows = collect_by_id(
        decode_documents(
            spark.createDataFrame(enumerate(ids), "doc_id long, ids array<int>"), ranks
        )
    )
    assert [rows[doc_id].decoded for doc_id in range(6)] == [
        b"a\xff",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError):
        encode_documents(documents(spark, ["a"]), {b"a": 0})
