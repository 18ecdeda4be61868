"""Test byte-level BPE against a naive merge loop and tiktoken, including round-trip decoding."""

import hashlib
import struct
import unicodedata

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tailwatch.frames import create_local_df
from tailwatch.llm.bpe import BpeMerger, RankQueue
from tailwatch.llm.queries import load_default_vocabulary, token_round_trip
from tailwatch.llm.tokenization import SPLIT_PATTERN, decode, encode
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    collect_results,
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = vocabulary.ranks
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@given(st.lists(st.one_of(st.none(), st.integers(0, 130), st.integers(0, 299_999))))
def test_rank_queue_pops_lowest_rank_first(operations):
    queue, pending = RankQueue(300_000), {}
    for position, rank in enumerate(operations):
        if rank is not None:
            queue.push(rank, np.array([position]))
            pending.setdefault(rank, []).append(position)
        elif pending:
            min_rank, positions = queue.pop()
            assert min_rank == min(pending) and positions.tolist() == pending.pop(
                min_rank
            )
        assert bool(queue) == bool(pending)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
    st.lists(st.text("ab", max_size=25), max_size=4),
)
def test_bpe_merger_matches_naive_merge_for_arbitrary_ranks(tokens, pieces):
    vocab = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks, pieces = {token: rank for rank, token in enumerate(vocab)}, [
        p.encode() for p in pieces
    ]

    def naive_merge(piece):
        parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
        while True:
            pairs = [a + b for a, b in zip(parts, parts[1:])]
            candidates = [
                (ranks[pair], idx) for idx, pair in enumerate(pairs) if pair in ranks
            ]
            if not candidates:
                return [ranks[part] for part in parts]
            idx = min(candidates)[1]
            parts[idx : idx + 2] = [pairs[idx]]

    ids, offsets = BpeMerger(ranks).encode(pieces)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == list(
        map(naive_merge, pieces)
    )


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    texts = ["It's  we'LL\n\n  <|endoftext|> 1234567 ½ \x1c\x85　 x ", " " * 999]
    # Libraries disagree on characters that exist only in the newest Unicode versions.
    assigned_chars = [
        chr(code) for code in range(0x3100) if unicodedata.category(chr(code)) != "Cn"
    ]
    texts += [
        random_text(3000).replace(" ", ""),
        "".join(f"a{char}'s {char}1" for char in assigned_chars),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    encoded_df = encode(make_documents_df(spark, rows), vocabulary)
    decoded_df = encoded_df.withColumn("decoded", decode("token_ids", vocabulary))
    results = collect_results(decoded_df, "n_tokens", "token_ids", "decoded")
    assert (
        len(results) == len(rows)
        and encode(make_documents_df(spark, []), vocabulary).isEmpty()
    )
    for row in results:
        text = row["text"] or ""
        assert row["token_ids"] == library.encode_ordinary(text)
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            text.encode(),
        )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    ids_df = create_local_df(
        spark, zip([None, [None], [-1], [0, 10**6], [], [0]]), "ids array<int>"
    )
    decoded = [row[0] for row in ids_df.select(decode("ids", vocabulary)).collect()]
    assert decoded == [None, None, None, None, b"", b"!"]


def test_token_round_trip_digests_match_tiktoken(
    spark, corpus_dir, corpus_rows, library
):
    results = token_round_trip(spark, corpus_dir).collect()
    assert len(results) == len(corpus_rows)
    for doc_id, *digests in results:
        text = corpus_rows[doc_id]["text"]
        ids = library.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        assert digests == [
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        ]
