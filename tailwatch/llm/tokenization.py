"""Encode texts as byte-level BPE tokens and decode them. Neither step requires a shuffle."""

import base64
import hashlib
from array import array
from collections import defaultdict
from functools import lru_cache
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tailwatch.errors import InvalidInputError
from tailwatch.llm import arrays
from tailwatch.llm.bpe import BpeMerger
from tailwatch.llm.corpus import Corpus, with_arrow_text_columns
from tailwatch.sources.filesystem import Folder

# Pre-tokenization regex used by the common 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each distinct pre-token is merged once per chunk of texts, so larger chunks repeat less work.
_CHUNK_BYTES = 7 << 20


class Vocabulary:
    """A broadcast BPE vocabulary, loaded from a file with one base64 token and rank per line."""

    def __init__(self, spark: SparkSession, path: str):
        uri = path if "://" in path else f"file://{Path(path).resolve()}"
        folder, _, filename = uri.rpartition("/")
        content = Folder(spark, folder).read_text(filename)
        lines = map(str.split, content.strip().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidInputError(
                f"{path} is not byte-level: some bytes have no token"
            )
        self._digest = hashlib.sha256(content.encode()).digest()
        self._ranks = spark.sparkContext.broadcast(ranks)

    @property
    def ranks(self) -> dict[bytes, int]:
        """Mapping from each token to its rank, which is also its token id."""
        return self._ranks.value

    # Hash and compare by content so that a worker reuses its cached lookup tables across tasks.
    def __hash__(self) -> int:
        return hash(self._digest)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, Vocabulary) and self._digest == other._digest


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    also_decode: bool = False,
) -> DataFrame:
    """Add `n_tokens` and `token_ids` by applying BPE to each match of `pattern` in the text.

    `token_ids` is an array or, if `packed`, a binary column of little-endian 32-bit integers.
    `also_decode` adds the decoded bytes as a `decoded` column in the same pass.

    There are no special tokens. Null or empty text yields no tokens, and invalid UTF-8 is read as
    U+FFFD. Rows are processed independently, so null or duplicate ids and empty inputs pass through.
    Which characters count as letters depends on the installed `regex` package's Unicode version.
    """
    output_types = {
        "n_tokens": "long",
        "token_ids": "binary" if packed else "array<int>",
    }
    output_types |= {"decoded": "binary"} if also_decode else {}

    def encode_chunk(texts: pa.Array) -> dict:
        ids, offsets = _encode_texts(texts, pattern, _get_merger(vocabulary))
        id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
        return {
            "n_tokens": np.diff(offsets),
            "token_ids": (
                arrays.from_bytes(ids.astype("<u4"), 4 * offsets)
                if packed
                else id_lists
            ),
        } | (
            {"decoded": _decode_token_lists(id_lists, vocabulary)}
            if also_decode
            else {}
        )

    corpus = Corpus(docs)
    schema = ", ".join(map(" ".join, output_types.items()))
    encoded_df = with_arrow_text_columns(
        corpus.rows, encode_chunk, schema, chunk_bytes=_CHUNK_BYTES
    )
    return corpus.result(encoded_df, *output_types)


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to bytes; null if the array is null or has a null or unknown id."""

    @F.arrow_udf("binary")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return _decode_token_lists(id_lists, vocabulary)

    return decoded(token_ids)


def _encode_texts(
    texts: pa.Array, pattern: str, merger: BpeMerger
) -> tuple[np.ndarray, np.ndarray]:
    pretokenize = regex.compile(pattern).findall
    pretoken_to_index = defaultdict(count().__next__)
    pretoken_indices, text_offsets = array("i"), [0]
    for text in texts:
        pretoken_indices.extend(
            map(
                pretoken_to_index.__getitem__,
                pretokenize(text.as_py(), concurrent=False),
            )
        )
        text_offsets.append(len(pretoken_indices))
    ids, offsets = merger.encode([pretoken.encode() for pretoken in pretoken_to_index])
    ids_by_pretoken = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    ordered_ids = ids_by_pretoken.take(np.array(pretoken_indices, np.int32))
    return ordered_ids.values.to_numpy(), ordered_ids.offsets.to_numpy()[
        text_offsets
    ].astype(np.int64)


def _decode_token_lists(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    token_lookup = _build_token_lookup(vocabulary)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = token_lookup.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(token_lookup)))
    )
    offsets = arrays.lengths_to_offsets(
        id_lists.value_lengths().fill_null(0).to_numpy()
    )
    token_lists = pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens, mask=id_lists.is_null()
    )
    return pc.binary_join(token_lists, b"")


@lru_cache(maxsize=1)
def _get_merger(vocabulary: Vocabulary) -> BpeMerger:
    return BpeMerger(vocabulary.ranks)


@lru_cache(maxsize=1)
def _build_token_lookup(vocabulary: Vocabulary) -> pa.Array:
    token_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)], pa.binary()
    )
