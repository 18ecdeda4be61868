"""Vectorised building blocks for work inside a task: words, hashes and ragged arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_LONG_WORD_BYTES = 64

IS_NON_WHITESPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
# ASCII letters, and every byte of a character outside ASCII.
IS_LETTER = np.array([byte > 127 or chr(byte).isalpha() for byte in range(256)])


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, so that working memory follows a chunk and not a whole batch."""
    for batch in batches:
        if batch.num_rows:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            ends = np.cumsum(sizes, dtype=np.int64)
            n_chunks = ends[-1] // chunk_bytes + 1
            for start, n_rows in zip(*find_runs(ends * n_chunks // (ends[-1] + 1))):
                yield batch.slice(start, n_rows)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each stretch of rows in which no column changes."""
    changes = np.zeros(len(columns[0]), bool)
    changes[:1] = True
    for column in columns:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For consecutive pieces of these lengths, the piece that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def build_list_array(lengths: np.ndarray, **fields) -> pa.ListArray:
    """Lists of structs, from their lengths and one flat array per field."""
    values = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()
) -> pa.Array:
    """A binary or string array whose values lie in `data` between these byte offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of `from_bytes`."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Look bytes up in a table of 256 one-byte values, without widening them to indices."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), table.dtype)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, others: np.ndarray | int) -> np.ndarray:
    """Hash ordered pairs of a hash and any number."""
    return mix64(
        hashes * _HASH_MULTIPLIER + np.asarray(others).astype(np.uint64, copy=False)
    )


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive hashes, built by doubling the covered length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


class Words:
    """The words of some texts: the longest runs of bytes that `is_word_byte` accepts.

    `start` and `end` are positions in `data`, where a line feed follows each text. Text i has
    `count[i]` words, from number `first[i]` on, and its bytes begin at `offsets[i]`.
    """

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray = IS_NON_WHITESPACE):
        ended = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.data, self.offsets = to_bytes(ended)
        self._padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        edges = np.flatnonzero(
            np.diff(translate(self.data, is_word_byte), prepend=False)
        )
        self.start, self.end = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.start, self.offsets)
        self.count = np.diff(self.first)

    def eight_bytes(self, start: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Up to eight of the `n_bytes` bytes from each `start` on, as a little-endian number."""
        everywhere = np.ndarray(len(self.data), "<u8", self._padded, strides=(1,))
        return everywhere[start] & _LOW_BYTE_MASKS.take(n_bytes, mode="clip")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        length = self.end - self.start
        hashes = combine_hashes(mix64(self.eight_bytes(self.start, length)), length)
        longer = np.flatnonzero(length > 8)
        for done in range(8, _LONG_WORD_BYTES, 8):
            left = length[longer] - done
            block = self.eight_bytes(self.start[longer] + done, left)
            hashes[longer] = combine_hashes(hashes[longer], block)
            longer = longer[left > 8]
        for word in longer:
            hashes[word] = xxhash.xxh3_64_intdigest(
                self.data[self.start[word] : self.end[word]]
            )
        return hashes
