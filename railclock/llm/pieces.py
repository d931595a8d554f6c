"""SentencePiece encoding (by suffix-array matching) and decoding for BPE models with byte fallback.

Each task concatenates the distinct words of a batch and builds a suffix array over that text. A binary search for
each vocabulary piece gives the range of all its occurrences, which form the edges of a lattice. The edges are
sorted by position and relaxed, vectorised across all words.

BPE scores are merge priorities, so the path with the highest total score would not match the model's encoding.
The correct path is the only one in which no two adjacent pieces would merge across their boundary. Relaxing an edge
checks that condition against the preceding piece, so the token ids match those of the SentencePiece library.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from railclock.llm.arrays import (
    to_binary_array,
    find_in_sorted,
    to_list_array,
    list_lengths,
    propagate_nulls,
    counts_to_offsets,
    concat_ranges,
    flatten_text_bytes,
    slice_texts_by_bytes,
)
from railclock.llm.corpus import configure_for_text

_SPACE_MARK = "▁"
_NO_MERGE_RANK = np.iinfo(np.int32).max
_BATCH_BYTES = 16 << 20
_INDEX_BYTES = 1 << 19
_CACHE_BITS = 20
_SMALL_EDGE_COUNT = 32
# Detects models that normalise text or handle whitespace differently.
_PROBE_TEXT = "  Two  words,\tﬁ ① é\n\U0001f9ed "


class Vocabulary(NamedTuple):
    """A model stored as arrays, a few megabytes in total. The id past the last marks out-of-vocabulary characters."""

    # Decoded bytes indexed by id, followed by a second copy in the form used at the start of a text.
    surfaces: pa.Array
    unknown_id: int
    byte_ids: np.ndarray
    # Ids and code points (padded with -1) of the pieces reachable by merging.
    ids: np.ndarray
    points: np.ndarray
    # Indexed by id: the length in characters, and the piece's first column in ``steps``.
    lengths: np.ndarray
    first_steps: np.ndarray
    # Merge sequence of each piece, one column per state: first part, last part and rank of the next merge.
    steps: np.ndarray
    # All mergeable id pairs, packed into sorted integer keys, and the rank of each merge.
    pairs: np.ndarray
    pair_ranks: np.ndarray


def _iter_bpe_merges(
    piece: str, ranks: dict[str, int]
) -> Iterator[tuple[str, str, int]]:
    parts = list(piece)
    while True:
        merges = (
            (ranks.get(left + right, _NO_MERGE_RANK), i)
            for i, (left, right) in enumerate(zip(parts, parts[1:]))
        )
        rank, pos = min(merges, default=(_NO_MERGE_RANK, 0))
        yield parts[0], parts[-1], rank
        if rank == _NO_MERGE_RANK:
            return
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]


@lru_cache(maxsize=4)
def load_vocabulary(model_path: str) -> Vocabulary:
    """Load a ``.model`` file, which is only needed on the driver. Raises ``ValueError`` for unsupported models."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    unsupported = ValueError(
        f"{model_path} is not a BPE model with byte fallback that leaves text unnormalised"
    )
    size = model.get_piece_size()
    special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
    ids = {
        model.id_to_piece(i).replace(_SPACE_MARK, " "): i
        for i in range(size)
        if not any(f(i) for f in special)
    }
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if model.unk_id() in byte_ids or not set("".join(ids)) <= ids.keys():
        raise unsupported
    ranks = dict(
        zip(
            ids,
            np.unique([-model.get_score(i) for i in ids.values()], return_inverse=True)[
                1
            ].tolist(),
        )
    )

    surfaces = {i: piece.encode() for piece, i in ids.items()}
    surfaces |= {
        size + i: surface.removeprefix(b" ") for i, surface in surfaces.items()
    }
    fallbacks = {model.unk_id(): model.decode([model.unk_id()]).encode()} | {
        i: bytes([b]) for b, i in enumerate(byte_ids)
    }
    lengths = np.ones(size + 1, np.int32)
    first_steps = np.zeros(size + 1, np.int64)
    steps, reachable, pairs = [(size, size, _NO_MERGE_RANK)], [], {}
    for piece, piece_id in ids.items():
        lengths[piece_id], first_steps[piece_id] = len(piece), len(steps)
        steps += [
            (ids[first], ids[last], rank)
            for first, last, rank in _iter_bpe_merges(piece, ranks)
        ]
        reachable += [piece] * (steps[-1][0] == piece_id)
        splits = ((piece[:pos], piece[pos:]) for pos in range(1, len(piece)))
        pairs |= {
            ids[a] * (size + 1) + ids[b]: ranks[piece]
            for a, b in splits
            if a in ids and b in ids
        }
    reachable.sort()
    max_length = int(lengths.max())
    vocabulary = Vocabulary(
        pa.array(
            [surfaces.get(i, fallbacks.get(i % size, b"")) for i in range(2 * size)],
            pa.large_binary(),
        ),
        model.unk_id(),
        np.array(byte_ids, np.int32),
        np.array([ids[piece] for piece in reachable], np.int32),
        np.array(
            [
                [*map(ord, piece), *[-1] * (max_length - len(piece))]
                for piece in reachable
            ],
            np.int32,
        ),
        lengths,
        first_steps,
        np.array(steps).T.copy(),
        *np.array(sorted(pairs.items())).reshape(-1, 2).T.copy(),
    )
    probes = [_PROBE_TEXT, "".join(list(ids)[::7])]
    if Codec(vocabulary).encode(pa.array(probes)).to_pylist() != [
        model.encode(probe) for probe in probes
    ]:
        raise unsupported
    return vocabulary


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return all text positions sorted by their next ``depth`` symbols, zero-padded past the end.

    Uses an LSD radix sort. Each digit packs as many symbols as fit in an int64 alongside a position.
    """
    size = len(symbols)
    symbol_bits = max(1, int(symbols.max(initial=0)).bit_length())
    position_bits = size.bit_length()
    symbols_per_digit = min(depth, (63 - position_bits) // symbol_bits)
    padded = np.concatenate((symbols, np.zeros(depth + symbols_per_digit, np.int64)))
    digits = np.zeros(size + depth, np.int64)
    for i in range(symbols_per_digit):
        digits = digits << symbol_bits | padded[i : i + len(digits)]
    order = positions = np.arange(size)
    for offset in reversed(range(0, depth, symbols_per_digit)):
        order = order[
            np.sort(digits[offset:][order] << position_bits | positions)
            & (1 << position_bits) - 1
        ]
    return order


class Codec:
    """Encodes and decodes Arrow arrays within one task."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._no_piece = len(vocabulary.lengths) - 1
        self._memo = np.full(1 << _CACHE_BITS, -1)

    def _edges(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece occurrence in ``code_points``, where -1 separates words."""
        vocabulary = self._vocabulary
        # Densely number the characters present to keep the sort keys short. The last entry is for -1.
        present = np.zeros(max(code_points.max(), vocabulary.points.max()) + 2, bool)
        present[code_points], present[-1] = True, False
        dtype = np.min_scalar_type(np.count_nonzero(present) + 1).newbyteorder(">")
        symbol_map = (np.cumsum(present) * present).astype(dtype)
        symbols = symbol_map[code_points]
        pieces = symbol_map[vocabulary.points]
        depth = vocabulary.points.shape[1]
        in_alphabet = (
            np.count_nonzero(pieces, axis=1) == vocabulary.lengths[vocabulary.ids]
        )
        lower_bounds = pieces[in_alphabet]
        upper_bounds = np.where(
            lower_bounds > 0, lower_bounds, np.iinfo(dtype).max
        ).astype(dtype)

        order = build_suffix_array(symbols, depth)
        prefix_dtype = f"S{depth * dtype.itemsize}"
        padded = np.concatenate((symbols, np.zeros(depth, dtype))).astype(dtype)
        suffixes = np.ndarray(
            len(symbols), prefix_dtype, padded, strides=(dtype.itemsize,)
        )[order]
        first = np.searchsorted(suffixes, lower_bounds.view(prefix_dtype).ravel())
        counts = (
            np.searchsorted(suffixes, upper_bounds.view(prefix_dtype).ravel(), "right")
            - first
        )
        return order.astype(np.int32)[concat_ranges(first, counts)], np.repeat(
            vocabulary.ids[in_alphabet], counts
        )

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay BPE merges and return whether both adjacent pieces form before any merge across their boundary."""
        vocabulary = self._vocabulary
        first_parts, last_parts, next_ranks = vocabulary.steps
        compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = vocabulary.first_steps[left]
        right = vocabulary.first_steps[right]
        while len(pending):
            pair = find_in_sorted(
                vocabulary.pairs,
                last_parts[left] * (self._no_piece + 1) + first_parts[right],
            )
            cross_rank = np.where(pair < 0, _NO_MERGE_RANK, vocabulary.pair_ranks[pair])
            a = next_ranks[left]
            b = next_ranks[right]
            merged = (cross_rank < a) & (cross_rank <= b)
            compatible[pending[merged]] = False
            active = ~merged & (np.minimum(a, b) < _NO_MERGE_RANK)
            pending = pending[active]
            left = (left + (a <= b))[active]
            right = (right + (a > b))[active]
        return compatible

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the result of ``_replay``, memoised in a fixed-size, direct-mapped cache."""
        pairs = left.astype(np.int64) * (self._no_piece + 1) + right
        slots = (pairs.view(np.uint64) * 0x9E3779B97F4A7C15 >> 64 - _CACHE_BITS).view(
            np.int64
        )
        cached = self._memo[slots]
        if len(misses := np.flatnonzero(cached >> 1 != pairs)):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            compatible = self._replay(*np.divmod(unique_pairs, self._no_piece + 1))
            cached[misses] = self._memo[slots[misses]] = (
                unique_pairs << 1 | compatible
            )[inverse]
        return cached & 1 == 1

    def _path(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and id of each piece in the text's encoding, in order."""
        lengths = self._vocabulary.lengths
        starts, ids = self._edges(code_points)
        ends = starts + lengths[ids]
        positions = np.arange(len(code_points) + 1, dtype=np.int32)
        # Split the lattice at positions that no edge crosses, and relax the independent segments together.
        max_end = positions.copy()
        np.maximum.at(max_end[1:], starts, ends)
        boundaries = np.flatnonzero(np.maximum.accumulate(max_end) == positions)
        segment_offsets = concat_ranges(0, np.diff(boundaries))
        rounds = segment_offsets.astype(np.min_scalar_type(segment_offsets.max()))[
            ends - 1
        ]
        order = np.argsort(rounds, kind="stable")

        last_piece = np.full(len(positions), self._no_piece, np.int32)
        edges_per_round = np.bincount(rounds)
        n_vectorised_rounds = (
            np.flatnonzero(edges_per_round >= _SMALL_EDGE_COUNT).max(initial=0) + 1
        )
        *vectorised_rounds, tail_edges = np.split(
            order, np.cumsum(edges_per_round[:n_vectorised_rounds])
        )
        for edges in vectorised_rounds:
            accepted = edges[self._stay_apart(last_piece[starts[edges]], ids[edges])]
            last_piece[ends[accepted]] = ids[accepted]
        # The tails of a few very long segments have too few edges per round to be worth vectorising.
        is_compatible = lru_cache(1 << 16)(
            lambda left, right: self._stay_apart(np.array([left]), np.array([right]))[0]
        )
        for start, end, piece in zip(
            starts[tail_edges], ends[tail_edges], ids[tail_edges]
        ):
            if is_compatible(last_piece[start], piece):
                last_piece[end] = piece

        on_path = np.zeros(len(positions), bool)
        cursors = boundaries[1:]
        on_path[0] = True
        while len(cursors):
            on_path[cursors] = True
            cursors = cursors - lengths[last_piece[cursors]]
            cursors = cursors[~on_path[cursors]]
        ends = np.flatnonzero(on_path)[1:]
        return ends, last_piece[ends]

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten_text_bytes(words)
        word_ends = counts_to_offsets(data & 0xC0 != 0x80)[offsets[1:]]
        code_points = np.insert(
            np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.int32),
            word_ends,
            -1,
        )
        ends, ids = self._path(code_points)

        # Out-of-vocabulary characters fall back to byte tokens. Word separators produce no tokens.
        token_counts = np.ones(len(ids), np.int64)
        oov_points = code_points[ends[ids == self._no_piece] - 1]
        token_counts[ids == self._no_piece] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], oov_points, "right"
        )
        oov_bytes = np.frombuffer(
            oov_points[oov_points >= 0].tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, token_counts)
        ids[ids == self._no_piece] = self._vocabulary.byte_ids[oov_bytes]
        return to_list_array(
            ids, np.diff(np.cumsum(token_counts)[token_counts == 0], prepend=0)
        )

    def _encode_batch(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_text_bytes(
            pc.replace_substring(texts, _SPACE_MARK, " ")
        )
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + counts_to_offsets(non_empty)
        # No piece has a space after a non-space character, so a word's encoding is independent of its context.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data == ord(" ")
        is_boundary[1:-1], is_boundary[offsets] = is_space[1:] > is_space[:-1], True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        encoded = [
            self._encode_words(words.dictionary[chunk])
            for chunk in slice_texts_by_bytes(words.dictionary, _INDEX_BYTES)
        ]
        encoded = (
            pa.chunked_array(encoded, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return to_list_array(
            encoded.values,
            np.diff(encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        batches = [
            self._encode_batch(texts[rows])
            for rows in slice_texts_by_bytes(texts, _BATCH_BYTES)
        ]
        return propagate_nulls(
            pa.chunked_array(batches, pa.list_(pa.int32())).combine_chunks(), texts
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        vocabulary = self._vocabulary
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        boundaries = counts_to_offsets(list_lengths(id_lists))
        ids = np.where((ids >= 0) & (ids < self._no_piece), ids, vocabulary.unknown_id)
        non_empty = (pc.binary_length(vocabulary.surfaces).to_numpy() > 0)[ids]
        ids = ids[non_empty]
        boundaries = boundaries - np.searchsorted(
            np.flatnonzero(~non_empty), boundaries
        )
        ids[boundaries[:-1][np.diff(boundaries) > 0]] += self._no_piece
        data, offsets = flatten_text_bytes(vocabulary.surfaces.take(ids))
        raw = propagate_nulls(
            to_binary_array(data, np.diff(offsets[boundaries])), id_lists
        )
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            replacements = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
            texts = [
                text and text.decode(errors="surrogateescape").translate(replacements)
                for text in raw.to_pylist()
            ]
            return pa.array(texts, pa.string())


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``token_ids`` for each full ``text``, and a ``round_trip`` flag for whether they decode back to it.

    The round trip succeeds unless the text contains U+2581, which the model cannot distinguish from a space. No BOS
    or EOS ids are added. Null text yields nulls, and empty text an empty list. Rows are encoded independently,
    regardless of their ids, and the leftmost merge wins priority ties. Existing columns with these two names are
    overwritten; all others are preserved.
    """
    vocab_bc = configure_for_text(docs.sparkSession).sparkContext.broadcast(
        tuple(load_vocabulary(model_path))
    )

    @arrow_udf("token_ids array<int>, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(Vocabulary(*vocab_bc.value))
        for texts in batches:
            ids = codec.encode(texts)
            yield pa.StructArray.from_arrays(
                [ids, pc.equal(codec.decode(ids), texts)], ["token_ids", "round_trip"]
            )

    encoded = encode(make_valid_utf8("text"))
    return docs.withColumns(
        {"token_ids": encoded["token_ids"], "round_trip": encoded["round_trip"]}
    )


def decode_tokens(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into the ``text`` column.

    A null list yields null. Control ids are skipped, null and unknown ids decode to the model's unknown token, and
    each invalid UTF-8 byte becomes U+FFFD. All other columns are preserved.
    """
    vocab_bc = configure_for_text(df.sparkSession).sparkContext.broadcast(
        tuple(load_vocabulary(model_path))
    )

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(Codec(Vocabulary(*vocab_bc.value)).decode, batches)

    return df.withColumn("text", decode("token_ids"))
