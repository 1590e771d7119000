"""Byte-level byte-pair encoding (BPE) and decoding in a single pass, without a shuffle.

Each text is split into pre-tokens. Those in the vocabulary are looked up with a minimal perfect hash; the rest are
merged from their bytes using a linked list and a heap of candidate merges.
"""

import base64
import os
from collections import defaultdict
from collections.abc import Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazeline.llm.frames import (
    iter_chunks,
    column,
    to_list_array,
    offsets,
    apply_text_kernel,
    segments,
    broadcast_model,
    expand_struct,
)
from hazeline.llm.merge_cache import MergeCache
from hazeline.llm.perfect_hash import PerfectHash
from hazeline.llm.pretokens import pretokens

# Bytes of text per batch. Pre-tokens are deduplicated within a batch before they are encoded.
_MERGE_BATCH_SIZE = 4 << 20
# Capped because the vocabulary is broadcast. Current models use about a tenth of this limit.
_MAX_TOKEN_ID = 1 << 21


def read_ranks(file_name: str, directory: str | None = None) -> dict[bytes, int]:
    """Load a token-to-rank mapping from a file with one base64 token and its rank per line.

    The file is read where the job is submitted, from ``directory`` (default: ``$TOKENIZER_DIR``).
    """
    with open(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name), "rb"
    ) as rank_file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, rank_file))
        }


class BytePairMerger:
    """Applies BPE merges to a pre-token until none remain, lowest rank first and leftmost on ties."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        merges = defaultdict(dict)
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges[ranks[token[:split]]][ranks[token[split:]]] = rank
        # Maps left id -> right id -> merged id. The last entry serves the sentinel id -1, meaning no token.
        no_merges = {}
        self._joins = [
            merges.get(left_id, no_merges) for left_id in range(max(ranks.values()) + 2)
        ]

    def __call__(self, pretoken: bytes) -> list[int]:
        """Return the token ids of a pre-token in ``O(n log n)`` time for ``n`` bytes.

        Tokens are indexed by their starting byte offset. Each heap entry packs a rank and the left token's offset into
        one integer. Stale entries, whose tokens have since changed, are skipped.
        """
        size, merges = len(pretoken), self._joins
        ids = [*map(self._byte_ids.__getitem__, pretoken), -1]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        heap = [
            rank * size + i
            for i in range(size - 1)
            if (rank := merges[ids[i]].get(ids[i + 1])) is not None
        ]
        heapify(heap)
        while heap:
            merged_id, left = divmod(heappop(heap), size)
            right = next_pos[left]
            if merges[ids[left]].get(ids[right]) == merged_id:
                ids[left], ids[right] = merged_id, -1
                next_pos[left] = successor = next_pos[right]
                prev_pos[successor], predecessor = left, prev_pos[left]
                if (rank := merges[ids[predecessor]].get(merged_id)) is not None:
                    heappush(heap, rank * size + predecessor)
                if (rank := merges[merged_id].get(ids[successor])) is not None:
                    heappush(heap, rank * size + left)
        return [token_id for token_id in ids if token_id >= 0]


class BytePairCodec:
    """BPE encoder and decoder that uses token ranks as ids. Special tokens are treated as ordinary text."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte.")
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if (
            len(tokens_by_rank) < len(ranks)
            or min(tokens_by_rank) < 0
            or max(tokens_by_rank) > _MAX_TOKEN_ID
        ):
            raise ValueError(
                f"Ranks must differ and lie between 0 and {_MAX_TOKEN_ID}."
            )
        self._merges = MergeCache(BytePairMerger(ranks))
        self._whole_tokens = PerfectHash(list(ranks))
        self._whole_ids = to_list_array(
            np.fromiter(ranks.values(), np.int32), np.ones(len(ranks), np.int32)
        )
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Long texts are split into segments and encoded in batches."""
        text_segments, text_offsets = segments(texts)
        ids = pa.concat_arrays(
            [
                self._encode_together(batch)
                for batch in iter_chunks(text_segments, _MERGE_BATCH_SIZE)
            ]
        )
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _encode_together(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, resolving each distinct pre-token only once."""
        pieces, text_starts = zip(*map(pretokens, iter_chunks(texts)), strict=True)
        pieces = pa.concat_arrays(pieces).dictionary_encode()
        text_starts = offsets(
            np.concatenate([np.diff(starts) for starts in text_starts])
        )
        lookup_indices = self._whole_tokens.find(pieces.dictionary)
        misses = np.flatnonzero(lookup_indices < 0)
        # The lookup table holds the vocabulary tokens followed by the merged pre-tokens.
        lookup_table = pa.concat_arrays(
            [self._whole_ids, self._merges.tokens(pieces.dictionary.take(misses))]
        )
        lookup_indices[misses] = len(self._whole_ids) + np.arange(len(misses))
        token_ids = lookup_table.take(lookup_indices[pieces.indices.to_numpy()])
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(text_starts), token_ids.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains a null or unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        decoded = pc.binary_join(
            to_list_array(tokens, ids.value_lengths().fill_null(0).to_numpy()), b""
        )
        return pc.if_else(ids.is_valid(), decoded, None)


def encode(
    docs_df: DataFrame, codec: BytePairCodec, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the encoding of each text, without truncation.

    Null and empty texts produce no tokens. Rows are encoded independently, so duplicates are preserved and empty input
    gives empty output. An existing ``token_ids`` column is replaced; other columns pass through.
    """
    broadcast_codec = broadcast_model(docs_df.sparkSession, codec)
    ids = apply_text_kernel(
        lambda texts: broadcast_codec.value.encode(texts),
        pa.list_(pa.int32()),
        text_column,
        _MERGE_BATCH_SIZE,
    )
    return expand_struct(docs_df, F.struct(ids.alias("token_ids")), ["token_ids"])


def decode(
    df: DataFrame, codec: BytePairCodec, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` column, replacing any existing one.

    The column is binary because a list of ids may end mid-character. An empty list decodes to empty bytes. A null
    list, or one containing a null or unknown id, decodes to null.
    """
    broadcast_codec = broadcast_model(df.sparkSession, codec)

    @F.arrow_udf("binary")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_codec.value.decode(chunk) for chunk in iter_chunks(ids)]
        )

    return df.withColumn("decoded", decode_udf(column(ids_column)))
