"""Shuffle anchors from chunks to shards, keeping packets large regardless of the chunk and shard counts.

An anchor is a shard ID followed by 32 hash bits. A packet holds sorted anchors, delta-encoded and compressed. With
few shards, a chunk sends packets directly to each shard. With many, it addresses *groups* of about sqrt(shards)
shards. A relay collects the packets from one chunk group to one shard group, about as much data as one chunk sends,
and repartitions them by shard. On that hop, an anchor's high bits identify its chunk instead of its shard.
"""

from __future__ import annotations

import math
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from epiweave.llm.arrays import run_offsets
from epiweave.llm.columns import apply_per_group

# Up to this many shards, direct packets are large enough to cost less than a second shuffle.
DIRECT_SHARDS = 16_384

PACKETS = "shard int, chunk int, are_blocks boolean, anchors binary"

_HASH = 0xFFFFFFFF


class ShardRouting:
    """Routes anchors to ``shards`` shards from the same number of chunks, in groups of size ``width``."""

    def __init__(self, num_shards: int):
        self.shards = num_shards
        self.width = 1 if num_shards <= DIRECT_SHARDS else math.isqrt(num_shards) + 1

    def send(self, chunk: int, blocks: np.ndarray, probes: np.ndarray) -> pa.Table:
        """Pack a chunk's sorted anchors into packets. Each packet's ``shard`` is the first shard in its group."""
        by_kind = {
            True: np.divmod(blocks, self.width << 32),
            False: np.divmod(probes, self.width << 32),
        }
        return pa.concat_tables(
            _pack_anchors(group * self.width, chunk, kind, payload)
            for kind, (group, payload) in by_kind.items()
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Regroup the anchors so that each packet targets a single shard."""
        if self.width == 1:
            return packets
        grouped = packets.withColumn("senders", floor(col("chunk") / self.width))
        return apply_per_group(grouped, ["shard", "senders"], self.relay, PACKETS)

    def relay(self, packets: pa.Table) -> pa.Table:
        first_shard = packets["shard"][0].as_py()
        first_chunk = pc.min(packets["chunk"]).as_py()
        outgoing = []
        for kind in (True, False):
            anchors, chunks = _unpack_anchors(packets, kind)
            rekeyed = np.sort(
                ((anchors >> 32) * self.width + chunks - first_chunk) << 32
                | anchors & _HASH
            )
            shard_offsets, payload = np.divmod(rekeyed, self.width << 32)
            outgoing.append(
                _pack_anchors(first_shard + shard_offsets, first_chunk, kind, payload)
            )
        return pa.concat_tables(outgoing)

    def receive(self, packets: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """Unpack a shard's packets into (hashes, chunk IDs), first for blocks and then for probes."""
        unpacked = (_unpack_anchors(packets, kind) for kind in (True, False))
        return [
            (anchors.astype(np.uint32), chunks + (anchors >> 32))
            for anchors, chunks in unpacked
        ]


def _pack_anchors(
    shards: np.ndarray, chunk: int, are_blocks: bool, anchors: np.ndarray
) -> pa.Table:
    """Delta-encode and compress anchors per shard. Deltas are split into byte planes to group their leading zeros."""
    offsets = run_offsets(shards)
    deltas = np.diff(anchors, prepend=0)
    deltas[offsets[:-1]] = anchors[offsets[:-1]]
    byte_planes = deltas.astype("<i8").view(np.uint8).reshape(-1, 8).T
    packets = [
        _deflate(byte_planes[:, start:stop].tobytes())
        for start, stop in pairwise(offsets)
    ]
    return pa.table(
        {
            "shard": shards[offsets[:-1]].astype(np.int32),
            "chunk": np.full(len(packets), chunk, np.int32),
            "are_blocks": np.full(len(packets), are_blocks),
            "anchors": pa.array(packets, pa.binary()),
        }
    )


def _deflate(data: bytes) -> bytes:
    """Compress with zlib's run-length strategy, since the only repeats in the hash data are runs of zeros.

    Small deflate blocks give each byte plane its own Huffman code.
    """
    compressor = zlib.compressobj(memLevel=5, strategy=zlib.Z_RLE)
    return compressor.compress(data) + compressor.flush()


def _unpack_anchors(
    packets: pa.Table, are_blocks: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the block or probe anchors and return them with the ``chunk`` of each anchor's packet."""
    selected = packets.filter(pc.equal(packets["are_blocks"], are_blocks))
    anchors = []
    for packet in selected["anchors"].to_pylist():
        byte_planes = np.frombuffer(zlib.decompress(packet), np.uint8).reshape(8, -1)
        anchors.append(byte_planes.T.copy().view("<i8").cumsum())
    chunks = np.repeat(
        selected["chunk"].to_numpy(), np.array([*map(len, anchors)], int)
    )
    return np.concatenate([np.empty(0, np.int64), *anchors]), chunks
