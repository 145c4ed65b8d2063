"""Corpus-wide statistics for every position in every text, such as the frequency of the n-gram at that position.

With one row per position, the aggregation and the join back would each shuffle several times the corpus size. Instead,
texts are split into blocks of a few megabytes. Each block pre-aggregates its keys and sends one packed request row to
each shard. The shard aggregates across all blocks and responds in request order, so responses need not include keys.

A key takes eight bytes, and even a hot key is emitted only once per block. If that is still too much for one task,
intermediate aggregators (relays) merge the requests of many blocks. More shards mean fewer keys per row. No step
does per-row work in Python, so the worst case is a plain shuffle of the keys.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pistelake.llm.packing import (
    to_binary_array,
    concat_binaries,
    pack_integers,
    unpack_integers,
)
from pistelake.llm.words import sizes_to_offsets, run_starts
from pistelake.llm.workers import map_batches, short_lived_shuffles
from pistelake.session import get_shuffle_partitions
from pistelake.sources.scratch import ScratchSpace, materialize

# A hot key appears in every block, so cap each task's fan-in at about this many blocks (nearly a terabyte of text).
MAX_ASKERS = 1 << 18

# At about six bytes per word, each shard receives a million keys.
_TEXT_BYTES_PER_SHARD = 6 << 20
_MIN_SHARDS_PER_PARTITION = 4


class Statistic(NamedTuple):
    """An aggregation by key.

    ``observe`` returns a block's uniformly distributed 64-bit keys and an array of integer values for each reducer.
    """

    observe: Callable[[pa.RecordBatch], tuple[np.ndarray, Sequence[np.ndarray]]]
    reducers: Sequence[np.ufunc]


class CorpusTotals(NamedTuple):
    """The deltas between one block's local aggregates of a statistic and the corpus-wide aggregates."""

    reducers: Sequence[np.ufunc]
    changes: Sequence[pa.ChunkedArray]

    def of(
        self, keys: np.ndarray, values: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the rank of each of the block's keys and, per reducer, the corpus-wide aggregates indexed by rank."""
        _, totals, ranks = _aggregate_by_key(keys, values, self.reducers)
        return ranks, [
            local + unpack_integers(delta)
            for local, delta in zip(totals, self.changes, strict=True)
        ]


class Blocks:
    """Rows split into blocks of bounded size, materialized so that later steps and retries see the same blocks."""

    def __init__(self, rows: DataFrame):
        serialised_df = map_batches(rows, _serialise_batch, "content binary, size long")
        self._blocks = materialize(
            serialised_df.withColumn("block", F.monotonically_increasing_id())
        )
        self._count, total_bytes = self._blocks.agg(
            F.count("*"), F.zeroifnull(F.sum("size"))
        ).first()
        min_shards = _MIN_SHARDS_PER_PARTITION * get_shuffle_partitions(
            rows.sparkSession
        )
        self._shards = max(total_bytes // _TEXT_BYTES_PER_SHARD, min_shards)

    def aggregate(self, statistic: Statistic) -> DataFrame:
        """Aggregate a statistic over the corpus and return the response of each ``shard`` to each ``block``.

        ``distinct_keys`` sums to the number of distinct keys in the corpus whose first aggregate is non-zero.
        """
        n_shards = self._shards
        reducers = statistic.reducers

        def build_requests(batches):
            for batch in batches:
                for block, content in zip(
                    batch["block"].to_pylist(), batch["content"], strict=True
                ):
                    keys, totals, _ = _aggregate_by_key(
                        *statistic.observe(_deserialise_batch(content)), reducers
                    )
                    if len(keys):
                        yield _build_shard_requests(block, keys, totals, n_shards)

        agg_fields = ", ".join(
            f"least{n} long, totals{n} binary" for n in range(len(reducers))
        )
        requests_df = self._blocks.mapInArrow(
            build_requests, f"block long, shard long, keys binary, {agg_fields}"
        )
        with ScratchSpace(requests_df.sparkSession) as scratch, short_lived_shuffles(
            requests_df.sparkSession
        ):
            return materialize(
                _resolve_requests(requests_df, self._count, n_shards, reducers, scratch)
            )

    def apply(
        self,
        kernel: Callable[..., dict],
        aggregates: Sequence[tuple[Statistic, DataFrame]],
        schema: str,
    ) -> DataFrame:
        """Call ``kernel`` with each block and its ``CorpusTotals`` per statistic, and return the resulting columns."""
        reducers = [statistic.reducers for statistic, _ in aggregates]
        tagged_dfs = (
            df.withColumn("statistic", F.lit(i)) for i, (_, df) in enumerate(aggregates)
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
        ).drop("distinct_keys")

        def apply_kernel(block, responses):
            totals = []
            for i, stat_reducers in enumerate(reducers):
                ordered = responses.filter(pc.equal(responses["statistic"], i)).sort_by(
                    "shard"
                )
                totals.append(
                    CorpusTotals(
                        stat_reducers,
                        [ordered[f"changes{n}"] for n in range(len(stat_reducers))],
                    )
                )
            return pa.table(kernel(_deserialise_batch(block["content"][0]), *totals))

        grouped_blocks = self._blocks.select("block", "content").groupBy("block")
        return grouped_blocks.cogroup(union_df.groupBy("block")).applyInArrow(
            apply_kernel, schema
        )


def _aggregate_by_key(
    keys: np.ndarray, values: Sequence[np.ndarray], reducers: Sequence[np.ufunc]
) -> tuple:
    """Return the sorted distinct keys, their aggregates for each reducer, and the dense rank of each input key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = run_starts(keys)
    totals = [
        r.reduceat(column[order], starts, dtype=np.int64)
        for r, column in zip(reducers, values, strict=True)
    ]
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(keys))
    )
    return keys[starts], totals, ranks


def _build_shard_requests(
    block: int, keys: np.ndarray, totals: Sequence[np.ndarray], n_shards: int
) -> pa.RecordBatch:
    """Pack sorted keys and their aggregates into one request row per shard.

    Keys are range-partitioned, so responses sorted by shard line up with the sorted keys.
    """
    shard = ((keys >> 32) * n_shards >> 32).view(np.int64)
    starts = run_starts(shard)
    bounds = np.append(starts, len(keys))
    columns = {
        "block": np.full(len(starts), block),
        "shard": shard[starts],
        "keys": to_binary_array(keys, 8 * bounds),
    }
    for i, total in enumerate(totals):
        columns[f"least{i}"] = np.full(len(starts), total.min())
        columns[f"totals{i}"] = pack_integers(total - total.min(), bounds)
    return pa.record_batch(columns)


def _resolve_requests(
    requests_df: DataFrame,
    n_requesters: int,
    n_shards: int,
    reducers: Sequence[np.ufunc],
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute the response to every request, using tree aggregation if there are too many requesters.

    In that case requesters are hash-partitioned across relays, each of which acts as one large block.
    """
    delta_fields = ", ".join(f"changes{n} binary" for n in range(len(reducers)))
    schema = f"block long, shard long, distinct_keys long, {delta_fields}"
    n_relays = math.ceil(n_requesters / MAX_ASKERS)
    if n_relays <= 1:
        return requests_df.groupBy("shard").applyInArrow(
            lambda reqs: _compute_responses(reqs, reducers), schema
        )
    by_relay = requests_df.withColumn(
        "relay", F.pmod(F.xxhash64("block"), F.lit(n_relays))
    ).groupBy("shard", "relay")
    merged_df = by_relay.applyInArrow(
        lambda reqs: _merge_requests(reqs, n_shards, reducers), requests_df.schema
    )
    resps = scratch.write(
        _resolve_requests(merged_df, n_relays, n_shards, reducers, scratch)
    ).groupBy("shard", "block")
    return by_relay.cogroup(resps).applyInArrow(
        lambda reqs, resp: _compute_responses(reqs, reducers, resp), schema
    )


def _unpack_requests(requests: pa.Table, reducers: Sequence[np.ufunc]) -> tuple:
    """Return the key count of each request, the concatenated keys, and the local aggregates for each reducer."""
    sizes = pc.binary_length(requests["keys"]).to_numpy() // 8
    local_totals = [
        np.repeat(requests[f"least{i}"].to_numpy(), sizes)
        + unpack_integers(requests[f"totals{i}"])
        for i in range(len(reducers))
    ]
    return sizes, concat_binaries(requests["keys"]).view(np.uint64), local_totals


def _merge_requests(
    requests: pa.Table, n_shards: int, reducers: Sequence[np.ufunc]
) -> pa.Table:
    """Merge all of a relay's requests for one shard into a single request."""
    _, keys, local_totals = _unpack_requests(requests, reducers)
    keys, totals, _ = _aggregate_by_key(keys, local_totals, reducers)
    return pa.table(
        _build_shard_requests(requests["relay"][0].as_py(), keys, totals, n_shards)
    )


def _compute_responses(
    requests: pa.Table, reducers: Sequence[np.ufunc], upstream: pa.Table | None = None
) -> pa.Table:
    """Compute the deltas between the corpus-wide aggregates and each requester's local ones. Most are zero.

    A shard sees every request for its keys. A relay sees only some, and the ``upstream`` response covers the rest.
    """
    sizes, keys, local = _unpack_requests(requests, reducers)
    if upstream is None:
        _, totals, ranks = _aggregate_by_key(keys, local, reducers)
        n_distinct = np.count_nonzero(totals[0])
    else:
        ranks, totals = CorpusTotals(
            reducers, [upstream[f"changes{n}"] for n in range(len(reducers))]
        ).of(keys, local)
        n_distinct = upstream["distinct_keys"][0].as_py()
    distinct_keys = np.pad([n_distinct], (0, len(sizes) - 1))
    columns = {
        "block": requests["block"],
        "shard": requests["shard"],
        "distinct_keys": distinct_keys,
    }
    for i, total in enumerate(totals):
        columns[f"changes{i}"] = pack_integers(
            total[ranks] - local[i], sizes_to_offsets(sizes)
        )
    return pa.table(columns)


def _serialise_batch(batch: pa.RecordBatch) -> dict:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return {"content": [zstandard.compress(sink.getvalue(), 3)], "size": [batch.nbytes]}


def _deserialise_batch(content: pa.Scalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        zstandard.decompress(content.as_buffer())
    ).read_next_batch()
