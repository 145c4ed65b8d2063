"""Iterative graph algorithms. Each pass is checkpointed to shared scratch storage, so executor loss costs one pass."""

from collections.abc import Callable
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pistelake.operators.joins import lookup_join
from pistelake.session import run_concurrently, get_shuffle_partitions
from pistelake.sources.scratch import IterationState, ScratchSpace, materialize

MIN_HUB_DEGREE = 100_000
_MIN_EDGES_PER_TASK = 250_000
# Simultaneous moves can cancel out each other's modularity gain, so one pass without a gain does not imply convergence.
_PASSES_WITHOUT_GAIN = 3
_ROUNDING_SLACK = 1e-9
# Compaction threshold: every pass reads all vote parts, whereas compacting them costs one write and one shuffle.
_MAX_VOTE_PARTS = 5


class NotConvergedError(RuntimeError):
    """Raised when an iterative algorithm does not converge within the maximum number of passes."""


class Graph:
    """Edges from ``source`` to ``target``, partitioned and sorted once so that each pass shuffles only vertex values.

    To handle skew, the edges of a hub (a vertex with more edges than an average partition) are salted across several
    shards, and its value is replicated to each. The cache is backed by a checkpoint, from which lost blocks are rebuilt.
    """

    def __init__(self, edges: DataFrame, min_hub_degree: int = MIN_HUB_DEGREE):
        spark = edges.sparkSession
        self._scratch = ScratchSpace(spark)
        edges = self._scratch.write(edges)
        edge_count = edges.count()
        # Task overhead is incurred on every pass, so small graphs use at most one partition per core.
        target_partitions = max(
            edge_count // _MIN_EDGES_PER_TASK, spark.sparkContext.defaultParallelism
        )
        self._partitions = min(target_partitions, get_shuffle_partitions(spark))
        shard_size = max(min_hub_degree, edge_count // self._partitions)
        shard_counts = edges.groupBy("source").agg(
            F.ceil(F.count("*") / shard_size).alias("_shards")
        )
        self.hubs = self._scratch.write(shard_counts.filter(F.col("_shards") > 1))
        self.keys = ["source"] if self.hubs.isEmpty() else ["source", "_shard"]
        self.edges = self.partitioned(edges).sortWithinPartitions(*self.keys).persist()

    def partitioned(self, edges: DataFrame) -> DataFrame:
        """Co-partition any DataFrame that has ``source`` and ``target`` columns with the graph's edges."""
        sharded = self._with_shard(
            edges, lambda num_shards: F.pmod(F.xxhash64("target"), num_shards)
        )
        return sharded.repartition(self._partitions, *self.keys)

    def send(self, vertices: DataFrame) -> DataFrame:
        """Join each edge to its source vertex's attributes in ``vertices``, which is keyed by ``vertex``."""
        values = vertices.withColumnRenamed("vertex", "source")
        replicated = self._with_shard(
            values, lambda num_shards: F.explode(F.sequence(F.lit(0), num_shards - 1))
        )
        if self._partitions < get_shuffle_partitions(vertices.sparkSession):
            # Otherwise Spark would reshuffle the edges to match the higher partition count of the vertex values.
            replicated = replicated.repartition(self._partitions, *self.keys)
        return self.edges.join(replicated.hint("merge"), self.keys)

    def _with_shard(
        self, rows: DataFrame, shard_func: Callable[[Column], Column]
    ) -> DataFrame:
        if "_shard" not in self.keys:
            return rows
        # Safe to broadcast: each hub has more than 1/partitions of the edges, so there are fewer hubs than partitions.
        joined = rows.join(F.broadcast(self.hubs), "source", "left")
        return joined.withColumn(
            "_shard", shard_func(F.coalesce("_shards", F.lit(1)))
        ).drop("_shards")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self.edges.unpersist()
        self._scratch.discard()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``vertex`` in the edge list (``a``, ``b``) with a representative vertex of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every vertex merges into the neighbour
    with the lowest hash, using a new hash in each pass. The graph shrinks by a constant factor per pass
    regardless of topology, so even a path graph needs only O(log n) passes.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.write(edges.filter(F.col("a") != F.col("b")))
        contractions = []
        while not edges.isEmpty():
            neighbour_pairs = F.stack(
                F.lit(4), "a", "a", "a", "b", "b", "a", "b", "b"
            ).alias("vertex", "neighbour")
            representative = F.min_by(
                "neighbour", F.xxhash64("neighbour", F.lit(len(contractions)))
            ).alias("component")
            mapping = scratch.write(
                edges.select(neighbour_pairs).groupBy("vertex").agg(representative)
            )
            for endpoint in ("a", "b"):
                edges = (
                    lookup_join(edges, mapping, {endpoint: "vertex"})
                    .withColumn(endpoint, F.col("component"))
                    .drop("component")
                )
            edges = scratch.write(edges.filter(F.col("a") != F.col("b")).distinct())
            contractions.append(mapping)

        labels = (
            contractions.pop()
            if contractions
            else edges.select("a", "b").toDF("vertex", "component")
        )
        for contraction in reversed(contractions):
            labels = lookup_join(
                contraction,
                labels.toDF("merged", "final"),
                {"component": "merged"},
                "left",
            )
            labels = labels.select(
                "vertex", F.coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def detect_communities(edges: DataFrame, max_passes: int = 200) -> DataFrame:
    """Label every ``vertex`` with its ``community`` using modularity-based label propagation (Barber and Clark, 2009).

    ``edges`` has ``source``, ``target`` and ``weight`` and lists each edge in both directions. A vertex joins
    the community where its edge weight most exceeds the weight expected in a random graph. Using edge weight
    alone would let a single hub collapse the whole graph into one community.

    Passes alternate between allowing moves to higher-hashed and lower-hashed communities, which prevents label
    oscillation between neighbours and makes the result deterministic. Iteration stops when no moves are proposed or
    modularity stops improving, and returns the best labels seen. Reaching ``max_passes`` first raises
    ``NotConvergedError``.

    Large graphs need more passes, most of which move few vertices. Each pass therefore shuffles only updates along the
    edges of moved vertices, and only the votes close enough for community volumes to affect the outcome.
    """
    spark = edges.sparkSession
    degrees = materialize(
        edges.groupBy(F.col("target").alias("vertex")).agg(
            F.sum("weight").alias("degree")
        )
    )
    total_weight = degrees.agg(F.sum("degree")).first()[0] or 1
    # Add zero-weight self-loops so that each vertex's current community is always a candidate.
    edges = edges.select("source", "target", "weight").union(
        degrees.select("vertex", "vertex", F.lit(0))
    )
    share = (F.col("volume") / total_weight).cast("double")
    metric_exprs = {
        "by_chance": F.zeroifnull(F.sum(share * share)),
        "largest": F.zeroifnull(F.max(share)),
    }
    sizes = degrees.select("vertex", "degree", F.lit(1)).toDF(
        "community", "volume", "members"
    )
    size_deltas = F.stack(
        F.lit(2), "own", -F.col("degree"), F.lit(-1), "best", "degree", F.lit(1)
    )

    volumes, move_history = IterationState(sizes), []
    best_modularity, best_pass = -1.0, 0
    with ScratchSpace(spark) as scratch, Graph(edges) as graph, _Votes(
        graph, degrees, scratch
    ) as votes:
        for pass_index in range(max_passes):
            communities = _sum_by_key(sizes, "volume", "members").filter("members > 0")
            metrics, internal_weight = run_concurrently(
                spark,
                partial(volumes.advance, communities, **metric_exprs),
                votes.weight_inside,
            )
            proposed_moves = _propose_moves(
                votes.contested(metrics["largest"]), volumes.rows, total_weight
            )
            proposed_moves = scratch.write(
                proposed_moves.observe(
                    observation := Observation(), F.count("*").alias("count")
                )
            )
            modularity = internal_weight / total_weight - metrics["by_chance"]
            if modularity > best_modularity + _ROUNDING_SLACK:
                best_modularity, best_pass = modularity, pass_index
            if (
                not observation.get["count"]
                or pass_index - best_pass >= _PASSES_WITHOUT_GAIN
            ):
                return materialize(_labels_after(degrees, move_history[:best_pass]))
            moves = proposed_moves.filter(
                (F.xxhash64("best") > F.xxhash64("own")) == F.lit(pass_index % 2 == 0)
            )
            move_history.append(moves)
            votes.move(moves)
            sizes = volumes.rows.union(moves.select(size_deltas))
    raise NotConvergedError(f"the modularity is still rising after {max_passes} passes")


class _Votes:
    """The total ``weight`` and edge count (``links``) from each vertex (``source``) to each community (``target``).

    ``loops`` is non-zero only for a vertex's current community. Every vertex starts as a singleton community, so the
    initial votes are the edges. Each pass appends a part containing its deltas. All parts are cached and co-partitioned
    with the graph, so they can be aggregated without a shuffle.
    """

    def __init__(self, graph: Graph, degrees: DataFrame, scratch: ScratchSpace):
        self._graph, self._scratch = graph, scratch
        self._hubs = None
        if "_shard" in graph.keys:
            self._hubs = scratch.write(
                degrees.toDF("source", "hub_degree").join(
                    graph.hubs, "source", "left_semi"
                )
            )
        self._parts = [
            graph.edges.withColumns({"links": F.lit(1), "loops": _is_loop()})
        ]
        self._count()

    def move(self, moves: DataFrame) -> None:
        """Update the neighbours' votes for each ``vertex`` that moved from community ``own`` to ``best``."""
        self._standings.unpersist()
        if len(self._parts) == _MAX_VOTE_PARTS:
            self._merge()
        signed_communities = F.stack(
            F.lit(2), "own", F.lit(-1), "best", F.lit(1)
        ).alias("community", "sign")
        messages = self._graph.send(moves.select("vertex", "own", "best")).select(
            "*", signed_communities
        )
        sign = F.col("sign")
        deltas = messages.select(
            "target", "community", sign * F.col("weight"), sign, sign * _is_loop()
        )
        self._add(deltas.toDF("source", "target", "weight", "links", "loops"))
        self._count()

    def weight_inside(self) -> float:
        """Return the total weight of intra-community edges."""
        return self._standings.agg(F.sum("inside")).first()[0] or 0

    def contested(self, largest_share: float) -> DataFrame:
        """Return the votes that could move a ``vertex``, along with the vote for its current ``community``.

        A vertex's expected weight to any community is at most its degree times ``largest_share``, the largest
        community's fraction of the total weight. Votes further than that below the highest cannot win and are pruned.
        Hub vertices are always retained because each shard holds only some of their votes.
        """
        vertex_stats = self._standings
        is_hub = F.lit(False)
        if self._hubs is not None:
            joined = vertex_stats.join(F.broadcast(self._hubs), "source", "left")
            vertex_stats = joined.withColumn(
                "degree", F.coalesce("hub_degree", "degree")
            )
            is_hub = F.col("hub_degree").isNotNull()
        # Round the share up so the literal rarely changes between passes and Spark can reuse its generated code.
        min_weight = F.greatest("inside", "rival") - F.col("degree") * (
            round(largest_share, 3) + 0.001
        )
        active_vertices = vertex_stats.withColumn("needed", min_weight).filter(
            is_hub | (F.col("rival") >= F.col("needed"))
        )
        keys = self._graph.keys
        votes = _net_votes(
            self._rows.join(
                active_vertices.select(*keys, "degree", "needed").hint("shuffle_hash"),
                keys,
            )
        )
        candidates = votes.withColumn("is_own", F.col("loops") > 0).filter(
            "is_own OR weight >= needed"
        )
        return candidates.withColumnsRenamed(
            {"source": "vertex", "target": "community"}
        )

    def _count(self) -> None:
        self._rows = _union_all(self._parts)
        weight = F.col("weight")
        is_own = F.col("loops") > 0
        internal = F.max(F.when(is_own, weight)).alias("inside")
        max_external = F.max(F.when(~is_own, weight)).alias("rival")
        by_vertex = _net_votes(self._rows).groupBy(*self._graph.keys)
        self._standings = by_vertex.agg(
            F.sum(weight).alias("degree"), internal, max_external
        ).persist()

    def _merge(self) -> None:
        """Compact the deltas. The large base part is included only once the deltas reach half its row count."""
        kept = 1 if self._rows.count() < 1.5 * self._parts[0].count() else 0
        sums = _sum_by_key(
            _union_all(self._parts[kept:]), "weight", "links", "loops"
        ).drop("_shard")
        compacted = self._scratch.write(
            sums.filter("weight != 0 OR links != 0 OR loops != 0")
        )
        self._release(kept)
        self._add(compacted)

    def _add(self, part: DataFrame) -> None:
        self._parts.append(
            self._graph.partitioned(
                part.withColumn("loops", F.col("loops").cast("int"))
            ).persist()
        )

    def _release(self, kept: int = 0) -> None:
        while len(self._parts) > kept:
            self._parts.pop().unpersist()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._standings.unpersist()
        self._release()


def _union_all(parts: list[DataFrame]) -> DataFrame:
    """Union the parts while preserving their partitioning.

    The cast keeps a projection above each part, because Spark loses the partitioning of a union of bare null filters.
    """
    return reduce(
        DataFrame.unionByName,
        (part.withColumn("loops", F.col("loops").cast("bigint")) for part in parts),
    )


def _net_votes(rows: DataFrame) -> DataFrame:
    return _sum_by_key(rows, "weight", "links", "loops").filter("links > 0")


def _is_loop() -> Column:
    return (F.col("source") == F.col("target")).cast("int")


def _sum_by_key(rows: DataFrame, *value_cols: str) -> DataFrame:
    keys = [name for name in rows.columns if name not in value_cols]
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))


def _propose_moves(
    votes: DataFrame, volumes: DataFrame, total_weight: float
) -> DataFrame:
    """Return each ``vertex``, with its ``degree``, whose ``best`` community differs from its current one (``own``)."""
    volume_without_vertex = F.col("volume") - F.when(
        F.col("is_own"), F.col("degree")
    ).otherwise(0)
    gain = F.col("weight") - F.col("degree") * (volume_without_vertex / total_weight)
    best = F.max_by(
        "community", F.struct(gain, "is_own", F.xxhash64("community"))
    ).alias("best")
    current = F.max(F.when(F.col("is_own"), F.col("community"))).alias("own")
    return (
        lookup_join(votes, volumes, ["community"])
        .groupBy("vertex", "degree")
        .agg(best, current)
        .filter("best != own")
    )


def _labels_after(vertices: DataFrame, move_history: list[DataFrame]) -> DataFrame:
    """Return the latest ``community`` of each ``vertex`` in ``move_history``, or its initial one if it never moved."""
    initial_labels = vertices.select("vertex", "vertex", F.lit(-1)).toDF(
        "vertex", "community", "since"
    )
    updates = (
        moves.select("vertex", "best", F.lit(pass_index))
        for pass_index, moves in enumerate(move_history)
    )
    label_history = reduce(DataFrame.union, updates, initial_labels)
    return label_history.groupBy("vertex").agg(
        F.max_by("community", "since").alias("community")
    )
