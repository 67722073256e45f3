"""Propagate trust and distrust scores over the host link graph with personalised PageRank.

Good sites rarely link to bad ones, so trust propagates forwards from trusted seeds (Gyöngyi et al.,
"Combating Web Spam with TrustRank", 2004), and distrust propagates backwards from blocked seeds to
the hosts that link to them (Krishnan and Raj, "Web Spam Detection with Anti-Trust Rank", 2006).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import materialize

# Iterations between checkpoints run as one query plan and reuse a single shuffle of the edges.
_STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation.

    Attributes:
        damping: fraction of a host's score that is propagated to its neighbours.
        tolerance: iteration stops once the residual is at most this fraction of the total score.
        edges_per_task: hosts with more edges than this are salted across multiple tasks.
    """

    damping: float = 0.85
    tolerance: float = 0.01
    edges_per_task: int = 100_000

    def __post_init__(self):
        if not (0 < self.damping < 1 and self.tolerance > 0):
            raise ValueError(
                "Damping must lie between 0 and 1, and the tolerance be positive"
            )


def propagate_trust(
    edges: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` scores for each ``host`` that is a seed or has an edge.

    ``edges`` has ``source`` and ``target``; ``seeds`` has ``host`` and the weights ``trust`` and
    ``distrust``. A score is the host's seed weight plus its neighbours' contributions, so it is in
    units of seed weight and is comparable across graph sizes. Dividing the scores by their sum
    gives the standard PageRank probabilities.

    Edges are deduplicated; self-loops and edges with a null endpoint are ignored. Duplicate seeds
    use their maximum weights, and null or negative weights are treated as zero.
    """
    salted_edges, out_degrees = _build_salted_edges(edges, config.edges_per_task)
    seed_scores = seeds.filter(F.col("host").isNotNull()).select(
        F.inline(
            F.array(
                F.struct(
                    _node_key(True, "host").alias("node"),
                    _non_negative_weight("trust").alias("score"),
                ),
                F.struct(
                    _node_key(False, "host").alias("node"),
                    _non_negative_weight("distrust").alias("score"),
                ),
            )
        )
    )
    base_scores = materialize(
        seed_scores.unionByName(
            out_degrees.select("node", "pieces"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(
            F.max(_non_negative_weight("score")).alias("score"),
            F.max("pieces").alias("pieces"),
        )
    )

    # Increments decay by the damping factor each step, so a geometric series bounds the residual.
    decay = config.damping**_STEPS_PER_CHECKPOINT
    scores = base_scores
    total = _sum_scores(base_scores)
    residual = total
    while residual > config.tolerance * total:
        for _ in range(_STEPS_PER_CHECKPOINT):
            scores = _propagate_once(scores, base_scores, salted_edges, config.damping)
        scores = materialize(scores)
        previous_total, total = total, _sum_scores(scores)
        residual = (total - previous_total) * decay / (1 - decay)

    return scores.groupBy(F.col("node.host").alias("host")).agg(
        F.expr("sum(IF(node.forwards, score, 0)) AS trust"),
        F.expr("sum(IF(node.forwards, 0, score)) AS distrust"),
    )


def _node_key(is_forward: bool, host_column: str) -> Column:
    """Build a host's node key in the forward or reversed graph. Both are iterated together."""
    return F.struct(
        F.lit(is_forward).alias("forwards"), F.col(host_column).alias("host")
    )


def _non_negative_weight(column: str) -> Column:
    return F.greatest(F.col(column).cast("double"), F.lit(0.0))


def _sum_scores(scores: DataFrame) -> float:
    return scores.agg(F.sum("score")).first()[0] or 0.0


def _build_salted_edges(
    edges: DataFrame, edges_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return both graphs' edges, salted by ``piece``, and each node's degree and salt count."""
    distinct_edges = (
        edges.filter("source != target").select("source", "target").distinct()
    )
    both_directions = F.array(
        F.struct(
            _node_key(True, "source").alias("node"),
            _node_key(True, "target").alias("receiver"),
        ),
        F.struct(
            _node_key(False, "target").alias("node"),
            _node_key(False, "source").alias("receiver"),
        ),
    )
    directed_edges = materialize(distinct_edges.select(F.inline(both_directions)))
    out_degrees = directed_edges.groupBy("node").agg(
        F.count("*").alias("degree"),
        F.ceil(F.count("*") / edges_per_task).alias("pieces"),
    )
    salted_edges = broadcast_or_salted_join(
        directed_edges, out_degrees, "node", "receiver"
    ).selectExpr(
        "node", "pmod(xxhash64(receiver), pieces) AS piece", "receiver", "degree"
    )
    return materialize(salted_edges), out_degrees


def _propagate_once(
    scores: DataFrame, base_scores: DataFrame, salted_edges: DataFrame, damping: float
) -> DataFrame:
    salted_scores = scores.filter("score > 0").selectExpr(
        "node", "score", "explode(sequence(0, pieces - 1)) AS piece"
    )
    contributions = salted_scores.join(salted_edges, ["node", "piece"]).select(
        F.col("receiver").alias("node"),
        (damping * F.col("score") / F.col("degree")).alias("score"),
    )
    return (
        base_scores.unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("score").alias("score"), F.max("pieces").alias("pieces"))
    )
