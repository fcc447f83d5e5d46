"""Select each pricing run's strategy per batch, based on the feedback received so far.

Each offer with feedback is an observation for the candidate strategies that would have set a similar
price. A run exploits the candidate with the highest revenue per offer. While its score is below its
own peak, it also adds an exploration bonus that favours candidates with few observations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.strategies import Strategy
from pricewright.sources.schemas import BATCH_KEY

# Candidate strategies for a run. The first is the initial strategy and wins ties.
CANDIDATES = (
    Strategy("min_related", 0.99),
    Strategy("min_related", 0.90),
    Strategy("min_related", 1.05),
    Strategy("mean", 1.0),
    Strategy("max_related", 0.99),
    Strategy("max_related", 1.05),
)

# An offer's weight for a candidate falls from 1 at the same price to 0 at this relative difference.
_SIMILARITY_TOLERANCE = 0.1
# Smoothing prior: each candidate starts with this many pseudo-offers at the run's average yield.
_PRIOR_OFFERS = 5.0
_REPLY_KEY = [*BATCH_KEY, "received_at"]


def aggregate_feedback(offers: DataFrame, candidates: Sequence[Strategy]) -> DataFrame:
    """Aggregate offers with feedback and competitor statistics into two sums per reply and candidate.

    `weight_N` is the weighted count of offers near candidate N's price. `yield_N` is their revenue
    at that price, normalised by the lowest competitor price so expensive products do not dominate.
    """
    agg_exprs = []
    for index, candidate in enumerate(candidates):
        price = candidate.price()
        rel_diff = F.abs(F.try_divide("price", price) - 1)
        weight = F.when(
            rel_diff < _SIMILARITY_TOLERANCE, 1 - rel_diff / _SIMILARITY_TOLERANCE
        )
        revenue = weight * F.col("bought") * price / F.col("min_canc_price")
        agg_exprs += [
            F.sum(weight).alias(f"weight_{index}"),
            F.sum(revenue).alias(f"yield_{index}"),
        ]
    valid_offers = offers.where("min_canc_price > 0")
    return valid_offers.groupBy(_REPLY_KEY).agg(
        F.count("*").alias("offers"), *agg_exprs
    )


def choose_strategies(
    batches: DataFrame,
    feedback: DataFrame,
    scores: DataFrame,
    candidates: Sequence[Strategy],
    exploration: float,
) -> DataFrame:
    """Select a `candidate` index for each batch, using only the replies received before it.

    All three tables have one row per run and batch, so a run's timeline has three rows per day.
    """
    timeline = (
        batches.select(*_REPLY_KEY, F.lit(True).alias("is_batch"))
        .unionByName(feedback, allowMissingColumns=True)
        .unionByName(scores.where("score IS NOT NULL"), allowMissingColumns=True)
    )
    arrival_window = Window.partitionBy("run_id").orderBy(F.unix_micros("received_at"))
    history_window = arrival_window.rangeBetween(Window.unboundedPreceding, -1)
    running_stats = {
        name: F.coalesce(F.sum(name).over(history_window), F.lit(0))
        for name in feedback.columns
        if name not in _REPLY_KEY
    }
    scored_batch = F.when(F.isnotnull("score"), F.col("batch_idx"))
    running_stats["last_score"] = F.max_by("score", scored_batch).over(history_window)
    running_stats["peak_score"] = F.max("score").over(history_window)

    ucb_scores = [
        _ucb_score(index, len(candidates), exploration)
        for index in range(len(candidates))
    ]
    return (
        timeline.withColumns(running_stats)
        .where("is_batch")
        .withColumn("exploring", F.expr("coalesce(last_score < peak_score, false)"))
        .withColumn("best", F.array_max(F.array(ucb_scores)))
        .selectExpr(
            *BATCH_KEY,
            "-best.precedence AS candidate",
            "offers AS offers_seen",
            "best.expected_yield",
            "last_score",
            "exploring",
        )
    )


def _ucb_score(index: int, n_candidates: int, exploration: float) -> Column:
    """Score a candidate by its yield, shrunk towards the run's mean, plus a UCB exploration bonus."""
    total_weight = " + ".join(f"weight_{i}" for i in range(n_candidates))
    total_yield = " + ".join(f"yield_{i}" for i in range(n_candidates))
    mean_yield = f"coalesce(try_divide({total_yield}, {total_weight}), 0)"
    smoothed_count = f"(weight_{index} + {_PRIOR_OFFERS})"
    expected_yield = F.expr(
        f"(yield_{index} + {_PRIOR_OFFERS} * {mean_yield}) / {smoothed_count}"
    )
    bonus = F.expr(f"IF(exploring, sqrt(ln(1 + offers) / {smoothed_count}), 0)")
    # Round so that floating-point summation order does not break ties between candidates.
    return F.struct(
        F.round(expected_yield + bonus * exploration, 9).alias("rating"),
        F.lit(-index).alias("precedence"),
        expected_yield.alias("expected_yield"),
    )
