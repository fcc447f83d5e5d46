"""Streaming jobs that monitor the scores and request outcomes of pricing runs."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.columns import prevent_inlining, all_not_null
from pricewright.functions.dates import MICROS_PER_DAY, to_utc_date
from pricewright.operators.joins import union_all
from pricewright.operators.runs import sales_aggregates
from pricewright.sources import replies
from pricewright.sources.files import resolve_output_folder
from pricewright.sources.inputs import Inputs, Source
from pricewright.sources.outputs import cached
from pricewright.sources.schemas import BATCH_KEY
from pricewright.sources.store import Increment, Store
from pricewright.streaming.runner import Pace, not_yet_in, run_into

_REQUEST_KEY = [*BATCH_KEY, "sku", "user_id"]
_LOG_TABLES = {"request": "request_batches", "answer": "feedback_batches"}
_MICROS_PER_HOUR = MICROS_PER_DAY // 24


def stream_run_scores(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Track each run's current score, latest score change and number of score decreases.

    Replies are ordered by batch index no matter how late they arrive. Each run's row in the
    `run_scores` store therefore holds its full history, one score per day of the run. A micro-batch
    writes only the runs it contains.
    """
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/run_scores")

    def merge_scores(runs: DataFrame) -> DataFrame:
        scores = runs.select("run_id", F.explode("scores").alias("scored"))
        return scores.groupBy("run_id").agg(
            F.sort_array(F.collect_set("scored")).alias("scores")
        )

    def upsert(increment: Increment, log: DataFrame) -> None:
        scores = log.withColumn("score", prevent_inlining(replies.parse_score())).where(
            all_not_null("score")
        )
        runs = scores.selectExpr("run_id", "array(struct(batch_idx, score)) AS scores")
        increment.append_changes("runs", runs, merge_scores)

    log = Inputs(spark, source).stream("score_replies", pace.files_per_trigger)
    run_into(store, log, upsert, pace)
    changes_expr = "transform(scores, (now, i) -> now.score - coalesce(get(scores, i - 1).score, 0))"
    return (
        merge_scores(store.read("runs"))
        .withColumn("changes", F.expr(changes_expr))
        .selectExpr(
            "run_id",
            "bigint(size(scores)) AS scored_batches",
            "bigint(size(filter(changes, change -> change < 0))) AS falls",
            "element_at(scores, -1).batch_idx AS last_batch_idx",
            "element_at(scores, -1).score AS score",
            "element_at(changes, -1) AS score_diff",
        )
    )


def stream_request_feedback_match(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    *,
    answer_within_hours: int = 24,
    out_of_order_hours: int = 1,
    pace: Pace = Pace(),
    inputs_complete: bool = False,
) -> DataFrame:
    """Match requests to feedback received within `answer_within_hours`, keeping unmatched requests.

    A batch is finalized when its feedback arrives or the feedback watermark passes its deadline.
    It is then written exactly once to `outcomes` in the `request_outcomes` store. The result also
    includes batches that are still `pending`, reported as unanswered. Set `inputs_complete` when no
    more replies will arrive, to store those batches as final.

    Each log may be out of order by up to `out_of_order_hours`. A reply that arrives later than that
    may have missed its match, so it is also recorded in `late_replies`.
    """
    inputs = Inputs(spark, source)
    store = Store(spark, f"{resolve_output_folder(spark, output_dir)}/request_outcomes")
    reply = F.struct(F.unix_micros("received_at").alias("micros"), "body")
    events = union_all(
        inputs.stream(table, pace.files_per_trigger).select(
            *BATCH_KEY, reply.alias(side)
        )
        for side, table in _LOG_TABLES.items()
    )
    matcher = _RequestFeedbackMatcher(
        answer_within_hours * _MICROS_PER_HOUR, out_of_order_hours * _MICROS_PER_HOUR
    )
    run_into(store, events, matcher.take_in, pace)
    pending = store.read("pending")
    if not inputs_complete:
        return store.read("outcomes").unionByName(matcher.outcomes(pending))
    with store.increment() as increment:
        matcher.settle(increment, pending, F.lit(True))
    return store.read("outcomes")


@dataclass(frozen=True)
class _RequestFeedbackMatcher:
    """Pairs each batch's `request` and `answer` replies. Both durations are in microseconds."""

    answer_within: int
    out_of_order: int

    def take_in(self, increment: Increment, events: DataFrame) -> None:
        """Process a micro-batch containing replies from both logs."""
        max_event_times = increment.notes.setdefault(
            "clocks", dict.fromkeys(_LOG_TABLES, 0)
        )

        def is_behind_watermark(
            side: str, watermark_side: str, delay: int = 0
        ) -> Column:
            is_behind = (
                F.col(f"{side}.micros")
                < max_event_times[watermark_side] - self.out_of_order - delay
            )
            return is_behind.eqNullSafe(True)

        with cached(_pair_replies(events)) as pairs:
            is_late = is_behind_watermark("request", "request") | is_behind_watermark(
                "answer", "answer"
            )
            pairs_with_day = pairs.withColumn(
                "day", to_utc_date(F.timestamp_micros("request.micros"))
            )
            requests = pairs_with_day.where(all_not_null("request")).drop("answer")
            requests = not_yet_in(
                increment, "requested", requests, BATCH_KEY, F.col("day")
            )
            increment.append_each(
                late_replies=pairs.where(is_late),
                requested=requests.select(*BATCH_KEY, "day"),
            )
            latest = pairs.agg(
                *(F.max(f"{side}.micros") for side in _LOG_TABLES)
            ).first()
            max_event_times |= {
                side: max(max_event_times[side], ts or 0)
                for side, ts in zip(_LOG_TABLES, latest)
            }

            pending = [increment.read("pending")] if "pending" in increment else []
            feedback = pairs.where(all_not_null("answer")).drop("request")
            is_ready = (
                all_not_null(*_LOG_TABLES)
                | is_behind_watermark("request", "answer", self.answer_within)
                | is_behind_watermark("answer", "request")
            )
            with cached(
                _pair_replies(union_all([requests, feedback, *pending]))
            ) as batches:
                self.settle(increment, batches, is_ready)

    def settle(
        self, increment: Increment, batches: DataFrame, is_ready: Column
    ) -> None:
        increment.append("outcomes", self.outcomes(batches.where(is_ready)))
        increment.replace("pending", batches.where(~is_ready))

    def outcomes(self, batches: DataFrame) -> DataFrame:
        """Count requests and feedback per key, using a union to avoid join fan-out on duplicates."""
        is_on_time = F.expr("answer.micros - request.micros").between(
            0, self.answer_within
        )
        requests = replies.decode_bodies(
            batches, "request.body", replies.REQUEST_SCHEMA
        )
        on_time_batches = batches.where(is_on_time)
        feedback = replies.decode_bodies(
            on_time_batches, "answer.body", replies.FEEDBACK_SCHEMA
        )
        return (
            union_all([requests.withColumn("is_request", F.lit(True)), feedback])
            .where(all_not_null("sku", "user_id"))
            .groupBy(_REQUEST_KEY)
            .agg(
                F.count("is_request").alias("requests"),
                F.count_if(F.isnull("is_request")).alias("answers"),
                *sales_aggregates(),
            )
            .where("requests > 0")
        )


def _pair_replies(df: DataFrame) -> DataFrame:
    """Combine replies into one row per batch. Duplicate replies are merged before the shuffle."""
    return df.groupBy(BATCH_KEY).agg(*(F.max(side).alias(side) for side in _LOG_TABLES))
