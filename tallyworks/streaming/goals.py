"""Streaming goal queries: hat-trick alerts and a stream-stream join of goals with match results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

from tallyworks import settings
from tallyworks.football.matches import (
    EURO_FINALS,
    MATCH_KEY,
    Competition,
    has_match_key,
)
from tallyworks.football.scorers import (
    HAT_TRICK_GOALS,
    SCORER_MATCH_KEY,
    filter_credited_goals,
    select_match_metadata,
)
from tallyworks.operators.bundles import pack_rows, unpack_rows
from tallyworks.plans.lineage import materialize
from tallyworks.plans.sizing import fits_broadcast
from tallyworks.streaming.sinks import Destination, RunningStream
from tallyworks.streaming.state import emit_on_count_threshold

_GOAL_DETAIL_COLUMNS = ("team", "scorer")

# Tracking the state store's row count would cost an extra lookup for every row written.
_DISABLE_STATE_ROW_COUNT_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
}


def alert_hat_tricks(
    goals_df: DataFrame,
    matches_df: DataFrame,
    destination: Destination,
    competition: Competition = EURO_FINALS,
) -> RunningStream:
    """Append one alert when a scorer's third goal in a match of the competition arrives.

    ``matches_df`` is a static DataFrame. If the competition's matches are small enough to broadcast, other goals
    are filtered out before they reach the state store. Otherwise goals are counted before the join, which
    avoids shuffling all of a match's goals to one partition.
    """
    match_keys_df = materialize(
        select_match_metadata(competition.matches_in(matches_df))
        .select(*MATCH_KEY)
        .distinct()
    )
    credited_goals_df = filter_credited_goals(goals_df).filter(has_match_key())
    if fits_broadcast(match_keys_df):
        credited_goals_df = credited_goals_df.join(
            broadcast(match_keys_df), list(MATCH_KEY), "left_semi"
        )
    hat_tricks_df = emit_on_count_threshold(
        credited_goals_df, SCORER_MATCH_KEY, HAT_TRICK_GOALS
    ).join(match_keys_df, list(MATCH_KEY), "left_semi")
    alerts_log = destination.log("alerts", hat_tricks_df)
    return RunningStream(
        destination.start(hat_tricks_df, alerts_log.append), alerts_log.read
    )


def join_goals_with_matches(
    goals_df: DataFrame,
    results_df: DataFrame,
    destination: Destination,
    spread: int = 1,
) -> RunningStream:
    """Append each goal joined with its match's tournament and host, regardless of which side arrives first.

    Either side may arrive arbitrarily late, so the join has no watermark and its state is never evicted.
    The state is on disk and indexed by match, so each micro-batch shuffles and looks up only its own rows.

    Join cost is dominated by the number of state rows, so goals are packed into bundles before the join and
    repartitioned across all tasks before unpacking. Even a heavily skewed match then needs few rows. The join key
    can also be salted into ``spread`` buckets, with the match's results replicated to each. ``spread`` must not
    change for the lifetime of a destination.
    """
    spark = goals_df.sparkSession
    packed_goals_df = pack_rows(
        filter_credited_goals(goals_df).filter(has_match_key()), _GOAL_DETAIL_COLUMNS
    )
    salt = pmod(F.hash(*SCORER_MATCH_KEY, spark_partition_id()), lit(spread))
    all_salts = explode(sequence(lit(0), lit(spread - 1)))
    salted_matches_df = (
        select_match_metadata(results_df)
        .filter(has_match_key())
        .withColumn("piece", all_salts)
    )
    joined_df = (
        packed_goals_df.withColumn("piece", salt)
        .join(salted_matches_df, [*MATCH_KEY, "piece"])
        .drop("piece")
    )
    enriched_goals_df = unpack_rows(
        joined_df.repartition(settings.get_shuffle_partitions(spark)),
        _GOAL_DETAIL_COLUMNS,
    )
    pairs_log = destination.log("pairs", enriched_goals_df)
    with settings.unless_set(spark, _DISABLE_STATE_ROW_COUNT_CONF):
        return RunningStream(
            destination.start(enriched_goals_df, pairs_log.append, mode="append"),
            pairs_log.read,
        )
