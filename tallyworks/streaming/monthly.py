"""Monthly match and goal totals per tournament from a result stream. A redelivered row counts once."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    greatest,
    last_day,
    lit,
    trunc,
    when,
)

from tallyworks.football.matches import filter_valid_dates
from tallyworks.functions.measures import coalesce_to_zero
from tallyworks.functions.parsing import iso_date
from tallyworks.sources.filesystem import Folder
from tallyworks.sources.schemas import MATCH_RESULTS
from tallyworks.streaming.sinks import Destination, RunningStream
from tallyworks.streaming.state import deduplicate_keys

MONTH_KEY = ("month_start", "tournament")

# A month's dates are believed once it has so many different results, and this share of the mean waiting month's.
_MIN_RESULTS = 2
_MIN_SHARE = 0.1


def monthly_totals(matches: DataFrame) -> DataFrame:
    """Matches ``played`` and ``goals`` per month and tournament, a missing score counting as 0."""
    goals = coalesce_to_zero(col("home_score")) + coalesce_to_zero(col("away_score"))
    return matches.groupBy(
        trunc("match_date", "month").alias("month_start"), "tournament"
    ).agg(count("*").alias("played"), F.sum(goals).alias("goals"))


def track_monthly_totals(results: DataFrame, destination: Destination) -> RunningStream:
    """Keep the totals of every month, revising a month however late its results come.

    Recognising a redelivery at any distance takes one state row per result. For a stream that must
    run for ever, use ``publish_closed_months``.
    """
    first_seen = deduplicate_keys(filter_valid_dates(results), MATCH_RESULTS.columns)
    totals = destination.current(monthly_totals(first_seen), MONTH_KEY, additive=True)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        totals.apply(monthly_totals(batch), batch_id)

    return RunningStream(destination.start(first_seen, add_batch), totals.read)


def publish_closed_months(
    results: DataFrame, destination: Destination, wait_days: int = 90
) -> RunningStream:
    """Append each month's totals once, when results dated over ``wait_days`` after its end have arrived.

    Months close only after all waiting files are worked off, so it does not matter how rows are spread over
    files and micro-batches. The clock is the newest date of a month that has enough results to be believed.
    A mistyped year therefore closes nothing: its row waits, like any other, for its month to close.

    Only the results of open months are carried on, so the state does not grow with the stream's age. Rows
    of a month that was published already go to the log ``set_aside`` as ``late``, and undated ones as
    ``no_date``. A watermark would follow the mistyped year and drop late rows unseen.
    """
    months = _MonthFinalizer(results, destination, wait_days)
    return destination.start_in_passes(
        results, months.arrivals.append, months.close, months.published.read
    )


class _MonthFinalizer:
    """Each closing first notes its batches and its clock, so that a restart repeats it exactly."""

    def __init__(self, results: DataFrame, destination: Destination, wait_days: int):
        self._wait_days = wait_days
        self._notes = Folder(results.sparkSession, f"{destination.folder}/closings")
        self.arrivals = destination.log("arrivals", results)
        self.published = destination.log(
            "published", monthly_totals(filter_valid_dates(results))
        )
        self._set_aside = destination.log("set_aside", self._with_reason(results, None))
        self._open_months = destination.log("open_months", filter_valid_dates(results))

    def close(self) -> None:
        number = len(self._notes.names("*.json"))
        if number and not self._open_months.holds(number - 1):
            self._carry_out(number - 1)
        before = self._note(number - 1)
        if batches := self.arrivals.batches_from(before["next_batch"]):
            clock = _compute_watermark(self._waiting(number, batches), before["clock"])
            self._notes.publish_text(
                f"{number}.json",
                json.dumps({"next_batch": batches.stop, "clock": clock}),
            )
            self._carry_out(number)

    def _carry_out(self, number: int) -> None:
        before = self._note(number - 1)
        note = self._note(number)
        batches = range(before["next_batch"], note["next_batch"])
        refused = self._with_reason(
            self.arrivals.read(batches), before["clock"]
        ).dropna(subset="reason")
        waiting = self._waiting(number, batches)
        is_closed = self._closed_by(note["clock"])
        self._set_aside.append(refused, number)
        self.published.append(monthly_totals(waiting.filter(is_closed)), number)
        self._open_months.append(waiting.filter(~is_closed), number)

    def _note(self, number: int) -> dict:
        return (
            json.loads(self._notes.read_text(f"{number}.json"))
            if number >= 0
            else {"next_batch": 0, "clock": None}
        )

    def _waiting(self, number: int, batches: range) -> DataFrame:
        in_time = filter_valid_dates(self.arrivals.read(batches)).filter(
            ~self._closed_by(self._note(number - 1)["clock"])
        )
        return (
            self._open_months.read([number - 1] if number else [])
            .unionByName(in_time)
            .distinct()
        )

    def _with_reason(self, results: DataFrame, clock: str | None) -> DataFrame:
        parsed = results.withColumns(
            {"raw_date": col("match_date"), "match_date": iso_date(col("match_date"))}
        )
        reason = when(col("match_date").isNull(), "no_date").when(
            self._closed_by(clock), "late"
        )
        return parsed.withColumn("reason", reason)

    def _closed_by(self, clock: str | None) -> Column:
        deadline = date_add(last_day("match_date"), self._wait_days)
        return coalesce(deadline < lit(clock).cast("date"), lit(False))


def _compute_watermark(waiting: DataFrame, clock: str | None) -> str | None:
    """The newest date among the months that have enough results, unless ``clock`` is later still."""
    months = waiting.groupBy(trunc("match_date", "month")).agg(
        count("*").alias("results"), F.max("match_date").alias("newest")
    )
    enough = greatest(
        lit(_MIN_RESULTS), _MIN_SHARE * months.agg(avg("results")).scalar()
    )
    newest = greatest(F.max("newest"), lit(clock).cast("date"))
    return months.filter(col("results") >= enough).agg(newest.cast("string")).first()[0]
