"""Streaming views for monitoring capture failures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    lit,
    lower,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from farewatch.functions.files import route_of
from farewatch.functions.first_page import get_first_page, match_error_code
from farewatch.plans.ingest.consolidation import NO, YES
from farewatch.plans.store import Store
from farewatch.rules import DEFAULT_RULES, ROBOT_CHECK, WRONG_PAGE, Rules
from farewatch.schemas import ERROR_HISTORY_SCHEMA, INSTANT, LONG, TEXT, only, table
from farewatch.session import run_concurrently
from farewatch.sources.journal import Draft, Journal
from farewatch.sources.upserts import KeyedTable
from farewatch.sources.workspace import materialize
from farewatch.streaming.commits import NewRowsReader, start_commit_stream
from farewatch.streaming.runner import Schedule, start_stream


class HourlyHealth:
    """Count captures and failures by type per UTC hour. Late-arriving captures update their event-time window."""

    SCHEMA = table(
        table(hour_start=INSTANT, n_captures=LONG, n_failed=LONG),
        table(n_antibot=LONG, n_page=LONG, n_landing=LONG, n_unreadable=LONG),
    )

    def __init__(self, journal: Journal, rules: Rules = DEFAULT_RULES):
        self._hours = KeyedTable(journal, "hours", self.SCHEMA, ["hour_start"])
        self._rules = rules

    def start(
        self, captures: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        """Start or resume the hourly aggregation."""
        first_page = _lowercase_first_page()
        classified = captures.select(
            "modified_at",
            first_page.isNull().alias("unreadable"),
            match_error_code(first_page, self._rules.blocked_pages).alias("blocked"),
            match_error_code(first_page, self._rules.landing_pages).alias("landing"),
        )
        hourly_counts = classified.groupBy(window("modified_at", "1 hour")).agg(
            count("*").alias("n_captures"),
            count_if(
                col("unreadable") | coalesce("blocked", "landing").isNotNull()
            ).alias("n_failed"),
            count_if(col("blocked") == ROBOT_CHECK).alias("n_antibot"),
            count_if(col("blocked") == WRONG_PAGE).alias("n_page"),
            count("landing").alias("n_landing"),
            count_if("unreadable").alias("n_unreadable"),
        )
        updates = hourly_counts.withColumn("hour_start", col("window.start"))
        return start_stream(
            updates, self._hours.journal, self._hours.upsert, schedule, "update"
        )

    def read(self) -> DataFrame:
        """Return the current hourly counts."""
        return self._hours.read()


class RobotCheckEpisodes:
    """Sessionize robot checks per route into episodes whose consecutive checks are at most `gap_minutes` apart.

    Each micro-batch is aggregated to one row per route and `gap_minutes` time bucket, then merged with the stored
    episodes for its routes. Only affected episodes are written, plus a tombstone (`n_captures` = 0) for each stored
    episode that is merged into one with an earlier start.
    """

    SCHEMA = table(route=TEXT, first_at=INSTANT, last_at=INSTANT, n_captures=LONG)

    def __init__(
        self, journal: Journal, rules: Rules = DEFAULT_RULES, gap_minutes: int = 30
    ):
        self._rules = rules
        self._gap_micros = gap_minutes * 60 * 10**6
        self._episodes = KeyedTable(
            journal, "episodes", self.SCHEMA, ["route", "first_at"], lookup=["route"]
        )

    def start(
        self, captures: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        """Start or resume sessionizing robot checks."""
        blocked = captures.where(
            match_error_code(_lowercase_first_page(), self._rules.blocked_pages)
            == ROBOT_CHECK
        )
        robot_checks = blocked.select(
            route_of(col("file_name")).alias("route"), "modified_at"
        )
        return start_stream(
            robot_checks, self._episodes.journal, self._write_batch, schedule
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current episodes, including open ones, optionally restricted to the routes in `only`."""
        return self._episodes.read(only).where("n_captures > 0")

    def _write_batch(self, robot_checks: DataFrame, draft: Draft) -> None:
        buckets = robot_checks.groupBy(
            "route", floor(unix_micros("modified_at") / max(1, self._gap_micros))
        ).agg(
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
            count("*").alias("n_captures"),
        )
        new_intervals = materialize(buckets.select(*self.SCHEMA.names), "stretches")
        intervals = new_intervals.withColumn("is_new", lit(True)).union(
            self.read(new_intervals).withColumn("is_new", lit(False))
        )
        route_window = Window.partitionBy("route").orderBy("first_at", "is_new")
        max_prior_end = F.max(unix_micros("last_at")).over(
            route_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_episode_start = coalesce(
            unix_micros("first_at") - max_prior_end > self._gap_micros, lit(True)
        )
        episode_start = (
            F.max(when(col("opens"), col("first_at")))
            .over(route_window)
            .alias("started")
        )
        episodes = (
            intervals.withColumn("opens", is_episode_start)
            .select("*", episode_start)
            .groupBy("route", "started")
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("n_captures").alias("n_captures"),
                F.max("is_new").alias("touched"),
                collect_set(when(col("opens") | ~col("is_new"), col("first_at"))).alias(
                    "keys"
                ),
            )
        )
        updates = episodes.where("touched").withColumn("first_at", explode("keys"))
        n_captures = when(
            col("first_at") == col("started"), col("n_captures")
        ).otherwise(0)
        self._episodes.upsert(updates.withColumn("n_captures", n_captures), draft)


class ErrorFlags:
    """Track the error count, last failing run and presence of offers per file name and error code.

    Offers and errors may arrive in either order and arbitrarily far apart. Both are aggregated by key before the join,
    so a file name that every run reuses costs one row per batch. Each micro-batch looks up only its own file names and
    writes only its changes.
    """

    SCHEMA = table(
        file_name=TEXT, error_code=TEXT, n_errors=LONG, last_run=TEXT, in_both=TEXT
    )
    KEY = ("file_name", "error_code")

    def __init__(self, journal: Journal):
        self._flags = KeyedTable(
            journal,
            "flags",
            self.SCHEMA,
            self.KEY,
            self._summed_up,
            lookup=["file_name"],
        )
        self._offered = KeyedTable(
            journal, "offered_names", table(file_name=TEXT), ["file_name"], self._names
        )

    def start(
        self, errors: DataFrame, offers: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        """Start or resume updating the flags from streams of errors and offers."""
        return start_stream(
            self._side_by_side(errors, offers),
            self._flags.journal,
            self._write_batch,
            schedule,
        )

    def follow(self, store: Store, schedule: Schedule = Schedule()) -> StreamingQuery:
        """Start or resume updating the flags from the runs committed to a store."""

        def write_runs(read_new_rows: NewRowsReader, draft: Draft) -> None:
            errors = read_new_rows(
                "errors", only(ERROR_HISTORY_SCHEMA, *self.KEY, "run_id")
            )
            self._write_batch(
                self._side_by_side(
                    errors, read_new_rows("offers", table(file_name=TEXT))
                ),
                draft,
            )

        return start_commit_stream(
            store.master, self._flags.journal, write_runs, schedule
        )

    def read(self) -> DataFrame:
        """Return the current error flags."""
        return self._flags.read()

    def _side_by_side(self, errors: DataFrame, offers: DataFrame) -> DataFrame:
        """Union errors and offers into the flag table's schema. Offer rows have an error count of zero."""
        error_rows = errors.select(*self.KEY, lit(1), "run_id", lit(NO))
        offer_rows = offers.where("file_name IS NOT NULL").select(
            "file_name", *map(lit, (None, 0, None, YES))
        )
        return error_rows.union(offer_rows).toDF(*self.SCHEMA.names)

    def _write_batch(self, batch_df: DataFrame, draft: Draft) -> None:
        aggregated = materialize(self._summed_up(batch_df), "flag-news")
        new_offer_files = aggregated.where(col("in_both") == YES).select("file_name")
        errors = aggregated.where("n_errors > 0")

        def upsert_flags() -> None:
            newly_matched = self._flags.read(only=new_offer_files).where(
                col("in_both") == NO
            )
            offer_files = self._names(
                self._offered.read(only=errors).union(new_offer_files)
            ).withColumn("in_both", lit(YES))
            flagged_errors = (
                errors.drop("in_both")
                .join(offer_files, "file_name", "left")
                .fillna(NO, ["in_both"])
            )
            updates = flagged_errors.unionByName(
                newly_matched.withColumns({"n_errors": lit(0), "in_both": lit(YES)})
            )
            self._flags.upsert(updates, draft)

        run_concurrently(
            batch_df.sparkSession,
            [upsert_flags, lambda: self._offered.upsert(new_offer_files, draft)],
        )

    def _summed_up(self, df: DataFrame) -> DataFrame:
        in_both = (
            when(bool_or(col("in_both") == YES), YES).otherwise(NO).alias("in_both")
        )
        error_aggs = F.sum("n_errors").alias("n_errors"), F.max("last_run").alias(
            "last_run"
        )
        return df.groupBy(*self.KEY).agg(*error_aggs, in_both)

    @staticmethod
    def _names(df: DataFrame) -> DataFrame:
        return df.select("file_name").distinct()


def _lowercase_first_page() -> Column:
    return lower(get_first_page(col("pages")))
