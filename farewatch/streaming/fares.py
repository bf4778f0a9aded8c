"""Streaming fare views, updated incrementally from the offers that each run appends."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from farewatch.plans.market.offers import filter_usable_offers
from farewatch.plans.store import Store
from farewatch.schemas import (
    DATE,
    DOUBLE,
    FLIGHT_LISTING_KEY,
    LONG,
    OFFER_HISTORY_SCHEMA,
    TEXT,
    TRIP,
    only,
    table,
)
from farewatch.sources.journal import Draft, Journal
from farewatch.sources.upserts import KeyedTable
from farewatch.sources.workspace import materialize
from farewatch.streaming.commits import NewRowsReader, start_commit_stream
from farewatch.streaming.runner import Schedule, start_stream

_TRIP_SCHEMA = table(route=TEXT, flight_date=DATE)


class _OfferView(ABC):
    """Base class for views that write each micro-batch of offers as a single journal commit."""

    NEEDED: tuple[str, ...]

    def __init__(self, journal: Journal):
        self._journal = journal

    def start(
        self, offers: DataFrame, schedule: Schedule = Schedule()
    ) -> StreamingQuery:
        """Start or resume updating the view from a stream of offers."""
        return start_stream(
            offers.select(*self.NEEDED), self._journal, self._write_batch, schedule
        )

    def follow(self, store: Store, schedule: Schedule = Schedule()) -> StreamingQuery:
        """Start or resume updating the view from the runs committed to a store."""

        def write_runs(read_new_rows: NewRowsReader, draft: Draft) -> None:
            self._write_batch(
                read_new_rows("offers", only(OFFER_HISTORY_SCHEMA, *self.NEEDED)), draft
            )

        return start_commit_stream(store.master, self._journal, write_runs, schedule)

    @abstractmethod
    def _write_batch(self, batch_df: DataFrame, draft: Draft) -> None:
        """Stage the micro-batch's changes in the draft commit."""


class FareBoard(_OfferView):
    """Track the latest price, lowest price and observation count per flight and seller.

    The latest price is chosen by search date, then append order, so late-arriving data never overwrites a newer price.
    Each micro-batch writes only the aggregates of its own offers and does not read the stored table.
    """

    SCHEMA = table(
        table(_TRIP_SCHEMA, airline=TEXT, time_2=TEXT, seller=TEXT),
        table(
            price=DOUBLE,
            search_date=DATE,
            row_id=LONG,
            n_seen=LONG,
            lowest_price=DOUBLE,
        ),
    )
    NEEDED = (*FLIGHT_LISTING_KEY, "search_date", "row_id", "price")

    def __init__(self, journal: Journal):
        super().__init__(journal)
        self._board = KeyedTable(
            journal, "board", self.SCHEMA, FLIGHT_LISTING_KEY, self._summed_up
        )

    def read(self) -> DataFrame:
        """Return the current fare board."""
        return self._board.read()

    def _write_batch(self, batch_df: DataFrame, draft: Draft) -> None:
        usable_offers = filter_usable_offers(
            batch_df, *FLIGHT_LISTING_KEY, "search_date"
        )
        self._board.upsert(
            self._summed_up(
                usable_offers.selectExpr("*", "1 AS n_seen", "price AS lowest_price")
            ),
            draft,
        )

    @staticmethod
    def _summed_up(df: DataFrame) -> DataFrame:
        listings = df.groupBy(*FLIGHT_LISTING_KEY).agg(
            F.max(struct("search_date", "row_id", "price")).alias("latest"),
            F.sum("n_seen").alias("n_seen"),
            F.min("lowest_price").alias("lowest_price"),
        )
        return listings.select("*", "latest.*")


class FareDropAlerts(_OfferView):
    """Emit an alert whenever a run sets a new lowest price for a trip. Runs must arrive complete and in order.

    Each micro-batch is aggregated to one row per trip and run before it is compared with the stored lows.
    Its alerts and updated lows are committed atomically.
    """

    SCHEMA = table(
        _TRIP_SCHEMA, run_id=TEXT, price=DOUBLE, seller=TEXT, previous_low=DOUBLE
    )
    NEEDED = (*TRIP, "run_id", "row_id", "price", "seller")

    def __init__(self, journal: Journal):
        super().__init__(journal)
        self._lows = KeyedTable(
            journal, "lows", table(_TRIP_SCHEMA, price=DOUBLE), TRIP, self._lowest
        )

    def read(self) -> DataFrame:
        """Return all alerts emitted so far."""
        return self._journal.read("alerts", self.SCHEMA)

    @staticmethod
    def _lowest(df: DataFrame) -> DataFrame:
        return df.groupBy(*TRIP).agg(F.min("price").alias("price"))

    def _write_batch(self, batch_df: DataFrame, draft: Draft) -> None:
        offers_by_run = filter_usable_offers(batch_df, *TRIP).groupBy(*TRIP, "run_id")
        cheapest_offers = offers_by_run.agg(
            F.min(struct("price", "row_id", "seller")).alias("best")
        )
        run_lows = materialize(
            cheapest_offers.select(*TRIP, "run_id", "best.price", "best.seller"),
            "run-lows",
        )
        # Stored lows have a null run_id, so they sort before the runs in this batch.
        price_history = run_lows.unionByName(
            self._lows.read(only=run_lows.select(*TRIP)), allowMissingColumns=True
        )
        prior_runs_window = (
            Window.partitionBy(*TRIP)
            .orderBy("run_id")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        with_previous_low = price_history.withColumn(
            "previous_low", F.min("price").over(prior_runs_window)
        )
        draft.append(
            "alerts", with_previous_low.where(col("price") < col("previous_low"))
        )
        self._lows.upsert(self._lowest(run_lows), draft)
