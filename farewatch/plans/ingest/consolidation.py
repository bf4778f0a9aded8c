"""Incrementally update the consolidated offers and errors, so that cost scales with the new master table rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from farewatch.functions.files import is_monitored
from farewatch.operators.conform import conform_to_schema
from farewatch.operators.membership import bloom_prefilter
from farewatch.operators.skew import join_skew_aware
from farewatch.plans.store import Store
from farewatch.schemas import LONG, TEXT, table
from farewatch.sources.editions import TableVersion
from farewatch.sources.journal import Draft

YES, NO = "SIM", "NÃO"

# Internal columns of the master tables, excluded from published outputs.
_OWN_OF_OFFERS = ("row_id", "run_id")
_OWN_OF_ERRORS = ("path",)
_FILE_NAME_SCHEMA = table(file_name=TEXT)


def filter_monitored_offers(offers: DataFrame, routes: Sequence[str]) -> DataFrame:
    """Filter offers to `routes` and drop internal columns. The filter is skipped if there is no `route` column."""
    monitored = (
        offers.where(is_monitored(col("route"), routes))
        if "route" in offers.columns
        else offers
    )
    return monitored.drop(*_OWN_OF_OFFERS)


def flag_errors(errors: DataFrame, offers: DataFrame) -> DataFrame:
    """Add or recompute `in_both`, which flags errors whose file has an offer from any run, on any route."""
    if "file_name" not in errors.columns:
        return errors.withColumn("in_both", lit(NO))
    offer_files = _names(offers).withColumn("in_both", lit(YES))
    return join_skew_aware(
        errors.drop("in_both"), offer_files, ["file_name"], "left"
    ).fillna(NO, ["in_both"])


def flagged_error_schema(error_schema: StructType) -> StructType:
    """Return the published error schema: the non-internal history columns in their original order, plus `in_both`."""
    column_types = {
        field.name: field.dataType
        for field in error_schema
        if field.name not in _OWN_OF_ERRORS
    }
    return table(**column_types | {"in_both": TEXT})


@dataclass(frozen=True)
class Consolidator:
    """Builds new versions of both consolidated tables from the master tables and a commit's new rows (`own`).

    Also maintains a table of the file names that have offers, so errors can be flagged without scanning old offers.
    """

    store: Store
    draft: Draft
    own: Mapping[str, DataFrame]

    def offers(self, routes: Sequence[str]) -> TableVersion:
        """Append the offers added since the previous version. Changing `routes` triggers a full rebuild."""
        routes_key = repr(sorted({route.upper() for route in routes}))
        version = self._edition(
            "offer_parts",
            filter_monitored_offers(self.own["offers"], routes).schema,
            routes_key,
        )
        new_offers = filter_monitored_offers(self._added("offers", version), routes)
        version.close(None if version.parts and new_offers.isEmpty() else new_offers)
        return version

    def errors(self) -> TableVersion:
        """Flag and append the new errors, rewriting only the existing parts that contain a stale flag."""
        file_index = self._edition("offered_names", _FILE_NAME_SCHEMA)
        new_offer_files = conform_to_schema(
            self._added("offers", file_index), _FILE_NAME_SCHEMA
        )
        file_index.close(
            None
            if file_index.parts and new_offer_files.isEmpty()
            else _names(new_offer_files)
        )

        schema = flagged_error_schema(self.own["errors"].schema)
        version = self._edition("error_parts", schema)
        to_flag = conform_to_schema(self._added("errors", version), schema)
        offer_files = file_index.read()
        if version.parts:
            to_flag = version.take_out(
                _find_parts_with_stale_flags(version, new_offer_files)
            ).union(to_flag)
            offer_files = bloom_prefilter(
                offer_files, conform_to_schema(to_flag, _FILE_NAME_SCHEMA), "file_name"
            )
        version.close(
            None
            if version.parts and to_flag.isEmpty()
            else conform_to_schema(flag_errors(to_flag, offer_files), schema)
        )
        return version

    def _edition(
        self, name: str, schema: StructType, config_key: str = ""
    ) -> TableVersion:
        return TableVersion(
            self.draft, name, schema, config_key, self.store.runs_per_part
        )

    def _added(self, name: str, version: TableVersion) -> DataFrame:
        """Return the master rows added since the previous version.

        If those parts have expired, reset `version` and return the full table.
        """
        new_rows = self.own[name]
        try:
            return self.store.master.read(
                name, new_rows.schema, self.draft.earlier[version.through :]
            ).union(new_rows)
        except FileNotFoundError:
            version.start_anew()
            return self.store.master.read(
                name, new_rows.schema, self.draft.earlier
            ).union(new_rows)


def _names(offers: DataFrame) -> DataFrame:
    return conform_to_schema(offers, _FILE_NAME_SCHEMA).dropna().distinct()


def _find_parts_with_stale_flags(
    errors: TableVersion, offer_files: DataFrame
) -> list[int]:
    """Return the numbers of the parts in which a file from `offer_files` is still flagged as having no offers.

    Scans only two columns, and the Bloom filter keeps the shuffle small.
    """
    unmatched = conform_to_schema(
        errors.read(with_part=True).where(col("in_both") == NO),
        table(_FILE_NAME_SCHEMA, _part=LONG),
    )
    stale = (
        bloom_prefilter(unmatched, offer_files, "file_name")
        .distinct()
        .join(_names(offer_files), "file_name")
    )
    return [part_no for (part_no,) in stale.select("_part").distinct().collect()]
