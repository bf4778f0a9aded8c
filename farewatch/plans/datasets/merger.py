"""Compact Parquet run files into a single dataset, handling schema drift."""

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when
from pyspark.sql.types import StructType

from farewatch.functions.files import get_dataset_path, name_matches
from farewatch.operators.latest import keep_last
from farewatch.operators.ordering import asc_nulls_last_keys, sort_for_writing
from farewatch.operators.variants import coalesce_variants
from farewatch.schemas import DOUBLE, HEADERS, LONG, OFFER, table
from farewatch.session import run_concurrently
from farewatch.sources.delivery import (
    Replacement,
    list_pending_replacements,
    new_staging_folder,
)
from farewatch.sources.folders import Folder, fingerprint_listing, list_files
from farewatch.sources.headers import from_headers, header_of, alias_with_headers
from farewatch.sources.location import Location
from farewatch.sources.scans import Variants
from farewatch.sources.tables import create_empty_df, read_parquet_folders
from farewatch.sources.tabular import ORIGIN_COLUMNS, TabularFiles, input_order

log = logging.getLogger(__name__)

RUN_FILE_PATTERN = "OFERTAS_*.parquet"
MERGED_NAME = "ALL_MERGED.parquet"
OFFER_KEY = (HEADERS["file_name"], HEADERS["seller"])

# Some run files store integer columns as floats, so a merge may widen them to double.
MERGED_OFFER_SCHEMA = table(
    **{
        field.name: DOUBLE if field.dataType == LONG else field.dataType
        for field in OFFER
    }
)


@dataclass(frozen=True)
class MergeReport:
    """Result of a merge: the stored dataset, its location and its input files.

    If no file was readable, no dataset is written and `location` is None. `resumed` is True if an earlier attempt
    had already merged the same files, so only the final output swap remained.
    """

    rows: DataFrame
    location: str | None
    files: DataFrame
    n_columns: int = 0
    n_rows_read: int = 0
    n_rows_kept: int = 0
    resumed: bool = False


def list_run_files(
    spark: SparkSession, location: str | Folder, pattern: str, recursive: bool = False
) -> DataFrame:
    """List the Parquet files in a folder whose names match `pattern`.

    Part files of a Spark-written dataset, such as a run snapshot, also match on the dataset's directory name.
    """
    dataset_path = get_dataset_path(col("path"))
    listing = list_files(
        spark, Folder.at(spark, location), recursive, with_datasets=True
    )
    matches_pattern = name_matches(col("path"), pattern) | name_matches(
        dataset_path, pattern
    )
    files_df = listing.where(
        matches_pattern & (lit(recursive) | ~dataset_path.rlike("(?s)/.*/"))
    )
    return files_df.withColumn("kind", lit("parquet"))


def load_run_files(
    spark: SparkSession,
    location: str | Folder,
    pattern: str = "*.parquet",
    recursive: bool = False,
    headers: Collection[str] | None = None,
) -> TabularFiles:
    """Read and validate each matching file in full. If `headers` is given, keep only those columns."""
    folder = Folder.at(spark, location)
    return TabularFiles(
        folder, list_run_files(spark, folder, pattern, recursive), headers=headers
    )


def exclude_output_path(
    listing: DataFrame, location: str | Folder, output_path: str
) -> DataFrame:
    """Filter `output_path` and everything under it out of the listing of the folder at `location`."""
    spark = listing.sparkSession
    full_path = concat(lit(Folder.at(spark, location).root), "path", lit("/"))
    return listing.where(
        ~full_path.startswith(f"{Location(spark, output_path).qualified()}/")
    )


def union_files(
    files: TabularFiles, headers: Collection[str]
) -> tuple[DataFrame, dict[str, str]]:
    """Union the files into a DataFrame with the origin columns and one column per header.

    Returns the DataFrame and a mapping of header to column name. A header missing from every file is all null.
    """
    column_names = {
        header: f"_h{index}" for index, header in enumerate(dict.fromkeys(headers))
    }
    columns = (
        coalesce_variants(files.variants.get(header, [])).alias(name)
        for header, name in column_names.items()
    )
    return files.rows(column_names).select(*ORIGIN_COLUMNS, *columns), column_names


def read_with_schema(
    files: TabularFiles, schema: StructType, dedupe_on: Sequence[str] = ()
) -> DataFrame:
    """Read the files using the library's column names and types, optionally keeping only the last row per key.

    If the schema has a `source_path` field, it is populated with each row's file path.
    """
    df, column_names = union_files(files, [*map(header_of, schema.names), *dedupe_on])
    if dedupe_on:
        df = keep_last(
            df, [column_names[header] for header in dedupe_on], input_order()
        )
    columns = {header: col(name) for header, name in column_names.items()} | {
        HEADERS["source_path"]: col("_path")
    }
    return from_headers(df.select(*alias_with_headers(columns)), schema)


@dataclass(frozen=True)
class MergeJob:
    """Union the matching files by column name into the Parquet dataset `out`, by default inside the input folder.

    `dedupe_on` keeps the last row per key and `sort_by` applies a stable sort. Both use input order: file path, then
    row position. `with_source` adds each row's file path. `out` is always excluded from the inputs.

    A key column missing from every file raises an error, because a misspelled key would drop rows. With
    `allow_absent_columns`, it is treated as null instead.
    """

    spark: SparkSession
    location: str | Folder
    pattern: str = "*.parquet"
    recursive: bool = False
    out: str | None = None
    dedupe_on: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    with_source: bool = False
    allow_absent_columns: bool = False

    def run(self) -> MergeReport:
        """Run the merge, skipping and reporting corrupt files. Storage errors raise and leave the old output intact.

        If an earlier merge was interrupted while replacing the output, that replacement is completed first. The
        merge is then rerun only if the files or options have changed since.
        """
        recovered = self.complete_stopped()
        listing = self._listing()
        if recovered and recovered.notes["inputs"] == self._inputs(listing):
            return self._report(recovered, resumed=True)
        files, replacement = self._write_aside(listing)
        if replacement:
            replacement.complete(self.spark)
            return self._report(replacement)
        return MergeReport(
            create_empty_df(self.spark, StructType()), None, files.report()
        )

    def stage(self) -> Replacement | None:
        """Stage the merged dataset, leaving the output swap to the caller or the next `run`."""
        self.complete_stopped()
        return self._write_aside(self._listing())[1]

    def complete_stopped(self) -> Replacement | None:
        """Complete any pending replacement of this output, using only its persisted record."""
        pending = next(
            (
                r
                for r in list_pending_replacements(self.spark, self._home)
                if r.target == self._target
            ),
            None,
        )
        if pending:
            log.warning("Completing the interrupted replacement of %s", self._target)
        return pending if pending and pending.complete(self.spark) else None

    @cached_property
    def _folder(self) -> Folder:
        return Folder.at(self.spark, self.location)

    @cached_property
    def _target(self) -> str:
        return (
            Location(self.spark, self.out).qualified()
            if self.out
            else f"{self._folder.location}/{MERGED_NAME}"
        )

    @property
    def _home(self) -> str:
        """The folder next to which staged and replaced datasets are stored."""
        return (
            self._folder.location
            if self._target.startswith(f"{self._folder.location}/")
            else self._target
        )

    def _listing(self) -> DataFrame:
        listing = list_run_files(self.spark, self._folder, self.pattern, self.recursive)
        return exclude_output_path(listing, self._folder, self._target)

    def _inputs(self, listing: DataFrame) -> str:
        options = [*self.dedupe_on], [*self.sort_by], self.with_source
        return json.dumps(
            [self._folder.location, fingerprint_listing(listing), *options]
        )

    def _read(self, listing: DataFrame, staging_path: str) -> TabularFiles:
        """Read the input files.

        Without deduplication or sorting, valid batches go directly to the staged dataset so rows are written once.
        """
        if not (self.dedupe_on or self.sort_by):
            appender = _BatchAppender(self.spark, staging_path, self.with_source)
            files = TabularFiles(self._folder, listing, shortcut=appender.copy)
            if appender.columns in (None, list(files.variants.items())):
                return files
            # The appended batches used a schema influenced by a file later found to be corrupt, so roll them back.
            appender.take_back()
        return TabularFiles(self._folder, listing)

    def _write_aside(
        self, listing: DataFrame
    ) -> tuple[TabularFiles, Replacement | None]:
        """Write the dataset and its per-file report to a staging folder, then record the pending replacement."""
        staging_dir = new_staging_folder(self.spark, self._home)
        files = self._read(listing, f"{staging_dir}/merged")
        if not files.variants:
            log.warning(
                "No readable file in %s matches %s; nothing is written",
                self._folder.location,
                self.pattern,
            )
            return files, None
        missing_headers = [
            header
            for header in (*self.dedupe_on, *self.sort_by)
            if header not in files.variants
        ]
        if missing_headers and not self.allow_absent_columns:
            raise ValueError(f"No file has the column(s) {missing_headers}")
        merged_df = _merge_files(files, self.dedupe_on, self.sort_by, self.with_source)
        tables = {"merged": merged_df, "files": files.report()}
        write_tasks = [
            partial(df.write.parquet, f"{staging_dir}/{name}", "append")
            for name, df in tables.items()
        ]
        *_, input_fingerprint = run_concurrently(
            self.spark, [*write_tasks, partial(self._inputs, listing)]
        )
        n_kept = (
            read_parquet_folders(
                self.spark, [f"{staging_dir}/merged"], merged_df.schema
            ).count()
            if self.dedupe_on
            else files.n_rows
        )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        metadata = {
            "inputs": input_fingerprint,
            "counts": [len(files.variants), files.n_rows, n_kept],
            **schemas,
        }
        return files, Replacement(
            f"{staging_dir}/merged", self._target, staging_dir, metadata
        ).record(self.spark)

    def _report(self, replacement: Replacement, resumed: bool = False) -> MergeReport:
        log.info(
            "%s has %d columns; of %d rows read, %d were kept",
            replacement.target,
            *replacement.notes["counts"],
        )
        paths = {"merged": replacement.target, "files": f"{replacement.aside}/files"}
        merged_df, files_df = (
            read_parquet_folders(
                self.spark, [path], StructType.fromJson(replacement.notes[name])
            )
            for name, path in paths.items()
        )
        return MergeReport(
            merged_df,
            replacement.target,
            files_df,
            *replacement.notes["counts"],
            resumed,
        )


class _BatchAppender:
    """Append batches of files to a merge's staged dataset. `columns` holds the columns of the accepted batches."""

    def __init__(self, spark: SparkSession, staging_path: str, with_source: bool):
        self._spark = spark
        self._folder = staging_path
        self._with_source = with_source
        self.columns = None

    def copy(self, df: DataFrame, variants: Variants, expected_count: int) -> bool:
        columns = {
            header: coalesce_variants(column_variants)
            for header, column_variants in variants.items()
        }
        batch_df = _select_merged_columns(df, columns, self._with_source)
        existing_parts = self._parts()
        batch_df.write.parquet(self._folder, "append")
        if (
            read_parquet_folders(
                self._spark, self._parts() - existing_parts, batch_df.schema
            ).count()
            != expected_count
        ):
            self.take_back(but=existing_parts)
            return False
        self.columns = list(variants.items())
        return True

    def take_back(self, but: Collection[str] = ()) -> None:
        """Delete the part files this merge wrote to its own staging folder, except those listed in `but`."""
        for part in (
            Location(self._spark, location)
            for location in self._parts().difference(but)
        ):
            part.file_system.delete(part.path, False)

    def _parts(self) -> set[str]:
        names = Location(self._spark, self._folder).names()
        return {f"{self._folder}/{name}" for name in names if name.startswith("part-")}


def merge(
    spark: SparkSession, location: str | Folder, *args: object, **kwargs: object
) -> MergeReport:
    """Run a `MergeJob` on the folder with the given options."""
    return MergeJob(spark, location, *args, **kwargs).run()


def audit_merge(files: TabularFiles, dedupe_on: Sequence[str] = OFFER_KEY) -> DataFrame:
    """Report each file's status, row and column counts, and rows remaining after deduplication (`n_kept`).

    Only the key columns need to have been loaded.
    """
    log.info("The files have %d columns once they are united", len(files.variants))
    df, column_names = union_files(files, dedupe_on)
    kept_counts_df = (
        keep_last(df, list(column_names.values()), input_order())
        .groupBy(col("_path").alias("path"))
        .count()
    )
    n_kept = when(col("status") != "unreadable", coalesce("count", lit(0)))
    audit_df = files.report().join(kept_counts_df, "path", "left")
    return audit_df.select(
        "path", "status", "n_rows", "n_columns", n_kept.alias("n_kept")
    )


def _merge_files(
    files: TabularFiles,
    dedupe_on: Sequence[str],
    sort_by: Sequence[str],
    with_source: bool,
) -> DataFrame:
    df, column_names = union_files(files, [*files.variants, *dedupe_on, *sort_by])
    if dedupe_on:
        df = keep_last(
            df,
            [column_names[header] for header in dict.fromkeys(dedupe_on)],
            input_order(),
        )
    if sort_by:
        df = sort_for_writing(
            df,
            [
                *asc_nulls_last_keys(df, [column_names[header] for header in sort_by]),
                *input_order(),
            ],
        )
    return _select_merged_columns(
        df,
        {header: col(column_names[header]) for header in files.variants},
        with_source,
    )


def _select_merged_columns(
    df: DataFrame, columns: dict[str, Column], with_source: bool
) -> DataFrame:
    return df.select(
        *alias_with_headers(
            columns | ({HEADERS["source_path"]: col("_path")} if with_source else {})
        )
    )
