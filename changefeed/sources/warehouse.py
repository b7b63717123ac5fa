"""The summary database: one history table per series, plus the checkpoints of the job that writes them."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping
from datetime import date

from pyspark.sql import SparkSession

from changefeed.model import ALL_SERIES, Histories, Series, build_schema_ddl
from changefeed.session import run_concurrently
from changefeed.sources import storage
from changefeed.sources.batch_table import PARTITION_SCHEMA, BatchTable
from changefeed.sources.scratch import register_cleanup, scratch_path
from changefeed.sources.versions import VersionedFolder

_HOME_PROPERTY = "changefeed.home"
_LOCATIONS_FILE = "table_locations.json"


class Warehouse:
    """Three external Parquet tables in a catalog database.

    Tables and streaming checkpoints must stay in sync: keeping only the checkpoints loses counts, and keeping only the
    tables duplicates batches. Both are therefore stored in one numbered *generation* under ``location``::

        location/1/tables/SERIES/write_day=.../batch=.../
        location/1/progress/SERIES/

    A reset starts the next generation, which replaces both atomically.

    ``table_locations`` overrides the table location of a series; its data goes in a subdirectory named after the
    generation number. Overrides are persisted, so only the run that creates or resets the warehouse has to pass them.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str,
        table_locations: Mapping[Series, str] | None = None,
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(
                f"a database name may hold only letters, digits and underscores, not {database!r}"
            )
        self.spark = spark
        self.database = database
        self._generations = VersionedFolder(
            spark, storage.qualify_path(spark, location)
        )
        self._locations = {
            series.name: storage.qualify_path(spark, path)
            for series, path in (table_locations or {}).items()
        }
        if len(set(self._locations.values())) < len(self._locations):
            raise ValueError("each table needs a location of its own")
        self._own_generation: storage.ManagedFolder | None = None
        self._owns_database = False

    def __repr__(self) -> str:
        return f"Warehouse({self.database} in {self._generations.root}, table_locations={self._saved_locations()})"

    def create(self) -> Warehouse:
        """Create the directories, database and tables if they don't exist. Existing data is left unchanged."""
        if not self._generations.newest_number():
            self._start_generation()
        if not self._locations.items() <= self._saved_locations().items():
            raise ValueError(
                f"{self} has its tables elsewhere; only a reset can change that"
            )
        generation_dir = self._generations.current()
        if not self.spark.catalog.databaseExists(self.database):
            # Dropping a database deletes its directory, so give it a unique one that holds no data.
            database_dir = f"{self._generations.root}/catalog/{uuid.uuid4().hex}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(database_dir)}"
            )
            self._owns_database = True
        for series in ALL_SERIES:
            self._create_table(series, generation_dir)
        return self

    def open(self) -> Warehouse:
        """Register an existing warehouse in the session catalog. Raises ``FileNotFoundError`` if there is none."""
        if not self._generations.newest_number():
            raise FileNotFoundError(
                f"there is no warehouse in {self._generations.root}"
            )
        return self.create()

    def reset(self) -> str | None:
        """Replace the tables and checkpoints with an empty warehouse.

        The previous generation's files are deleted if this instance created them. Files from an earlier run are never
        deleted: they are orphaned, and their directory is returned so that an operator can clean it up.
        Old directories of tables with custom locations are always left in place.
        """
        previous_dir = (
            self._generations.current() if self._generations.newest_number() else None
        )
        owned_generation = self._own_generation
        self.unregister()
        self._start_generation()
        self.create()
        if owned_generation and owned_generation.path == previous_dir:
            owned_generation.remove()
            return None
        return previous_dir

    def unregister(self) -> None:
        """Drop the three tables from the catalog, and the database too if this instance created it and it is empty."""
        for series in ALL_SERIES:
            if self._is_registered(series):
                self.spark.sql(f"DROP TABLE {self.table_name(series)}")
        if self._owns_database and not self.table_names():
            self.spark.sql(f"DROP DATABASE `{self.database}`")
            self._owns_database = False

    def table_names(self) -> list[str]:
        """Return the sorted names of the tables in the database, excluding temporary views."""
        tables = self.spark.sql(f"SHOW TABLES IN `{self.database}`").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def table_name(self, series: Series) -> str:
        """Return the database-qualified table name of a series."""
        return f"`{self.database}`.{series.name}"

    def table(self, series: Series) -> BatchTable:
        """Return the history table of a series."""
        generation_dir = self._generations.current()
        custom_location = self._saved_locations().get(series.name)
        path = (
            f"{custom_location}/{self._generations.newest_number()}"
            if custom_location
            else f"{generation_dir}/tables/{series.name}"
        )
        return BatchTable(self.spark, path, series.schema, self.table_name(series))

    def tables(self) -> dict[Series, BatchTable]:
        """Return the history tables of all series."""
        return {series: self.table(series) for series in ALL_SERIES}

    def histories(self, since: date | None = None) -> Histories:
        """Read the three tables through the catalog, optionally only rows written on or after a UTC date."""
        return {series: table.read(since) for series, table in self.tables().items()}

    def newest_parts(self, row_counts: Mapping[Series, int]) -> Histories:
        """Read just enough of each table to cover its latest ``row_counts[series]`` rows, bypassing the catalog."""
        return dict(
            zip(
                row_counts,
                run_concurrently(
                    self.spark,
                    lambda series: self.table(series).read_newest(row_counts[series]),
                    row_counts,
                ),
            )
        )

    def progress_folder(self) -> str:
        """Return the checkpoint directory of the counting job."""
        return f"{self._generations.current()}/progress"

    def _start_generation(self) -> None:
        locations = self._saved_locations() | self._locations
        with self._generations.publish() as generation:
            if locations:
                storage.write_json_file(
                    self.spark, f"{generation.path}/{_LOCATIONS_FILE}", locations
                )
        self._own_generation = generation

    def _saved_locations(self) -> dict[str, str]:
        locations_path = f"{self._generations.path(self._generations.newest_number())}/{_LOCATIONS_FILE}"
        return (
            storage.read_json_file(self.spark, locations_path)
            if storage.exists(self.spark, locations_path)
            else {}
        )

    def _create_table(self, series: Series, generation_dir: str) -> None:
        if self._is_registered(series):
            return
        table = self.table(series)
        storage.make_folder(self.spark, table.path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table_name(series)} ({series.schema}) USING parquet "
            f"PARTITIONED BY ({build_schema_ddl(PARTITION_SCHEMA, PARTITION_SCHEMA)}) LOCATION {_quote_sql_string(table.path)} "
            f"TBLPROPERTIES ('{_HOME_PROPERTY}' = {_quote_sql_string(generation_dir)})"
        )
        if table.days():
            table.register()

    def _is_registered(self, series: Series) -> bool:
        """Whether the table is in the catalog. Raises ``ValueError`` if it exists but isn't from this generation."""
        name = self.table_name(series)
        if not self.spark.catalog.tableExists(name):
            return False
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
        if properties.get(_HOME_PROPERTY) != self._generations.path(
            self._generations.newest_number()
        ):
            raise ValueError(
                f"table {name} exists but doesn't belong to the warehouse in {self._generations.root}"
            )
        return True


def create_scratch_warehouse(
    spark: SparkSession, separate_locations: bool = False
) -> Warehouse:
    """Create an empty, uniquely named warehouse in this application's scratch space, for trial runs."""
    locations = {
        series: scratch_path(spark, series.name)
        for series in ALL_SERIES
        if separate_locations
    }
    warehouse = Warehouse(
        spark,
        f"changefeed_{uuid.uuid4().hex[:12]}",
        scratch_path(spark, "warehouse"),
        locations,
    )
    warehouse.create()
    register_cleanup(spark, warehouse.unregister)
    return warehouse


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
