"""A catalog namespace of Parquet tables, updated by writing new files and then publishing them."""

import atexit
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from ordermill.errors import TableNameConflictError, NotPublishedError
from ordermill.schemas import TableSpec
from ordermill.sources.edits import EDITS_PROPERTY, apply_edits_sql
from ordermill.sources.files import Folder, Journal
from ordermill.sources.shared import is_scratch_path, new_scratch_path

_WHOLE_TABLE = ""
# Number of similarly sized appended partitions that are compacted into one.
MERGE_FAN_IN = 8
# Release property that references another table's release, which is to be published afterwards.
COMPANION_PROPERTY = "companion"

_scratch_namespaces: set[tuple[SparkSession, str]] = set()


@atexit.register
def drop_scratch_namespaces() -> None:
    """Drop the scratch namespaces created by this process, along with their folders.

    A metastore would otherwise retain them. This runs at exit; call it before stopping a session.
    """
    while _scratch_namespaces:
        spark, namespace = _scratch_namespaces.pop()
        if spark.sparkContext._jsc is not None:
            spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")


@dataclass(frozen=True)
class Release:
    """A table snapshot. `folders` maps partition values to folders in the warehouse."""

    ddl: str
    folders: dict[str, str]
    partition_column: str | None = None
    properties: dict = field(default_factory=dict)

    def partition(self, value: str, ddl: str) -> "Release":
        """Return one partition as a standalone release with schema `ddl`, without copying data."""
        return Release(
            ddl, {_WHOLE_TABLE: self.folders[value]} if value in self.folders else {}
        )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Tables under one location, registered in a catalog namespace that is created if missing.

    Every write goes to a new folder, which the table references only once it is published. As a
    result, a failed job leaves the old table intact, a table can be rebuilt from itself, and a
    DataFrame keeps reading the snapshot it was created from. Release metadata is stored alongside
    the data, so another session can open the warehouse without a metastore.

    Each table supports one writer at a time. Files from earlier runs are never deleted; see
    `superseded`.
    """

    def __init__(self, spark: SparkSession, location: str, namespace: str = "sales"):
        self.spark, self.namespace = spark, namespace
        self.folder = Folder(spark, location)
        self._journals: dict[str, Journal] = {}
        self._attached: dict[str, DataFrame] = {}
        self._written: dict[str, set[str]] = defaultdict(set)
        self._notes: dict[str, dict] = {}
        if is_scratch_path(self.folder.url) and not spark.catalog.databaseExists(
            f"`{namespace}`"
        ):
            _scratch_namespaces.add((spark, namespace))
        url = _quote_literal(self.folder.url)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION {url}")
        # Reverse order registers each edits table before the view that depends on it.
        for name in reversed(self.folder.names("releases")):
            if name in self and not self._is_registered(name):
                self._register(name, self.release(name))

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder."""
        location = new_scratch_path(spark, purpose)
        return cls(spark, location, location.rpartition("/")[2])

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement, resolving unqualified table and view names in this namespace."""
        catalog = self.spark.catalog
        original_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(f"`{self.namespace}`")
        try:
            return self.spark.sql(statement)
        finally:
            catalog.setCurrentDatabase(original_database)

    def __contains__(self, name: str) -> bool:
        return self._journal(name).latest is not None

    def __getitem__(self, name: str) -> DataFrame:
        """Read the latest release, even if another job published it after this one started."""
        if name in self._attached:
            return self._attached[name]
        self._journal(name).catch_up()
        release = self.release(name)
        base_df = self.read(release)
        edits_table = release.properties.get(EDITS_PROPERTY)
        if not edits_table:
            return base_df
        statement = apply_edits_sql("{base}", "{edits}", base_df.columns)
        return self.spark.sql(statement, base=base_df, edits=self[edits_table])

    def notes(self, name: str) -> dict:
        """Return the mutable cache of statistics for a table's release, such as hot keys."""
        stored_notes = self.properties(name).get("notes", {})
        return self._notes.setdefault(
            self._journal(name).latest_url, dict(stored_notes)
        )

    def store_notes(self, name: str) -> None:
        """Persist a table's `notes` with its release so that later sessions can reuse them."""
        if self.notes(name) != self.properties(name).get("notes", {}):
            self.publish(name, self.release(name), notes=self.notes(name))

    def release(self, name: str) -> Release:
        """Return the table's published release."""
        if name not in self:
            raise NotPublishedError(
                f"The table {name} is missing from {self.namespace}."
            )
        return Release(**self._journal(name).latest)

    def properties(self, name: str) -> dict:
        """Return the table's release properties, or an empty dict if it was never published."""
        return self.release(name).properties if name in self else {}

    def read(
        self, release: Release, partitions: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a published or unpublished release, optionally limited to `partitions`."""
        selected = release.folders.keys() & (
            release.folders if partitions is None else partitions
        )
        paths = sorted(
            f"{self.folder.url}/{release.folders[value]}" for value in selected
        )
        reader = self.spark.read.schema(release.ddl)
        if release.partition_column and paths:
            table_folder = paths[0].rsplit("/", 2)[0]
            return (
                reader.option("basePath", table_folder).parquet(*paths).drop("write_id")
            )
        return reader.parquet(*paths)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: str | None = None,
        rebalance: bool = True,
    ) -> Release:
        """Write `rows` to a new folder. They become visible once the result is passed to `publish`.

        Rebalancing writes a small partition as one file and splits a large one across tasks.
        """
        folder = f"tables/{name}/write_id=w{uuid.uuid4().hex}"
        url = f"{self.folder.url}/{folder}"
        self._written[name].add(folder)
        if partition_by:
            output_df = rows.hint("rebalance", partition_by) if rebalance else rows
            output_df.write.partitionBy(partition_by).parquet(url)
            entries = self.folder.names(folder)
            folders = {
                unquote(entry.partition("=")[2]): f"{folder}/{entry}"
                for entry in entries
            }
        else:
            rows.write.parquet(url)
            folders = {_WHOLE_TABLE: folder}
        self._written[name].update(folders.values())
        return Release(rows.schema.toNullable().toDDL(), folders, partition_by)

    def publish(self, name: str, release: Release, **properties) -> None:
        """Commit `release` as the table's current snapshot, atomically with `properties`."""
        previous = self.release(name) if name in self else None
        release = replace(release, properties={**release.properties, **properties})
        self._journal(name).append(asdict(release))
        self._attached.pop(name, None)
        self._register(name, release, previous)

    def declare(self, name: str, ddl: str, partition_by: str | None = None) -> None:
        """Publish an empty table if none exists. Any partition column must come last in `ddl`."""
        if name not in self:
            self.publish(name, Release(ddl, {}, partition_by))

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None, **properties
    ) -> DataFrame:
        """Overwrite the table with `rows` and return the published table."""
        self.publish(name, self.write(name, rows, partition_by), **properties)
        return self[name]

    def replace_partitions(
        self, name: str, rows: DataFrame, partitions: Iterable[str], **properties
    ) -> None:
        """Overwrite `partitions` with `rows`, dropping any that receive no rows.

        Other partitions are not rewritten, so columns added by `rows` read as null in them.
        """
        current = self.release(name)
        replaced = set(partitions)
        retained = {
            value: path
            for value, path in current.folders.items()
            if value not in replaced
        }
        staged = self.write(
            name, rows, current.partition_column, rebalance=len(replaced) > 1
        )
        release = replace(
            staged, folders=retained | staged.folders, properties=current.properties
        )
        self.publish(name, release, **properties)

    def append(
        self,
        name: str,
        rows: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        **properties,
    ) -> None:
        """Append `rows` as a new partition, numbered by the table's `appends` counter.

        Every 8th append is merged with the previous 7, every 64th with the previous 63, and so on,
        applying `compact` to the merged rows. The folder count and write amplification therefore
        grow only logarithmically with the number of appends.
        """
        current, span = self.release(name), 1
        append_id = current.properties.get("appends", 0) + 1
        column = current.partition_column
        while append_id % (span * MERGE_FAN_IN) == 0:
            span *= MERGE_FAN_IN
        to_merge = [
            value
            for value in current.folders
            if append_id - span < int(value) <= append_id
        ]
        if to_merge:
            existing_df = self.read(current, to_merge).drop(column)
            rows = compact(existing_df.unionByName(rows, allowMissingColumns=True))
        partition_df = rows.selectExpr("*", f"{append_id}L AS {column}")
        replaced = [*to_merge, str(append_id)]
        self.replace_partitions(
            name, partition_df, replaced, appends=append_id, **properties
        )

    def attach(self, spec: TableSpec, path: str) -> None:
        """Register external Parquet files as a table in the namespace for this session."""
        self._create_table(spec.name, spec.ddl, Folder(self.spark, path).url)
        self._attached[spec.name] = self.spark.table(self.qualified(spec.name))

    def superseded(self) -> list[str]:
        """List folders from earlier or incomplete writes that no table references.

        A retention policy may delete them while no job is reading or writing the warehouse.
        """

        def list_dirs(folders: Iterable[str]) -> list[str]:
            return [
                f"{folder}/{name}"
                for folder in folders
                for name in self.folder.names(folder)
            ]

        used = self._folders_in_use(self.folder.names("releases"))
        write_dirs = list_dirs(list_dirs(["tables"]))
        partitions = [
            p
            for p in list_dirs(used.intersection(write_dirs))
            if "=" in p.split("/")[-1]
        ]
        return sorted(
            f"{self.folder.url}/{p}" for p in write_dirs + partitions if p not in used
        )

    def remove_own_superseded(self, name: str) -> None:
        """Delete the unreferenced folders that this instance wrote for a table."""
        self._remove_unused(name, self._written[name])

    @contextmanager
    def discarding_on_failure(self, name: str) -> Iterator[None]:
        """Delete the block's unpublished writes to a table if it fails or is interrupted."""
        existing_folders = set(self._written[name])
        try:
            yield
        except BaseException:
            self._remove_unused(name, self._written[name] - existing_folders)
            raise

    def _remove_unused(self, name: str, owned_folders: set[str]) -> None:
        self._journal(name).catch_up()
        for folder in owned_folders - self._folders_in_use(list(self._journals)):
            self.folder.remove(folder)
            self._written[name].remove(folder)

    def _folders_in_use(self, names: Iterable[str]) -> set[str]:
        releases = [self.release(name) for name in names if name in self]
        companions = (
            release.properties.get(COMPANION_PROPERTY) for release in releases
        )
        releases += [Release(**companion) for companion in companions if companion]
        used = {folder for release in releases for folder in release.folders.values()}
        return used | {folder.rpartition("/")[0] for folder in used}

    def _journal(self, name: str) -> Journal:
        if name not in self._journals:
            self._journals[name] = Journal(self.folder, f"releases/{name}")
        return self._journals[name]

    def _create_table(
        self, name: str, ddl: str, url: str, partition_by: str | None = None
    ) -> None:
        table = self.qualified(name)
        partitioning = f"PARTITIONED BY ({partition_by})" if partition_by else ""
        self._drop(name)
        self.spark.sql(
            f"CREATE TABLE {table} ({ddl}) USING parquet {partitioning} LOCATION {_quote_literal(url)}"
        )

    def _drop(self, name: str) -> None:
        """Drop a table, or the view that applies its edits, from the catalog."""
        table = self.qualified(name)
        if not self.spark.catalog.tableExists(table):
            return
        table_type = self.spark.catalog.getTable(table).tableType
        # Dropping an external table preserves its files; dropping a managed one would delete them.
        if table_type == "EXTERNAL":
            self.spark.sql(f"DROP TABLE {table}")
        elif table_type == "VIEW" and self._registered_entry(name).startswith(
            self.folder.url
        ):
            self.spark.sql(f"DROP VIEW {table}")
            self._drop(f"{name}_base")
        else:
            raise TableNameConflictError(
                f"{table} is someone else's; use another namespace."
            )

    def _registered_entry(self, name: str) -> str:
        property_df = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(name)} ('release')"
        )
        return property_df.first().value

    def _is_registered(self, name: str) -> bool:
        """Return whether the table is registered in the catalog at its latest release."""
        exists = self.spark.catalog.tableExists(self.qualified(name))
        return exists and self._registered_entry(name) == self._journal(name).latest_url

    def _register(
        self, name: str, release: Release, previous: Release | None = None
    ) -> None:
        """Register `release` as a table, or as a view over `<name>_base` and its edits, if any."""
        table = self.qualified(name)
        edits = release.properties.get(EDITS_PROPERTY)
        props_sql = f"TBLPROPERTIES ('release' = {_quote_literal(self._journal(name).latest_url)})"
        if edits:
            base = self.qualified(f"{name}_base")
            self._drop(name)
            self._point(f"{name}_base", release, None)
            statement = apply_edits_sql(
                base, self.qualified(edits), self.spark.table(base).columns
            )
            self.spark.sql(f"CREATE VIEW {table} {props_sql} AS {statement}")
        else:
            was_table = previous and EDITS_PROPERTY not in previous.properties
            self._point(name, release, previous if was_table else None)
            self.spark.sql(f"ALTER TABLE {table} SET {props_sql}")

    def _point(self, name: str, release: Release, previous: Release | None) -> None:
        """Point the catalog's external table at the folders of `release`."""
        table = self.qualified(name)
        column = release.partition_column
        location = f"{self.folder.url}/{release.folders.get(_WHOLE_TABLE, f'tables/{name}/_empty')}"
        if previous is None or (previous.ddl, previous.partition_column) != (
            release.ddl,
            column,
        ):
            self._create_table(name, release.ddl, location, column)
            previous = replace(release, folders={})
        elif not column:
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {_quote_literal(location)}"
            )
        if column:
            self._switch_partitions(table, column, previous.folders, release.folders)

    def _switch_partitions(self, table: str, column: str, old: dict, new: dict) -> None:
        def format_partition(value: str) -> str:
            return f"PARTITION ({column} = {_quote_literal(value)})"

        dropped = [format_partition(value) for value, _ in old.items() - new.items()]
        added = [
            f"{format_partition(value)} LOCATION {_quote_literal(f'{self.folder.url}/{folder}')}"
            for value, folder in new.items() - old.items()
        ]
        if dropped:
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(dropped)}")
        if added:
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(added)}")
