"""Warehouse tables: standard Spark tables in the session catalog, stored under one root directory.

The table `silver.commodity_prices` is stored in `<root>/silver/commodity_prices`, and any Spark code can
read it as `<database>.silver_commodity_prices`. Concurrent writes to a table are not supported.

File-based tables are not transactional. To make jobs restartable, changes are first staged in the shared
directory and recorded in a state file. The next job to open the table completes any pending write.
"""

import json
import re
import zlib
from collections.abc import Callable, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, expr, lit, pmod, trunc, xxhash64

from riskframes.functions.dates import to_utc_date
from riskframes.sources import storage
from riskframes.sources.inputs import Columns, to_ddl

DATABASE_CONF_KEY = "spark.riskframes.database"
FORMAT_CONF_KEY = "spark.riskframes.format"
BUCKETS_CONF_KEY = "spark.riskframes.buckets"


@dataclass(frozen=True)
class Table:
    """Definition of a warehouse table, named `layer.table`.

    The table is partitioned by the `partition_by` columns, then by `period` (the `day` column truncated to
    `grain`, month by default), then by a hash `bucket` of the `bucket_by` column. Rows are shuffled into
    that layout on write, unless `clustered` indicates that upstream jobs already cluster them sufficiently.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    day: str | None = None
    grain: str = "month"
    bucket_by: str | None = None
    clustered: bool = False

    @property
    def key_first(self) -> list[str]:
        """The column names, with key columns first."""
        return list(dict.fromkeys([*self.key, *self.columns]))

    @property
    def partitioning(self) -> Columns:
        """The partition columns."""
        derived = ({"period": "date"} if self.day else {}) | (
            {"bucket": "int"} if self.bucket_by else {}
        )
        return {name: self.columns[name] for name in self.partition_by} | derived

    @property
    def stored_columns(self) -> Columns:
        """The full schema in catalog order, with partition columns last."""
        return {
            name: dtype
            for name, dtype in self.columns.items()
            if name not in self.partition_by
        } | self.partitioning


class Warehouse:
    """Reads and writes tables under `root`, which defaults to a new path in the shared directory.

    The other arguments default to the session's `spark.riskframes.*` settings. The `file_format` and
    the number of hash `buckets` are fixed by the first write to the warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        file_format: str | None = None,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = storage.to_absolute_path(
            spark, root or storage.generate_unique_path(spark, "warehouse")
        )
        default_database = re.sub(
            r"\W", "_", self.root.rpartition("/")[2], flags=re.ASCII
        )[:60]
        default_database = f"{default_database}_{zlib.crc32(self.root.encode()):08x}"
        self.database = database or spark.conf.get(DATABASE_CONF_KEY, default_database)
        self._wanted_layout = {
            "format": file_format or spark.conf.get(FORMAT_CONF_KEY, "parquet"),
            "buckets": buckets or int(spark.conf.get(BUCKETS_CONF_KEY, "2")),
        }

    def name(self, table: Table) -> str:
        """Return the table's qualified name in the catalog."""
        return f"{self.database}.{table.name.replace('.', '_')}"

    def path(self, table: Table) -> str:
        """Return the table's data directory."""
        return f"{self.root}/{table.name.replace('.', '/')}"

    def exists(self, table: Table) -> bool:
        """Return whether the table is fully built, first completing any write staged by an interrupted job."""
        state = json.loads(
            storage.read_text(self.spark, self._note_path(table)) or "{}"
        )
        if not state.get("built"):
            return False
        self._register(table)
        if "append" in state:
            self._merge(table, state["append"], state["key"])
        elif "overwrite" in state:
            self._overwrite(
                table, state["overwrite"], state["partitions"], state.get("only")
            )
        return True

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table (empty if missing). If `near` is given, scan only the partitions its rows map to."""
        if not self.exists(table):
            null_columns = ", ".join(
                f"cast(null as {dtype}) as `{name}`"
                for name, dtype in table.columns.items()
            )
            return self.spark.sql(f"SELECT {null_columns} LIMIT 0")
        return self._scan(
            table, None if near is None else self._partitions_of(table, near)
        )

    def read_since(self, table: Table, start_ts: datetime) -> DataFrame:
        """Read rows whose `day` timestamp is at or after `start_ts`, pruning earlier period partitions."""
        if not self.exists(table):
            return self.read(table)
        is_recent = (
            col("period") >= trunc(to_utc_date(lit(start_ts)), table.grain)
        ) & (col(table.day) >= start_ts)
        return (
            self.spark.read.table(self.name(table))
            .filter(is_recent)
            .select(*table.columns)
        )

    def read_latest(self, table: Table) -> DataFrame:
        """Read the latest date of a table partitioned by `calculation_date`."""
        return self.read(table).filter(
            col("calculation_date") == max(self.dates(table), default=None)
        )

    def read_or_build(self, table: Table, build: Callable[[], DataFrame]) -> DataFrame:
        """Read the table, building and saving it first if it does not exist."""
        return self._scan(table) if self.exists(table) else self.replace(table, build())

    def partitions(self, table: Table, **values: object) -> list[dict[str, str]]:
        """List the table's partitions from the catalog, optionally filtered by partition `values`."""
        partition_rows = (
            self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
            if self.exists(table)
            else []
        )
        partitions = (
            dict(part.split("=") for part in path.split("/"))
            for (path,) in partition_rows
        )
        return [
            spec
            for spec in partitions
            if all(spec[name] == str(value) for name, value in values.items())
        ]

    def dates(self, table: Table, **values: object) -> list[date]:
        """Return the sorted calculation dates of the table's partitions, optionally filtered by `values`."""
        return sorted(
            {
                date.fromisoformat(spec["calculation_date"])
                for spec in self.partitions(table, **values)
            }
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Create or overwrite a table and read it back. It is treated as missing until the write completes."""
        self.invalidate(table)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_literal(self.root)}"
        )
        writer = (
            self._arranged(table, df)
            .write.format(self._layout["format"])
            .option("path", self.path(table))
        )
        if self._layout["format"] == "parquet":
            writer = writer.option("compression", storage.COMPRESSION)
        writer.saveAsTable(
            self.name(table), mode="overwrite", partitionBy=list(table.partitioning)
        )
        self._note(table, built=True)
        return self._scan(table)

    def invalidate(self, table: Table) -> None:
        """Mark a table as missing, so that the next job that needs it rebuilds it."""
        if not storage.exists(
            self.spark, self._note_path(table)
        ) and storage.list_names(self.spark, self.path(table)):
            raise FileExistsError(
                f"{self.path(table)} holds files that this warehouse did not write."
            )
        self._note(table, built=False)

    def replace_partition(
        self, table: Table, df: DataFrame, **values: object
    ) -> DataFrame:
        """Overwrite the data for the given `partition_by` values with `df`, even if empty, and read it back."""
        df = df.withColumns({name: lit(value) for name, value in values.items()})
        if not self.exists(table):
            return self.replace(table, df)
        self._replace_partitions(
            table,
            df,
            [list(spec.values()) for spec in self.partitions(table, **values)],
        )
        return self._scan(table).filter(
            " AND ".join(
                f"{name} = {_quote_sql_literal(value)}"
                for name, value in values.items()
            )
        )

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite every partition that `df` has rows for (dynamic partition overwrite)."""
        if self.exists(table):
            self._replace_partitions(table, df, [])
        else:
            self.replace(table, df)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Use `upsert` if retries must be idempotent."""
        if self.exists(table):
            self._insert(table, self._arranged(table, df))
        else:
            self.replace(table, df)

    def upsert(
        self, table: Table, df: DataFrame, key: Sequence[str] | None = None
    ) -> None:
        """Insert rows, replacing all existing rows with the same `key` (default: the table's key) and partition.

        Only partitions with matching keys are rewritten; the others are appended to.
        """
        if not self.exists(table):
            self.replace(table, df)
            return
        with storage.staged(self._arranged(table, df)) as staging_dir:
            self._merge(table, staging_dir, list(key or table.key))

    def revise(
        self,
        table: Table,
        df: DataFrame,
        kept: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Like `replace_partitions`, but overwrite only partitions with at least one row flagged as `changed`.

        `kept` selects the existing rows of those partitions to retain alongside `df`.
        """
        if not self.exists(table):
            self.replace(table, df)
            return
        flagged_table = replace(table, columns={**table.columns, "changed": "boolean"})
        with storage.staged(self._arranged(flagged_table, df)) as staging_dir:
            changes = (
                self.spark.read.schema(to_ddl(flagged_table.stored_columns))
                .parquet(staging_dir)
                .filter("changed")
            )
            if affected_partitions := self._partitions_of(table, changes):
                if kept:
                    retained_df = self._arranged(
                        flagged_table, kept(self._scan(table, affected_partitions))
                    )
                    retained_df.write.parquet(
                        staging_dir, mode="append", compression=storage.COMPRESSION
                    )
                self._note(
                    table,
                    built=True,
                    overwrite=staging_dir,
                    partitions=[],
                    only=affected_partitions,
                )
                self._overwrite(table, staging_dir, [], affected_partitions)

    def delete(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match the given keys."""
        if self.exists(table) and (partitions := self._partitions_of(table, keys)):
            retained_df = self._scan(table, partitions).join(
                keys, list(table.key), "left_anti"
            )
            self._replace_partitions(table, retained_df, partitions)

    def _merge(self, table: Table, staging_dir: str, key: list[str]) -> None:
        changes = self.spark.read.schema(to_ddl(table.stored_columns)).parquet(
            staging_dir
        )
        if not (affected_partitions := self._partitions_of(table, changes)):
            return
        # A whole batch or load may share one join key, which would skew a shuffle join onto one task. Materializing
        # the distinct keys gives the planner accurate size statistics, so it broadcasts them.
        is_unique_key = key == list(table.key)
        with (
            nullcontext(changes)
            if is_unique_key
            else storage.materialized(changes.select(key).distinct())
        ) as keys:
            matched_partitions = self._partitions_of(
                table,
                self._scan(table, affected_partitions).join(keys, key, "left_semi"),
            )
            self._note(table, built=True, append=staging_dir, key=key)
            if len(matched_partitions) < len(affected_partitions):
                self._insert(
                    table,
                    changes.filter(~_build_partition_filter(table, matched_partitions)),
                )
            if matched_partitions:
                retained_df = self._scan(table, matched_partitions).join(
                    keys, key, "left_anti"
                )
                merged_df = (
                    changes.filter(_build_partition_filter(table, matched_partitions))
                    .select(retained_df.columns)
                    .union(retained_df)
                )
                self._replace_partitions(table, merged_df, [])
        self._note(table, built=True)

    def _replace_partitions(
        self, table: Table, df: DataFrame, partitions: list[list[str]]
    ) -> None:
        with storage.staged(self._arranged(table, df)) as staging_dir:
            self._note(table, built=True, overwrite=staging_dir, partitions=partitions)
            self._overwrite(table, staging_dir, partitions)

    def _overwrite(
        self,
        table: Table,
        staging_dir: str,
        partitions: list[list[str]],
        only_partitions: list[list[str]] | None = None,
    ) -> None:
        """Publish staged rows by dynamic partition overwrite, optionally restricted to `only_partitions`.

        Any listed `partitions` that receive no rows are truncated.
        """
        # The overwrite mode is a session setting, so use a new session to leave the caller's config unchanged.
        session = self.spark.newSession()
        name = self.name(table)
        df = session.read.schema(to_ddl(table.stored_columns)).parquet(staging_dir)
        df = (
            df
            if only_partitions is None
            else df.filter(_build_partition_filter(table, only_partitions))
        )
        for conf_key in (
            "spark.sql.files.maxPartitionBytes",
            "spark.sql.files.openCostInBytes",
        ):
            session.conf.set(conf_key, self.spark.conf.get(conf_key))
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        df.write.insertInto(name, overwrite=True)
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        written_partitions = (
            self._partitions_of(table, df)
            if partitions and table.partitioning
            else partitions
        )
        for partition in (
            partition for partition in partitions if partition not in written_partitions
        ):
            spec = ", ".join(
                f"{column} = {_quote_sql_literal(value)}"
                for column, value in zip(table.partitioning, partition)
            )
            empty_df = df.drop(*table.partitioning).limit(0)
            session.sql(
                f"INSERT OVERWRITE {name} PARTITION ({spec}) SELECT * FROM {{nothing}}",
                nothing=empty_df,
            )
        self.spark.catalog.refreshTable(name)
        self._note(table, built=True)

    def _insert(self, table: Table, df: DataFrame) -> None:
        df.write.insertInto(self.name(table))
        self.spark.catalog.refreshTable(self.name(table))

    def _register(self, table: Table) -> None:
        """Register a table written by another application, unless it is already in the catalog."""
        if self.spark.catalog.tableExists(self.name(table)):
            return
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partitioning)})"
            if table.partitioning
            else ""
        )
        options = (
            f"OPTIONS (compression '{storage.COMPRESSION}')"
            if self._layout["format"] == "parquet"
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_literal(self.root)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({to_ddl(table.stored_columns)}) "
            f"USING {self._layout['format']} {options} {partition_clause} LOCATION {_quote_sql_literal(self.path(table))}"
        )
        if table.partitioning:
            self.spark.catalog.recoverPartitions(self.name(table))

    def _scan(
        self, table: Table, partitions: list[list[str]] | None = None
    ) -> DataFrame:
        df = self.spark.read.table(self.name(table))
        return (
            df
            if partitions is None
            else df.filter(_build_partition_filter(table, partitions))
        ).select(*table.columns)

    def _with_partitioning(self, table: Table, df: DataFrame) -> DataFrame:
        if table.day:
            date_col = (
                to_utc_date(table.day)
                if table.columns[table.day] == "timestamp"
                else col(table.day)
            )
            df = df.withColumn(
                "period", trunc(coalesce(date_col, lit(date(1970, 1, 1))), table.grain)
            )
        if table.bucket_by:
            df = df.withColumn(
                "bucket", pmod(xxhash64(table.bucket_by), lit(self._layout["buckets"]))
            )
        return df

    def _partitions_of(self, table: Table, df: DataFrame) -> list[list[str]]:
        values = array(*(col(name).cast("string") for name in table.partitioning)).cast(
            "array<string>"
        )
        return [
            partition
            for (partition,) in self._with_partitioning(table, df)
            .select(values)
            .distinct()
            .collect()
        ]

    def _arranged(self, table: Table, df: DataFrame) -> DataFrame:
        """Conform `df` to the table's schema and partition layout, filling missing columns with nulls."""
        df = self._with_partitioning(table, df)
        quoted_names = {name: f"`{name}`" for name in df.columns}
        columns = table.stored_columns.items()
        df = df.selectExpr(
            *(
                f"cast({quoted_names.get(name, 'null')} as {dtype}) as `{name}`"
                for name, dtype in columns
            )
        )
        if table.clustered:
            return df
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        return (
            df.hint("rebalance", *table.partitioning)
            if table.day or table.bucket_by
            else df
        )

    @cached_property
    def _layout(self) -> Mapping:
        layout_path = f"{self.root}/_notes/layout.json"
        if layout_json := storage.read_text(self.spark, layout_path):
            return json.loads(layout_json)
        storage.write_text(self.spark, layout_path, json.dumps(self._wanted_layout))
        return self._wanted_layout

    def _note_path(self, table: Table) -> str:
        return f"{self.root}/_notes/{table.name}.json"

    def _note(self, table: Table, **state: object) -> None:
        storage.write_text(self.spark, self._note_path(table), json.dumps(state))


def _build_partition_filter(table: Table, partitions: list[list[str]]) -> Column:
    """Build a predicate on partition columns only, so that Spark can prune all other partitions."""
    in_list = ", ".join(
        _quote_sql_literal("/".join(partition)) for partition in partitions
    )
    return expr(
        f"concat_ws({', '.join([_quote_sql_literal('/'), *table.partitioning])}) IN ({in_list})"
        if in_list
        else "false"
    )


def _quote_sql_literal(value: object) -> str:
    return "'{}'".format(str(value).replace("\\", "\\\\").replace("'", "\\'"))
