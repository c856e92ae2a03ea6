"""Register stored tables and views in the Spark catalog so that SQL and reporting tools can query them.

All tables are external, so altering or dropping a catalog entry never affects the data. Tables registered by others
are never modified, and a namespace is owned by the first persistent warehouse that uses it.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Mapping
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from bookwarden.session import run_concurrently
from bookwarden.sources.files import Location

PART_COLUMN = "part_no"
PREFIX_SETTING = "spark.bookwarden.catalogPrefix"

_OWNERSHIP_COMMENT = "Registered by bookwarden"
_OWNER_PROPERTY = "bookwarden_root"
_TEMP_PREFIX = "trial_"


class NameTaken(ValueError):
    """A catalog name belongs to somebody else or to another warehouse."""


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def release_namespace(spark: SparkSession, namespace: str) -> None:
    """Clear a namespace's owner so that the next warehouse to use it can claim it, e.g. after a warehouse moves."""
    spark.sql(f"ALTER NAMESPACE {namespace} SET PROPERTIES ({_OWNER_PROPERTY} = '')")


class Catalog:
    """Registers ``namespace.table`` names. A namespace ``prefix`` lets multiple warehouses share a metastore.

    A temporary warehouse (``is_trial``) never owns a namespace. It uses ``trial_<namespace>`` if the metastore is
    persistent or the namespace already has an owner.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str | None = None,
        is_trial: bool = False,
    ) -> None:
        self._spark = spark
        self._root = root
        self._prefix = spark.conf.get(PREFIX_SETTING, "") if prefix is None else prefix
        self._is_trial = is_trial
        self._namespaces: dict[str, str] = {}
        self._partitioned_in_full: set[str] = set()

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view. Claims its namespace, which may raise NameTaken."""
        namespace, table = name.split(".")
        if namespace not in self._namespaces:
            self._namespaces[namespace] = self._claim(namespace)
        return f"{self._namespaces[namespace]}.{table}"

    def define_view(self, name: str, query: str) -> None:
        self._spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def define_views(self, queries: Mapping[str, str]) -> None:
        """Create mutually independent views concurrently, since resolving a view may block on file I/O."""
        # Claim the namespaces before starting the threads to avoid a race condition.
        for name in queries:
            self.qualified(name)
        run_concurrently(
            self._spark, lambda name: self.define_view(name, queries[name]), queries
        )

    def point_table(self, name: str, schema: StructType, path: str) -> None:
        """Set the table's location to ``path``, creating it if needed. Dependent views pick up the change."""
        if not self._create(name, schema, path):
            self._spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {_quote_sql_string(path)}"
            )

    def point_part(
        self,
        name: str,
        schema: StructType,
        part_paths: Mapping[int, str],
        changed_part: int,
    ) -> None:
        """Register ``part_paths`` as partitions of table ``name`` and update the location of ``changed_part``.

        The first call adds all partitions, since an earlier job may have stopped between writing and registering one.
        """
        table = self.qualified(name)
        table_root = f"{self._root}/{name.replace('.', '/')}"
        is_new = self._create(name, schema, table_root, partitioned=True)
        parts_to_add = (
            part_paths
            if is_new or name not in self._partitioned_in_full
            else [changed_part]
        )
        clauses = [
            f"PARTITION ({PART_COLUMN} = {part}) LOCATION {_quote_sql_string(part_paths[part])}"
            for part in parts_to_add
        ]
        self._spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(clauses)}")
        self._partitioned_in_full.add(name)
        if not is_new:
            location = _quote_sql_string(part_paths[changed_part])
            self._spark.sql(
                f"ALTER TABLE {table} PARTITION ({PART_COLUMN} = {changed_part}) SET LOCATION {location}"
            )

    def _claim(self, namespace: str) -> str:
        full_name = self._prefix + namespace
        owner = self._holder(full_name)
        if self._is_trial:
            if (
                owner
                or self._spark.conf.get("spark.sql.catalogImplementation")
                != "in-memory"
            ):
                full_name = _TEMP_PREFIX + full_name
        elif owner not in (None, self._root):
            raise NameTaken(
                f"The namespace {full_name} belongs to the warehouse {owner}; give this one a prefix."
            )
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {full_name} LOCATION {_quote_sql_string(f'{self._root}/{namespace}')}"
        )
        if not self._is_trial and owner is None:
            Location(self._spark, f"{self._root}/_namespaces/{full_name}").touch()
            self._spark.sql(
                f"ALTER NAMESPACE {full_name} SET PROPERTIES ({_OWNER_PROPERTY} = '{quote(self._root)}')"
            )
        return full_name

    def _holder(self, namespace: str) -> str | None:
        """Return the root of the warehouse that owns a namespace, or None if there is none or it no longer exists."""
        if not self._spark.catalog.databaseExists(namespace):
            return None
        properties = dict(
            self._spark.sql(f"DESCRIBE NAMESPACE EXTENDED {namespace}").collect()
        ).get("Properties")
        owner_match = re.search(rf"\({_OWNER_PROPERTY},([^)]+)\)", properties or "")
        root = owner_match and unquote(owner_match[1])
        return (
            root
            if root
            and Location(self._spark, f"{root}/_namespaces/{namespace}").exists()
            else None
        )

    def _create(
        self, name: str, schema: StructType, path: str, partitioned: bool = False
    ) -> bool:
        """Create the table unless this warehouse already registered it with this schema. Return True if created."""
        table = self.qualified(name)
        columns_ddl = schema.toNullable().toDDL()
        comment = f"{_OWNERSHIP_COMMENT} for {self._root} (layout {zlib.crc32(columns_ddl.encode()):08x})"
        if self._spark.catalog.tableExists(table):
            existing = self._spark.catalog.getTable(table)
            if existing.description == comment:
                return False
            if existing.tableType != "EXTERNAL" or not (
                existing.description or ""
            ).startswith(_OWNERSHIP_COMMENT):
                raise NameTaken(
                    f"{table} exists and belongs to somebody else; rename it or use a prefix."
                )
            self._spark.sql(f"DROP TABLE {table}")
        partition_clause = (
            f"PARTITIONED BY ({PART_COLUMN} BIGINT)" if partitioned else ""
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({columns_ddl}) USING parquet {partition_clause} "
            f"COMMENT {_quote_sql_string(comment)} LOCATION {_quote_sql_string(path)}"
        )
        return True
