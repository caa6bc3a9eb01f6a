"""Source tables of the customer, loyalty, grooming and till systems.

Each source is one Parquet dataset named after the table under a source
folder. ``SOURCE_SCHEMAS`` is the declared schema of every source; the
schema check compares it with what the files hold before any feed runs.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from feedwright.session import join_path

# Declared source schemas, column order as delivered.
SOURCE_SCHEMAS: dict[str, str] = {
    "shoppers": (
        "customer_id bigint, person_id bigint, loyalty_nbr bigint, enrollment_country string, "
        "profile_complete boolean, registration_channel string, member_descriptor string, "
        "updated_at timestamp"
    ),
    "pets": (
        "pet_id bigint, active boolean, pet_name string, birth_date timestamp, species string, "
        "species_first_party boolean, breed string, breed_aggressive boolean, mixed_breed boolean, "
        "gender string, color string, markings string, weight decimal(8,2), child boolean, "
        "spayed_neutered boolean, adopted boolean, service_restrictions string, "
        "medical_conditions string, do_not_book boolean, do_not_book_reason string, "
        "updated_at timestamp"
    ),
    "pet_owners": "customer_id bigint, pet_id bigint, active boolean, updated_at timestamp",
    "loyalty_accounts": (
        "account_id bigint, member_id bigint, id_type string, enrolled_at timestamp, "
        "enrollment_location string, updated_at timestamp"
    ),
    "member_tiers": (
        "member_id bigint, ranking_set string, tier_level string, level_joined_at timestamp, "
        "expires_at timestamp"
    ),
    "appointments": (
        "appointment_id bigint, person_id bigint, work_order_id bigint, appointment_number string, "
        "status string, channel string, due_at timestamp, scheduled_start timestamp, "
        "created_at timestamp, modified_at timestamp, updated_at timestamp"
    ),
    "work_orders": (
        "work_order_id bigint, order_id bigint, pet_id bigint, work_order_number string, "
        "redemption_id string, cancellation_reason string, staff_first_name string, "
        "staff_last_name string, requested_staff string"
    ),
    "service_orders": (
        "order_id bigint, order_number string, store_nbr int, void_reason string, "
        "voided_at timestamp, invoice_number string, invoice_created_at timestamp"
    ),
    "order_lines": (
        "line_id bigint, work_order_id bigint, product_id bigint, created_at timestamp, "
        "quantity int, unit_price decimal(18,2), total_price decimal(18,2), hard_deleted boolean"
    ),
    "products": "product_id bigint, sku bigint, sku_desc string, class_id int",
    "stores": "location_id bigint, site_nbr int, site_name string, state string",
    "till_lines": (
        "transaction_id bigint, business_day date, customer_id bigint, product_id bigint, "
        "location_id bigint, redemption_id string, sales_amt decimal(18,2), sales_qty int, "
        "return_amt decimal(18,2), return_qty int, discount_amt decimal(18,2), discount_qty int, "
        "discount_return_amt decimal(18,2), discount_return_qty int, "
        "clearance_amt decimal(18,2), clearance_qty int, clearance_return_amt decimal(18,2), "
        "clearance_return_qty int, coupon_amt decimal(18,2), coupon_qty int, "
        "net_sales_amt decimal(18,2), net_margin_amt decimal(18,2), exchange_rate decimal(9,6), "
        "loaded_at timestamp, updated_at timestamp"
    ),
}


def declared_schema(name: str) -> T.StructType:
    """The declared schema of source table ``name``."""
    return T.StructType.fromDDL(SOURCE_SCHEMAS[name])


class Sources:
    """Lazily opened source tables under one folder, one Parquet dataset per table.

    A table's dataset is ``<folder>/<table><suffix>`` (a file or a folder of
    files, partitioned or not). ``Sources(spark, folder).table('till_lines')``
    is a plain Parquet scan, so
    filters and column choices of the caller reach the files (pushed filters,
    pruned read schema). Each table is opened once per ``Sources``.
    """

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.suffix = suffix
        self._open: dict[str, DataFrame] = {}
        self._verified: set[str] = set()

    def path(self, name: str) -> str:
        return join_path(self.folder, f"{name}{self.suffix}")

    def table(self, name: str) -> DataFrame:
        if name not in self._open:
            self._open[name] = self.spark.read.parquet(self.path(name))
        return self._open[name]

    def found_types(self, name: str) -> dict[str, str]:
        """Each column's type over all files of a table; where files disagree, every type that they have.

        Spark merges the footers of all files in one job. Only if they can't be merged is each file opened.
        """
        try:
            schemas = [self.spark.read.option("mergeSchema", True).parquet(self.path(name)).schema]
        except (PySparkException, Py4JJavaError):
            schemas = [self.spark.read.parquet(f).schema for f in self.table(name).inputFiles()]
        found: dict[str, set[str]] = {}
        for field in (f for schema in schemas for f in schema.fields):
            found.setdefault(field.name, set()).add(_type_name(field.dataType))
        return {column: " or ".join(sorted(types)) for column, types in found.items()}

    def register_views(self, names: list[str] | None = None) -> None:
        """Registers the source tables as temporary views, for ``spark.sql`` over them."""
        for name in names or list(SOURCE_SCHEMAS):
            self.table(name).createOrReplaceTempView(name)

    def verified(self, *names: str) -> "Sources":
        """Checks the named tables against their declared schemas once; raises ``SchemaMismatch``."""
        todo = [n for n in names if n not in self._verified]
        if todo:
            require_declared_schemas(self.spark, self, todo)
            self._verified.update(todo)
        return self

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)


class CatalogSources(Sources):
    """The source tables by their catalog names, ``<database>.<table>``; temporary views where no database is given."""

    def __init__(self, spark: SparkSession, database: str = ""):
        super().__init__(spark, "")
        self.database = database

    def table(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}" if self.database else name)

    def found_types(self, name: str) -> dict[str, str]:
        return {f.name: _type_name(f.dataType) for f in self.table(name).schema.fields}


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_rows(sources: Sources, names: list[str] | None = None) -> list[tuple]:
    """(table_name, column_name, declared_type, found_type, ok) for every declared or found column.

    Only file metadata is read, of every file. A column that only some files lack counts as found.
    """
    rows = []
    for name in names or list(SOURCE_SCHEMAS):
        declared = {f.name: _type_name(f.dataType) for f in declared_schema(name).fields}
        found = sources.found_types(name)
        for col in list(declared) + [c for c in found if c not in declared]:
            d, f = declared.get(col), found.get(col)
            rows.append((name, col, d, f, d is not None and d == f))
    return rows


def schema_report(spark: SparkSession, sources: Sources, names: list[str] | None = None) -> DataFrame:
    """One row per (table_name, column_name) declared or found in a source file.

    declared_type is NULL for an undeclared column, found_type NULL for a
    missing one; ok is true exactly when both are equal and non-NULL.
    """
    schema = "table_name string, column_name string, declared_type string, found_type string, ok boolean"
    return spark.createDataFrame(schema_rows(sources, names), schema)


class SchemaMismatch(RuntimeError):
    """A source file does not hold its declared schema; feeds reading it must not run."""


def require_declared_schemas(spark: SparkSession, sources: Sources, names: list[str]) -> None:
    """Stops a feed whose sources do not match their declared schema."""
    bad = [r for r in schema_rows(sources, names) if not r[4]]
    if bad:
        detail = ", ".join(f"{r[0]}.{r[1]} ({r[2]} declared, {r[3]} found)" for r in bad)
        raise SchemaMismatch(f"source columns differ from their declared types: {detail}")
