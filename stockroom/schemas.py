"""Contracts of the warehouse tables: columns, nullability, identity keys and layout.

Business keys are STRING ``*_id`` columns; surrogate keys are BIGINT ``*_key``
columns. Parquet does not enforce NOT NULL, so jobs check required columns
themselves before writing (see ``stockroom.operators.quality.require``).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    ddl: str  # column list in Spark DDL, NOT NULL marking required columns
    partition_by: tuple[str, ...] = ()
    identity: str | None = None  # surrogate key column generated by the warehouse
    key: tuple[str, ...] = field(default=())

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def columns(self) -> list[str]:
        return [part.strip().split()[0] for part in self.ddl.split(",")]

    @property
    def required(self) -> list[str]:
        return [part.strip().split()[0] for part in self.ddl.split(",") if "NOT NULL" in part]

    @property
    def schema_ddl(self) -> str:
        """The column list without constraints, for typed empty frames and casts."""
        return ", ".join(" ".join(part.strip().split()[:2]) for part in self.ddl.split(","))


TABLES: dict[str, TableSpec] = {}


def _add(spec: TableSpec) -> TableSpec:
    TABLES[spec.qualified] = spec
    return spec


_LINEAGE = "_ingest_ts timestamp, _source_file string, _corrupt_record string"

SALES_RAW = _add(TableSpec("bronze", "sales_raw",
    "sale_id string, customer_id string, product_id string, billing_id string, sale_date string, "
    "quantity int, unit_price double, tax_rate double, store_id string, channel string, " + _LINEAGE))
CUSTOMERS_RAW = _add(TableSpec("bronze", "customers_raw",
    "customer_id string, name string, email string, phone string, address string, country string, "
    "registration_date string, is_active boolean, updated_at timestamp, " + _LINEAGE))
PRODUCTS_RAW = _add(TableSpec("bronze", "products_raw",
    "product_id string, title string, category string, isbn string, brand string, description string, "
    + _LINEAGE))
PRICING_RAW = _add(TableSpec("bronze", "pricing_raw",
    "product_id string, currency string, list_price double, discount double, tax_rate double, "
    "effective_date string, " + _LINEAGE))
BILLING_RAW = _add(TableSpec("bronze", "billing_raw",
    "billing_id string, invoice_id string, payment_method string, terms string, status string, "
    "amount double, " + _LINEAGE))

SILVER_SALES = _add(TableSpec("silver", "sales",
    "sale_id string NOT NULL, customer_id string NOT NULL, product_id string NOT NULL, billing_id string, "
    "sale_date date NOT NULL, quantity int NOT NULL, unit_price double NOT NULL, tax_rate double NOT NULL, "
    "store_id string NOT NULL, channel string NOT NULL, net_amount double NOT NULL, "
    "tax_amount double NOT NULL, gross_amount double NOT NULL, _ingest_ts timestamp, _source_file string",
    partition_by=("sale_date",), key=("sale_id",)))
SILVER_SALES_REJECTS = _add(TableSpec("silver", "sales_rejects",
    "sale_id string, reason string NOT NULL, raw_sale_date string, _ingest_ts timestamp, _source_file string"))
SILVER_CUSTOMERS = _add(TableSpec("silver", "customers",
    "customer_id string NOT NULL, name string NOT NULL, email string NOT NULL, phone string, address string, "
    "country string NOT NULL, registration_date date, is_active boolean NOT NULL, effective_from timestamp, "
    "_ingest_ts timestamp, _source_file string", key=("customer_id", "effective_from")))
SILVER_PRODUCTS = _add(TableSpec("silver", "products",
    "product_id string NOT NULL, title string NOT NULL, category string NOT NULL, isbn string, brand string, "
    "description string, effective_from timestamp, _ingest_ts timestamp, _source_file string",
    key=("product_id", "effective_from")))
SILVER_PRICING = _add(TableSpec("silver", "pricing",
    "product_id string NOT NULL, currency string NOT NULL, list_price double NOT NULL, discount double NOT NULL, "
    "tax_rate double NOT NULL, price_effective_date date NOT NULL, effective_from timestamp, "
    "_ingest_ts timestamp, _source_file string",
    partition_by=("price_effective_date",), key=("product_id", "price_effective_date")))
SILVER_BILLING = _add(TableSpec("silver", "billing",
    "billing_id string NOT NULL, invoice_id string NOT NULL, payment_method string NOT NULL, terms string, "
    "status string NOT NULL, amount double NOT NULL, _ingest_ts timestamp, _source_file string",
    key=("billing_id",)))
DQ_RESULTS = _add(TableSpec("silver", "dq_results",
    "batch_id string NOT NULL, table_name string NOT NULL, rule_name string NOT NULL, rule_type string NOT NULL, "
    "passed_count bigint NOT NULL, failed_count bigint NOT NULL, total_count bigint NOT NULL, "
    "failure_rate double NOT NULL, execution_ts timestamp NOT NULL, details string"))

DIM_DATE = _add(TableSpec("gold", "dim_date",
    "date_key int NOT NULL, date date NOT NULL, year int NOT NULL, quarter int NOT NULL, month int NOT NULL, "
    "day int NOT NULL, dow string NOT NULL, is_weekend boolean NOT NULL, is_holiday boolean NOT NULL",
    key=("date_key",)))
DIM_CUSTOMER = _add(TableSpec("gold", "dim_customer",
    "customer_key bigint NOT NULL, customer_id string NOT NULL, name string NOT NULL, email string NOT NULL, "
    "phone string, country string NOT NULL, is_active boolean NOT NULL, effective_from timestamp NOT NULL, "
    "effective_to timestamp NOT NULL, current_flag boolean NOT NULL",
    identity="customer_key", key=("customer_id", "effective_from")))
DIM_PRODUCT = _add(TableSpec("gold", "dim_product",
    "product_key bigint NOT NULL, product_id string NOT NULL, title string NOT NULL, category string NOT NULL, "
    "isbn string, brand string, effective_from timestamp NOT NULL, effective_to timestamp NOT NULL, "
    "current_flag boolean NOT NULL", identity="product_key", key=("product_id", "effective_from")))
DIM_PRICING = _add(TableSpec("gold", "dim_pricing",
    "pricing_key bigint NOT NULL, product_id string NOT NULL, currency string NOT NULL, "
    "list_price double NOT NULL, discount double NOT NULL, tax_rate double NOT NULL, "
    "effective_from timestamp NOT NULL, effective_to timestamp NOT NULL, current_flag boolean NOT NULL",
    identity="pricing_key", key=("product_id", "effective_from")))
DIM_BILLING = _add(TableSpec("gold", "dim_billing",
    "billing_key bigint NOT NULL, billing_id string NOT NULL, payment_method string NOT NULL, terms string, "
    "status string NOT NULL", identity="billing_key", key=("billing_id",)))
FACT_SALES = _add(TableSpec("gold", "fact_sales",
    "sale_key bigint NOT NULL, sale_id string NOT NULL, date_key int NOT NULL, product_key bigint NOT NULL, "
    "customer_key bigint NOT NULL, pricing_key bigint NOT NULL, billing_key bigint NOT NULL, "
    "store_id string NOT NULL, quantity int NOT NULL, net_amount double NOT NULL, tax_amount double NOT NULL, "
    "gross_amount double NOT NULL, channel string NOT NULL, created_ts timestamp NOT NULL",
    partition_by=("date_key",), identity="sale_key", key=("sale_id",)))
FACT_SALES_SUMMARY = _add(TableSpec("gold", "fact_sales_summary",
    "date_key int NOT NULL, product_key bigint NOT NULL, customer_key bigint NOT NULL, store_id string NOT NULL, "
    "channel string NOT NULL, total_quantity bigint NOT NULL, total_net_amount double NOT NULL, "
    "total_tax_amount double NOT NULL, total_gross_amount double NOT NULL, transaction_count bigint NOT NULL, "
    "last_updated timestamp NOT NULL", partition_by=("date_key",),
    key=("date_key", "product_key", "customer_key", "store_id", "channel")))
FACT_CUSTOMER_METRICS = _add(TableSpec("gold", "fact_customer_metrics",
    "customer_key bigint NOT NULL, date_key int NOT NULL, total_orders bigint NOT NULL, "
    "total_spent double NOT NULL, avg_order_value double NOT NULL, last_order_date date, "
    "days_since_last_order int, customer_lifetime_value double NOT NULL",
    partition_by=("date_key",), key=("customer_key", "date_key")))

# The nineteen tables the warehouse declares.
WAREHOUSE_TABLES = [t for t in TABLES.values() if t.qualified != "silver.sales_rejects"]
