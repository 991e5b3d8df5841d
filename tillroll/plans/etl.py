"""Loading the warehouse: full loads, the append guard and incremental loads.

A full load cleans raw lines, builds the four dimensions and the fact,
validates keys and foreign keys (and, when appending, collisions with the
rows already stored) before anything is written, then writes the
dimensions followed by the fact as one committed load. Column-rule
findings are reported, not fatal.

An incremental load adds a later period to a stored warehouse: stored
dimension members keep their rows and keys, new members get keys after the
current maximum in order of their first new line, the calendar is extended
without gaps and the fact gains one row per new clean line. The ids of all source
rows loaded are recorded per feed, so no load adds a row twice, whether a batch
or a stream brought it before.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import is_internal_code, stored_price
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.modelling import (
    DEFAULT_SOURCE,
    build_warehouse,
    calendar,
    customer_profiles,
    fact_sales,
    product_representatives,
)
from tillroll.operators.ordering import materialize, number_rows
from tillroll.operators.validation import (
    ColumnWatch,
    check_keys,
    key_collisions,
)
from tillroll.schemas import TABLE_ORDER, UNIQUE_KEYS, Warehouse
from tillroll.sources.progress import id_intervals, rows_outside
from tillroll.sources.store import LOADED_IDS, WarehouseStore

SPREADSHEET_FEED = "invoice_lines"
TRANSACTIONS_FEED = "oltp_transactions"


class LoadRefused(RuntimeError):
    """A load failed validation; nothing was written."""

    def __init__(self, message: str, findings: DataFrame):
        super().__init__(message)
        self.findings = findings


@dataclass
class LoadResult:
    report: DataFrame
    column_findings: DataFrame


def validate_keys(wh: Warehouse, references: Warehouse | None = None) -> tuple[int, int] | None:
    """Raise LoadRefused when a key repeats or a fact key has no dimension row.

    Uniqueness is checked within ``wh``; foreign keys of ``wh``'s fact are
    checked against the dimensions of ``references`` (default: ``wh``). Returns the
    range of the fact's sale ids, if they have no gaps.
    """
    spark = wh.fact_sales.sparkSession
    unique, orphans, sale_ids = check_keys(wh, references)
    found = unique.collect()
    if any(r.duplicate_values > 0 for r in found):
        raise LoadRefused("duplicate key values", spark.createDataFrame(found, unique.schema))
    if not orphans.filter("orphans > 0").isEmpty():
        raise LoadRefused("fact keys without a dimension row", orphans)
    return sale_ids


def _refuse_collisions(collisions: DataFrame, message: str) -> None:
    """Raise LoadRefused when any new key is already stored (one row per key checked)."""
    found = collisions.collect()
    if any(r.colliding > 0 for r in found):
        spark = collisions.sparkSession
        raise LoadRefused(message, spark.createDataFrame(found, collisions.schema))


def guard_append(new: Warehouse, store: WarehouseStore, sale_ids: tuple[int, int] | None = None) -> DataFrame:
    """Collisions of the new load's keys with rows already stored.

    An empty store holds nothing to collide with, so every count is 0.
    """
    if store.is_empty():
        spark = new.fact_sales.sparkSession
        rows = []
        for table in TABLE_ORDER:
            for keys in UNIQUE_KEYS[table]:
                keys = ["country"] if table == "dim_geography" and keys != ["geography_key"] else keys
                rows.append((table, ",".join(keys), 0))
        return spark.createDataFrame(rows, "table_name string, key_columns string, colliding bigint")
    return key_collisions(new, store.read(), sale_ids, store.largest_key("fact_sales"))


def load_warehouse(
    wh: Warehouse,
    store: WarehouseStore,
    mode: str = "append",
    loaded_ids: DataFrame | None = None,
) -> LoadResult:
    """Validate, then write the five tables as one committed load.

    ``loaded_ids`` are the source rows behind them, recorded as intervals.

    The findings on column rules are counted during the write.
    """
    sale_ids = validate_keys(wh)
    if mode == "append":
        _refuse_collisions(guard_append(wh, store, sale_ids), "append repeats stored keys")
    watch = ColumnWatch(wh)
    extra = {} if loaded_ids is None else {LOADED_IDS: loaded_ids}
    report = store.write_load(watch.tables | extra, mode=mode)
    return LoadResult(report.filter(F.col("table_name") != LOADED_IDS), watch.findings())


def warehouse_etl(
    raw: DataFrame,
    store: WarehouseStore,
    mode: str = "append",
    source: str = DEFAULT_SOURCE,
    feed: str = SPREADSHEET_FEED,
    loaded_at: dt.datetime | None = None,
) -> LoadResult:
    """Clean raw lines, build the star schema, validate and write it."""
    lines = clean_lines(raw)
    wh = build_warehouse(lines, source, loaded_at or dt.datetime.now(dt.timezone.utc), mark_oversized=True)
    return load_warehouse(wh, store, mode=mode, loaded_ids=id_intervals(raw.select("row_id"), feed))


# --- Incremental loads ----------------------------------------------------------


def _key_after(stored: DataFrame, key: str) -> Column:
    return F.coalesce(stored.agg(F.max(key)).scalar(), F.lit(0))


def _not_stored(new: DataFrame, stored: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``new`` whose natural key (exact, NULLs equal) is not in ``stored``."""
    s = stored.select(*[F.col(b).alias(f"_s_{b}") for _, b in pairs])
    cond = reduce(lambda x, y: x & y, [new[a].eqNullSafe(s[f"_s_{b}"]) for a, b in pairs])
    return new.join(s, cond, "left_anti")


def grow_dimensions(
    stored: Warehouse, lines: DataFrame, source: str = DEFAULT_SOURCE
) -> dict[str, DataFrame]:
    """New dimension rows for the members first seen in ``lines``."""
    held = stored.dim_date.agg(F.min("full_date").alias("first"), F.max("full_date").alias("last")).first()
    span = lines.agg(F.to_date(F.min("invoicedate")).alias("lo"), F.to_date(F.max("invoicedate")).alias("hi"))
    first, last = (F.lit(d).cast("date") for d in held)
    # The whole calendar, past days before the stored ones included, without those stored.
    new_dates = calendar(F.least("lo", first), F.greatest("hi", last), span.where("lo is not null"))
    if held.first is not None:
        new_dates = new_dates.where(~F.col("full_date").between(first, last))

    countries = lines.groupBy("country").agg(F.min("row_id").alias("first_row"))
    countries = _not_stored(countries, stored.dim_geography, [("country", "country")])
    geo = number_rows(countries, [F.col("first_row")], "_rank").select(
        (F.col("_rank") + _key_after(stored.dim_geography, "geography_key")).alias("geography_key"),
        "country",
        F.lit(None).cast("string").alias("region"),
        F.lit(None).cast("string").alias("iso_code"),
    )

    reps = product_representatives(lines).withColumn("_source", F.lit(source))
    reps = _not_stored(
        reps, stored.dim_product, [("stockcode", "stock_code"), ("_source", "source")]
    )
    products = number_rows(reps, [F.col("first_row")], "_rank").select(
        (F.col("_rank") + _key_after(stored.dim_product, "product_key")).alias("product_key"),
        F.col("stockcode").alias("stock_code"),
        F.col("rep.description").alias("description"),
        F.lit(None).cast("string").alias("category"),
        stored_price(F.col("rep.price")).alias("unit_price_ref"),
        F.lit(source).alias("source"),
        is_internal_code(F.col("stockcode")).alias("is_internal"),
    )

    profiles = _not_stored(customer_profiles(lines), stored.dim_customer, [("customerid", "customer_id")])
    customers = number_rows(profiles, [F.col("first_row")], "_rank").select(
        (F.col("_rank") + _key_after(stored.dim_customer, "customer_key")).alias("customer_key"),
        F.col("customerid").alias("customer_id"),
        "segment",
        "country",
        "first_order_date",
    )
    # Checks, fact and writes read each of them several times.
    return {
        "dim_date": materialize(new_dates),
        "dim_geography": materialize(geo),
        "dim_product": materialize(products),
        "dim_customer": materialize(customers),
    }


def incremental_rows(
    stored: Warehouse,
    lines: DataFrame,
    last_sale: int,
    source: str = DEFAULT_SOURCE,
    loaded_at: dt.datetime | None = None,
) -> Warehouse:
    """The rows an incremental load adds after sale ``last_sale``, as a Warehouse of new rows only."""
    grown = grow_dimensions(stored, lines, source)
    merged = {
        t: stored.table(t).unionByName(grown[t]) for t in ("dim_geography", "dim_product", "dim_customer")
    }
    fact = fact_sales(
        lines,
        merged["dim_product"],
        merged["dim_customer"],
        merged["dim_geography"],
        source,
        loaded_at or dt.datetime.now(dt.timezone.utc),
        first_sale_id=last_sale + 1,
    )
    return Warehouse(
        grown["dim_date"], grown["dim_geography"], grown["dim_product"], grown["dim_customer"], fact
    )


def _checked_rows(store: WarehouseStore, lines: DataFrame, source: str, loaded_at: dt.datetime | None) -> Warehouse:
    """The rows that ``lines`` add to the stored ones, refused if a key would be missing or repeated.

    Stored rows were validated when they were loaded, so checking the new
    rows among themselves, their fact keys against the merged dimensions,
    and their keys against the stored ones proves the merged tables valid;
    the cost follows the new rows, not everything ever loaded.
    """
    stored, last_sale = store.read(), store.largest_key("fact_sales")
    added = incremental_rows(stored, lines, last_sale, source, loaded_at)
    merged_dims = {
        t: stored.table(t).unionByName(added.table(t))
        for t in ("dim_date", "dim_geography", "dim_product", "dim_customer")
    }
    sale_ids = validate_keys(added, Warehouse(**merged_dims, fact_sales=added.fact_sales))
    _refuse_collisions(key_collisions(added, stored, sale_ids, last_sale), "incremental rows repeat stored keys")
    return added


def incremental_load(
    raw: DataFrame,
    store: WarehouseStore,
    feed: str = TRANSACTIONS_FEED,
    source: str = DEFAULT_SOURCE,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Append the lines of ``raw`` not yet loaded from ``feed``, by batch or by stream.

    A row is known by its ``row_id`` alone. Rows may come again, in any order and
    with smaller ids than those loaded before. The ids are committed with
    the load, so a rerun adds nothing twice. Returns rows_before, rows_added and
    rows_after per table.
    """
    commits = store.active_commits()
    before = {t: store.row_count(t, commits) for t in TABLE_ORDER}
    # Each table is built from the new rows, so they are looked for once, among all rows offered.
    kept = rows_outside(raw, store.loaded_ids(feed)).persist(StorageLevel.DISK_ONLY)
    try:
        loaded = materialize(id_intervals(kept, feed))
        distinct = loaded.agg(F.sum(F.col("last_id") - F.col("first_id") + 1)).first()[0] or 0
        fresh = kept.dropDuplicates(["row_id"]) if distinct < kept.count() else kept
        if distinct:
            added = _checked_rows(store, clean_lines(fresh), source, loaded_at)
            report = store.write_load(added.tables() | {LOADED_IDS: loaded}).collect()
        else:
            report = [Row(table_name=t, rows=0) for t in TABLE_ORDER]
    finally:
        kept.unpersist()
    spark = raw.sparkSession
    rows = [(r.table_name, before[r.table_name], r.rows) for r in report if r.table_name in before]
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("rows_before", T.LongType()),
            T.StructField("rows_added", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema).withColumn(
        "rows_after", F.col("rows_before") + F.col("rows_added")
    )


def _sales_by_month(wh: Warehouse, suffix: str) -> DataFrame:
    day = F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")
    return wh.fact_sales.groupBy(F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias(f"rows_{suffix}"), F.sum("total_revenue").cast("decimal(22,2)").alias(f"revenue_{suffix}")
    )


def replace_month(
    raw: DataFrame,
    store: WarehouseStore,
    month: dt.date,
    source: str = DEFAULT_SOURCE,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Replace the stored sales of one calendar month by those of ``raw``, its corrected export.

    Only the new rows are written. One commit shows them and hides the old
    ones, so a stop leaves the old or the new month. Other months and all
    stored dimension rows stay as they are; members new to the dimensions are
    added. An export with clean lines of another month is refused. Returns
    rows and revenue per calendar month, before and after.
    """
    first = month.replace(day=1)
    last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    lines = clean_lines(raw)
    day = F.to_date("invoicedate")
    if not lines.filter(day.isNull() | ~day.between(first, last)).isEmpty():
        raise ValueError(f"the export holds lines outside {first:%Y-%m}")
    stored = store.read()
    added = _checked_rows(store, lines, source, loaded_at)
    days = (int(f"{first:%Y%m%d}"), int(f"{last:%Y%m%d}"))
    store.write_load(added.tables(), mode="append", replaced_days=days)
    before, after = _sales_by_month(stored, "before"), _sales_by_month(store.read(), "after")
    columns = ["rows_before", "rows_after", "revenue_before", "revenue_after"]
    return before.join(after, "month", "full").select("month", *columns).fillna(0, columns)


# --- Merging into stored dimensions ------------------------------------------------


def merge_dimension(
    stored: DataFrame,
    built: DataFrame,
    natural: list[str],
    surrogate: str,
) -> DataFrame:
    """Stored rows unchanged plus built members whose natural key is new.

    New members get keys max stored key + 1, + 2, ... in the built
    dimension's own key order. Comparison is exact text.
    """
    fresh = _not_stored(built, stored, [(c, c) for c in natural])
    ranked = number_rows(fresh, [F.col(surrogate)], "_rank")
    added = ranked.withColumn(surrogate, F.col("_rank") + _key_after(stored, surrogate)).drop("_rank")
    return (
        stored.withColumn("is_new", F.lit(False))
        .unionByName(added.select(*stored.columns).withColumn("is_new", F.lit(True)))
    )


def dimension_merge(
    stored_customers: DataFrame,
    stored_products: DataFrame,
    built_customers: DataFrame,
    built_products: DataFrame,
) -> dict[str, DataFrame]:
    """Merged customer and product dimensions, each with an ``is_new`` flag."""
    return {
        "dim_customer": merge_dimension(
            stored_customers, built_customers, ["customer_id"], "customer_key"
        ),
        "dim_product": merge_dimension(
            stored_products, built_products, ["stock_code", "source"], "product_key"
        ),
    }


# --- DuckDB statements stating what the incremental load and the merge return ------


def _spreadsheet_warehouse_and_transactions() -> str:
    """CTEs: the warehouse built from invoice_lines, and ``tx_clean``, the clean
    lines of the transactional table."""
    from tillroll.operators.cleaning import CLEANING_CTES
    from tillroll.operators.modelling import _warehouse_sql
    from tillroll.sources.tables import TRANSACTION_LINES_CTE

    tx = (TRANSACTION_LINES_CTE + ",\n" + CLEANING_CTES).replace("raw_lines", "tx_raw")
    tx = tx.replace("kept_lines", "tx_kept").replace("clean_lines", "tx_clean")
    return _warehouse_sql("").rstrip() + ",\n" + tx


_ADDED_ROWS = """added AS (
    SELECT 'dim_date' AS table_name, (SELECT count(*) FROM dim_date) AS rows_before,
           (SELECT count(*) FROM (SELECT unnest(generate_series(
                (SELECT max(full_date) FROM dim_date) + INTERVAL 1 DAY,
                CAST((SELECT max(invoicedate) FROM tx_clean) AS DATE), INTERVAL 1 DAY)))) AS rows_added
    UNION ALL
    SELECT 'dim_geography', (SELECT count(*) FROM dim_geography),
           (SELECT count(*) FROM (SELECT DISTINCT country FROM tx_clean) t
            WHERE NOT EXISTS (SELECT 1 FROM dim_geography g WHERE g.country IS NOT DISTINCT FROM t.country))
    UNION ALL
    SELECT 'dim_product', (SELECT count(*) FROM dim_product),
           (SELECT count(*) FROM (SELECT DISTINCT stockcode FROM tx_clean) t
            WHERE NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.stock_code = t.stockcode AND p.source = 'uci'))
    UNION ALL
    SELECT 'dim_customer', (SELECT count(*) FROM dim_customer),
           (SELECT count(*) FROM (SELECT DISTINCT customerid FROM tx_clean) t
            WHERE NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = t.customerid))
    UNION ALL
    SELECT 'fact_sales', (SELECT count(*) FROM fact_sales), (SELECT count(*) FROM tx_clean)
)"""

INCREMENTAL_OLTP_LOAD_SQL = (
    _spreadsheet_warehouse_and_transactions()
    + ",\n"
    + _ADDED_ROWS
    + "\nSELECT table_name, rows_before, rows_added, rows_before + rows_added AS rows_after FROM added"
)


def _merge_sql(dimension: str, stored: str, built: str, natural: str, key: str, match: str) -> str:
    return f"""SELECT '{dimension}' AS dimension, {natural} AS natural_key, {key} AS surrogate_key, false AS is_new
FROM {stored}
UNION ALL
SELECT '{dimension}', b.{natural},
       (SELECT max({key}) FROM {stored}) + row_number() OVER (ORDER BY b.{key}), true
FROM {built} b
WHERE NOT EXISTS (SELECT 1 FROM {stored} s WHERE {match})"""


DIMENSION_MERGE_SQL = _spreadsheet_warehouse_and_transactions() + "\n" + (
    _merge_sql("customer", "dw_customers", "dim_customer", "customer_id", "customer_key", "s.customer_id = b.customer_id")
    + "\nUNION ALL\n"
    + _merge_sql(
        "product", "dw_products", "dim_product", "stock_code", "product_key",
        "s.stock_code = b.stock_code AND s.source = b.source",
    )
)


def load_catalog(wh: Warehouse, database: str, mode: str = "append") -> DataFrame:
    """Validate, then insert the five tables into catalog tables of ``database``
    (created by ``sources.sql.create_warehouse``), dimensions first.

    Keys, foreign keys and, when appending, collisions with the rows the
    catalog tables already hold are checked before the first insert, so a
    refused load inserts nothing. Five catalog inserts are not one atomic
    commit; use ``WarehouseStore`` where a stop must never leave a partial
    load. Returns rows inserted per table.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown mode {mode!r}")
    spark = wh.fact_sales.sparkSession
    validate_keys(wh)
    if mode == "append":
        held = Warehouse(**{t: spark.table(f"{database}.{t}") for t in TABLE_ORDER})
        _refuse_collisions(key_collisions(wh, held), "append repeats stored keys")
    rows = []
    for table in TABLE_ORDER:
        inserted = Observation()
        df = wh.table(table).select(*spark.table(f"{database}.{table}").columns)
        df.observe(inserted, F.count(F.lit(1)).alias("rows")).write.insertInto(
            f"{database}.{table}", overwrite=(mode == "overwrite")
        )
        rows.append((table, inserted.get["rows"]))
    return spark.createDataFrame(rows, "table_name string, rows bigint")
