"""Warehouse integrity checks, run before anything is written.

Parquet enforces none of a relational database's constraints, so the
not-null, length and decimal-range rules, primary and natural key
uniqueness, foreign keys, and collisions with already stored rows are all
checked here as Spark jobs.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schemas import (
    DECIMAL_RANGES,
    FOREIGN_KEYS,
    NULLABLE_COLUMNS,
    OVERSIZED,
    TABLE_ORDER,
    TEXT_LENGTHS,
    UNIQUE_KEYS,
    Warehouse,
)

# The collation the source database compares text keys with: case-,
# accent- and trailing-space-insensitive.
DATABASE_COLLATION = "UNICODE_CI_AI_RTRIM"


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_rules(table: str, schema: T.StructType) -> list[tuple[str, str, Column]]:
    """(column, rule, test for a violation) for a table with this schema."""
    rules = []
    nullable = NULLABLE_COLUMNS.get(table, set())
    for f in schema.fields:
        if f.name.endswith(OVERSIZED):
            continue
        c = F.col(f.name)
        oversized = F.col(f.name + OVERSIZED) if f.name + OVERSIZED in schema.names else F.lit(False)
        if f.name not in nullable:
            rules.append((f.name, "not_null", c.isNull() & ~oversized))
        if f.name in TEXT_LENGTHS and isinstance(f.dataType, T.StringType):
            rules.append((f.name, "max_length", F.coalesce(F.length(c) > TEXT_LENGTHS[f.name], F.lit(False))))
        if f.name in DECIMAL_RANGES:
            p, s = DECIMAL_RANGES[f.name]
            rules.append((f.name, "decimal_range", oversized | (c.isNotNull() & c.try_cast(f"decimal({p},{s})").isNull())))
    return rules


def check_columns(wh: Warehouse) -> DataFrame:
    """Violations per table, column and rule (0 when none), one pass per table.

    Money beyond a column's declared range is NULL in the built tables. If they
    mark such values, these count as out of range instead of missing.
    """
    frames = []
    for table in TABLE_ORDER:
        df = wh.table(table)
        rules = column_rules(table, df.schema)
        agg = df.agg(*[F.count_if(test).alias(f"_v{i}") for i, (_, _, test) in enumerate(rules)])
        rows = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"_v{i}").cast("long").alias("violations"),
            )
            for i, (col, rule, _) in enumerate(rules)
        ]
        frames.append(agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*"))
    return _union_all(frames)


class ColumnWatch:
    """Counts the violations of all column rules while the tables are written, with no pass of its own."""

    def __init__(self, wh: Warehouse):
        self.seen = {}
        #: The tables to write, with their declared columns.
        self.tables = {}
        for table, df in wh.tables().items():
            rules = column_rules(table, df.schema)
            self.seen[table] = rules, Observation()
            counts = [F.count_if(test).alias(f"v{i}") for i, (_, _, test) in enumerate(rules)]
            self.tables[table] = df.observe(self.seen[table][1], *counts).select(*(c for c in df.columns if not c.endswith(OVERSIZED)))

    def findings(self) -> DataFrame:
        """What ``check_columns`` returns; call it once the tables are written."""
        rows = [(t, col, rule, seen.get[f"v{i}"]) for t, (rules, seen) in self.seen.items() for i, (col, rule, _) in enumerate(rules)]
        spark = next(iter(self.tables.values())).sparkSession
        return spark.createDataFrame(rows, "table_name string, column_name string, rule string, violations long")


def _number_blocks(df: DataFrame, key: str, *counts: Column) -> DataFrame:
    """Per block of neighbouring integer keys: rows, different keys, smallest and largest key, and ``counts``.

    A block's keys are held as bits, so a row costs one bit in the shuffle.
    """
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(key))
    return df.groupBy(F.bitmap_bucket_number(key).alias("block")).agg(
        F.count(F.lit(1)).alias("rows"), F.bitmap_count(bits).alias("keys"), F.min(key).alias("low"), F.max(key).alias("high"), *counts
    )


def _key_summary(blocks: DataFrame, *counts: Column) -> Row:
    """One row over all blocks: rows beyond the first of each key, different keys, smallest and largest."""
    known = F.col("block").isNotNull()
    repeats = F.when(known, F.col("rows") - F.col("keys")).otherwise(F.col("rows") - 1)
    return blocks.agg(
        F.coalesce(F.sum(repeats), F.lit(0)).alias("extra_rows"), F.coalesce(F.sum(F.when(known, F.col("keys"))), F.lit(0)).alias("keys"),
        F.min("low").alias("low"), F.max("high").alias("high"), *counts,
    ).first()


def _gapless(summary: Row) -> tuple[int, int] | None:
    """The smallest and largest key if all keys between them occur."""
    whole = summary["keys"] > 0 and summary.high - summary.low + 1 == summary["keys"]
    return (summary.low, summary.high) if whole else None


def _repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    return groups.agg(F.count(F.lit(1)).alias("duplicate_values"), F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("extra_rows"))


def _is_number(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.LongType, T.IntegerType))


def check_unique_keys(wh: Warehouse, known: dict[str, Row] | None = None) -> DataFrame:
    """Repeated primary and natural key values (binary text; NULLs equal).

    Integer keys are compared as bits of a block, and one by one only if a key
    is found to repeat. ``known`` has summaries of tables whose integer key is summed up already.
    """
    frames = []
    for table in TABLE_ORDER:
        df = wh.table(table)
        for keys in UNIQUE_KEYS[table]:
            found = None
            if len(keys) == 1 and _is_number(df, keys[0]):
                summary = (known or {}).get(table) or _key_summary(_number_blocks(df, keys[0]))
                if summary.extra_rows == 0:
                    found = df.sparkSession.createDataFrame(pa.table({"duplicate_values": [0], "extra_rows": [0]}))
            found = _repeated_keys(df, keys) if found is None else found
            frames.append(
                found.select(
                    F.lit(table).alias("table_name"),
                    F.lit(",".join(keys)).alias("key_columns"),
                    F.col("duplicate_values").cast("long"),
                    F.col("extra_rows").cast("long"),
                )
            )
    return _union_all(frames)


def _with_orphan_tests(wh: Warehouse, known: dict[str, Row] | None = None) -> tuple[DataFrame, dict[str, Column]]:
    """The fact, and for each foreign key whether a row's key is NULL or has no dimension row.

    Surrogate keys without gaps are known by their range. Others are looked
    up in the dimension, which is broadcast if its measured size allows.
    """
    from tillroll.operators.modelling import checked_broadcast

    fact, tests = wh.fact_sales, {}
    for key, dim in FOREIGN_KEYS.items():
        keys = wh.table(dim).select(F.col(key).alias(f"_known_{key}"))
        span = _gapless((known or {}).get(dim) or _key_summary(_number_blocks(keys, f"_known_{key}")))
        if span:
            tests[key] = ~F.coalesce(F.col(key).between(*span), F.lit(False))
        else:
            fact = fact.join(checked_broadcast(keys.distinct()), F.col(key) == F.col(f"_known_{key}"), "left")
            tests[key] = F.col(f"_known_{key}").isNull()
    return fact, tests


def _orphan_rows(counts: DataFrame) -> DataFrame:
    rows = [F.struct(F.lit(key).alias("foreign_key"), F.col(f"orphans_{key}").cast("long").alias("orphans")) for key in FOREIGN_KEYS]
    return counts.select(F.inline(F.array(*rows)))


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Fact rows whose key is NULL or has no dimension row, per foreign key, in one pass over the fact."""
    fact, tests = _with_orphan_tests(wh)
    return _orphan_rows(fact.agg(*(F.count_if(test).alias(f"orphans_{key}") for key, test in tests.items())))


def check_keys(wh: Warehouse, references: Warehouse | None = None) -> tuple[DataFrame, DataFrame, tuple[int, int] | None]:
    """Findings of ``check_unique_keys`` and ``check_foreign_keys``, with one pass over the fact for both.

    Its foreign keys are looked up in the dimensions of ``references`` (default:
    ``wh``). The last value is the range of new sale ids, if they have no gaps.
    """
    dims = {table: keys[0][0] for table, keys in UNIQUE_KEYS.items() if table != "fact_sales"}
    known = {table: _key_summary(_number_blocks(wh.table(table), key)) for table, key in dims.items()}
    fact, tests = _with_orphan_tests(references or wh, None if references else known)
    counts = [F.count_if(test).alias(f"orphans_{key}") for key, test in tests.items()]
    totals = [F.coalesce(F.sum(f"orphans_{key}"), F.lit(0)).alias(f"orphans_{key}") for key in tests]
    summary = _key_summary(_number_blocks(fact, "sale_id", *counts), *totals)
    spark = fact.sparkSession
    orphans = spark.createDataFrame(pa.table({"foreign_key": list(tests), "orphans": [summary[f"orphans_{key}"] for key in tests]}))
    return check_unique_keys(wh, known | {"fact_sales": summary}), orphans, _gapless(summary)


def _dense_range(keys: DataFrame, column: str) -> tuple[int, int] | None:
    """(min, max) when the non-null values of ``column`` are exactly min..max, as surrogate keys are at first."""
    return _gapless(_key_summary(_number_blocks(keys, column))) if _is_number(keys, column) else None


def key_collisions(new: Warehouse, stored: Warehouse, new_sales: tuple[int, int] | None = None, last_sale: int | None = None) -> DataFrame:
    """New rows whose key value is already stored, per table and key (NULLs equal).

    When the new values of a single integer key form a dense range (as
    surrogate keys do), the count is the number of stored keys inside that
    range: a filtered scan of the stored keys, with no shuffle. Other keys
    are compared with a semi-join. With ``new_sales``, the range of new sale ids, and
    ``last_sale``, the largest stored one, neither fact is read if they can't meet.
    """
    spark = new.fact_sales.sparkSession
    frames = []
    for table in TABLE_ORDER:
        for keys in UNIQUE_KEYS[table]:
            if table == "dim_geography" and keys != ["geography_key"]:
                keys = ["country"]
            incoming = new.table(table).select(*keys)
            label = ",".join(keys)
            dense = new_sales if table == "fact_sales" else None
            if dense is None and len(keys) == 1:
                dense = _dense_range(incoming, keys[0])
            if dense is not None:
                lo, hi = dense
                apart = table == "fact_sales" and last_sale is not None and lo > last_sale
                hits = 0 if apart else stored.table(table).filter(F.col(keys[0]).between(lo, hi)).count()
                frames.append(spark.createDataFrame(pa.table({"table_name": [table], "key_columns": [label], "colliding": [hits]})))
                continue
            existing = stored.table(table).select(*[F.col(k).alias(f"_s_{k}") for k in keys])
            cond = reduce(
                lambda a, b: a & b, [incoming[k].eqNullSafe(existing[f"_s_{k}"]) for k in keys]
            )
            hits = incoming.join(existing, cond, "left_semi")
            frames.append(
                hits.agg(F.count(F.lit(1)).alias("colliding")).select(
                    F.lit(table).alias("table_name"),
                    F.lit(label).alias("key_columns"),
                    F.col("colliding").cast("long"),
                )
            )
    return _union_all(frames)


def key_collisions_ci(wh: Warehouse) -> DataFrame:
    """Natural-key values that differ as bytes but are equal under the
    database's case-, accent- and trailing-space-insensitive collation.

    One row per stored value in a collision group, with the group's number of
    distinct values. Grouping uses Spark's collation support, so it stays a
    normal distributed aggregation.
    """
    columns = [
        ("dim_geography", "country"),
        ("dim_product", "stock_code"),
        ("dim_customer", "customer_id"),
    ]
    frames = []
    for table, column in columns:
        values = wh.table(table).select(F.col(column).alias("key_value")).filter(
            F.col("key_value").isNotNull()
        ).distinct()
        keyed = values.withColumn("_ci", F.collate("key_value", DATABASE_COLLATION))
        groups = keyed.groupBy("_ci").agg(F.count(F.lit(1)).alias("group_size")).filter(
            F.col("group_size") > 1
        )
        frames.append(
            keyed.join(groups, "_ci").select(
                F.lit(table).alias("table_name"), "key_value", F.col("group_size").cast("long")
            )
        )
    return _union_all(frames)


# --- DuckDB statements stating what the validation queries return -------------------


def _wh(body: str) -> str:
    from tillroll.operators.modelling import _warehouse_sql

    return _warehouse_sql(body)


def _column_rules_sql() -> str:
    from tillroll.schemas import WAREHOUSE_SCHEMAS

    parts = []
    for table in TABLE_ORDER:
        nullable = NULLABLE_COLUMNS.get(table, set())
        for f in WAREHOUSE_SCHEMAS[table].fields:
            # loaded_at is stamped at load time and never NULL.
            if f.name not in nullable:
                test = "false" if f.name == "loaded_at" else f"{f.name} IS NULL"
                parts.append((table, f.name, "not_null", test))
            if f.name in TEXT_LENGTHS and isinstance(f.dataType, T.StringType):
                parts.append((table, f.name, "max_length", f"coalesce(length({f.name}) > {TEXT_LENGTHS[f.name]}, false)"))
            if f.name in DECIMAL_RANGES:
                p, s = DECIMAL_RANGES[f.name]
                parts.append((table, f.name, "decimal_range", f"{f.name} IS NOT NULL AND TRY_CAST({f.name} AS DECIMAL({p},{s})) IS NULL"))
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{r}' AS rule, "
        f"count(*) FILTER (WHERE {test}) AS violations FROM {t}"
        for t, c, r, test in parts
    )


CHECK_COLUMNS_SQL = _wh(_column_rules_sql())


def _unique_sql() -> str:
    parts = []
    for table in TABLE_ORDER:
        for keys in UNIQUE_KEYS[table]:
            cols = ", ".join(keys)
            parts.append(
                f"SELECT '{table}' AS table_name, '{','.join(keys)}' AS key_columns, "
                "count(*) AS duplicate_values, coalesce(sum(n - 1), 0) AS extra_rows "
                f"FROM (SELECT count(*) AS n FROM {table} GROUP BY {cols} HAVING count(*) > 1)"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_UNIQUE_KEYS_SQL = _wh(_unique_sql())

CHECK_FOREIGN_KEYS_SQL = _wh("\nUNION ALL\n".join(
    f"SELECT '{k}' AS foreign_key, count(*) AS orphans FROM fact_sales f "
    f"WHERE f.{k} IS NULL OR NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = f.{k})"
    for k, d in FOREIGN_KEYS.items()
))

KEY_COLLISIONS_CI_SQL = _wh("\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, key_value, group_size FROM (
    SELECT key_value, count(*) OVER (PARTITION BY lower(strip_accents(rtrim(key_value)))) AS group_size
    FROM (SELECT DISTINCT {c} AS key_value FROM {t} WHERE {c} IS NOT NULL)
) WHERE group_size > 1"""
    for t, c in (("dim_geography", "country"), ("dim_product", "stock_code"), ("dim_customer", "customer_id"))
))
