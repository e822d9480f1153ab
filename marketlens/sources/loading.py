"""Typed loads of the nine raw tables, with a quarantine of rejected rows.

Each load is a pure DataFrame transform (:func:`load`) returning the typed
table, the rejected rows with the offending column and reason, and, where
the table has a key, the keys that repeat.  :func:`ingest_all` writes them
through :mod:`marketlens.sources.publish`, so a run stopped part way resumes
without writing a finished table twice.

Key rules: exact repeated rows count once; if the accepted rows of one key
differ after cleaning, every row of that key is rejected.  Reviews instead
keep one row per ``review_id`` (the latest answer) and keep the others as
superseded rows.  Payments and geolocation samples have no key and keep
identical rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.cleaning import (
    blank_to_null, clean_status, count_text_missing, count_text_readable, parse_count,
    strict_timestamp, time_is_unreadable,
)
from marketlens.operators.dedup import highest_first, keep_first, latest_first, lowest_first
from marketlens.sources.publish import Published, input_fingerprint, publish, read_published
from marketlens.sources.raw import (
    CSV_FAULT, ORDER_TIME_COLUMNS, PRODUCT_COUNT_COLUMNS, TABLE_NAMES, read_raw, table_path,
)

#: Quarantine columns shared by all tables.
REJECT_COLUMNS = ("table_name", "reason", "column_name", "record")


def _trim(c: str) -> Column:
    return F.trim(F.col(c))


def _empty(c: Column) -> Column:
    return c.isNull() | (c == "")


def _text_or_null(c: str) -> Column:
    """Free text kept byte for byte, except empty or blank-only text becomes null."""
    col = F.col(c)
    return F.when(col.rlike(r"(?U)\S"), col)


@dataclass(frozen=True)
class TableRules:
    """How one raw table becomes a typed table."""

    clean: dict[str, Column]
    checks: list[tuple[str, str, Column]]  # (reason, column, reject condition over raw/clean columns)
    keys: tuple[str, ...] = ()
    policy: str = "unique"  # unique | keep_all | latest_review


def table_rules(table: str) -> TableRules:
    """The cleaning, checks and key policy of one raw table."""
    if table == "shop_orders":
        clean = {"order_id": _trim("order_id"), "customer_id": _trim("customer_id"),
                 "order_status": clean_status("order_status"),
                 **{c: strict_timestamp(c) for c in ORDER_TIME_COLUMNS}}
        checks = [("missing_key", "order_id", _empty(_trim("order_id"))),
                  ("too_long", "order_id", F.length(_trim("order_id")) > 50),
                  ("too_long", "order_status", F.length(clean_status("order_status")) > 30)]
        checks += [("unreadable_time", c, time_is_unreadable(c)) for c in ORDER_TIME_COLUMNS]
        return TableRules(clean, checks, ("order_id",))
    if table == "order_items":
        clean = {"order_id": _trim("order_id"), "order_item_id": F.col("order_item_id"),
                 "product_id": _trim("product_id"), "seller_id": _trim("seller_id"),
                 "shipping_limit_date": F.col("shipping_limit_date"),
                 "price": F.col("price"), "freight_value": F.col("freight_value")}
        checks = [("missing_key", "order_id", _empty(_trim("order_id"))),
                  ("too_long", "order_id", F.length(_trim("order_id")) > 50),
                  ("bad_item_number", "order_item_id",
                   F.col("order_item_id").isNull() | (F.col("order_item_id") < 1)),
                  ("negative_money", "price", F.col("price") < 0),
                  ("negative_money", "freight_value", F.col("freight_value") < 0)]
        return TableRules(clean, checks, ("order_id", "order_item_id"))
    if table == "customers":
        clean = {"customer_id": _trim("customer_id"), "customer_unique_id": _trim("customer_unique_id"),
                 "customer_zip_code_prefix": F.col("customer_zip_code_prefix"),
                 "customer_city": blank_to_null("customer_city"),
                 "customer_state": blank_to_null("customer_state")}
        checks = [("missing_key", "customer_id", _empty(_trim("customer_id"))),
                  ("too_long", "customer_city", F.length(blank_to_null("customer_city")) > 50),
                  ("too_long", "customer_state", F.length(blank_to_null("customer_state")) > 10)]
        return TableRules(clean, checks, ("customer_id",))
    if table == "order_reviews":
        clean = {"review_id": _trim("review_id"), "order_id": _trim("order_id"),
                 "review_score": F.col("review_score"),
                 "review_comment_title": _text_or_null("review_comment_title"),
                 "review_comment_message": _text_or_null("review_comment_message"),
                 "review_creation_date": F.col("review_creation_date"),
                 "review_answer_timestamp": F.col("review_answer_timestamp")}
        checks = [("missing_key", "review_id", _empty(_trim("review_id"))),
                  ("score_out_of_range", "review_score", ~F.col("review_score").between(1, 5))]
        return TableRules(clean, checks, ("review_id",), "latest_review")
    if table == "order_payments":
        clean = {"order_id": _trim("order_id"), "payment_sequential": F.col("payment_sequential"),
                 "payment_type": F.nullif(F.lower(_trim("payment_type")), F.lit("")),
                 "payment_installments": F.col("payment_installments"), "payment_value": F.col("payment_value")}
        checks = [("missing_key", "order_id", _empty(_trim("order_id"))),
                  ("negative_money", "payment_value", F.col("payment_value") < 0),
                  ("negative_installments", "payment_installments", F.col("payment_installments") < 0)]
        return TableRules(clean, checks, (), "keep_all")
    if table == "products":
        clean = {"product_id": _trim("product_id"),
                 "product_category_name": F.nullif(_trim("product_category_name"), F.lit("")),
                 **{c: parse_count(c) for c in PRODUCT_COUNT_COLUMNS},
                 **{c: F.col(c) for c in ("product_weight_g", "product_length_cm", "product_height_cm",
                                          "product_width_cm")}}
        checks = [("missing_key", "product_id", _empty(_trim("product_id")))]
        checks += [("unreadable_count", c, ~count_text_missing(c) & ~count_text_readable(c))
                   for c in PRODUCT_COUNT_COLUMNS]
        return TableRules(clean, checks, ("product_id",))
    if table == "category_translation":
        clean = {"product_category_name": _trim("product_category_name"),
                 "product_category_name_english": F.nullif(_trim("product_category_name_english"), F.lit(""))}
        checks = [("missing_key", "product_category_name", _empty(_trim("product_category_name")))]
        return TableRules(clean, checks, ("product_category_name",))
    if table == "sellers":
        clean = {"seller_id": _trim("seller_id"), "seller_zip_code_prefix": F.col("seller_zip_code_prefix"),
                 "seller_city": blank_to_null("seller_city"), "seller_state": blank_to_null("seller_state")}
        checks = [("missing_key", "seller_id", _empty(_trim("seller_id"))),
                  ("too_long", "seller_city", F.length(blank_to_null("seller_city")) > 50),
                  ("too_long", "seller_state", F.length(blank_to_null("seller_state")) > 10)]
        return TableRules(clean, checks, ("seller_id",))
    if table == "geolocation":
        clean = {"geolocation_zip_code_prefix": F.col("geolocation_zip_code_prefix"),
                 "geolocation_lat": F.col("geolocation_lat"), "geolocation_lng": F.col("geolocation_lng"),
                 "geolocation_city": F.nullif(_trim("geolocation_city"), F.lit("")),
                 "geolocation_state": F.nullif(_trim("geolocation_state"), F.lit(""))}
        checks = [("missing_key", "geolocation_zip_code_prefix", F.col("geolocation_zip_code_prefix").isNull()),
                  ("out_of_range", "geolocation_lat", ~F.col("geolocation_lat").between(-90, 90)),
                  ("out_of_range", "geolocation_lng", ~F.col("geolocation_lng").between(-180, 180))]
        return TableRules(clean, checks, (), "keep_all")
    raise KeyError(table)


@dataclass(frozen=True)
class Loaded:
    """Result of loading one table."""

    table: str
    typed: DataFrame
    rejects: DataFrame
    repeated_keys: DataFrame | None = None
    superseded: DataFrame | None = None
    versions: DataFrame | None = None  # distinct accepted rows, before conflicts are rejected


def _first_failure(checks) -> tuple[Column, Column]:
    reason = column = None
    for r, c, cond in reversed(checks):
        hit = F.coalesce(cond, F.lit(False))
        reason = F.when(hit, F.lit(r)) if reason is None else F.when(hit, F.lit(r)).otherwise(reason)
        column = F.when(hit, F.lit(c)) if column is None else F.when(hit, F.lit(c)).otherwise(column)
    return reason, column


def review_order() -> list[Column]:
    """Which review row is current: latest answer (null earliest), lowest
    order_id, highest score, latest creation date."""
    return [latest_first("review_answer_timestamp"), lowest_first("order_id"),
            highest_first("review_score"), latest_first("review_creation_date")]


def load(table: str, raw: DataFrame, keep: Callable[[DataFrame], DataFrame] = lambda repeated: repeated) -> Loaded:
    """Clean, check and key one raw table.

    Only rows whose key repeats are compared with each other; all others pass without a
    shuffle while the repeated keys are few enough to broadcast. ``keep`` may write these
    keys and read them back, so that they are counted once and their size is known.
    """
    rules = table_rules(table)
    out_cols = list(rules.clean)
    reason, column = _first_failure(rules.checks)
    record = F.to_json(F.struct(*[F.col(c) for c in raw.columns if c != CSV_FAULT]))
    if CSV_FAULT in raw.columns:
        fault = F.col(CSV_FAULT)
        column = F.when(fault.isNull(), column).otherwise(fault["column_name"])
        reason, record = F.coalesce(fault["reason"], reason), F.coalesce(fault["record"], record)
    staged = raw.select(*[e.alias(n) for n, e in rules.clean.items()],
                        reason.alias("_reason"), column.alias("_column"), record.alias("_record"))
    bad = staged.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"), F.col("_column").alias("column_name"),
        F.col("_record").alias("record"))
    good = staged.where(F.col("_reason").isNull())
    if rules.policy == "keep_all":
        return Loaded(table, good.select(*out_cols), bad)
    keys = list(rules.keys)
    repeated = keep(good.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > 1))
    single = good.join(repeated, keys, "left_anti").select(*out_cols)
    several = good.join(repeated, keys, "left_semi")
    row = F.struct(*[F.col(c) for c in out_cols])
    if rules.policy == "latest_review":
        current = keep_first(several.select(*out_cols), keys, review_order())
        winners = current.select(*keys, row.alias("_win"))
        superseded = several.join(winners, keys).where(~row.eqNullSafe(F.col("_win"))).select(*out_cols)
        return Loaded(table, single.unionByName(current), bad, repeated, superseded)
    per_key = several.select(*out_cols).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"), F.first(row).alias("_row"))
    typed = single.unionByName(per_key.where(F.col("_versions") == 1).select("_row.*"))
    conflict_keys = per_key.where(F.col("_versions") > 1).select(*keys)
    conflicts = several.join(conflict_keys, keys, "left_semi").select(
        F.lit(table).alias("table_name"), F.lit("conflicting_rows").alias("reason"),
        F.lit(",".join(keys)).alias("column_name"), F.col("_record").alias("record"))
    return Loaded(table, typed, bad.unionByName(conflicts), repeated, versions=good.select(*out_cols).distinct())


@dataclass(frozen=True)
class LoadRun:
    """Written outputs of one table's load."""

    table: str
    rows_read: int
    typed: Published
    rejects: Published
    extras: dict[str, Published]


def load_and_write(spark: SparkSession, base_dir: str, out_root: str, table: str, run_id: str,
                   fmt: str = "parquet") -> LoadRun:
    """Load one raw table and write its typed table, quarantine and extras.

    Rows of CSV files are parsed once and written as they are; every output is made from these."""
    raw = read_raw(spark, base_dir, table, fmt)
    if fmt == "csv":
        raw = read_published(spark, publish(raw, out_root, f"{table}__parsed", run_id))
    extras = {}

    def keep(repeated: DataFrame) -> DataFrame:
        extras["repeated_keys"] = publish(repeated, out_root, f"{table}__repeated_keys", run_id)
        return read_published(spark, extras["repeated_keys"])

    loaded = load(table, raw, keep)
    typed = publish(loaded.typed, out_root, table, run_id)
    rejects = publish(loaded.rejects, out_root, f"{table}__rejects", run_id)
    if loaded.superseded is not None:
        extras["superseded"] = publish(loaded.superseded, out_root, f"{table}__superseded", run_id)
    counted = publish(raw.agg(F.count(F.lit(1)).alias("rows_read")), out_root, f"{table}__read", run_id)
    rows_read = read_published(spark, counted).first()["rows_read"]
    return LoadRun(table, rows_read, typed, rejects, extras)


def default_run_id(spark: SparkSession, base_dir: str, tables=TABLE_NAMES, fmt: str = "parquet") -> str:
    return input_fingerprint(spark, [table_path(base_dir, t, fmt) for t in tables])


def ingest_all(spark: SparkSession, base_dir: str, out_root: str, run_id: str | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Load all nine raw tables, write typed tables and quarantines, and return
    rows read, loaded and rejected per table.  Tables already committed under
    ``run_id`` are not written again; a table with no accepted rows fails the run."""
    run_id = run_id or default_run_id(spark, base_dir, fmt=fmt)
    counts = []
    for table in TABLE_NAMES:
        run = load_and_write(spark, base_dir, out_root, table, run_id, fmt)
        if run.typed.n_rows == 0:
            raise RuntimeError(f"{table}: no accepted rows")
        counts.append((table, run.rows_read, run.typed.n_rows, run.rejects.n_rows))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_loaded long, rows_rejected long")


def load_csv_files(spark: SparkSession, base_dir: str, out_root: str, run_id: str | None = None) -> DataFrame:
    """Load all nine tables from ``<table>.csv`` files, write typed tables and quarantines, and
    return rows read, loaded and rejected and the characters in text columns per table."""
    run_id = run_id or default_run_id(spark, base_dir, fmt="csv")
    counts = []
    for table in TABLE_NAMES:
        run = load_and_write(spark, base_dir, out_root, table, run_id, "csv")
        typed = read_published(spark, run.typed)
        texts = [F.coalesce(F.length(name), F.lit(0)) for name, kind in typed.dtypes if kind == "string"]
        chars = typed.agg(F.sum(sum(texts, F.lit(0)).cast("long"))).first()[0] or 0
        counts.append((table, run.rows_read, run.typed.n_rows, run.rejects.n_rows, chars))
    return spark.createDataFrame(counts, "table_name string, rows_read long, rows_loaded long, rows_rejected long, text_chars long")


def load_table_job(spark: SparkSession, base_dir: str, out_root: str, table: str,
                   run_id: str | None = None) -> DataFrame:
    """Load and write one table; return the written typed table."""
    run_id = run_id or default_run_id(spark, base_dir, (table,))
    run = load_and_write(spark, base_dir, out_root, table, run_id)
    return read_published(spark, run.typed)

