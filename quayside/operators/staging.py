"""Staging: one-to-one cleanup of the raw extracts.

Staging never drops, deduplicates or checks a row; it only normalises text and types
columns. Every function is a pure DataFrame -> DataFrame projection, so Catalyst folds it into
the scan of the extract and pushes filters placed after it down to Parquet.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import iso_date
from quayside.functions.text import UNICODE_SPACES, clean_text, full_name, trim_spaces

# Country codes flagged as EU by the warehouse; Switzerland is part of this list on purpose.
EU_COUNTRIES = ("FR", "DE", "ES", "IT", "NL", "BE", "CH")

STG_CUSTOMER_COLUMNS = [
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "country",
    "signup_date",
    "full_name",
]


def stg_customers(raw: DataFrame, *, clean_names: bool = False, keep: Iterable[str] = ()) -> DataFrame:
    """Clean customer records one to one.

    Names are trimmed of spaces (tabs stay), email is lower-cased and country upper-cased,
    both untrimmed; signup_date is typed as a date and full_name is built from the trimmed
    names. With clean_names, first name, last name and email are lower-cased and trimmed
    first, and full_name is built from those. Columns named in `keep` are carried through.
    """
    if clean_names:
        first, last, email = clean_text("first_name"), clean_text("last_name"), clean_text("email")
    else:
        first, last, email = trim_spaces("first_name"), trim_spaces("last_name"), F.lower("email")
    return raw.select(
        F.col("customer_id"),
        first.alias("first_name"),
        last.alias("last_name"),
        email.alias("email"),
        F.upper("country").alias("country"),
        F.col("signup_date").cast("date").alias("signup_date"),
        full_name(first, last).alias("full_name"),
        *[F.col(c) for c in keep],
    )


def clean_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Lower-case, then trim, the named text columns of any table (other columns unchanged)."""
    return df.withColumns({c: clean_text(c) for c in columns})


def clean_text_customers(raw: DataFrame) -> DataFrame:
    """Customers staged with lower-cased, trimmed names and email (idempotent)."""
    return stg_customers(raw, clean_names=True)


def stg_orders(raw: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Type order records one to one.

    order_date is parsed as strict ISO yyyy-mm-dd; text that is not a valid ISO date fails
    the job instead of turning into NULL. Status is lower-cased but
    not trimmed, so ' paid' stays apart from 'paid'. Columns named in `keep` are carried
    through unchanged after the five order columns.
    """
    return raw.select(
        F.col("order_id"),
        F.col("customer_id"),
        iso_date("order_date").alias("order_date"),
        F.col("amount").cast("double").alias("amount"),
        F.lower("status").alias("status"),
        *[F.col(c) for c in keep],
    )


def is_eu(country: str = "country", countries: Iterable[str] = EU_COUNTRIES):
    """True for a listed code, false for any other code, NULL for a NULL country."""
    return F.col(country).isin(*countries)


def flag_eu_customers(stg: DataFrame, countries: Iterable[str] = EU_COUNTRIES) -> DataFrame:
    """Staged customers plus is_eu, tested on the staged (upper-cased, untrimmed) country."""
    return stg.withColumn("is_eu", is_eu("country", countries))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw extracts (views raw_customers, raw_orders), written
# independently of the Spark code above; the tests run both and compare the rows.

SPACES_SQL = "'" + UNICODE_SPACES + "'"

STG_CUSTOMERS_SQL = f"""
SELECT customer_id,
       trim(first_name, {SPACES_SQL}) AS first_name,
       trim(last_name, {SPACES_SQL}) AS last_name,
       lower(email) AS email,
       upper(country) AS country,
       CAST(signup_date AS DATE) AS signup_date,
       concat(trim(first_name, {SPACES_SQL}), ' ', trim(last_name, {SPACES_SQL})) AS full_name
FROM raw_customers"""

CLEAN_TEXT_CUSTOMERS_SQL = f"""
SELECT customer_id,
       trim(lower(first_name), {SPACES_SQL}) AS first_name,
       trim(lower(last_name), {SPACES_SQL}) AS last_name,
       trim(lower(email), {SPACES_SQL}) AS email,
       upper(country) AS country,
       CAST(signup_date AS DATE) AS signup_date,
       concat(trim(lower(first_name), {SPACES_SQL}), ' ', trim(lower(last_name), {SPACES_SQL})) AS full_name
FROM raw_customers"""

STG_ORDERS_SQL = """
SELECT order_id, customer_id, CAST(order_date AS DATE) AS order_date,
       CAST(amount AS DOUBLE) AS amount, lower(status) AS status
FROM raw_orders"""

EU_COUNTRIES_SQL = "(" + ", ".join(f"'{c}'" for c in EU_COUNTRIES) + ")"

FLAG_EU_CUSTOMERS_SQL = f"""
SELECT s.*, s.country IN {EU_COUNTRIES_SQL} AS is_eu FROM ({STG_CUSTOMERS_SQL}) s"""
