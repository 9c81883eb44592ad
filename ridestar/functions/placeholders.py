"""Repeatable placeholder attributes for customers and drivers.

The source system had no age or gender for its people, so the dimensions
carry placeholders drawn from a hash: u is the first 8 hex digits of
md5('<seed>:<tag>:<key>') read as an unsigned number, the tag is the
function's name and a null key hashes as ''.  The same key and seed always
give the same value, and the values are spread like the uniform draws they
stand in for.  They are placeholders, not facts about people.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_SEED = 42
MIN_AGE = 18
MAX_AGE = 65


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hash_draw(tag: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """u = first 8 hex digits of md5('<seed>:<tag>:<key>') as a bigint."""
    text = F.concat(F.lit(f"{seed}:{tag}:"), F.coalesce(_c(key).cast("string"), F.lit("")))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def _age(tag: str, key: Column | str, seed: int) -> Column:
    span = MAX_AGE - MIN_AGE + 1
    return (F.lit(MIN_AGE) + F.pmod(hash_draw(tag, key, seed), F.lit(span))).cast("int")


def customer_age(customer_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Placeholder age, 18 to 65, per customer id."""
    return _age("customer_age", customer_id, seed)


def customer_gender(customer_id: Column | str) -> Column:
    """'M' for an even customer id, 'F' for an odd one, null for null."""
    c = _c(customer_id)
    return F.when(c % 2 == 0, F.lit("M")).when(c.isNotNull(), F.lit("F"))


def driver_age(driver_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Placeholder age, 18 to 65, per driver id."""
    return _age("driver_age", driver_id, seed)


def driver_gender(driver_id: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Placeholder gender per driver id: 'F' with probability 1/3, else 'M'."""
    u = hash_draw("driver_gender", driver_id, seed)
    return F.when(F.pmod(u, F.lit(3)) == 0, F.lit("F")).otherwise(F.lit("M"))


def register_sql_functions(spark: SparkSession, seed: int = DEFAULT_SEED) -> None:
    """Makes the four placeholders callable by name from SQL in this session.

    They are SQL functions, not Python UDFs, so queries that call them stay
    inside the JVM and whole-stage codegen.
    """

    def draw(tag: str, key: str) -> str:
        return (
            f"CAST(conv(substring(md5(concat('{int(seed)}:{tag}:', "
            f"coalesce(CAST({key} AS STRING), ''))), 1, 8), 16, 10) AS BIGINT)"
        )

    span = MAX_AGE - MIN_AGE + 1
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION customer_age(customer_id BIGINT) RETURNS INT "
        f"RETURN CAST({MIN_AGE} + pmod({draw('customer_age', 'customer_id')}, {span}) AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION customer_gender(customer_id BIGINT) RETURNS STRING "
        "RETURN CASE WHEN customer_id % 2 = 0 THEN 'M' WHEN customer_id IS NOT NULL THEN 'F' END"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION driver_age(driver_id STRING) RETURNS INT "
        f"RETURN CAST({MIN_AGE} + pmod({draw('driver_age', 'driver_id')}, {span}) AS INT)"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION driver_gender(driver_id STRING) RETURNS STRING "
        f"RETURN CASE WHEN pmod({draw('driver_gender', 'driver_id')}, 3) = 0 THEN 'F' ELSE 'M' END"
    )
