"""Read leads from the master table. Callers request specific fields, so only those are read and shuffled."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.fields import LEAD_KEY
from leadmill.functions.text import cleaned, null_to_empty
from leadmill.functions.times import parse_time, seconds_between
from leadmill.operators.picking import first_per_key
from leadmill.operators.projection import with_computed

# Output sort order of the master table: newest first and undated last, with ties broken by the raw values.
MASTER_ORDER = ("age", "email", "resource", "date", "lead_id")

_UNDATED_AGE = 2**63 - 1


@cache
def lead_time() -> Column:
    """Parse a lead's already cleaned `date` into a `time` column; null for undated leads."""
    return parse_time(F.col("date")).alias("time")


@cache
def lead_age() -> Column:
    """Return a numeric sort key `age` that orders raw rows from newest to oldest, with undated rows last."""
    age = seconds_between(
        parse_time(cleaned("date")), F.expr("timestamp_ntz'2100-01-01 00:00:00'")
    )
    return F.coalesce(age, F.lit(_UNDATED_AGE)).alias("age")


@cache
def master_order() -> Column:
    """Return the `MASTER_ORDER` columns as a `master_order` struct, for use as a sort key in aggregations."""
    tiebreakers = [
        null_to_empty(name).alias(name) for name in ("email", "resource", "date")
    ]
    return F.struct(lead_age(), *tiebreakers, "lead_id").alias("master_order")


def stored_leads(master: DataFrame) -> DataFrame:
    """Return all master rows without cleaning, replacing null strings with ''."""
    return master.fillna("")


def clean_leads(master: DataFrame, *fields: str, ordered: bool = False) -> DataFrame:
    """Return `lead_id` and the cleaned email and `fields` of rows with an email, plus `master_order` if `ordered`."""
    order_cols = [master_order()] if ordered else []
    return master.select(
        "lead_id", *map(cleaned, ("email", *fields)), *order_cols
    ).filter("email <> ''")


def distinct_leads(master: DataFrame, *fields: str) -> DataFrame:
    """Deduplicate cleaned leads by key, keeping the lowest `lead_id` with its key, `fields` and `time`."""
    leads = clean_leads(master, "date", "resource", *fields)
    return first_per_key(leads, LEAD_KEY, ["lead_id"]).select("*", lead_time())


def dated_leads(master: DataFrame, *fields: str) -> DataFrame:
    """Return the deduplicated leads with a non-null `time`."""
    return with_computed(distinct_leads(master, *fields), time=lead_time()).filter(
        "time IS NOT NULL"
    )
