"""Column expressions for the CRM call log: success checks and contact ID extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UPSERT_OPERATIONS = ("create", "update")
CONTACT_OPERATIONS = ("search", *UPSERT_OPERATIONS)
LIST_ADD = "list_add"
LIST_ADD_SUCCESS = (200, 204)
RATE_LIMITED = 429

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_successful_call() -> Column:
    """Return whether a logged call succeeded. Never null: a call with no response counts as failed."""
    status = F.col("http_status")
    list_add_succeeded = F.when(
        F.col("operation") == LIST_ADD, status.isin(*LIST_ADD_SUCCESS)
    )
    return F.coalesce(
        list_add_succeeded.otherwise(status.between(200, 299)), F.lit(False)
    )


def is_successful_upsert() -> Column:
    """Return whether a logged call created or updated its contact."""
    return F.col("operation").isin(*UPSERT_OPERATIONS) & is_successful_call()


def is_retryable(status: Column) -> Column:
    """Return whether a failure is transient: no response, a rate limit or a server error."""
    return status.isNull() | (status == RATE_LIMITED) | (status >= 500)


def extract_response_id(response: Column) -> Column:
    """Extract the top-level string field `id`, or null if the response is not exactly one valid JSON object.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the response is wrapped
    in an array followed by a sentinel element that must also parse. The sentinel is the response's own hash, so the
    response cannot contain it.
    """
    sentinel = F.md5(response)
    wrapped_json = F.concat(
        F.lit("["), response, F.lit(',{"id":"'), sentinel, F.lit('"}]')
    )
    ids = F.from_json(wrapped_json, "array<struct<id:variant>>", _STRICT_JSON_OPTIONS)[
        "id"
    ]
    response_id = F.get(ids, 0)
    parsed_sentinel = F.get(ids, 1)
    is_well_formed = parsed_sentinel.try_cast("string") == sentinel
    return F.when(
        is_well_formed & (F.schema_of_variant(response_id) == "STRING"),
        response_id.try_cast("string"),
    )


def parse_numeric_id(id_text: Column) -> Column:
    """Cast an ID to bigint if it contains only ASCII digits and fits in 64 bits; otherwise return null."""
    return F.when(id_text.rlike(r"\A[0-9]+\z"), id_text.try_cast("bigint"))
