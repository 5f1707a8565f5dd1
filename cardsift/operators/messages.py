"""Decode scoring requests from the message broker, in batch or streaming mode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from cardsift.functions.payloads import get_member_text, parse_request
from cardsift.operators.prepare import cast_fields, with_pushdown_barrier
from cardsift.schema import UNLABELED_FIELDS

STATUS_OK = "ok"


def decode_requests(messages_df: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` and add ``status`` and the seven typed transaction fields.

    ``status`` is ``ok``, ``empty`` or ``malformed``; the fields are null unless it is ``ok``.
    Invalid payloads never fail the job, and their rows are kept.
    """
    payload = col("payload")
    request = col("request")
    status = (
        when(payload.isNull() | (payload == ""), "empty")
        .when(request.isNull(), "malformed")
        .otherwise(STATUS_OK)
    )
    raw_fields_df = with_pushdown_barrier(
        messages_df, "request", parse_request(payload)
    ).select(
        *messages_df.columns,
        status.alias("status"),
        *(get_member_text(request, name).alias(name) for name in UNLABELED_FIELDS),
    )
    return cast_fields(raw_fields_df)
