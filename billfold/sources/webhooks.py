"""Parse landed provider webhook deliveries into typed billing events.

A delivery is kept when its body is a JSON object with a non-empty text ``id`` and
``type``, an integer ``created`` and an object ``data.object``;
anything else goes to a quarantine frame with its reasons.  Redeliveries collapse
to one event per id: the earliest delivery supplies the content, and the
delivery count and first and last arrival are kept.  A checkout's
``metadata.temporaryPassword`` is dropped before anything is stored.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The fields of the event object that billing reads, across its three shapes
# (checkout session, subscription, invoice) and the other provider objects.
OBJECT_SCHEMA = (
    "id STRING, object STRING, status STRING, customer STRING, customer_email STRING, "
    "email STRING, subscription STRING, "
    "metadata MAP<STRING, STRING>, "
    "items STRUCT<data: ARRAY<STRUCT<price: STRUCT<id: STRING>>>>, "
    "cancel_at_period_end BOOLEAN, current_period_start BIGINT, current_period_end BIGINT, "
    "trial_start BIGINT, trial_end BIGINT, canceled_at BIGINT, "
    "amount_due BIGINT, amount_paid BIGINT"
)

SECRET_KEYS = ("temporaryPassword",)


def reject_reasons(body: Column) -> Column:
    """Every reason to reject a delivery, in a fixed order; empty if it is valid.

    The body is parsed as the first item of an array that a marker ends, because the
    parser stops at the end of a value: text after the closing brace breaks the array.
    A repeated key counts with its last value.
    """
    parsed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"end"]')))

    def kind(path: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.try_variant_get(parsed, path, "variant")), F.lit(""))

    def text(path: str) -> Column:
        return (kind(path) == "STRING") & (F.try_variant_get(parsed, path, "string") != "")

    whole = (kind("$[0]").startswith("OBJECT") & F.coalesce(F.try_variant_get(parsed, "$[1]", "string") == "end", F.lit(False))
             & (kind("$[2]") == ""))
    checks = {"invalid_id": text("$[0].id"), "invalid_type": text("$[0].type"), "invalid_created": kind("$[0].created") == "BIGINT",
              "invalid_object": kind("$[0].data.object").startswith("OBJECT")}
    return F.when(whole, F.array_compact(F.array(*(F.when(~holds, F.lit(reason)) for reason, holds in checks.items())))
                  ).otherwise(F.array(F.lit("invalid_json")))


def _mentions_secret(text: Column) -> Column:
    return reduce(or_, (text.contains(key) for key in SECRET_KEYS))


def _without_secrets(obj_json: Column) -> Column:
    """The object's JSON text with secret metadata keys removed (other keys keep types).

    Only objects whose text mentions a secret key are rebuilt; the rest pass
    through as they landed.
    """
    m = F.from_json(obj_json, "map<string,variant>")
    meta = F.from_json(F.to_json(m["metadata"]), "map<string,variant>")
    clean_meta = F.map_filter(meta, lambda k, v: ~k.isin(*SECRET_KEYS))
    new_meta = F.parse_json(F.to_json(clean_meta))
    rebuilt = F.map_concat(F.map_filter(m, lambda k, v: k != "metadata"),
                           F.create_map(F.lit("metadata"), new_meta))
    return F.when(~_mentions_secret(obj_json) | meta.isNull(), obj_json).otherwise(F.to_json(rebuilt))


def split_deliveries(webhook_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` deliveries; valid rows gain ``event_id``, rejected ones ``reasons``."""
    checked = webhook_events.select("received_at", "body", reject_reasons(F.col("body")).alias("reasons"))
    valid = checked.where(F.size("reasons") == 0).select(
        "received_at", "body", F.get_json_object("body", "$.id").alias("event_id"))
    return valid, checked.where(F.size("reasons") > 0)


def ingest_webhook_events_split(webhook_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(events, rejected)``: one typed row per valid event id, and the quarantine."""
    valid, rejected = split_deliveries(webhook_events)
    # Partial aggregates per event id: a redelivered or hot id never gathers its
    # deliveries in one place, only the winning body travels on.
    per_id = valid.groupBy("event_id").agg(
        F.min_by(F.col("body"), F.struct("received_at", "body")).alias("body"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"))
    env = F.from_json(F.col("body"),
                      f"type STRING, created BIGINT, data STRUCT<object: STRING>")
    parsed = per_id.withColumn("env", env).withColumn(
        "obj", F.from_json(F.col("env.data.object"), OBJECT_SCHEMA))
    obj = F.col("obj")
    kind = obj["object"]
    customer = F.when(kind == "customer", obj["id"]).otherwise(obj["customer"])
    email = F.coalesce(F.trim(obj["customer_email"]), obj["metadata"]["userEmail"])
    events = parsed.select(
        "event_id", F.col("env.type").alias("event_type"),
        F.timestamp_seconds("env.created").cast("timestamp_ntz").alias("created"),
        obj["id"].alias("object_id"), kind.alias("object_kind"), customer.alias("customer"),
        email.alias("customer_email"), "first_received_at", "last_received_at", "deliveries",
        _without_secrets(F.col("env.data.object")).alias("object_json"),
        F.col("env.created").alias("created_epoch"),
        obj["status"].alias("status"), obj["subscription"].alias("subscription"),
        F.map_filter(obj["metadata"], lambda k, v: ~k.isin(*SECRET_KEYS)).alias("metadata"),
        F.try_element_at(obj["items"]["data"], F.lit(1))["price"]["id"].alias("price_id"),
        obj["cancel_at_period_end"].alias("cancel_at_period_end"),
        obj["current_period_start"].alias("current_period_start"),
        obj["current_period_end"].alias("current_period_end"),
        obj["trial_start"].alias("trial_start"), obj["trial_end"].alias("trial_end"),
        obj["canceled_at"].alias("canceled_at"),
        obj["amount_due"].alias("amount_due"), obj["amount_paid"].alias("amount_paid"))
    return events, rejected


def merge_events(events: DataFrame) -> DataFrame:
    """One row per event id from events that were parsed in several batches.

    The earliest delivery supplies the content, as within one batch.
    """
    counted = ("event_id", "first_received_at", "last_received_at", "deliveries")
    content = [c for c in events.columns if c not in counted]
    merged = events.groupBy("event_id").agg(
        F.min_by(F.struct(*content), F.struct("first_received_at", "object_json")).alias("c"),
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("deliveries").alias("deliveries"))
    return merged.select(*[F.col(f"c.{c}") if c in content else F.col(c) for c in events.columns])


def storable(text: Column) -> Column:
    """Received text as it may be stored: NULL if it names a secret."""
    return F.when(~_mentions_secret(text), text)


def storable_rejects(rejected: DataFrame) -> DataFrame:
    """Rejected deliveries as they may be stored."""
    return rejected.withColumn("body", storable(F.col("body")))


EVENT_COLUMNS = ["event_id", "event_type", "created", "object_id", "object_kind", "customer",
                 "customer_email", "first_received_at", "last_received_at", "deliveries",
                 "object_json"]


def ingest_webhook_events(webhook_events: DataFrame) -> DataFrame:
    return ingest_webhook_events_split(webhook_events)[0]
