"""Strict parsing of stored order-service responses.

Stored copies of a response are dropped first.  Each order of a body is then
parsed into a value of Spark's binary ``variant`` type of its own, so the size
of a response is not limited by that of one value, and every check is a
row-local expression over these values.  The checks, in the order their
reason is reported:

``http_status``      the status is not 200
``malformed_json``   the body is not a JSON document
``missing_orders``   the document is not an object with an ``orders`` array
``missing_key``      an order lacks one of its 18 keys or an item one of its 11
``items_not_array``  an order's ``items`` is null or not an array
``bad_type``         a value is neither null nor of its field's JSON type

Stored copies of a response (rows equal in ``response_id``) count once.
The effective response of a (source, run_date) is its valid response with
the latest ``fetched_at``, ties to the larger ``response_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas

_TEXT_TYPES = ("STRING",)
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

REASONS = ("http_status", "malformed_json", "missing_orders", "missing_key", "items_not_array", "bad_type")


def _value_type(obj: Column, field: str) -> Column:
    """Variant type name of ``obj.field`` ('VOID' for JSON null, null when absent)."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{field}", "variant"))


def _is_text(t: Column) -> Column:
    return t.isin("VOID", *_TEXT_TYPES)


def _is_number(t: Column) -> Column:
    return t.isin("VOID", "FLOAT", "DOUBLE", *_INTEGER_TYPES) | t.startswith("DECIMAL(")


def _is_integer(t: Column) -> Column:
    # JSON integers parse to an integer type; 2.0 parses to DECIMAL(1,0).
    return t.isin("VOID", *_INTEGER_TYPES) | (t.startswith("DECIMAL(") & t.endswith(",0)"))


def _items(order: Column) -> Column:
    return F.try_variant_get(order, "$.items", "array<variant>")


def _any(flags: list[Column]) -> Column:
    out = flags[0]
    for f in flags[1:]:
        out = out | f
    return out


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once.

    Catalyst does not share repeated subexpressions inside lambda functions,
    so a value that a lambda body uses several times is bound to a lambda
    variable by a one-element ``transform`` instead.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _types(obj: Column, fields: tuple[str, ...]) -> Column:
    """Struct of the variant type names of ``obj``'s fields, each looked up once."""
    return F.struct(*[_value_type(obj, f).alias(f) for f in fields])


def _item_flags(item: Column) -> Column:
    """(missing, bad) for one item: one type lookup per field (null type = key absent)."""

    def flags(t: Column) -> Column:
        missing = _any([t[f].isNull() for f in schemas.ITEM_FIELDS])
        item_id = t["item_id"]
        bad = _any(
            [~(_is_text(item_id) | _is_number(item_id))]
            + [~_is_text(t[f]) for f in schemas.ITEM_TEXT_FIELDS]
            + [~_is_number(t[f]) for f in ("quantity",) + schemas.ITEM_NUMBER_FIELDS]
        )
        return F.struct(missing.alias("missing"), bad.alias("bad"))

    return _let(_types(item, schemas.ITEM_FIELDS), flags)


def _order_flags(order: Column) -> Column:
    """(missing, not_array, bad) for one order and its items, in one pass over its fields."""
    bound = F.struct(
        _types(order, schemas.HEADER_FIELDS).alias("types"),
        F.try_variant_get(order, "$.items", "variant").isNotNull().alias("items_present"),
        _items(order).alias("items"),
    )

    def flags(b: Column) -> Column:
        t, items = b["types"], b["items"]
        item_flags = F.transform(F.coalesce(items, F.array().cast("array<variant>")), _item_flags)

        def combine(per_item: Column) -> Column:
            missing = _any([t[f].isNull() for f in schemas.HEADER_FIELDS] + [~b["items_present"]]) | F.exists(
                per_item, lambda f: f["missing"]
            )
            bad = _any(
                [~_is_text(t[f]) for f in schemas.HEADER_TEXT_FIELDS]
                + [~_is_number(t[f]) for f in schemas.HEADER_NUMBER_FIELDS]
                + [~_is_integer(t[f]) for f in schemas.HEADER_INTEGER_FIELDS]
            ) | F.exists(per_item, lambda f: f["bad"])
            return F.struct(
                F.coalesce(missing, F.lit(True)).alias("missing"),
                items.isNull().alias("not_array"),
                F.coalesce(bad, F.lit(True)).alias("bad"),
            )

        return _let(item_flags, combine)

    return _let(bound, flags)


def order_flags(orders: Column) -> Column:
    """Per-order check results of a parsed orders array."""
    return F.transform(orders, _order_flags)


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_document(body: Column, kind: str, closing: Column, is_closing) -> Column:
    """The one JSON document that a body consists of, read as ``kind``; null when the body is anything else.

    The body is read as the first element of an array that ends with ``closing``, an element made from a hash of the
    body. Text after the document breaks the array, further documents lengthen it, and a body that closes
    the array itself lacks the hash.
    """
    elements = F.from_json(F.concat(F.lit("["), body, F.lit(", "), closing, F.lit("]")), f"array<{kind}>", _STRICT)
    return _let(elements, lambda e: F.when((F.size(e) == 2) & is_closing(F.get(e, F.lit(1))), F.get(e, F.lit(0))))


def parsed_orders(body: Column) -> Column:
    """The ``orders`` array of a JSON object, one value per order; null where there is none."""
    end = F.md5(body)
    closing = F.concat(F.lit('{"end": "'), end, F.lit('"}'))
    return _only_document(body, "struct<orders: array<variant>, end: string>", closing, lambda last: last["end"] == end)["orders"]


def _is_json(body: Column) -> Column:
    end = F.md5(body)
    text = _only_document(body, "string", F.concat(F.lit('"'), end, F.lit('"')), lambda last: last == end)
    return text.isNotNull() | F.coalesce(F.trim(body) == "null", F.lit(False))


def rejection_reason(http_status: Column, body: Column, orders: Column, flags: Column) -> Column:
    """First failing check of a response, or null when it is valid.

    ``flags`` is ``order_flags(orders)``, computed once per response.
    """
    return (
        F.when(F.coalesce(http_status != 200, F.lit(True)), F.lit("http_status"))
        .when(orders.isNull() & ~_is_json(body), F.lit("malformed_json"))
        .when(orders.isNull(), F.lit("missing_orders"))
        .when(F.exists(flags, lambda f: f["missing"]), F.lit("missing_key"))
        .when(F.exists(flags, lambda f: f["not_array"]), F.lit("items_not_array"))
        .when(F.exists(flags, lambda f: f["bad"]), F.lit("bad_type"))
    )


def _computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    The columns come out of a one-element ``inline`` (a lateral view).  A
    filter above it can only refer to them as attributes, so Catalyst cannot
    copy the expressions into pushed-down filter conditions - which would
    otherwise parse a body once per check that refers to it.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def checked_responses(batches: DataFrame) -> DataFrame:
    """Every response with its parsed ``orders`` array and a ``reason`` (null when valid).

    Stored copies are equal rows, so any copy will do. They are dropped before parsing, which
    also deals the bodies evenly over the tasks. Where an order or item repeats a key, its last value counts if
    the session allows repeated keys (``salesmart.config.RECOMMENDED_SETTINGS``); otherwise the response is rejected.
    """
    parsed = _computed_once(batches.dropDuplicates(["response_id"]), orders=parsed_orders(F.col("body")))
    parsed = _computed_once(parsed, _flags=order_flags(F.col("orders")))
    checked = _computed_once(
        parsed, reason=rejection_reason(F.col("http_status"), F.col("body"), F.col("orders"), F.col("_flags"))
    )
    return checked.drop("_flags", "body")


def valid_responses(batches: DataFrame) -> DataFrame:
    """Distinct valid responses with their parsed ``orders`` array."""
    return checked_responses(batches).where(F.col("reason").isNull()).drop("reason")


def rejected_responses(batches: DataFrame) -> DataFrame:
    """Every distinct response the strict parser rejects, with the first reason that applies."""
    return rejected(checked_responses(batches))


def rejected(checked: DataFrame) -> DataFrame:
    """The rejected ones of checked responses."""
    return checked.where(F.col("reason").isNotNull()).select(
        "response_id", "source", "run_date", "fetched_at", "http_status", "reason"
    )


def effective_responses(batches: DataFrame) -> DataFrame:
    """The valid response with the latest fetched_at (ties: larger id) per (source, run_date)."""
    return latest_valid(checked_responses(batches))


def latest_valid(checked: DataFrame) -> DataFrame:
    """The effective ones of checked responses.

    ``row_number() = 1`` lets Spark keep only each task's best response per
    (source, run_date) before the shuffle, so a source-day with very many
    reruns never lands whole in one task.
    """
    w = Window.partitionBy("source", "run_date").orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return (
        checked.where(F.col("reason").isNull())
        .drop("reason")
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def response_orders(responses: DataFrame) -> DataFrame:
    """One row per order of parsed responses: the raw order value and its 1-based position."""
    return responses.select(
        "response_id", "source", "run_date", "fetched_at",
        F.posexplode("orders").alias("_pos", "order"),
    ).select(
        "response_id", "source", "run_date", "fetched_at",
        (F.col("_pos") + 1).cast("int").alias("order_pos"), "order",
    )


def _field(obj: Column, name: str, spark_type: str) -> Column:
    return F.variant_get(obj, f"$.{name}", spark_type).alias(name)


def header_columns(order: Column) -> list[Column]:
    """The 17 header fields of an order with their JSON values (order_date as text)."""
    cols = [_field(order, f, "string") for f in schemas.HEADER_TEXT_FIELDS]
    cols += [_field(order, f, "double") for f in schemas.HEADER_NUMBER_FIELDS]
    cols += [_field(order, "items_count", "bigint")]
    return cols


def item_columns(item: Column) -> list[Column]:
    """The 11 line fields of an item; a numeric item_id becomes its decimal digits."""
    cols = [_field(item, "item_id", "string")]
    cols += [_field(item, f, "string") for f in schemas.ITEM_TEXT_FIELDS]
    cols += [_field(item, "quantity", "bigint")]
    cols += [_field(item, f, "double") for f in schemas.ITEM_NUMBER_FIELDS]
    return cols


def order_headers(orders: DataFrame) -> DataFrame:
    """Project the 17 header fields of each order; items and unknown keys are dropped."""
    return orders.select("response_id", "run_date", "order_pos", *header_columns(F.col("order")))


def order_lines(orders: DataFrame) -> DataFrame:
    """Unnest each order's items, carrying the parent order_id; an empty array gives no rows."""
    exploded = orders.select(
        "response_id", "run_date", "order_pos",
        F.variant_get(F.col("order"), "$.order_id", "string").alias("order_id"),
        F.posexplode(_items(F.col("order"))).alias("_pos", "item"),
    )
    return exploded.select(
        "response_id", "run_date", "order_pos",
        (F.col("_pos") + 1).cast("int").alias("item_pos"),
        "order_id", *item_columns(F.col("item")),
    )
