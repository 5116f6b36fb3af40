"""User API responses: validate each body, then decode its user records.

The elements of ``results`` are parsed once into VARIANTs; the user fields are then read
by path with declared types. Integer fields accept JSON integers only, so a quoted number gives
null for that field alone, and an element without a user object is skipped without
affecting its neighbours.

Outcomes, first that applies:

- ``missing``: no body (a timed-out request).
- ``invalid``: not exactly one complete JSON value (HTML pages, cut-off text).
- ``error``: JSON, but not an object with an array member ``results``.
- ``empty``: ``results`` has no elements.
- ``ok``: usable; ``n_records`` counts the elements of ``results``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING, INVALID, ERROR, EMPTY, OK = "missing", "invalid", "error", "empty", "ok"
UNUSABLE = (MISSING, INVALID, ERROR)


@dataclass(frozen=True)
class UserField:
    """One output column: its JSON path below the user object and its Spark type."""

    name: str
    path: str
    type: str


# The declared user record: output order, path inside ``user`` and type.
USER_FIELDS: tuple[UserField, ...] = (
    UserField("email", "$.email", "string"),
    UserField("gender", "$.gender", "string"),
    UserField("username", "$.username", "string"),
    UserField("phone", "$.phone", "string"),
    UserField("registered", "$.registered", "bigint"),
    UserField("dob", "$.dob", "bigint"),
    UserField("city", "$.location.city", "string"),
    UserField("state", "$.location.state", "string"),
    UserField("last", "$.name.last", "string"),
)


# The parts of the nested objects that are kept when records are read as they are.
NAME_FIELDS = tuple(UserField(part, f"$.name.{part}", "string") for part in ("title", "first", "last"))
LOCATION_FIELDS = (
    *(UserField(part, f"$.location.{part}", "string") for part in ("street", "city", "state")),
    UserField("zip", "$.location.zip", "bigint"),
)
CELL = UserField("cell", "$.cell", "string")


def _is_single_json_value(body: Column) -> Column:
    # As a member of an object with another one behind it, a body that is cut off, or that
    # carries on after its value, changes the object's keys or breaks it.
    wrapped = F.concat(F.lit('{"value":'), body, F.lit(',"~end~":0}'))
    return F.json_object_keys(wrapped) == F.array(F.lit("value"), F.lit("~end~"))


def _without_repeats(fields: Sequence[UserField]) -> str:
    """The type of an element that keeps the user's ``fields``, each nested object once."""
    tree: dict = {}
    for f in fields:
        *above, leaf = f.path.split(".")[1:]
        at = tree
        for name in above:
            at = at.setdefault(name, {})
        at[leaf] = None

    def ddl(node: dict | None) -> str:
        return "variant" if node is None else "struct<" + ",".join(f"`{k}`:{ddl(v)}" for k, v in node.items()) + ">"

    return f"user {ddl(tree)}"


def parsed_results(body: Column) -> Column:
    """The elements of ``results``, however long their texts are.

    An object that repeats a key cannot be held as a VARIANT. Only in bodies with such an
    object each element is parsed for itself, and only of the element that holds it the
    declared fields are read instead. There the last value of a repeated key counts.
    """
    long = {"maxStringLen": str(2**31 - 1)}

    def elements(type: str) -> Column:
        return F.from_json(body, f"results array<{type}>", long)["results"]

    declared = _without_repeats([*USER_FIELDS, *NAME_FIELDS, *LOCATION_FIELDS, CELL])

    def element(text: Column) -> Column:
        return F.coalesce(F.try_parse_json(text), F.try_parse_json(F.to_json(F.from_json(text, declared, long))))

    return F.coalesce(elements("variant"), F.transform(elements("string"), element))


def with_outcome(responses: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``outcome``, ``n_records`` and ``_results`` (ARRAY<VARIANT>, null unless usable)."""
    body = F.col(body_col)
    parsed = responses.withColumn("_valid", _is_single_json_value(body)).withColumn("_results", parsed_results(body))
    outcome = (
        F.when(body.isNull(), MISSING)
        .when(~F.coalesce(F.col("_valid"), F.lit(False)), INVALID)
        .when(F.col("_results").isNull(), ERROR)
        .when(F.size("_results") == 0, EMPTY)
        .otherwise(OK)
    )
    n = F.when(outcome == OK, F.size("_results")).otherwise(0).cast("bigint")
    return parsed.withColumn("outcome", outcome).withColumn("n_records", n).drop("_valid")


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per response: ``response_id``, ``status``, ``outcome``, ``n_records``."""
    return with_outcome(responses.select("response_id", "status", "body")).select(
        "response_id", "status", "outcome", "n_records"
    )


def _integer(v: Column) -> Column:
    return F.when(F.schema_of_variant(v) == "BIGINT", v.cast("bigint"))


def user_columns(user: Column, fields: Sequence[UserField] = USER_FIELDS) -> list[Column]:
    out = []
    for f in fields:
        value = F.variant_get(user, f.path, "variant")
        col = _integer(value) if f.type == "bigint" else F.try_variant_get(user, f.path, f.type)
        out.append(col.alias(f.name))
    return out


def _is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


def _user_objects(responses: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep``, ``pos`` and the user object ``_u`` of every element that holds one."""
    usable = responses.where(F.col("outcome") == OK).select(*keep, F.posexplode("_results").alias("pos", "_e"))
    users = usable.select(*keep, F.col("pos").cast("int").alias("pos"), F.variant_get(F.col("_e"), "$.user", "variant").alias("_u"))
    return users.where(_is_object(F.col("_u")))


def decode_user_records(
    responses: DataFrame, keep: Sequence[str] = ("response_id",), fields: Sequence[UserField] = USER_FIELDS
) -> DataFrame:
    """One row per element of ``results`` holding a user object, in element order.

    Expects the output of ``with_outcome``; only ``ok`` responses contribute.
    """
    return _user_objects(responses, keep).select(*keep, "pos", *user_columns(F.col("_u"), fields))


def read_user_objects(responses: DataFrame, keep: Sequence[str] = ("response_id",)) -> DataFrame:
    """User records with ``name`` and ``location`` kept as nested objects.

    A nested object that is missing or null is null as a whole.
    """
    cols = list(dict.fromkeys([*keep, "body"]))
    users = _user_objects(with_outcome(responses.select(*cols)), keep)
    user = F.col("_u")

    def nested(name: str, fields: Sequence[UserField]) -> Column:
        return F.when(_is_object(F.variant_get(user, f"$.{name}", "variant")), F.struct(*user_columns(user, fields))).alias(name)

    def flat(*names: str, type: str = "string") -> list[Column]:
        return user_columns(user, [UserField(n, f"$.{n}", type) for n in names])

    return users.select(
        *keep,
        "pos",
        *flat("gender"),
        nested("name", NAME_FIELDS),
        nested("location", LOCATION_FIELDS),
        *flat("email", "username"),
        *flat("registered", "dob", type="bigint"),
        *flat("phone", "cell"),
    )


def land_user_records(responses: DataFrame, keep: Sequence[str] = ("response_id",)) -> DataFrame:
    """Flat user records of the usable responses (see ``decode_user_records``)."""
    cols = list(dict.fromkeys([*keep, "response_id", "body"]))
    return decode_user_records(with_outcome(responses.select(*cols)), keep=keep)


def quarantined_responses(responses: DataFrame) -> DataFrame:
    """Responses that cannot be decoded, with their outcome, for inspection and replay."""
    return with_outcome(responses).where(F.col("outcome").isin(*UNUSABLE)).drop("_results", "n_records")
