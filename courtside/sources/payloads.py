"""Landed box-score documents: typed records and schema violations.

A document body is JSON mapping result-set names (``PlayerStats``,
``TeamStats``) to arrays of flat records. Each body is parsed once, to the
VARIANT type, which keeps every value's JSON type: a value that is not of its
column's type becomes NULL, a missing field is NULL and unknown fields are
dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.latest import latest_per_key
from courtside.schemas import BOX_RESULT_SETS

#: JSON types that fit a column, as VARIANT names them.
NUMBER = r"^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$"
FITTING = {"bigint": r"^BIGINT$", "double": NUMBER, "string": r"^STRING$"}
PROBLEM = "array<struct<result_set:string,field:string,problem:string>>"


def json_value(body: str = "body") -> Column:
    """An array of the body's one JSON value, or an empty array when the whole text is not one.

    Spark's parser ignores what follows a first value. So the text is parsed
    inside an array that a digest of it closes: both must come back in place.
    """
    seal = F.sha2(F.col(body).cast("binary"), 256)
    sealed = F.try_parse_json(F.concat(F.lit("[["), F.col(body), F.lit('],"'), seal, F.lit('"]')))
    parts = F.transform(
        F.array(sealed),
        lambda v: F.struct(
            F.try_variant_get(v, "$[0]", "array<variant>").alias("values"), F.try_variant_get(v, "$[1]", "string").alias("seal")
        ),
    )
    whole = F.filter(parts, lambda p: (p["seal"] == seal) & (F.array_size(p["values"]) == 1))
    return F.coalesce(F.transform(whole, lambda p: p["values"][0]), F.array().cast("array<variant>"))


def latest_documents(docs: DataFrame) -> DataFrame:
    """The latest landed document of each game (copies tie and are interchangeable)."""
    return latest_per_key(docs, ["game_id"], "fetched_at")


def _elements(value: Column | str, result_set: str) -> Column:
    return F.try_variant_get(value, f"$.{result_set}", "array<variant>")


def typed_fields(record: Column, result_set: str) -> list[Column]:
    """The columns of a record; a value of another JSON type than its column's is NULL."""
    schema, _ = BOX_RESULT_SETS[result_set]
    out = []
    for field in schema.fields:
        kind = field.dataType.simpleString()
        value = F.try_variant_get(record, f"$.{field.name}", "variant")
        fits = F.schema_of_variant(value).rlike(FITTING[kind])
        out.append(F.when(fits, F.try_variant_get(value, "$", kind)).alias(field.name))
    return out


def records(docs: DataFrame, result_set: str, keys: list[str] | None = None) -> DataFrame:
    """One typed row per element of ``result_set`` in every body that is valid JSON.

    ``keys`` are the document columns carried onto each record (default: all
    landing keys).
    """
    keys = [c for c in docs.columns if c != "body"] if keys is None else keys
    values = docs.select(*keys, F.explode(json_value()).alias("_value"))
    found = values.select(*keys, F.explode(_elements("_value", result_set)).alias("_record"))
    return found.select(*keys, *typed_fields(F.col("_record"), result_set))


def record_counts(docs: DataFrame) -> DataFrame:
    """Number of PlayerStats and TeamStats elements per document (0 when not JSON)."""
    keys = [c for c in docs.columns if c != "body"]
    values = docs.select(*keys, F.explode_outer(json_value()).alias("_value"))
    counts = [
        F.coalesce(F.array_size(_elements("_value", rs)), F.lit(0)).cast("bigint").alias(f"{rs}_records")
        for rs in BOX_RESULT_SETS
    ]
    return values.select(*keys, *counts)


def problems(value: Column, result_set: str, strict: bool = False) -> Column:
    """Array of everything in the records of ``result_set`` that breaks its schema.

    'unknown_field' names a field that is not a column, 'bad_value' a non-null
    value that is no number in a numeric column, and 'missing_required' a
    required field that is absent or null. With ``strict``, every non-null
    value that is not exactly of its column's type is a 'bad_value'.
    """
    schema, required = BOX_RESULT_SETS[result_set]
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    expected = F.create_map(*[F.lit(x) for name, kind in kinds.items() for x in (name, kind if strict or kind == "string" else "double")])

    def fits(kind: Column, column: Column) -> Column:
        number = kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        text = kind == "STRING" if strict else F.lit(True)
        return F.when(column == "bigint", kind == "BIGINT").when(column == "double", number).otherwise(text)

    def problem(field: Column, name: str) -> Column:
        return F.struct(F.lit(result_set).alias("result_set"), field.alias("field"), F.lit(name).alias("problem"))

    def of_field(entry: Column) -> Column:
        known = F.element_at(expected, entry["key"])
        kind = F.schema_of_variant(entry["value"])
        return F.when(known.isNull(), problem(entry["key"], "unknown_field")).when(
            (kind != "VOID") & ~fits(kind, known), problem(entry["key"], "bad_value")
        )

    def of_record(record: Column) -> Column:
        fields = F.map_entries(F.try_variant_get(record, "$", "map<string,variant>"))
        missing = [
            F.when(
                F.coalesce(F.schema_of_variant(F.try_variant_get(record, f"$.{name}", "variant")), F.lit("VOID")) == "VOID",
                problem(F.lit(name), "missing_required"),
            )
            for name in required
        ]
        return F.array_compact(F.concat(F.coalesce(F.transform(fields, of_field), F.array().cast(PROBLEM)), F.array(*missing)))

    return F.coalesce(F.flatten(F.transform(_elements(value, result_set), of_record)), F.array().cast(PROBLEM))


def violations(docs: DataFrame, result_sets: tuple[str, ...] = tuple(BOX_RESULT_SETS)) -> DataFrame:
    """Every schema violation of every document -> game_id, fetched_at, result_set, field, problem.

    A body that is not JSON is 'malformed'; the others are those of
    ``problems``. Empty arrays are not violations.
    """
    malformed = F.array(F.struct(F.lit(None), F.lit(None), F.lit("malformed"))).cast(PROBLEM)
    values = docs.select("game_id", "fetched_at", F.explode_outer(json_value()).alias("_value"))
    found = F.when(F.col("_value").isNull(), malformed).otherwise(
        F.array_distinct(F.concat(*[problems(F.col("_value"), rs) for rs in result_sets]))
    )
    return values.select("game_id", "fetched_at", F.explode(found).alias("_p")).select("game_id", "fetched_at", "_p.*").distinct()


def checked_documents(docs: DataFrame, result_set: str) -> DataFrame:
    """Documents with their typed ``records`` and whether all of these are ``valid``, from one parse of each body.

    A document is valid if its body is JSON and every record has only known
    fields, values exactly of their columns' types and all required ones.
    """
    keys = [c for c in docs.columns if c != "body"]
    values = docs.select(*keys, F.explode_outer(json_value()).alias("_value"))
    valid = F.col("_value").isNotNull() & (F.size(problems(F.col("_value"), result_set, strict=True)) == 0)
    typed = F.transform(_elements("_value", result_set), lambda record: F.struct(*typed_fields(record, result_set)))
    # Where every value has its column's type, all of them can be taken at once.
    schema, _ = BOX_RESULT_SETS[result_set]
    whole = F.try_variant_get("_value", f"$.{result_set}", f"array<{schema.simpleString()}>")
    checked = values.select("*", valid.alias("valid"))
    return checked.select(*keys, F.when(F.col("valid"), whole).otherwise(typed).alias("records"), "valid")
