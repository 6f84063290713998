"""Strict JSON text handling on Spark's native VARIANT type.

``try_parse_json`` validates JSON with a strict parser (no single quotes, no
NaN, no leading zeros, no trailing commas) but, like most streaming parsers,
stops after the first complete value, so ``{"a":1} junk`` would pass.  To
reject trailing text in the same single parse, :func:`with_strict_json` wraps the
text as ``[<text>,<seal>]`` where the seal is a 64-bit hash of the text
itself, and accepts it only if the parse yields exactly two elements whose
second is that seal.  Trailing text after the first value either breaks the
parse, adds elements, or closes the array early (leaving the seal out); it
could only imitate the seal by containing its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_RANGE = (-(2**31), 2**31 - 1)
BIGINT_RANGE = (-(2**63), 2**63 - 1)
# Decimal numbers as text; no type suffixes, hexadecimal digits, NaN or Infinity.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_WHOLE_PART = r"^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$"


def utf8_text(raw: Column) -> Column:
    """Bytes read as UTF-8 text, or NULL when they are not valid UTF-8."""
    return F.try_validate_utf8(raw.cast("string"))


def with_strict_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add column ``name``: the VARIANT of ``text`` if it is exactly one strict JSON
    value (RFC 8259), else NULL.

    Surrounding JSON whitespace is allowed; anything else after the value is
    not.  Of members with the same name the last one counts; for this the
    session's ``spark.sql.variant.allowDuplicateKeys`` is switched on, which
    Spark reads when the query is planned.
    Built in stacked projections (text, seal, parse, root), each referenced
    by name, so the optimizer keeps one parse per row instead of inlining the
    parse into every place that uses its result.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    staged = df.withColumn("_json_text", text)
    staged = staged.withColumn("_json_seal", F.xxhash64("_json_text"))
    staged = staged.withColumn(
        "_json_wrapped",
        F.try_parse_json(
            F.concat(F.lit("["), F.col("_json_text"), F.lit(","), F.col("_json_seal").cast("string"), F.lit("]"))
        ),
    )
    w = F.col("_json_wrapped")
    exact = (F.try_variant_get(w, "$[1]", "bigint") == F.col("_json_seal")) & F.variant_get(
        w, "$[2]", "variant"
    ).isNull()
    staged = staged.withColumn(name, F.when(exact, F.variant_get(w, "$[0]", "variant")))
    return staged.drop("_json_text", "_json_seal", "_json_wrapped")


def keep_rows(df: DataFrame, condition: Column, columns: list[Column]) -> DataFrame:
    """Rows where ``condition`` holds, projected to ``columns``.

    Expressed as ``inline(CASE WHEN condition THEN array(struct(...)) END)``
    rather than a filter: Catalyst pushes filters below projections by
    substituting the projected expressions, which would re-run the JSON parse
    inside the filter, while a generator is a barrier it keeps in place.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


def is_object(v: Column) -> Column:
    """True when a (non-NULL) VARIANT is a JSON object; constant cost."""
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def is_array(v: Column) -> Column:
    """True when a (non-NULL) VARIANT is a JSON array."""
    return F.try_variant_get(v, "$", "array<variant>").isNotNull()


def member(v: Column, name: str) -> Column:
    """Member ``name`` of a JSON object (exact, case-sensitive), as VARIANT.

    SQL NULL when the member is absent; a variant null when it is JSON null.
    """
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.variant_get(v, f"$['{escaped}']", "variant")


def kind(v: Column) -> Column:
    """Type name of a scalar VARIANT ('BIGINT', 'DECIMAL(4,1)', 'DOUBLE', 'STRING', 'VOID', ...)."""
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def _in_range(x: Column, bounds: tuple[int, int]) -> Column:
    return x.between(F.lit(bounds[0]).cast("decimal(38,0)"), F.lit(bounds[1]).cast("decimal(38,0)"))


def _is_number(k: Column) -> Column:
    return k.isin("BIGINT", "DOUBLE", "INT", "SMALLINT", "TINYINT", "FLOAT") | k.startswith("DECIMAL(")


def _numeric_or_text(k: Column) -> Column:
    return _is_number(k) | (k == F.lit("STRING"))


def lenient_integer(v: Column, k: Column, bits: int) -> Column:
    """A JSON number or numeric string as a 32- or 64-bit integer, truncated toward zero.

    ``k`` is the value's :func:`kind`.  NULL for anything else (booleans,
    objects, arrays, non-numeric text) and for values outside the type's range.
    """
    target = "int" if bits == 32 else "bigint"
    # The digits before the point are cut off as text: reducing the scale first would round.
    whole = F.regexp_extract(F.try_variant_get(v, "$", "string"), _WHOLE_PART, 1)
    exact = F.when(whole != "", whole.cast("string").try_cast("decimal(38,0)")).otherwise(
        F.try_variant_get(v, "$", "decimal(38,18)")
    )
    return F.when(k == F.lit("BIGINT"), F.try_variant_get(v, "$", target)).when(
        _numeric_or_text(k), exact.try_cast(target)
    )


def lenient_double(v: Column, k: Column) -> Column:
    """A JSON number or numeric string as a double; NULL for anything else."""
    number = F.try_variant_get(v, "$", "double")
    decimal_text = F.try_variant_get(v, "$", "string").rlike(NUMBER_TEXT)
    return F.when(_is_number(k) | ((k == F.lit("STRING")) & decimal_text), number)


def text_value(v: Column, k: Column) -> Column:
    """A JSON string's text; NULL for any other kind."""
    return F.when(k == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def strict_integer_ok(v: Column, k: Column, bits: int) -> Column:
    """True if a present, non-null member is an integer literal within range."""
    bounds = INT_RANGE if bits == 32 else BIGINT_RANGE
    as_int = F.try_variant_get(v, "$", "decimal(38,0)")
    return k.isin("BIGINT", "INT", "SMALLINT", "TINYINT") & _in_range(as_int, bounds)


def strict_number_ok(k: Column) -> Column:
    return _is_number(k)


def strict_string_ok(k: Column) -> Column:
    return k == F.lit("STRING")
