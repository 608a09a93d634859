"""Numeric parsing and handling of null, NaN and infinite values.

Spark orders NaN above every other number and does not treat it as null, so values pass through
``nan_to_null`` or ``finite_or_null`` before they are compared or aggregated.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def is_finite(number: Column) -> Column:
    """Check whether a value is finite: false for NaN and infinities, null for null input."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return F.when(is_finite(number), number)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string with optional sign and exponent as a double. Any other string yields null.

    A plain cast is too lenient: it also accepts ``1d``, ``0x1p3`` and ``Infinity``.
    """
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_number(col: Column, data_type: DataType) -> Column:
    """Convert a numeric or decimal string column to double. NaN and all other inputs become null."""
    if isinstance(data_type, StringType):
        return parse_decimal(col)
    if isinstance(data_type, NumericType):
        return nan_to_null(col.cast("double"))
    return F.lit(None).cast("double")


def extract_json_number(document: Column, key: str) -> Column:
    """Extract the number or decimal string at a top-level key of a well-formed JSON object as a double.

    Spark's JSON parser stops after the first value. Parsing the document as the first of exactly
    two array elements makes it reject trailing content as well. The second element is a sentinel
    containing the document's hash, so a document cannot forge it and close the array early.
    """
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    checksum = F.xxhash64(document).cast("string")
    wrapped_json = F.concat(
        F.lit("["), document, F.lit(',{"seal":"'), checksum, F.lit('"}]')
    )
    parsed = F.from_json(wrapped_json, "array<map<string,string>>", strict_options)

    def extract_number(objects: Column) -> Column:
        is_well_formed = (F.size(objects) == 2) & (
            F.get(objects, 1)["seal"] == checksum
        )
        return parse_decimal(F.when(is_well_formed, F.get(objects, 0)[key]))

    # Bind ``parsed`` to a lambda variable so the JSON is parsed once rather than on every reference.
    return F.get(F.transform(F.array(parsed), extract_number), 0)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0."""
    return F.coalesce(F.try_divide(100.0 * part, total), F.lit(0.0))


def floor_div(number: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )
