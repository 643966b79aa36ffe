"""Schema-driven reshaping of nested feed records.

Each function inspects the DataFrame schema on the driver and returns one
projection, so Catalyst collapses a chain of them into a single ``Project``.
Column names are always quoted, because feed keys may contain dots or blanks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

NESTED_TYPES = (ArrayType, StructType, MapType)


def q(name: str) -> Column:
    """A column reference that survives dots, blanks and backticks in the name."""
    return F.col("`" + name.replace("`", "``") + "`")


def unwrap_struct(
    df: DataFrame, struct_col: str, keep: Iterable[str] = (), keep_first: bool = True
) -> DataFrame:
    """Lift the fields of ``struct_col`` to top-level columns, one level only.

    Columns named in ``keep`` stay (before the lifted fields, or after them when
    ``keep_first`` is false); every other column is dropped. A NULL struct gives
    NULL in each lifted field. Nested fields stay nested.
    """
    keep = [k for k in keep if k in df.columns]
    dtype = df.schema[struct_col].dataType
    if not isinstance(dtype, StructType):
        raise TypeError(f"{struct_col} is {dtype.simpleString()}, not a struct")
    lifted = [q(struct_col).getField(f.name).alias(f.name) for f in dtype.fields]
    kept = [q(k) for k in keep]
    return df.select(*(kept + lifted if keep_first else lifted + kept))


def nested_to_json(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Replace every top-level array, struct or map column with its compact JSON text.

    NULL stays NULL; struct members that are NULL are left out of the text;
    column order is unchanged.
    """
    exclude = set(exclude)
    cols = []
    for f in df.schema.fields:
        if f.name not in exclude and isinstance(f.dataType, NESTED_TYPES):
            cols.append(F.to_json(q(f.name)).alias(f.name))
        else:
            cols.append(q(f.name))
    return df.select(*cols)


def scalars_to_string(df: DataFrame, exclude: Iterable[str] = ()) -> DataFrame:
    """Cast every non-text scalar column to text, except the columns in ``exclude``.

    Nested columns are left as they are.
    """
    exclude = set(exclude)
    cols = []
    for f in df.schema.fields:
        t = f.dataType
        if f.name in exclude or isinstance(t, (StringType,) + NESTED_TYPES):
            cols.append(q(f.name))
        else:
            cols.append(q(f.name).cast("string").alias(f.name))
    return df.select(*cols)


def rename_nested_field(df: DataFrame, struct_col: str, field: str, new_name: str) -> DataFrame:
    """Rename one field of a top-level struct, keeping its position, type and value.

    A NULL struct stays NULL. If the column or the field is absent, or the
    column is not a struct, the input is returned unchanged.
    """
    if struct_col not in df.columns:
        return df
    dtype = df.schema[struct_col].dataType
    if not isinstance(dtype, StructType) or field not in dtype.fieldNames():
        return df
    renamed = StructType(
        [
            StructField(new_name if f.name == field else f.name, f.dataType, f.nullable, f.metadata)
            for f in dtype.fields
        ]
    )
    return df.withColumn(struct_col, q(struct_col).cast(renamed))


def json_array_elements(text: Column) -> Column:
    """Elements of a JSON array held as text, as ``array<variant>``.

    Text holding a JSON string whose content is itself a JSON array is unwrapped
    once. Anything else (objects, scalars, unparseable text, NULL) gives NULL.
    """
    doc = F.try_parse_json(text)
    inner = F.try_parse_json(F.try_variant_get(doc, "$", "string"))
    doc = F.when(F.schema_of_variant(doc) == "STRING", inner).otherwise(doc)
    return F.try_variant_get(doc, "$", "array<variant>")


def variant_as_text(v: Column) -> Column:
    """A JSON value as text: strings as they are, JSON null as NULL, others as compact JSON.

    Objects come out with their keys sorted.
    """
    return (
        F.when(F.is_variant_null(v), F.lit(None).cast("string"))
        .when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
        .otherwise(F.to_json(v))
    )


#: In JSON text, whatever comes before the next number, whole strings included, and that number.
_UP_TO_NUMBER = r'''\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)(-?[0-9][0-9.eE+-]*+)'''


def json_text_to_string_array(text: Column) -> Column:
    """Pin JSON text to ``array<string>`` (see :func:`to_string_array`); numbers stay as written (``1.50``)."""
    doc = F.try_parse_json(text)
    array = F.when(F.schema_of_variant(doc) == "STRING", F.try_variant_get(doc, "$", "string")).otherwise(text)
    # Spark parses numbers and writes them anew, but leaves text alone: so numbers get quotes first.
    quoted = F.regexp_replace(array, _UP_TO_NUMBER, '$1"$2"')
    written = F.coalesce(F.from_json(quoted, "array<string>"), F.array().cast("array<string>"))
    number = lambda v: F.schema_of_variant(v).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.zip_with(json_array_elements(text), written, lambda v, w: F.when(number(v) & w.isNotNull(), w).otherwise(variant_as_text(v)))


def to_string_array(c: str | Column, dtype: DataType) -> Column:
    """Pin a loosely typed column to ``array<string>`` whatever type a batch inferred.

    * text: parsed as JSON; an array keeps its elements, a JSON string holding
      an array is unwrapped once, anything else gives NULL;
    * arrays of text stay as they are, arrays of numbers or booleans are cast
      element by element, arrays of structs, arrays or maps become compact JSON
      per element;
    * any other type gives NULL.
    """
    col = q(c) if isinstance(c, str) else c
    if isinstance(dtype, StringType):
        return json_text_to_string_array(col)
    if isinstance(dtype, ArrayType):
        et = dtype.elementType
        if isinstance(et, StringType):
            return col
        if isinstance(et, (NumericType, BooleanType)):
            return F.transform(col, lambda e: e.cast("string"))
        if isinstance(et, NESTED_TYPES):
            return F.transform(col, lambda e: F.to_json(e))
        return F.transform(col, lambda e: e.cast("string"))
    return F.lit(None).cast("array<string>")


def pin_string_array(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` with its :func:`to_string_array` form; absent columns are left absent."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    return df.withColumn(column, to_string_array(column, dtype).cast("array<string>"))
