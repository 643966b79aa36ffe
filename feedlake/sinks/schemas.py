"""Schema comparison and merging for tables whose schema grows with their feed.

Names are compared exactly (case counts). A batch may add fields, nested ones
too, and may widen ``int`` to ``bigint`` or ``float`` to ``double``; any other
type change is a conflict that must stop the write.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

_INTEGRAL_RANK = {ByteType: 0, ShortType: 1, IntegerType: 2, LongType: 3}


@dataclass(frozen=True)
class TypeConflict:
    """A field whose type differs between the table and a batch in a way that cannot be merged."""

    path: str
    table_type: str
    batch_type: str


def _widen(t: DataType, b: DataType) -> DataType | None:
    """The wider of two numeric types if one safely widens to the other, else None."""
    if type(t) in _INTEGRAL_RANK and type(b) in _INTEGRAL_RANK:
        return t if _INTEGRAL_RANK[type(t)] >= _INTEGRAL_RANK[type(b)] else b
    if {type(t), type(b)} == {FloatType, DoubleType}:
        return DoubleType()
    return None


def merge_types(t: DataType, b: DataType, path: str, conflicts: list[TypeConflict]) -> DataType:
    """Merge a table type with a batch type, recording conflicts; returns the merged type."""
    if t == b:
        return t
    if isinstance(b, NullType):
        return t
    if isinstance(t, NullType):
        return b
    if isinstance(t, StructType) and isinstance(b, StructType):
        return merge_structs(t, b, path, conflicts)
    if isinstance(t, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(merge_types(t.elementType, b.elementType, path + "[]", conflicts), True)
    if isinstance(t, MapType) and isinstance(b, MapType):
        k = merge_types(t.keyType, b.keyType, path + "{key}", conflicts)
        v = merge_types(t.valueType, b.valueType, path + "{value}", conflicts)
        return MapType(k, v, True)
    wider = _widen(t, b)
    if wider is not None:
        return wider
    conflicts.append(TypeConflict(path, t.simpleString(), b.simpleString()))
    return t


def merge_structs(t: StructType, b: StructType, path: str, conflicts: list[TypeConflict]) -> StructType:
    """Table fields in their order (merged), then fields only the batch has, in batch order."""
    batch_fields = {f.name: f for f in b.fields}
    fields = []
    for f in t.fields:
        sub = f"{path}.{f.name}" if path else f.name
        if f.name in batch_fields:
            fields.append(StructField(f.name, merge_types(f.dataType, batch_fields[f.name].dataType, sub, conflicts), True))
        else:
            fields.append(StructField(f.name, f.dataType, True))
    known = set(t.fieldNames())
    fields += [StructField(f.name, f.dataType, True) for f in b.fields if f.name not in known]
    return StructType(fields)


def merge_schemas(table: StructType, batch: StructType, stamp_column: str | None = None) -> tuple[StructType, list[TypeConflict]]:
    """Merge a batch schema into a table schema; the stamp column, if named, stays last."""
    conflicts: list[TypeConflict] = []
    merged = merge_structs(table, batch, "", conflicts)
    if stamp_column and stamp_column in merged.fieldNames():
        rest = [f for f in merged.fields if f.name != stamp_column]
        merged = StructType(rest + [merged[stamp_column]])
    return merged, conflicts


def type_change_allowed(t: DataType, b: DataType) -> bool:
    """True when a batch type can be written into a table type by widening or adding nested fields."""
    conflicts: list[TypeConflict] = []
    merge_types(t, b, "", conflicts)
    return not conflicts


def nullable(schema: StructType) -> StructType:
    """The same schema with every field, at every depth, nullable."""

    def relax(t: DataType) -> DataType:
        if isinstance(t, StructType):
            return StructType([StructField(f.name, relax(f.dataType), True) for f in t.fields])
        if isinstance(t, ArrayType):
            return ArrayType(relax(t.elementType), True)
        if isinstance(t, MapType):
            return MapType(relax(t.keyType), relax(t.valueType), True)
        return t

    return relax(schema)


def ddl_type(t: DataType) -> str:
    """A type in Spark DDL with every field name quoted, so odd names survive."""
    if isinstance(t, StructType):
        inner = ", ".join(f"`{f.name.replace('`', '``')}`: {ddl_type(f.dataType)}" for f in t.fields)
        return f"STRUCT<{inner}>"
    if isinstance(t, ArrayType):
        return f"ARRAY<{ddl_type(t.elementType)}>"
    if isinstance(t, MapType):
        return f"MAP<{ddl_type(t.keyType)}, {ddl_type(t.valueType)}>"
    return t.simpleString()


def ddl_columns(schema: StructType) -> str:
    """A column list for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name.replace('`', '``')}` {ddl_type(f.dataType)}" for f in schema.fields)
