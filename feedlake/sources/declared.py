"""Declared record types: one schema for every batch of a feed, whatever its files hold.

Inferred types follow the data, so a day without a field or attribute, or with
other values in it, gets another schema. These helpers give all batches the same
one: declared by the feed, or found once for all chunks of a large load.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from feedlake.functions.shapes import NESTED_TYPES, q
from feedlake.functions.times import parse_date, parse_timestamp
from feedlake.sinks.schemas import nullable
from feedlake.stores import open_store

_TEXT_TAG = "_VALUE"


def as_schema(schema: StructType | str) -> StructType:
    """A schema given as such or as DDL text, with every field nullable."""
    return nullable(StructType.fromDDL(schema) if isinstance(schema, str) else schema)


def override_types(inferred: StructType, declared: StructType | str) -> StructType:
    """The inferred schema with the declared types for those of its columns that have one."""
    types = {f.name: f.dataType for f in as_schema(declared).fields}
    return StructType([StructField(f.name, types.get(f.name, f.dataType), True) for f in inferred.fields])


def _common_type(a: DataType, b: DataType, xml: bool) -> DataType:
    if a == b or isinstance(b, NullType):
        return a
    if isinstance(a, NullType):
        return b
    if isinstance(a, StructType) and isinstance(b, StructType):
        return common_schema([a, b], xml)
    if isinstance(a, ArrayType) and isinstance(b, ArrayType):
        return ArrayType(_common_type(a.elementType, b.elementType, xml), True)
    if xml and isinstance(a, ArrayType) != isinstance(b, ArrayType):
        many, one = (a, b) if isinstance(a, ArrayType) else (b, a)
        return ArrayType(_common_type(many.elementType, one, xml), True)
    if xml and isinstance(a, StructType) != isinstance(b, StructType):
        # Elements without attributes are plain text beside others that have some.
        some, plain = (a, b) if isinstance(a, StructType) else (b, a)
        return common_schema([some, StructType([StructField(_TEXT_TAG, plain, True)])], xml)
    if {type(a), type(b)} == {LongType, DoubleType}:
        return DoubleType()
    return StringType()


def common_schema(schemas: Iterable[StructType], xml: bool = False) -> StructType:
    """The schema that inference over all batches together gives, from the schemas inferred for each.

    Whole numbers beside fractions are fractions; any other two types are text.
    In ``xml``, an element that is repeated somewhere is an array, and one that
    has attributes somewhere is a struct. Columns stand by name, a damaged-line column last.
    """

    def merge(a: StructType, b: StructType) -> StructType:
        types = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            types[f.name] = _common_type(types[f.name], f.dataType, xml) if f.name in types else f.dataType
        return StructType([StructField(n, types[n], True) for n in sorted(types, key=lambda n: (n == "_corrupt_record", n))])

    return reduce(merge, map(nullable, schemas))


def text_as(text: Column, dtype: DataType) -> Column:
    """Text as a value of the declared type; unreadable text gives NULL.

    Whole numbers are digits with an optional minus sign, dates and times as in
    :mod:`feedlake.functions.times` (times without a zone are UTC), nested types JSON.
    """
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, NESTED_TYPES):
        return F.from_json(text, dtype)
    if isinstance(dtype, DateType):
        return parse_date(text)
    if isinstance(dtype, TimestampType):
        return parse_timestamp(text, assume_utc=True)
    if isinstance(dtype, IntegralType):
        return F.when(text.rlike("^-?[0-9]+$"), text).try_cast(dtype)
    if isinstance(dtype, BooleanType):
        return F.when(F.lower(text).isin("true", "false"), text).try_cast(dtype)
    return F.when(text.rlike(r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text).try_cast(dtype)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Text columns as the declared columns, by name: missing ones are NULL, others are dropped."""
    return df.select(*((text_as(q(f.name), f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema.fields))


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for uri in batch.column(0).to_pylist():
            filesystem, path = open_store(uri)
            with filesystem.open_input_stream(path) as stream:
                found.append(next(csv.reader(io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")), []))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["uri", "header"])


def by_header(spark: SparkSession, uris: Sequence[str]) -> list[list[str]]:
    """CSV files grouped by their header row, which tasks read; files without one are left out."""
    files = spark.createDataFrame([(u,) for u in uris], "uri string").repartition(min(len(uris), spark.sparkContext.defaultParallelism))
    groups: dict[tuple[str, ...], list[str]] = {}
    for row in files.mapInArrow(_headers, "uri string, header array<string>").collect():
        groups.setdefault(tuple(row.header), []).append(row.uri)
    return [sorted(own) for header, own in sorted(groups.items()) if header]
