"""Readers for the file formats feeds land in.

One entry point, :func:`read_files`, picks Spark's reader for a file type and
returns every selected file as one DataFrame (a bag union: repeated lines and
repeated files are kept). ``<format>.gz`` reads gzip-compressed files of that
format; Spark picks the codec from the extension.
"""

from __future__ import annotations

import gzip
import json
import posixpath
import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, StructField, StructType

from feedlake.session import listing_in_few_tasks, work_dir
from feedlake.sources.declared import as_schema, by_header, conform, override_types
from feedlake.stores import open_store, store_address

# File types a load may name, each optionally followed by ".gz".
FORMATS = ("csv", "json", "stix", "xml", "avro", "parquet")

# JSON timestamp inference accepts only full date-times (T or blank between
# date and time, optional fraction and zone). Digit-only ids and bare dates stay text.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd['T'][ ]HH:mm:ss[.SSSSSS][XXX]"

_SCHEME = "^[A-Za-z][A-Za-z0-9+.-]*:/+|^/+"

_AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"


def base_format(file_type: str) -> str:
    """The reader a file type needs: ``json.gz`` reads as ``json``. Unknown types raise."""
    fmt = file_type[:-3] if file_type.endswith(".gz") else file_type
    if fmt not in FORMATS:
        raise ValueError(f"unsupported file type {file_type!r}; expected one of {FORMATS}, optionally .gz")
    return fmt


def _copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, copy in zip(*(c.to_pylist() for c in batch.columns)):
            (source, path), (target, to) = open_store(uri), open_store(copy)
            target.create_dir(posixpath.dirname(to), recursive=True)
            fs.copy_files(path, to, source_filesystem=source, destination_filesystem=target)
        yield batch


def visible_paths(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """For each file, in the given order, the path under which Spark's readers see it.

    They leave out names that start with ``_`` or ``.``. Such files (``_tmp-x``)
    are copied by tasks to the shared work folder under a plain name; all others
    are read where they are.
    """
    hidden = [u for u in uris if posixpath.basename(u)[:1] in ("_", ".")]
    if not hidden:
        return {u: u for u in uris}
    folder = work_dir(spark, "visible")
    copies = {u: f"{folder}/{re.sub(_SCHEME, '', posixpath.dirname(u))}/copy{posixpath.basename(u)}" for u in hidden}
    files = spark.createDataFrame(list(copies.items()), "uri string, copy string")
    files.repartition(min(len(copies), spark.sparkContext.defaultParallelism)).mapInArrow(_copy_files, files.schema).count()
    return {u: copies.get(u, u) for u in uris}


def source_file() -> Column:
    """The path, without scheme, of the file that a row comes from, also where a copy of that file was read."""
    original = F.regexp_replace(F.input_file_name(), "^.*/visible-[0-9a-f]{12}/(.*/)copy([^/]+)$", "$1$2")
    return F.regexp_replace(original, _SCHEME, "")


def read_csv(spark: SparkSession, uris: Sequence[str], schema: StructType | str | None = None, line_breaks: bool = True) -> DataFrame:
    """CSV with a header row: every column is text, matched by header name.

    A file whose header lists the columns in another order than the first
    file's fails the read instead of pairing values by position. Quoted fields
    may hold commas, doubled quotes and line breaks; an empty field is NULL.
    Without ``line_breaks`` in any field, large files are split over tasks.

    With ``schema``, files may list their columns in any order: the result has
    the declared columns, NULL where a file lacks one or its text isn't of the type.
    """
    paths = list(visible_paths(spark, uris).values())
    reader = spark.read.options(header=True, enforceSchema=False, multiLine=line_breaks, escape='"')
    if schema is None:
        return reader.csv(paths)
    declared = as_schema(schema)
    read = [conform(reader.csv(group), declared) for group in by_header(spark, paths)]
    return reduce(DataFrame.union, read) if read else spark.createDataFrame([], declared)


def is_json_object(line: Column) -> Column:
    """Whether a line is one complete JSON object, with nothing before or after it but blanks.

    Spark's JSON functions ignore what follows a complete value. So the line is
    also tried as the only element of an array and as the only value of an
    object: no text can close both early.
    """
    element = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    value = F.size(F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}")))) == 1
    return F.coalesce(F.json_object_keys(line).isNotNull() & element & value, F.lit(False))


def damaged_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Lines of JSON-lines files that are not one complete JSON object, as ``uri, line``.

    Blank lines are not records and are not reported. Repeated damaged lines
    are kept.
    """
    paths = visible_paths(spark, uris)
    names = spark.createDataFrame([(u, store_address(p)) for u, p in paths.items()], "uri string, path string")
    with listing_in_few_tasks(spark):
        texts = spark.read.text(list(paths.values()))
    lines = texts.where((F.trim("value") != "") & ~is_json_object(F.col("value")))
    # Spark reports paths as addresses: file:///a%20b for /a b.
    address = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(F.regexp_replace(address, "^s3[an]://", "s3://"), "^file:/+", "/")
    return lines.select(path.alias("path"), F.col("value").alias("line")).join(names, "path").select("uri", "line")


def read_json_lines(
    spark: SparkSession, uris: Sequence[str], schema: StructType | str | None = None, drop_damaged: bool = False, drop_empty: bool = False
) -> DataFrame:
    """JSON lines: one row per non-blank line, schema inferred across all files.

    Keys come out in alphabetical order; whole numbers are bigint; text is a
    timestamp only when every value is a full ISO date-time. A damaged line
    gives NULLs and its text in ``_corrupt_record``; with ``drop_damaged`` the
    lines that :func:`damaged_lines` reports, and only those, give no row. With
    ``schema`` given, nothing is inferred and loosely typed values declared as
    text keep their JSON text. ``drop_empty`` leaves out fields without any value,
    which inference otherwise takes for text.
    """
    paths = list(visible_paths(spark, uris).values())
    options = {"timestampFormat": JSON_TIMESTAMP_FORMAT, "timeZone": "UTC"}
    reader = spark.read.options(inferTimestamp=True, dropFieldIfAllNull=drop_empty, **options)
    if not drop_damaged:
        return corrupt_record_last((reader.schema(schema) if schema is not None else reader).json(paths))
    if schema is None:
        schema = reader.option("mode", "DROPMALFORMED").json(paths).schema
    lines = spark.read.text(paths).where(is_json_object(F.col("value")))
    return lines.select(F.from_json("value", schema, options).alias("record")).select("record.*")


def corrupt_record_last(df: DataFrame, column: str = "_corrupt_record") -> DataFrame:
    """Move the damaged-line column, when present, after the record's own keys."""
    if column not in df.columns:
        return df
    rest = [c for c in df.columns if c != column]
    return df.select(*[df[f"`{c}`"] for c in rest], df[column])


def _document(file: Row) -> str:
    content = gzip.decompress(file.content) if file.path.endswith(".gz") else bytes(file.content)
    return content.decode(json.detect_encoding(content), "replace")


def read_json_multiline(
    spark: SparkSession, uris: Sequence[str], schema: StructType | str | None = None, drop_empty: bool = False
) -> DataFrame:
    """One JSON document per file; a top-level array gives one row per element. No timestamp inference."""
    reader = spark.read.options(multiLine=True, dropFieldIfAllNull=drop_empty)
    paths = list(visible_paths(spark, uris).values())
    if schema is None:
        # Given paths, Spark infers the schema of thousands of small files in a single task.
        files = spark.read.format("binaryFile").load(paths).select("path", "content")
        schema = reader.json(files.rdd.map(_document)).schema
    return reader.schema(as_schema(schema)).json(paths)


def _element_text_schema(dtype: DataType, attribute_prefix: str = "_", value_tag: str = "_VALUE") -> DataType:
    if isinstance(dtype, StructType):
        fields = []
        for f in dtype.fields:
            is_attribute = f.name.startswith(attribute_prefix) and f.name != value_tag
            t = f.dataType if is_attribute else _element_text_schema(f.dataType, attribute_prefix, value_tag)
            fields.append(StructField(f.name, t, True))
        return StructType(fields)
    if isinstance(dtype, ArrayType):
        return ArrayType(_element_text_schema(dtype.elementType, attribute_prefix, value_tag), True)
    if isinstance(dtype, MapType):
        return dtype
    return StringType()


def read_xml(
    spark: SparkSession, uris: Sequence[str], row_tag: str | None, repeated: Sequence[str] = (), schema: StructType | str | None = None
) -> DataFrame:
    """One row per ``row_tag`` element of every file (plain and gzip alike).

    Attributes become ``_name`` columns with inferred types; element text
    stays text exactly as written (unescaped), text beside attributes is
    ``_VALUE``, and repeated child elements become arrays. Child elements
    named in ``repeated`` are arrays even in a batch where each occurs once.
    With ``schema`` nothing is inferred: absent elements and attributes are NULL.
    """
    if not row_tag:
        raise ValueError("reading XML needs a row tag")
    reader = spark.read.format("xml").option("rowTag", row_tag).option("ignoreSurroundingSpaces", False)
    paths = list(visible_paths(spark, uris).values())
    if schema is not None:
        return reader.schema(as_schema(schema)).load(paths)
    inferred = _element_text_schema(reader.load(paths).schema)
    fields = [
        StructField(f.name, ArrayType(f.dataType, True), True) if f.name in repeated and not isinstance(f.dataType, ArrayType) else f
        for f in inferred.fields
    ]
    return reader.schema(StructType(fields)).load(paths)


def read_avro(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Avro container files with their embedded schema."""
    paths = list(visible_paths(spark, uris).values())
    try:
        return spark.read.format("avro").load(paths)
    except Exception as err:  # the short name needs the spark-avro package registered
        if "avro" not in str(err).lower():
            raise
        return spark.read.format(_AVRO_CLASS).option("recursiveFileLookup", True).load(paths)


def read_parquet(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Parquet files with their embedded schema; nothing is cast or merged, no folder becomes a column."""
    return spark.read.option("recursiveFileLookup", True).parquet(*visible_paths(spark, uris).values())


def read_files(
    spark: SparkSession,
    uris: Sequence[str],
    file_type: str,
    *,
    row_tag: str | None = None,
    multiline: bool = False,
    schema: StructType | str | None = None,
    types: StructType | str | None = None,
    drop_damaged: bool = False,
    repeated: Sequence[str] = (),
    line_breaks: bool = True,
    drop_empty: bool = False,
) -> DataFrame:
    """Read ``uris`` with the reader ``file_type`` names; all files become one DataFrame.

    ``schema`` declares all columns, in any format: others are dropped, absent
    ones are NULL. ``types`` declares some columns' types; a column that no file
    has stays absent, and the other columns are inferred.
    """
    fmt = base_format(file_type)
    if not uris:
        raise ValueError("no files to read")

    def read(schema: StructType | str | None) -> DataFrame:
        if fmt == "csv":
            return read_csv(spark, uris, schema, line_breaks)
        if fmt in ("parquet", "avro"):
            df = read_parquet(spark, uris) if fmt == "parquet" else read_avro(spark, uris)
            return df if schema is None else df.to(as_schema(schema))
        if fmt == "xml":
            return read_xml(spark, uris, row_tag, repeated, schema)
        if multiline:
            return read_json_multiline(spark, uris, schema, drop_empty)
        return read_json_lines(spark, uris, schema, drop_damaged, drop_empty)

    with listing_in_few_tasks(spark):
        if schema is None and types is not None:
            schema = override_types(read(None).schema, types)
        return read(schema)
