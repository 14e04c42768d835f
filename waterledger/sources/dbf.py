"""dBase (DBF) archive files as a Spark data source.

Old billing archives are dBase files: a header, one 32-byte descriptor per
field, then fixed-width records.  Because every record has the same
width, a file splits into record ranges that executors read
independently; each partition is one range of one file, so a single large
archive is read in parallel.  Records are decoded column by column with
numpy and Arrow casts and handed to Spark as Arrow batches.

Usage::

    register_dbf(spark)
    spark.read.format("dbf").schema(declared).option("recordsPerPartition", 100000).load(glob)

Options: ``encoding`` of text fields (default ``cp1252``),
``recordsPerPartition`` (default 100000).  Field names match schema
columns case-insensitively; a schema column missing from a file is null.
Blank fields (spaces or NUL bytes) read as null, as dBase has no null
marker.  Paths are local paths or URIs of any file system Arrow reaches
(``file://``, ``hdfs://``, ``s3://``, ``gs://``); glob characters match
within one path component, as in a shell.  The driver lists files and reads headers; each
executor reads only its own byte range.
"""

from __future__ import annotations

import datetime
import decimal
import fnmatch
import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
)

HEADER_SIZE = 32
DESCRIPTOR_SIZE = 32


@dataclass(frozen=True)
class DbfField:
    name: str
    kind: str
    length: int
    decimals: int


@dataclass(frozen=True)
class DbfHeader:
    n_records: int
    header_length: int
    record_length: int
    fields: tuple[DbfField, ...]


GLOB_CHARS = frozenset("*?[")


def resolve(path: str) -> tuple[pafs.FileSystem, str, str]:
    """The file system of ``path``, the path within it, and the prefix that
    turns such an inner path back into the form ``path`` was given in."""
    if path.startswith("file:") and not path.startswith("file://"):
        return pafs.LocalFileSystem(), os.path.abspath(path[len("file:"):]), "file:"
    if "://" not in path:
        return pafs.LocalFileSystem(), os.path.abspath(path), ""
    # Only the glob-free head is parsed as a URI: in a URI "?" would start a query.
    first = min((path.find(c) for c in GLOB_CHARS if c in path), default=-1)
    split = len(path) if first < 0 else path.rfind("/", 0, first)
    head, tail = path[:split], path[split:]
    fs, inner = pafs.FileSystem.from_uri(head)
    cut = head.rfind(inner) if inner else len(head)
    return fs, inner + tail, head[:cut]


def list_files(pattern: str) -> list[str]:
    """Files matching ``pattern``, sorted, in the form the pattern was given.
    Names starting with a dot match only a pattern component that does."""
    fs, inner, prefix = resolve(pattern)
    parts = inner.split("/")
    first = next((i for i, part in enumerate(parts) if GLOB_CHARS & set(part)), None)
    if first is None:
        return [pattern] if fs.get_file_info(inner).type == pafs.FileType.File else []
    base, rest = "/".join(parts[:first]) or "/", parts[first:]
    selector = pafs.FileSelector(base, recursive=len(rest) > 1, allow_not_found=True)
    found = []
    for info in fs.get_file_info(selector):
        if info.type != pafs.FileType.File:
            continue
        names = info.path[len(base):].lstrip("/").split("/")
        if len(names) == len(rest) and all(
            fnmatch.fnmatchcase(name, part) and (part.startswith(".") or not name.startswith("."))
            for name, part in zip(names, rest)
        ):
            found.append(prefix + info.path)
    return sorted(found)


def read_header(path: str) -> DbfHeader:
    """Parse the file header and field descriptors of a dBase file."""
    fs, inner, _ = resolve(path)
    with fs.open_input_file(inner) as f:
        head = f.read_at(HEADER_SIZE, 0)
        n_records, header_length, record_length = struct.unpack("<IHH", head[4:12])
        raw = f.read_at(header_length - HEADER_SIZE, HEADER_SIZE)
    fields = []
    for i in range(0, len(raw) - 1, DESCRIPTOR_SIZE):
        desc = raw[i:i + DESCRIPTOR_SIZE]
        if desc[0] == 0x0D or len(desc) < DESCRIPTOR_SIZE:
            break
        name = desc[:11].split(b"\x00", 1)[0].decode("ascii").strip()
        fields.append(DbfField(name, chr(desc[11]), desc[16], desc[17]))
    return DbfHeader(n_records, header_length, record_length, tuple(fields))


def infer_schema(header: DbfHeader) -> StructType:
    """Spark schema of a dBase file, lower-case names."""
    out = []
    for f in header.fields:
        if f.kind in ("N", "F") and f.decimals == 0:
            dtype = LongType() if f.length > 9 else IntegerType()
        elif f.kind in ("N", "F"):
            dtype = DecimalType(min(f.length, 38), f.decimals)
        elif f.kind == "D":
            dtype = DateType()
        elif f.kind == "L":
            dtype = BooleanType()
        else:
            dtype = StringType()
        out.append(StructField(f.name.lower(), dtype, True))
    return StructType(out)


@dataclass(frozen=True)
class DbfRange(InputPartition):
    path: str
    start: int
    count: int


# The characters Python's str.strip removes, within ASCII.
ASCII_WHITESPACE = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
ASCII = "".join(map(chr, range(128)))


def _ascii_compatible(encoding: str) -> bool:
    return bytes(range(128)).decode(encoding, errors="replace") == ASCII


def _nul_as_space(raw: np.ndarray) -> np.ndarray:
    """A copy of fixed-width fields with NUL bytes, which some writers pad
    with, turned into spaces."""
    fields = np.array(raw, copy=True)
    buf = fields.view(np.uint8)
    buf[buf == 0] = 0x20
    return fields


def _ascii_texts(raw: np.ndarray) -> pa.Array | None:
    """Fixed-width fields as Arrow strings, or None when a byte lies
    outside ASCII."""
    buf = raw.view(np.uint8)
    if buf.size and buf.max() >= 0x80:
        return None
    fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(raw.dtype.itemsize), len(raw), [None, pa.py_buffer(buf)])
    return fixed.cast(pa.binary()).cast(pa.string())


def _null_where_empty(texts: pa.Array) -> pa.Array:
    """Empty strings become null (dBase writes a missing value as blanks)."""
    present = pc.not_equal(texts, "")
    if texts.offset or present.offset or texts.null_count:
        return pc.if_else(present, texts, pa.scalar(None, texts.type))
    return pa.Array.from_buffers(texts.type, len(texts), [present.buffers()[1], *texts.buffers()[1:]])


def _decode_values(values: list, dtype) -> pa.Array:
    """Decode stripped field texts (None for blank) one by one: the exact
    path, used where Arrow's casts refuse a batch (too many digits,
    overflow)."""
    if isinstance(dtype, (IntegerType, LongType)):
        arrow = pa.int32() if isinstance(dtype, IntegerType) else pa.int64()
        return pa.array([None if v is None else int(decimal.Decimal(v)) for v in values], arrow)
    if isinstance(dtype, DecimalType):
        arrow = pa.decimal128(dtype.precision, dtype.scale)
        q = decimal.Decimal(1).scaleb(-dtype.scale)
        return pa.array([None if v is None else decimal.Decimal(v).quantize(q) for v in values], arrow)
    return pa.array([None if v is None else float(v) for v in values], pa.float64())


def _cast_numbers(texts: pa.Array, dtype) -> pa.Array:
    """Vectorised parse of numeric field texts; truncates fractions of
    integer fields toward zero, raises ``ArrowInvalid`` rather than round
    or overflow."""
    if isinstance(dtype, (IntegerType, LongType)):
        whole = pc.cast(
            pc.cast(texts, pa.decimal128(38, 10)),
            options=pc.CastOptions(pa.int64(), allow_decimal_truncate=True),
        )
        return pc.cast(whole, pa.int32()) if isinstance(dtype, IntegerType) else whole
    if isinstance(dtype, DecimalType):
        return pc.cast(texts, pa.decimal128(dtype.precision, dtype.scale))
    return pc.cast(texts, pa.float64())


def _decode_date(v: str | None) -> datetime.date | None:
    if v is None or not v.isdigit() or int(v) == 0:
        return None
    try:
        return datetime.date(int(v[:4]), int(v[4:6]), int(v[6:8]))
    except ValueError:
        return None


def _decode_column(raw: np.ndarray, dtype, encoding: str) -> pa.Array:
    """Decode one fixed-width field for a batch of records.  ASCII fields
    are trimmed and parsed inside Arrow; other bytes are decoded with the
    file's encoding by numpy.  NUL bytes count as padding, like spaces."""
    raw = _nul_as_space(raw)
    texts = _ascii_texts(raw) if _ascii_compatible(encoding) else None
    if texts is None:
        decoded = np.char.decode(raw, encoding)
        kept = pa.array(np.char.rstrip(decoded), pa.string())
        stripped = pa.array(np.char.strip(decoded), pa.string())
    else:
        kept = pc.utf8_rtrim(texts, characters=ASCII_WHITESPACE)
        stripped = pc.utf8_trim(texts, characters=ASCII_WHITESPACE)
    if isinstance(dtype, StringType):
        # Text keeps leading spaces; only the right padding is removed.
        return _null_where_empty(kept)
    values = _null_where_empty(stripped)
    if isinstance(dtype, (IntegerType, LongType, DecimalType, DoubleType)):
        try:
            return _cast_numbers(values, dtype)
        except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
            return _decode_values(values.to_pylist(), dtype)
    if isinstance(dtype, DateType):
        return pa.array([_decode_date(v) for v in values.to_pylist()], pa.date32())
    if isinstance(dtype, BooleanType):
        flags = {"T": True, "Y": True, "F": False, "N": False}
        return pa.array([None if v is None else flags.get(v.upper()) for v in values.to_pylist()], pa.bool_())
    raise TypeError(f"unsupported dBase column type {dtype}")


class DbfReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options.get("path")
        self.encoding = options.get("encoding", "cp1252")
        self.per_partition = int(options.get("recordsPerPartition", "100000"))
        self.schema = schema

    def partitions(self) -> list[DbfRange]:
        ranges = []
        for path in list_files(self.path):
            n = read_header(path).n_records
            for start in range(0, n, self.per_partition):
                ranges.append(DbfRange(path, start, min(self.per_partition, n - start)))
        return ranges

    def read(self, partition: DbfRange) -> Iterator[pa.RecordBatch]:
        header = read_header(partition.path)
        layout = [("_deleted", "S1")] + [(f"f{i}", f"S{f.length}") for i, f in enumerate(header.fields)]
        record = np.dtype(layout)
        if record.itemsize != header.record_length:
            raise ValueError(f"{partition.path}: record length {header.record_length} does not match its fields")
        fs, inner, _ = resolve(partition.path)
        with fs.open_input_file(inner) as f:
            offset = header.header_length + partition.start * header.record_length
            block = f.read_at(partition.count * header.record_length, offset)
        records = np.frombuffer(block, dtype=record, count=len(block) // header.record_length)
        records = records[records["_deleted"] != b"*"]
        by_name = {fld.name.lower(): i for i, fld in enumerate(header.fields)}
        arrays = []
        for field in self.schema.fields:
            i = by_name.get(field.name.lower())
            if i is None:
                arrays.append(pa.nulls(len(records)))
            else:
                arrays.append(_decode_column(records[f"f{i}"], field.dataType, self.encoding))
        yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in self.schema.fields])


class DbfDataSource(DataSource):
    """``spark.read.format("dbf")``: dBase files, one partition per record range."""

    @classmethod
    def name(cls) -> str:
        return "dbf"

    def schema(self) -> StructType:
        files = list_files(self.options.get("path", ""))
        if not files:
            raise FileNotFoundError(f"no dBase file matches {self.options.get('path')!r}")
        return infer_schema(read_header(files[0]))

    def reader(self, schema: StructType) -> DbfReader:
        return DbfReader(self.options, schema)


def register_dbf(spark: SparkSession) -> None:
    spark.dataSource.register(DbfDataSource)
