"""TFRecord files of ``tf.train.Example`` records as a Spark data source.

``spark.dataSource.register(TFRecordDataSource)`` makes ``format("tfrecord")``
available.  Writing produces one file per task; reading makes one partition
per file.  Supported columns: integers (int64 list of one value), floats and
doubles (float list of one value), strings and binary (bytes list), and
arrays of integers or of floats and doubles.

Framing (little-endian): 8-byte length, masked CRC-32C of the length, the
serialized Example, masked CRC-32C of the data.  The Example message is
encoded directly in protobuf wire format:

    Example { Features features = 1; }
    Features { map<string, Feature> feature = 1; }
    Feature { BytesList bytes_list = 1; FloatList float_list = 2; Int64List int64_list = 3; }
"""

from __future__ import annotations

import os
import shutil
import struct
import uuid
from collections.abc import Iterable

from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, InputPartition,
                                    WriterCommitMessage)
from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, FloatType, IntegerType, LongType,
                               ShortType, StringType, StructField, StructType)

# ---------------------------------------------------------------- CRC-32C


def _crc_table() -> list[int]:
    # reflected Castagnoli polynomial
    poly = 0x82F63B78
    table = []
    for n in range(256):
        c = n
        for _ in range(8):
            c = (c >> 1) ^ poly if c & 1 else c >> 1
        table.append(c)
    return table


_CRC_TABLE = _crc_table()


def crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    table = _CRC_TABLE
    for byte in data:
        crc = table[(crc ^ byte) & 0xFF] ^ (crc >> 8)
    return crc ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    crc = crc32c(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


# ---------------------------------------------------------------- protobuf wire format


def _varint(n: int) -> bytes:
    n &= (1 << 64) - 1
    out = bytearray()
    while True:
        bits = n & 0x7F
        n >>= 7
        if n:
            out.append(bits | 0x80)
        else:
            out.append(bits)
            return bytes(out)


def _field(number: int, payload: bytes) -> bytes:
    return _varint((number << 3) | 2) + _varint(len(payload)) + payload


def _feature(value, data_type) -> bytes | None:
    if value is None:
        return None
    if isinstance(data_type, ArrayType):
        elem = data_type.elementType
        if any(v is None for v in value):
            raise ValueError("a record list cannot hold null elements")
        values = value
        if isinstance(elem, (FloatType, DoubleType)):
            return _field(2, _field(1, struct.pack(f"<{len(values)}f", *values)))
        if isinstance(elem, (IntegerType, LongType, ShortType)):
            return _field(3, _field(1, b"".join(_varint(int(v)) for v in values)))
        return _field(1, b"".join(_field(1, _as_bytes(v)) for v in values))
    if isinstance(data_type, (FloatType, DoubleType)):
        return _field(2, _field(1, struct.pack("<f", value)))
    if isinstance(data_type, (IntegerType, LongType, ShortType)):
        return _field(3, _field(1, _varint(int(value))))
    return _field(1, _field(1, _as_bytes(value)))


def _as_bytes(v) -> bytes:
    return bytes(v) if isinstance(v, (bytes, bytearray)) else str(v).encode("utf-8")


def encode_example(row, schema: StructType) -> bytes:
    entries = []
    for field, value in zip(schema.fields, row):
        feat = _feature(value, field.dataType)
        if feat is not None:
            entries.append(_field(1, _field(1, field.name.encode("utf-8")) + _field(2, feat)))
    return _field(1, b"".join(entries))


def frame(record: bytes) -> bytes:
    length = struct.pack("<Q", len(record))
    return length + struct.pack("<I", masked_crc(length)) + record + struct.pack("<I", masked_crc(record))


def _read_varint(buf: bytes, pos: int) -> tuple[int, int]:
    result, shift = 0, 0
    while True:
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def _fields(buf: bytes):
    """(field number, wire type, value) of a message; value is bytes for
    length-delimited fields and an int for varints."""
    pos = 0
    while pos < len(buf):
        key, pos = _read_varint(buf, pos)
        number, wire = key >> 3, key & 7
        if wire == 0:
            value, pos = _read_varint(buf, pos)
        elif wire == 2:
            size, pos = _read_varint(buf, pos)
            value, pos = buf[pos:pos + size], pos + size
        elif wire == 5:
            value, pos = buf[pos:pos + 4], pos + 4
        elif wire == 1:
            value, pos = buf[pos:pos + 8], pos + 8
        else:
            raise ValueError(f"unsupported wire type {wire}")
        yield number, wire, value


def decode_example(record: bytes) -> dict[str, tuple[str, list]]:
    """Feature name -> (kind, values) with kind 'bytes', 'float' or 'int64'."""
    out = {}
    for number, _, features in _fields(record):
        if number != 1:
            continue
        for fnum, _, entry in _fields(features):
            if fnum != 1:
                continue
            name, feature = None, b""
            for enum, _, v in _fields(entry):
                if enum == 1:
                    name = v.decode("utf-8")
                elif enum == 2:
                    feature = v
            for kind_num, _, lst in _fields(feature):
                if kind_num == 1:
                    out[name] = ("bytes", [v for n, _, v in _fields(lst) if n == 1])
                elif kind_num == 2:
                    vals = []
                    for n, wire, v in _fields(lst):
                        if n != 1:
                            continue
                        if wire == 2:
                            vals.extend(struct.unpack(f"<{len(v) // 4}f", v))
                        else:
                            vals.append(struct.unpack("<f", v)[0])
                    out[name] = ("float", vals)
                elif kind_num == 3:
                    vals = []
                    for n, wire, v in _fields(lst):
                        if n != 1:
                            continue
                        if wire == 2:
                            p = 0
                            while p < len(v):
                                x, p = _read_varint(v, p)
                                vals.append(x - (1 << 64) if x >= 1 << 63 else x)
                        else:
                            vals.append(v - (1 << 64) if v >= 1 << 63 else v)
                    out[name] = ("int64", vals)
    return out


def read_records(path: str, check: bool = True):
    """Yield the serialized records of one TFRecord file."""
    with open(local_path(path), "rb") as fh:
        while True:
            head = fh.read(12)
            if not head:
                return
            if len(head) < 12:
                raise ValueError(f"truncated record header in {path}")
            length = struct.unpack("<Q", head[:8])[0]
            if check and struct.unpack("<I", head[8:])[0] != masked_crc(head[:8]):
                raise ValueError(f"corrupt length in {path}")
            data = fh.read(length)
            tail = fh.read(4)
            if check and struct.unpack("<I", tail)[0] != masked_crc(data):
                raise ValueError(f"corrupt record in {path}")
            yield data


def _value(kind_values, data_type):
    if kind_values is None:
        return None
    kind, values = kind_values
    if isinstance(data_type, ArrayType):
        elem = data_type.elementType
        if isinstance(elem, StringType):
            return [v.decode("utf-8") for v in values]
        if isinstance(elem, BinaryType):
            return [bytes(v) for v in values]
        if isinstance(elem, (IntegerType, LongType, ShortType)):
            return [int(v) for v in values]
        return [float(v) for v in values]
    if not values:
        return None
    v = values[0]
    if isinstance(data_type, StringType):
        return v.decode("utf-8")
    if isinstance(data_type, BinaryType):
        return bytes(v)
    if isinstance(data_type, (IntegerType, LongType, ShortType)):
        return int(v)
    return float(v)


def infer_schema(records: Iterable[bytes]) -> StructType:
    """A schema that fits all records: features that always hold one value become
    scalars, others arrays."""
    kinds: dict[str, str] = {}
    lists: set[str] = set()
    for record in records:
        for name, (kind, values) in decode_example(record).items():
            if kinds.setdefault(name, kind) != kind:
                raise ValueError(f"feature {name!r} holds both {kinds[name]} and {kind} values")
            if len(values) != 1:
                lists.add(name)
    base = {"bytes": StringType(), "float": FloatType(), "int64": LongType()}
    return StructType([StructField(name, ArrayType(base[kind]) if name in lists else base[kind])
                       for name, kind in sorted(kinds.items())])


def local_path(path: str) -> str:
    """A path for Python file I/O: ``file:`` URIs become plain paths; other
    schemes are refused, since the files are written by Python workers and
    must sit on a file system mounted on every executor."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        raise ValueError(f"tfrecord paths must be on a mounted file system, not {path!r}")
    return path


def _files(path: str) -> list[str]:
    path = local_path(path)
    if os.path.isfile(path):
        return [path]
    return sorted(os.path.join(path, f) for f in os.listdir(path)
                  if f.endswith(".tfrecord") and not f.startswith((".", "_")))


# ---------------------------------------------------------------- the data source


class _FilePartition(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class TFRecordReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, check: bool):
        self.path, self.schema, self.check = path, schema, check

    def partitions(self):
        return [_FilePartition(f) for f in _files(self.path)]

    def read(self, partition):
        fields = self.schema.fields
        for record in read_records(partition.path, self.check):
            decoded = decode_example(record)
            yield tuple(_value(decoded.get(f.name), f.dataType) for f in fields)


class _Written(WriterCommitMessage):
    def __init__(self, path: str, rows: int):
        self.path, self.rows = path, rows


class TFRecordWriter(DataSourceWriter):
    """Tasks write to a folder of this write's own; ``commit`` moves the files of
    the attempts that count, so retried tasks leave no second copy."""

    def __init__(self, path: str, schema: StructType, overwrite: bool):
        if overwrite:
            raise ValueError("tfrecord output does not replace existing files; write to a new folder")
        self.path, self.schema = local_path(path), schema
        self.pending = os.path.join(self.path, f"_pending-{uuid.uuid4().hex}")

    def write(self, iterator):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        os.makedirs(self.pending, exist_ok=True)
        target = os.path.join(self.pending, f"part-{part:05d}-{uuid.uuid4().hex}.tfrecord")
        rows = 0
        with open(target, "wb") as fh:
            for row in iterator:
                fh.write(frame(encode_example(row, self.schema)))
                rows += 1
        return _Written(target, rows)

    def commit(self, messages):
        for m in messages:
            if isinstance(m, _Written):
                os.replace(m.path, os.path.join(self.path, os.path.basename(m.path)))
        shutil.rmtree(self.pending, ignore_errors=True)

    def abort(self, messages):
        shutil.rmtree(self.pending, ignore_errors=True)


class TFRecordDataSource(DataSource):
    """``format("tfrecord")``: options ``path`` and ``check_crc`` (default true)."""

    @classmethod
    def name(cls):
        return "tfrecord"

    def schema(self):
        """Reads every record once, in one process: declare the schema of large files."""
        path = self.options["path"]
        found = infer_schema(record for f in _files(path) for record in read_records(f))
        if not found.fields:
            raise ValueError(f"no records to infer a schema from in {path}")
        return found

    def reader(self, schema: StructType):
        check = str(self.options.get("check_crc", "true")).lower() != "false"
        return TFRecordReader(self.options["path"], schema, check)

    def writer(self, schema: StructType, overwrite: bool):
        return TFRecordWriter(self.options["path"], schema, overwrite)
