"""Write web captures as WARC files in ZIP packages and read records from them by byte range.

A package is a ZIP archive whose members are stored, not compressed: one WARC
file, whose records are compressed each for itself, and an index with the place
of every record. A reader parses the ZIP's directories (the ZIP64 ones too),
finds where the members lie, and reads the index and then only the byte ranges
it wants. Nothing is extracted.

Pages with equal payloads are stored once. The page with the smallest id has a
``response`` record; the others ``revisit`` it and keep the payload's size and
digest. Payloads below ``MIN_SHARED_BYTES`` are stored each for itself.

Files are written and read by the tasks through Arrow's file systems, so a
folder can be local, HDFS or an object store. A task that runs again writes a
new package; only packages of finished tasks are named in the manifest.
"""

from __future__ import annotations

import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SHARED_BYTES = 100
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
CAPTURED = "1970-01-01T00:00:00Z"


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """``page_id, url, payload, payload_digest, refers_to`` of each page; null text is an empty payload.

    Pages that repeat an id are kept, each with a record of its own.
    """
    payload = F.encode(F.coalesce(payload_col, F.lit("")), "UTF-8")
    records = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    # One row per payload that several pages share: the digests alone are shuffled here.
    shared = (
        records.where(F.octet_length("payload") >= MIN_SHARED_BYTES)
        .groupBy(F.col("payload_digest").alias("shared_digest"))
        .agg(F.min("page_id").alias("first_page"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    return records.join(shared, F.col("payload_digest") == F.col("shared_digest"), "left").select(
        "page_id",
        "url",
        "payload",
        "payload_digest",
        F.when(F.col("first_page") != F.col("page_id"), F.col("first_page")).alias("refers_to"),
    )


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP header with the payload's size, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": CAPTURED,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if url is not None:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_ID}{refers_to}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    return head.encode() + body + b"\r\n\r\n"


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return packer.compress(data) + packer.flush()


def write_packages(records: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write the rows of ``mark_revisits`` as packages in ``folder``, a new one, and return their manifest.

    The manifest has ``package`` (a path) and ``records``. An empty table makes no package.
    """

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        row = next(rows, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            index: list[str] = []
            with store.open_output_stream(f"{path}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(WARC_MEMBER, "w", force_zip64=True) as warc:
                    at = 0
                    while row is not None and at < package_bytes:
                        data = gzip_member(warc_record(*row))
                        warc.write(data)
                        index.append(f"{RECORD_ID}{row[0]} {json.dumps({'offset': at, 'length': len(data)})}\n")
                        at += len(data)
                        row = next(rows, None)
                with package.open(INDEX_MEMBER, "w", force_zip64=True) as member:
                    member.writelines(line.encode() for line in index)
            yield pa.RecordBatch.from_pydict({"package": [f"{folder}/{name}"], "records": [len(index)]})

    manifest = f"{folder}/manifest.parquet"
    columns = records.select("page_id", "url", "payload", "payload_digest", "refers_to")
    columns.mapInArrow(write, "package string, records long").write.parquet(manifest)
    return records.sparkSession.read.parquet(manifest)


def _sized(extra: bytes, values: list[int]) -> list[int]:
    """Replace 32-bit fields that are full by the 64-bit ones of the ZIP64 extra field, in order."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def list_members(package: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member, from the package's central directory."""
    size = package.size()
    start = max(0, size - 22 - 0xFFFF)
    tail = package.read_at(size - start, start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    directory_bytes, directory_at = struct.unpack_from("<II", tail, end + 12)
    if tail[max(0, end - 20) : end][:4] == b"PK\x06\x07":
        wide_at = struct.unpack_from("<Q", tail, end - 12)[0]
        directory_bytes, directory_at = struct.unpack_from("<QQ", package.read_at(56, wide_at), 40)
    directory = package.read_at(directory_bytes, directory_at)
    members, at = {}, 0
    while directory[at : at + 4] == b"PK\x01\x02":
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, whole, name_size, extra_size, note_size = struct.unpack_from("<IIHHH", directory, at + 20)
        header_at = struct.unpack_from("<I", directory, at + 42)[0]
        name_end = at + 46 + name_size
        name = directory[at + 46 : name_end].decode("utf-8")
        whole, packed, header_at = _sized(directory[name_end : name_end + extra_size], [whole, packed, header_at])
        if method == zipfile.ZIP_STORED:
            local_name, local_extra = struct.unpack_from("<HH", package.read_at(30, header_at), 26)
            members[name] = (header_at + 30 + local_name + local_extra, whole)
        at = name_end + extra_size + note_size
    return members


def _open(path: str) -> pa.NativeFile:
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def list_ranges(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Byte ranges of whole records, ``package, start, lengths``, from the packages' indexes."""

    def ranges(path: str) -> Iterator[tuple[str, int, list[int]]]:
        with _open(path) as package:
            members = list_members(package)
            at, size = members[INDEX_MEMBER]
            warc_at = members[WARC_MEMBER][0]
            places = [json.loads(line.split(b" ", 1)[1]) for line in package.read_at(size, at).splitlines()]
        start, lengths = 0, []
        for place in places:
            if lengths and place["offset"] - start >= range_bytes:
                yield path, warc_at + start, lengths
                start, lengths = place["offset"], []
            lengths.append(place["length"])
        if lengths:
            yield path, warc_at + start, lengths

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for name, start, lengths in ranges(path):
                    yield pa.RecordBatch.from_pydict({"package": [name], "start": [start], "lengths": [lengths]})

    return packages.select("package").mapInArrow(read, "package string, start long, lengths array<long>")


def parse_record(data: bytes) -> tuple[str, str, str | None, str, str | None, int, bytes | None]:
    """Type, id, address, digest, referred id, payload size and payload of one WARC record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    told = dict(line.split(": ", 1) for line in http.decode("latin-1").split("\r\n")[1:])
    return (
        fields["WARC-Type"],
        fields["WARC-Record-ID"].strip("<>"),
        fields.get("WARC-Target-URI"),
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        fields.get("WARC-Refers-To", "").strip("<>") or None,
        int(told["Content-Length"]),
        payload if fields["WARC-Type"] == "response" else None,
    )


RECORDS = (
    "record_type string, record_id string, target_uri string, stated_digest string, "
    "refers_to string, payload_bytes long, payload binary"
)


def read_records(spark: SparkSession, packages: DataFrame) -> DataFrame:
    """One row per record of the packages that column ``package`` names; revisits have a null payload."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORDS.split(", ")]
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns)):
                with _open(path) as package:
                    data = memoryview(package.read_at(sum(lengths), start))
                rows, at = [], 0
                for length in lengths:
                    rows.append(parse_record(zlib.decompress(data[at : at + length], wbits=31)))
                    at += length
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return list_ranges(packages).repartition(tasks, "package", "start").mapInArrow(read, RECORDS)


def page_of(record_id: Column) -> Column:
    return F.substring(record_id, len(RECORD_ID) + 1, 20).cast("long")
