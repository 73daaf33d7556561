"""Web archives in ZIP packages: writing them, and reading single records by their place.

A package holds a WARC file of records that are gzipped one by one, and an index with the place of
each.  Both are stored in the ZIP without further compression, so a reader finds them through the
ZIP's directory and then reads just the bytes of the records it wants.
"""

from __future__ import annotations

import base64
import gzip
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.shared import shared_folder, stored

#: A new package begins once one has this many bytes.
PACKAGE_BYTES = 256 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
DATE = "2025-01-01T00:00:00Z"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def base32(hex_digest: str) -> str:
    return base64.b32encode(bytes.fromhex(hex_digest)).decode()


def record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One gzipped WARC record.  A revisit has no payload and names the record that has it."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Date": DATE,
              "WARC-Target-URI": " ".join((url or "").split()), "WARC-Payload-Digest": f"sha1:{digest}", "X-Payload-Length": str(size)}
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    body = head + payload
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(body))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n", 3, mtime=0)


def write_packages(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record per page into packages in ``folder``; returns their ``path`` and ``records``.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest id is a
    response and the others revisit it.  Null payloads are empty.  Rows that repeat an id and its
    payload get a record each, of the same type; a null id can only refer to others.
    """
    plain = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b"")).alias("payload"))
    plain = plain.withColumns({"sha1": F.sha1("payload"), "size": F.octet_length("payload")})
    same = plain.where(F.col("size") >= least_bytes).groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = stored(plain.select("id", "sha1").distinct().join(same, "sha1").where("id is null and first is not null or id != first").distinct(), "revisits")
    revisit = F.col("first").isNotNull()
    keys = revisits.select(F.col("sha1").alias("r_sha1"), F.col("id").alias("r_id"), "first")
    joined = plain.join(keys, plain["id"].eqNullSafe(keys["r_id"]) & (plain["sha1"] == keys["r_sha1"]), "left")
    planned = joined.select("id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "sha1", "size", "first", revisit.alias("revisit"))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = file_system(folder)
        store.create_dir(base, recursive=True)
        rows = (r for part in parts for r in part.itertuples(index=False))
        row = next(rows, None)
        while row is not None:  # names are new each time, so a task that runs twice leaves whole packages
            path, index, at = f"{base}/{uuid.uuid4().hex}.wacz", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(ARCHIVE, "w", force_zip64=True) as archive:
                    while row is not None and at < PACKAGE_BYTES:
                        number = lambda x: None if pd.isna(x) else int(x)
                        digest = base32(row.sha1)
                        data = record(number(row.id), row.url, row.payload or b"", row.size, digest, number(row.first), row.revisit)
                        archive.write(data)
                        where = {"url": row.url, "digest": digest, "offset": at, "length": len(data), "filename": ARCHIVE}
                        index.append(f"{row.sha1} {DATE[:10].replace('-', '')} {json.dumps(where)}\n")
                        at, row = at + len(data), next(rows, None)
                with package.open(INDEX, "w", force_zip64=True) as file:
                    file.writelines(line.encode() for line in index)
            yield pd.DataFrame({"path": [path], "records": [len(index)]})

    return stored(planned.mapInPandas(run, "path string, records long"), "packages")


def members(file) -> dict[str, tuple[int, int]]:
    """Offset and length of each stored member, from the ZIP's central directory (ZIP64 too)."""
    size = file.size()
    tail_at = max(0, size - 66_000)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    locator = tail.rfind(b"PK\x06\x07", 0, end)
    if locator >= 0 and (count == 0xFFFF or 0xFFFFFFFF in (length, start)):
        file.seek(struct.unpack_from("<Q", tail, locator + 8)[0])
        count, length, start = struct.unpack_from("<QQQ", file.read(56), 32)
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain = struct.unpack_from("<II", directory, at + 20)
        name_size, extra_size, note_size = struct.unpack_from("<HHH", directory, at + 28)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_size].decode()
        extra, k = directory[at + 46 + name_size:at + 46 + name_size + extra_size], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # has the numbers that don't fit in 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            k += 4 + n
        at += 46 + name_size + extra_size + note_size
        if method == zipfile.ZIP_STORED:
            file.seek(header + 26)
            a, b = struct.unpack("<HH", file.read(4))
            found[name] = (header + 30 + a + b, packed)
    return found


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """The WARC fields and the payload of one gzipped record."""
    plain = gzip.decompress(data)
    head, _, body = plain.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def read_packages(packages: DataFrame) -> DataFrame:
    """All records of the packages at ``path``, each read by its place in the index.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` (of the full payload) and ``payload`` (empty for revisits).
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    number = lambda urn: int(urn[10:-1]) if urn[10:-1] else None

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for part in parts for p in part["path"]):
            store, inner = file_system(path)
            with store.open_input_file(inner) as file:
                places = members(file)
                file.seek(places[INDEX][0])
                index = io.BytesIO(file.read(places[INDEX][1]))
                rows, held = [], 0
                for line in index:
                    where = json.loads(line.split(b" ", 2)[2])
                    file.seek(places[where["filename"]][0] + where["offset"])
                    fields, payload = parse(file.read(where["length"]))
                    refers = fields.get("WARC-Refers-To")
                    rows.append((number(fields["WARC-Record-ID"]), where["url"], fields["WARC-Type"], number(refers) if refers else None,
                                 fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(fields["X-Payload-Length"]), payload))
                    held += len(payload)
                    if held > 8 << 20:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])
        return out.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "int64"})

    context = packages.sparkSession.sparkContext
    return packages.select("path").repartition(max(context.defaultParallelism, 32), "path").mapInPandas(run, schema)


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to packages in the shared folder and read all their records back."""
    folder = f"{shared_folder(pages.sparkSession)}/archives-{uuid.uuid4().hex}"
    return read_packages(write_packages(pages, folder))
