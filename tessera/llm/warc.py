"""WARC archives: one gzip member per record, written and read in parallel.

Each task writes archives of its own and returns their paths; only the paths
of tasks that succeeded are listed, so a retried task leaves no double rows.
The reader takes an archive front to back in bounded memory: it inflates the
stream piece by piece, a new gzip member starts a new record, the header names
the length of the content, and the content's digest is verified.

A payload that another page already has is not stored again: its record is a
``revisit`` that refers to the first page and carries digest and length of the
full payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import area_path

#: Repeats of payloads shorter than this are stored again; a revisit would save nothing.
MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 1 << 20
#: Not in the standard: the length of the payload that a revisit stands for.
LENGTH_FIELD = "WARC-Refers-To-Payload-Length"
PAGE = "urn:page:"
#: Why a revisit has no payload, in the words of the standard.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_TYPE = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
               "record_type string, refers_to long")


@dataclass
class Record:
    """A record as it lies in the archive."""

    fields: dict[str, str]
    payload: bytes

    def packed(self) -> bytes:
        """The record as one gzip member."""
        fields = self.fields | {"Content-Length": str(len(self.payload))}
        head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
        pack = zlib.compressobj(wbits=31)
        return pack.compress(head.encode() + self.payload + b"\r\n\r\n") + pack.flush()


def read_records(stream) -> Iterator[Record]:
    """The records of an open archive, one after the other.

    Raises ValueError where the archive is cut off or a record does not match
    its own length or digest.
    """
    rest = stream.read(READ_BYTES)
    while rest:
        member, parts = zlib.decompressobj(wbits=31), []
        while not member.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError("the archive ends within a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data
        yield _parsed(b"".join(parts))
        rest = rest or stream.read(READ_BYTES)


def _parsed(record: bytes) -> Record:
    head, found, content = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if content[length:] != b"\r\n\r\n":
        raise ValueError(f"{fields['WARC-Record-ID']}: the content is not {length} bytes long")
    payload = content[:length]
    if fields["WARC-Type"] != "revisit" and digest(payload) != fields["WARC-Payload-Digest"]:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    return Record(fields, payload)


def digest(payload: bytes) -> str:
    return "sha256:" + hashlib.sha256(payload).hexdigest()


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``pages`` as (page_id, url, payload, digest, refers_to).

    ``refers_to`` is the smallest page with an equal payload; it is missing on
    that page itself, for short payloads, and where no page with the payload has
    an id.  A missing html is an empty payload.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", F.when(F.length("payload") >= MIN_REVISIT_BYTES, F.sha2("payload", 256)))
    firsts = (hashed.filter("digest IS NOT NULL").groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .filter("n > 1").drop("n"))
    return hashed.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", F.expr("nullif(first, page_id)").alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (see ``with_first_copies``) under ``folder``; returns (path, records).

    ``folder`` must be a place that all executors reach.  The archives are
    written once, here, and not again when the result is read.  A page without
    an id gets a random record id.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pafs.FileSystem.from_uri(folder)
        files.create_dir(root)
        out, path, n = None, "", 0
        for batch in batches:
            for page, url, payload, refers_to in batch.itertuples(index=False, name=None):
                if out is None:
                    path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(path, compression=None)
                revisit = not pd.isna(refers_to)
                name = f"urn:uuid:{uuid.uuid4()}" if pd.isna(page) else PAGE + page
                fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{name}>",
                          "WARC-Date": date, "WARC-Payload-Digest": digest(payload)}
                if not pd.isna(url):
                    fields["WARC-Target-URI"] = url.encode("unicode_escape").decode()
                if revisit:
                    fields |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": SAME_PAYLOAD,
                               LENGTH_FIELD: str(len(payload))}
                out.write(Record(fields, b"" if revisit else payload).packed())
                n += 1
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
                    yield pd.DataFrame({"path": [path], "records": [n]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"path": [path], "records": [n]})

    # Ids travel as strings: pandas would turn a column of numbers with gaps into floats.
    return pages.selectExpr("string(page_id)", "url", "payload", "string(refers_to)").mapInPandas(
        write, "path string, records long").checkpoint()


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives listed in ``archives`` (see ``write_archives``).

    Record ids that name no page are read as missing.
    """

    def page(name: str | None) -> int | None:
        number = (name or "").strip("<>").removeprefix(PAGE)
        return int(number) if number.lstrip("-").isdecimal() else None

    def table(rows: list[tuple]) -> pd.DataFrame:
        columns = [c.split()[0] for c in RECORD_TYPE.split(", ")]
        return pd.DataFrame(rows, columns=columns, dtype=object).astype(
            {"page_id": "Int64", "payload_bytes": "int64", "refers_to": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = pafs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                with files.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        f = record.fields
                        url = f.get("WARC-Target-URI")
                        rows.append((page(f["WARC-Record-ID"]), url and url.encode().decode("unicode_escape"),
                                     record.payload, int(f.get(LENGTH_FIELD, len(record.payload))),
                                     f["WARC-Payload-Digest"].removeprefix("sha256:"), f["WARC-Type"],
                                     page(f.get("WARC-Refers-To"))))
                        size += len(record.payload)
                        if size >= READ_BYTES * 16 or len(rows) >= 10_000:
                            yield table(rows)
                            rows, size = [], 0
                yield table(rows)

    return archives.select("path").mapInPandas(read, RECORD_TYPE)


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` in the shared folder, read the archives back and describe every record."""
    folder = area_path(pages.sparkSession, "warc", uuid.uuid4().hex)
    folder = folder if "://" in folder else f"file://{folder}"
    archives = write_archives(with_first_copies(pages), folder)
    return read_archives(archives, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
