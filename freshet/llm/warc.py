"""Web archives: writing, normalising to one gzip member a record, and reading by offset."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.common import saved, table
from freshet.session import new_work_path

ARCHIVE_BYTES = 64 << 20                  # payload after which the next archive begins
MOST_TASKS = 20_000
CHUNK = 1 << 20
LEVEL = 5
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"


def _store(uri: str):
    """File system and path of a shared location; works for every scheme that Arrow opens.

    Spark's names for S3 (``s3a``, ``s3n``) mean the same store as Arrow's.
    """
    from pyarrow import fs
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_uri(page_id, archive: str, nth: int) -> str:
    """A name of its own for each record, also where page ids are null or repeat."""
    return f"<urn:page:{'' if page_id is None else page_id}:{archive.split('.')[0]}:{nth}>"


def _page_id(uri: str | None) -> int | None:
    number = uri.split(":")[2] if uri else ""
    return int(number) if number else None


def record(kind: str, uri: str, url: str | None, digest: str, size: int, payload: bytes = b"",
           refers_to: str | None = None) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload, but not the payload."""
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             f"Content-Length: {size}\r\n\r\n").encode() + payload
    fields = [f"WARC-Type: {kind}", f"WARC-Record-ID: {uri}", f"WARC-Date: {DATE}"]
    if url is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    fields += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if kind == "revisit":
        fields += [f"WARC-Refers-To: {refers_to}", f"WARC-Profile: {SAME_PAYLOAD}"]
    head = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}", "", ""]).encode()
    return head + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields of a record, the size of its payload, and what it holds of that."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def inflated_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Inflate gzip data once, whatever its members are, and cut it into records."""
    held, inflate = bytearray(), zlib.decompressobj(31)
    for chunk in chunks:
        while chunk:
            held += inflate.decompress(chunk)
            chunk = inflate.unused_data
            if inflate.eof:
                inflate = zlib.decompressobj(31)
        at = 0
        while (head := held.find(b"\r\n\r\n", at)) >= 0:
            length = int(re.search(rb"\r\nContent-Length: (\d+)", held[at:head])[1])
            if len(held) < (end := head + 4 + length + 4):
                break
            yield bytes(held[at:end])
            at = end
        del held[:at]
    if held:
        raise ValueError(f"the archive ends within a record, {len(held)} bytes are left")


def _chunks(file) -> Iterator[bytes]:
    while chunk := file.read(CHUNK):
        yield chunk


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages as responses into archives that are one gzip stream each.

    Every attempt of a task writes files of its own; the returned table names those of the
    attempts that counted.  It has a row per record: ``archive``, ``nth`` record there, ``page_id``,
    ``digest``.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(folder)
        store.create_dir(base, recursive=True)
        file, held = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html in zip(batch["page_id"].astype(object), batch["url"], batch["html"]):
                if file is None or held >= ARCHIVE_BYTES:
                    if file:
                        file.write(pack.flush())
                        file.close()
                    name, held, nth = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    file, pack = store.open_output_stream(f"{base}/{name}", compression=None), zlib.compressobj(LEVEL, wbits=31)
                page_id = None if pd.isna(page_id) else int(page_id)
                payload = (html or "").encode()
                digest = payload_digest(payload)
                file.write(pack.compress(record("response", _record_uri(page_id, name, nth), url, digest,
                                                len(payload), payload)))
                rows.append((name, nth, page_id, digest, len(payload)))
                held, nth = held + len(payload), nth + 1
            yield pd.DataFrame(rows, columns=["archive", "nth", "page_id", "digest", "bytes"]
                               ).astype({"page_id": "Int64"})
        if file:
            file.write(pack.flush())
            file.close()

    return saved(pages.select(pages["page_id"].cast("long"), "url", "html").mapInPandas(
        write, "archive string, nth long, page_id long, digest string, bytes long"))


def revisits(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Records whose payload of at least ``least_bytes`` another one keeps.

    Of equal payloads, the record with the largest page id is kept; of equal ids, the last.
    Returns ``archive``, ``nth`` and ``refers_to``, the name of the kept record.
    """
    place = F.struct(F.col("page_id"), F.col("archive"), F.col("nth"))
    large = records.where(F.col("bytes") >= least_bytes)
    kept = saved(large.groupBy("digest").agg(F.max(place).alias("kept"), F.count("*").alias("copies"))
                 .where("copies > 1"))
    return (large.join(kept, "digest").where(~place.eqNullSafe(F.col("kept")))
            .select("archive", "nth", F.concat(
                F.lit("<urn:page:"), F.coalesce(F.col("kept.page_id").cast("string"), F.lit("")), F.lit(":"),
                F.substring_index("kept.archive", ".", 1), F.lit(":"), "kept.nth", F.lit(">")).alias("refers_to")))


def normalise_archives(archives: DataFrame, source: str, target: str) -> DataFrame:
    """Rewrite archives so that each record is a gzip member of its own.

    ``archives`` has ``archive`` (a file name in ``source``) and ``revisits``, an array of ``nth`` and
    ``refers_to``; records listed there become revisits without payload, all others stay as they are.
    Each file is inflated once from start to end, whether it is one gzip stream or many.
    Beside it a sidecar index is written, with the offset and length of each member in a line.
    Returns the new file names; index files end in ``.index``.
    """
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (old, source_path), (new, target_path) = _store(source), _store(target)
        new.create_dir(target_path, recursive=True)
        for batch in batches:
            names = []
            for archive, changed in zip(batch["archive"], batch["revisits"]):
                refers = {r["nth"]: r["refers_to"] for r in (changed if changed is not None else [])}
                name, offset, index = f"{uuid.uuid4().hex}.warc.gz", 0, []
                with (old.open_input_stream(f"{source_path}/{archive}", compression=None) as file,
                      new.open_output_stream(f"{target_path}/{name}", compression=None) as out):
                    for nth, raw in enumerate(inflated_records(_chunks(file))):
                        if nth in refers:
                            fields, size, _ = parse(raw)
                            raw = record("revisit", fields["WARC-Record-ID"], fields.get("WARC-Target-URI"),
                                         fields["WARC-Payload-Digest"][5:], size, refers_to=refers[nth])
                        pack = zlib.compressobj(LEVEL, wbits=31)
                        member = pack.compress(raw) + pack.flush()
                        out.write(member)
                        index.append(f"{offset} {len(member)}\n")
                        offset += len(member)
                with new.open_output_stream(f"{target_path}/{name}.index", compression=None) as out:
                    out.write("".join(index).encode())
                names.append(name)
            yield pd.DataFrame({"archive": names})

    return saved(archives.select("archive", "revisits").mapInPandas(rewrite, "archive string"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read every record of normalised archives through their offset indexes.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (both of the full payload, also for
    revisits), ``record_type`` and ``refers_to``.  A payload that differs from its digest is an error.
    """
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(folder)
        for batch in batches:
            for archive in batch["archive"]:
                rows = []
                with store.open_input_stream(f"{base}/{archive}.index", compression=None) as file:
                    index = [tuple(map(int, line.split())) for line in file.read().splitlines()]
                with store.open_input_file(f"{base}/{archive}") as file:
                    for offset, length in index:
                        file.seek(offset)
                        fields, size, payload = parse(zlib.decompress(file.read(length), wbits=31))
                        digest, kind = fields["WARC-Payload-Digest"][5:], fields["WARC-Type"]
                        if kind == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"{archive}, offset {offset}: the payload is damaged")
                        rows.append((_page_id(fields["WARC-Record-ID"]), size, digest, kind,
                                     _page_id(fields.get("WARC-Refers-To"))))
                yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})

    return archives.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, "
                                      "record_type string, refers_to long")


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of all pages below ``folder`` and read them back.

    The result has one row per page, see ``read_archives``.  Null html is an empty payload; a null url
    is left out of the record; null and repeated page ids are kept as they are.  An empty table
    gives no archive and no rows.
    """
    records = write_archives(pages, f"{folder}/raw")
    changed = revisits(records, least_bytes).groupBy("archive").agg(
        F.collect_list(F.struct("nth", "refers_to")).alias("revisits"))
    archives = saved(records.select("archive").distinct().join(changed, "archive", "left"))
    archives = archives.repartition(min(MOST_TASKS, max(1, archives.count())))  # a task for few files
    return read_archives(normalise_archives(archives, f"{folder}/raw", f"{folder}/records"),
                         f"{folder}/records")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page once per distinct payload and list the records as read back."""
    return archive_pages(table(spark, data_dir, "pages"), new_work_path(spark, "archives"))
