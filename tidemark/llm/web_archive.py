"""Write pages as WARC records, and read selected records back by byte range through an index.

Every record is a gzip member of its own, so it can be read alone. The index
names only files of tasks that succeeded: a lost or repeated task leaves a file
that nothing refers to.
"""

from __future__ import annotations

import datetime
import uuid
import zlib
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


FILE_BYTES = 1 << 30
# Records closer than this are fetched in one read, up to the size of a read.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
_INDEX = ("page_id BIGINT, url STRING, payload_digest STRING, record_type STRING, "
          "file STRING, offset BIGINT, length BIGINT")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def _record(page: dict, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header but no payload."""
    revisit, body = page["refers_to"] is not None, page["payload"]
    http = f"{_HTTP}Content-Length: {len(body)}\r\n\r\n".encode()
    block = http if revisit else http + body
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page['page_id']}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(page['url'] or 'urn:page:unknown', safe='%/:=&?~#+!$,;@()*[]')}",
            f"WARC-Payload-Digest: sha1:{page['payload_digest']}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{page['refers_to']}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _parse(member: bytes) -> tuple[str, int | None, bytes]:
    """Record type, the page that a revisit refers to, and the payload."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    refers = fields.get("WARC-Refers-To")
    return fields["WARC-Type"], int(refers[len("<urn:page:"):-1]) if refers else None, payload


def write_archive(pages: DataFrame, folder: str, min_revisit: int = 1000, date: str | None = None,
                  file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files below ``folder`` and return their index.

    ``folder`` is a path or URI that every executor reaches; a null html is an
    empty payload. Of pages with equal payloads of at least ``min_revisit`` bytes the one with the largest id
    is stored, the others become revisit records that refer to it. The index has one row a record: page_id, url,
    payload_digest (SHA-1), record_type, file, offset and length; it is also stored in ``folder``/index.
    """
    date = date or datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("payload_digest"))
    large = pages.where(F.octet_length("payload") >= min_revisit).select("page_id", F.col("payload_digest").alias("d"))
    kept = large.groupBy("d").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")) \
        .where("refers_to <> least").drop("least")
    revisits = large.distinct().join(kept, "d").where("page_id <> refers_to") \
        .select(F.col("page_id").alias("p"), "d", "refers_to")
    pages = pages.join(revisits, (F.col("page_id") == F.col("p")) & (F.col("payload_digest") == F.col("d")), "left").drop("p", "d")

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for k in range(batch.num_rows):
                    page = batch.slice(k, 1).to_pylist()[0]
                    if out is None or at >= file_bytes:
                        if out is not None:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    body = _record(page, date)
                    out.write(body)
                    rows.append({"page_id": page["page_id"], "url": page["url"], "payload_digest": page["payload_digest"],
                                 "record_type": "revisit" if page["refers_to"] is not None else "response",
                                 "file": name, "offset": at, "length": len(body)})
                    at += len(body)
                yield pa.RecordBatch.from_pylist(rows, schema=_index_schema())
        finally:
            if out is not None:
                out.close()

    pages.mapInArrow(write, _INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.schema(_INDEX).parquet(f"{folder}/index")


def _index_schema() -> pa.Schema:
    kinds = {"BIGINT": pa.int64(), "STRING": pa.string()}
    return pa.schema([(n, kinds[t]) for n, t in (f.split() for f in _INDEX.split(", "))])


def _spans(rows: list[dict], gap: int, most: int):
    """Runs of records, sorted by place, that one read covers."""
    run = []
    for r in rows:
        if run and (r["file"] != run[0]["file"] or r["offset"] - run[-1]["offset"] - run[-1]["length"] > gap
                    or r["offset"] + r["length"] - run[0]["offset"] > most):
            yield run
            run = []
        run.append(r)
    if run:
        yield run


def read_records(index: DataFrame, folder: str, gap: int = GAP_BYTES, most: int = READ_BYTES) -> DataFrame:
    """The records that ``index`` selects: page_id, url, payload_digest, record_type, refers_to and payload (empty for revisits).

    Rows are sorted by place, and records up to ``gap`` bytes apart are fetched in one range read of at most ``most`` bytes.
    """
    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            name, source = None, None
            for run in _spans(batch.to_pylist(), gap, most):
                if run[0]["file"] != name:
                    name, source = run[0]["file"], store.open_input_file(f"{root}/{run[0]['file']}")
                first = run[0]["offset"]
                body = source.read_at(run[-1]["offset"] + run[-1]["length"] - first, first)
                out = []
                for r in run:
                    kind, refers, payload = _parse(body[r["offset"] - first:r["offset"] - first + r["length"]])
                    out.append({"page_id": r["page_id"], "url": r["url"], "payload_digest": r["payload_digest"], "record_type": kind,
                                "refers_to": refers, "payload": payload})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    stretch = F.floor(F.col("offset") / (16 * most))
    return index.select("page_id", "url", "payload_digest", "file", "offset", "length").repartition("file", stretch) \
        .sortWithinPartitions("file", "offset") \
        .mapInArrow(read, "page_id BIGINT, url STRING, payload_digest STRING, record_type STRING, refers_to BIGINT, payload BINARY")
