"""WARC archives with an index that comes first.

Each task writes one archive, every record a gzip member of its own, and
returns where its records lie: archive, offset, length, URL and digest.
Reading starts from that index. Selected records are sorted by place, near
ones are fetched with one read, and only their bytes are unpacked.
"""

from __future__ import annotations

import base64
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from jewelbox.llm.batches import in_small_batches
from jewelbox.llm.key_filter import key_filter
from jewelbox.session import materialize

GAP = 1 << 16  # unselected bytes read over rather than starting another read
READ = 1 << 23  # bytes fetched at once, unless a record is longer
TASK = 1 << 26  # archive bytes read by one task
INDEX = ("archive string, offset long, length long, page_id long, url string, "
         "payload_digest string, record_type string, refers_to long")


def _record_id(page_id) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if pd.isna(page_id) else f"<urn:page:{int(page_id)}>"


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which still tells the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", "WARC-Target-URI: " + (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A"),
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: {_record_id(refers_to)}"]
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC header, HTTP header and payload of a record."""
    fields = lambda part: dict(line.split(": ", 1) for line in part.decode().split("\r\n")[1:])
    head, rest = raw.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


def _write(batches: Iterator[pd.DataFrame], folder: str, date: str) -> Iterator[pd.DataFrame]:
    store, root = fs.FileSystem.from_uri(folder)
    # a task that runs again writes another archive; the index names that of the run that counted
    path, out, at = f"{root}/{uuid.uuid4().hex}.warc.gz", None, 0
    for batch in batches:
        rows = []
        for page, url, text, digest, refers in batch.itertuples(index=False):
            out = out or store.open_output_stream(path, compression=None)
            packer = zlib.compressobj(3, wbits=31)
            raw = packer.compress(record(page, url, text.encode("utf-8", "replace"), digest, refers, date)) + packer.flush()
            out.write(raw)
            rows.append((path, at, len(raw), page, url, digest, "response" if pd.isna(refers) else "revisit", refers))
            at += len(raw)
        frame = pd.DataFrame(rows, columns=[c.split()[0] for c in INDEX.split(", ")])
        yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})
    if out:
        out.close()


def write_archives(pages: DataFrame, folder: str, smallest: int = 1000, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) and return the index.

    The payload is html in UTF-8, empty where null. Of equal payloads of at
    least ``smallest`` bytes the one with the largest page_id is a response,
    as are all its repeated rows, and the others are revisits that refer to
    it; where none has a page_id, all are responses. ``folder`` is a URI or
    path that every executor reaches; ``date`` stands in every record.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = in_small_batches(pages).select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html"), F.sha1(html).alias("digest"))
    holders = materialize(rows.where(F.octet_length("html") >= smallest).groupBy("digest")
                          .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
                          .where("n > 1 and holder is not null").select("digest", "holder"), "warc-holders")
    shared = key_filter(holders, "digest")(F.col("digest"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    copies = rows.where(shared).join(holders, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))
    single = rows.where(~shared).withColumn("refers_to", F.lit(None).cast("long"))
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    return materialize(single.unionByName(copies).mapInPandas(lambda b: _write(b, folder, date), INDEX), "warc-index")


def _read(batches: Iterator[pd.DataFrame], folder: str) -> Iterator[pd.DataFrame]:
    store, _ = fs.FileSystem.from_uri(folder)

    def fetch(run: list) -> pd.DataFrame:
        start = run[0].offset
        with store.open_input_file(run[0].archive) as source:
            source.seek(start)
            raw = source.read(run[-1].offset + run[-1].length - start)
        out = []
        for r in run:
            part = raw[r.offset - start:r.offset - start + r.length]
            warc, http, payload = parse_record(zlib.decompress(part, wbits=31))
            number = lambda name: int(v[10:-1]) if (v := warc.get(name, "")).startswith("<urn:page:") else None
            out.append((number("WARC-Record-ID"), warc["WARC-Target-URI"], warc["WARC-Type"], number("WARC-Refers-To"),
                        base64.b32decode(warc["WARC-Payload-Digest"][5:]).hex(), int(http["Content-Length"]),
                        payload if warc["WARC-Type"] == "response" else None))
        frame = pd.DataFrame(out, columns=["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"])
        return frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    run: list = []
    for batch in batches:
        for r in batch.itertuples(index=False):
            end = run[-1].offset + run[-1].length if run else 0
            if run and (r.archive != run[0].archive or r.offset > end + GAP or r.offset + r.length - run[0].offset > READ):
                yield fetch(run)
                run = []
            run.append(r)
    if run:
        yield fetch(run)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the rows of ``index`` point to.

    Returns page_id, url, record_type, refers_to, payload_digest (SHA-1, hex),
    payload_bytes (of the full payload, for revisits too) and payload (binary,
    null for revisits), all as the archives have them.
    """
    places = index.select("archive", "offset", "length")
    total = places.agg(F.sum("length")).first()[0] or 0
    tasks = max(1 + total // TASK, index.sparkSession.sparkContext.defaultParallelism)
    return (places.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
            .mapInPandas(lambda b: _read(b, folder),
                         "page_id long, url string, record_type string, refers_to long, payload_digest string, "
                         "payload_bytes long, payload binary"))
