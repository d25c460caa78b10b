"""Web pages as WARC archives: written, normalised so that each record can be read alone, and read back."""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import cut, table
from churnlens.sources.store import output_root

#: Smaller payloads are never written as revisits.
LEAST_BYTES = 100
_CHUNK = 1 << 20


def opened(path: str) -> tuple[arrow_fs.FileSystem, str]:
    """File system and path in it, for a path or a URI of any store that Arrow knows."""
    return arrow_fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (
        arrow_fs.LocalFileSystem(), path)


def record(kind: str, number: int, url: str, digest: str, payload: bytes | None, size: int, refers_to: int | None = None) -> bytes:
    """A WARC record of a page. A revisit has the HTTP header of the full payload, but no payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{number}>",
             f"WARC-Target-URI: {url}", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = http + (payload or b"")
    return ("\r\n".join([*lines, f"Content-Length: {len(body)}"]) + "\r\n\r\n").encode("utf-8", "surrogatepass") + body + b"\r\n\r\n"


class Reader:
    """Records of a WARC stream, one after the other. It inflates whole-file streams and member-wise ones alike,
    holding one record and one chunk of the file."""

    def __init__(self, file):
        self.file, self.unzip, self.held, self.packed = file, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        while True:
            if not self.packed:
                self.packed = self.file.read(_CHUNK)
                if not self.packed:
                    return False
            if self.unzip.eof:
                self.unzip = zlib.decompressobj(31)
            got = self.unzip.decompress(self.packed, _CHUNK)
            self.packed = self.unzip.unused_data if self.unzip.eof else self.unzip.unconsumed_tail
            if got:
                self.held += got
                return True

    def _upto(self, size: int) -> bytes:
        parts, have = [self.held], len(self.held)
        while have < size:
            self.held = b""
            if not self._more():
                raise EOFError("the archive ends within a record")
            parts.append(self.held)
            have += len(self.held)
        whole = b"".join(parts)
        self.held = whole[size:]
        return whole[:size]

    def __iter__(self) -> Iterator[tuple[dict[str, str], bytes]]:
        while self.held or self._more():
            while (end := self.held.find(b"\r\n\r\n")) < 0:
                if not self._more():
                    raise EOFError("the archive ends within a header")
            lines = self._upto(end + 4).decode("utf-8", "surrogatepass").split("\r\n")[1:]
            header = dict(line.split(": ", 1) for line in lines if line)
            yield header, self._upto(int(header["Content-Length"]) + 4)[:-4]


def page_number(urn: str) -> int:
    return int(urn[len("<urn:page:"):-1])


def _write(folder: str, id_col: str, url_col: str, html_col: str):
    """Write a task's pages to one archive that is a single gzip stream; give (file, page, digest, size) for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, place = opened(folder)
        name = f"{place}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        store.create_dir(place, recursive=True)
        zipped = zlib.compressobj(6, zlib.DEFLATED, 31)
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                pages, digests, sizes = [], [], []
                for page, url, html in zip(batch.column(id_col).to_pylist(), batch.column(url_col), batch.column(html_col), strict=True):
                    payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                    digest = hashlib.sha256(payload).hexdigest()
                    address = "".join((url.as_py() or "").split())
                    out.write(zipped.compress(record("response", page, address, digest, payload, len(payload))))
                    pages.append(page)
                    digests.append(digest)
                    sizes.append(len(payload))
                yield pa.RecordBatch.from_pydict({"file": pa.array([name.rpartition("/")[2]] * len(pages), pa.string()),
                                                  "page": pa.array(pages, pa.int64()), "digest": pa.array(digests, pa.string()),
                                                  "size": pa.array(sizes, pa.int64())})
            out.write(zipped.flush())

    return run


def _normalise(source: str, target: str):
    """Inflate whole-file archives and write each record as a gzip member of its own; give the index."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (store, old), (_, new) = opened(source), opened(target)
        store.create_dir(new, recursive=True)
        for batch in batches:
            for name, pages, firsts in zip(*(batch.column(c).to_pylist() for c in ("file", "pages", "firsts")), strict=True):
                revisits, rows, offset = dict(zip(pages or [], firsts or [], strict=True)), [], 0
                written = f"{name.removesuffix('.warc.gz')}-{TaskContext.get().taskAttemptId()}.warc.gz"
                with store.open_input_stream(f"{old}/{name}", compression=None) as file, \
                        store.open_output_stream(f"{new}/{written}", compression=None) as out, \
                        store.open_output_stream(f"{new}/{written}.idx", compression=None) as index:
                    for header, body in Reader(file):
                        page, digest = page_number(header["WARC-Record-ID"]), header["WARC-Payload-Digest"].partition(":")[2]
                        payload = body[body.index(b"\r\n\r\n") + 4:]
                        first = revisits.get(page)
                        kind = "response" if first is None else "revisit"
                        zipped = zlib.compressobj(6, zlib.DEFLATED, 31)
                        member = zipped.compress(record(kind, page, header["WARC-Target-URI"], digest,
                                                        payload if first is None else None, len(payload), first)) + zipped.flush()
                        out.write(member)
                        index.write(f"{page} {offset} {len(member)} {kind}\n".encode())
                        rows.append((written, page, offset, len(member)))
                        offset += len(member)
                        if len(rows) == 10_000:
                            yield index_rows(rows)
                            rows = []
                if rows:
                    yield index_rows(rows)

    return run


def index_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                      ["file", "page", "offset", "length"])


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = LEAST_BYTES) -> DataFrame:
    """Write a record for each page to WARC archives in ``folder``/records and give their index: file, page, offset, length.

    Tasks first write what a crawler leaves: archives in ``folder``/whole that
    are one gzip stream each, and can only be read from the start. Payloads stay
    where they are from then on; only their digests are compared. The normaliser
    inflates each archive once, in chunks, writes every record as a gzip member
    of its own, and puts an index of offsets beside the file. Of equal payloads
    of ``least_bytes`` or more, the page with the smallest id keeps the payload;
    the others become revisits that refer to it.

    A null payload is empty, a null url too; white space in urls is dropped.
    Rows with a null id are left out. Ids are whole numbers. Rows that repeat an
    id each get a record, all of one type. Files of tasks that were repeated
    stay beside the others but are in no index.
    """
    source = pages.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias(id_col), url_col, html_col)
    written = cut(source.mapInArrow(_write(f"{folder}/whole", id_col, url_col, html_col),
                                    "file string, page long, digest string, size long"))
    large = written.where(F.col("size") >= least_bytes)
    firsts = large.groupBy("digest").agg(F.min("page").alias("first"), F.max("page").alias("last")).where("first < last")
    revisits = (large.join(firsts, "digest").where("page > first").groupBy("file")
                .agg(F.collect_list(F.struct("page", "first")).alias("r")).select("file", "r.page", "r.first"))
    files = written.select("file").distinct().join(revisits, "file", "left").select(
        "file", F.col("page").alias("pages"), F.col("first").alias("firsts"))
    return cut(files.repartition(max(1, files.count()), "file").mapInArrow(_normalise(f"{folder}/whole", f"{folder}/records"),
                                                    "file string, page long, offset long, length long"))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, read by their offsets: page, url, payload_bytes, payload_digest, record_type,
    refers_to, and the payload (null for revisits). Size and digest are those of the full payload."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = opened(f"{folder}/records")
        name, file = None, None
        for batch in batches:
            rows = []
            for path, offset, length in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True):
                if path != name:
                    if file:
                        file.close()
                    name, file = path, store.open_input_file(f"{place}/{path}")
                header, body = next(iter(Reader(pa.BufferReader(file.read_at(length, offset)))))
                http, _, payload = body.partition(b"\r\n\r\n")
                first = header.get("WARC-Refers-To")
                if first is None:
                    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                else:
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = header["WARC-Payload-Digest"].partition(":")[2]
                rows.append((page_number(header["WARC-Record-ID"]), header["WARC-Target-URI"], size, digest,
                             header["WARC-Type"], None if first is None else page_number(first),
                             payload if first is None else None))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                    ["page", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
        if file:
            file.close()

    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
    n_files = index.select("file").distinct().count()  # rows are small, archives are not: a task for about each file
    return index.repartition(max(1, n_files), "file").sortWithinPartitions("file", "offset").mapInArrow(
        run, "page long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary")


def archive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives hold for each page, after all pages were written to a new folder and read back."""
    folder = f"{output_root(spark)}/warc-{uuid.uuid4().hex}"
    index = write_archives(table(spark, data_dir, "pages"), folder)
    return read_records(index, folder).select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest",
                                              "record_type", "refers_to")
