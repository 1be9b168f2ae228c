"""WARC archives of web pages, and the capture history of every URL.

Spark writes the archives: one row is one record, and the line separator of the
text format is what ends a WARC record.  A page whose payload another page has
as well becomes a revisit record that names the first.

Each archive read back gives one run of captures, sorted by URL key and time.
Runs are cut at common keys, and for each range of keys a loser tree merges the
parts of all runs, so that the ranges in turn hold the captures in global order.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import new_folder, read, small, store

#: Payloads below this size are always written in full.
LEAST_REVISIT = 100
#: Pages in an archive file at most; a file is read as a whole.
ARCHIVE_PAGES = 2000
#: Captures in a range, about; and runs whose keys are looked at to choose the ranges.
RANGE_CAPTURES, KEY_RUNS, KEYS_OF_RUN = 20_000, 1000, 32

_CAPTURE = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
            "payload_bytes long, payload_digest string")
_NAMES = [f.split()[0] for f in _CAPTURE.split(", ")]
_RUN = f"run string, captures array<struct<{', '.join(f.replace(' ', ': ') for f in _CAPTURE.split(', '))}>>"


def _records(pages: DataFrame) -> Column:
    """Each page as a WARC record, without the two line breaks that end it."""
    def line(name: str, *value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.octet_length("html").cast("string")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    return F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
        line("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20]", "%20")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">")))).otherwise(""),
        line("WARC-Payload-Digest", F.lit("sha256:"), "digest"),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str) -> str:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    captured_at is taken from a timestamp column of that name, else it is the
    time of writing.  Null html is an empty payload.  Of the pages with one payload of
    LEAST_REVISIT bytes or more, the one with the smallest page_id is written
    in full and the others refer to it; repeated rows of that page are written in
    full each, and so are pages without page_id that no other page equals.
    """
    when = F.col("captured_at") if "captured_at" in pages.columns else F.current_timestamp()
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.coalesce(when, F.current_timestamp()).alias("captured_at"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    firsts = store(pages.where(F.octet_length("html") >= LEAST_REVISIT).groupBy("digest")
                   .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("pages"))
                   .where("pages > 1 AND first IS NOT NULL").select("digest", "first"), "payloads")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    (pages.join(small(firsts), "digest", "left").withColumn("refers_to", refers_to).select(_records(pages).alias("record"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", ARCHIVE_PAGES).text(path))
    return path


def url_key(url: str) -> str:
    """A key that sorts URLs by domain, then path: com,example)/path?query, in lower case."""
    try:
        parts = urlsplit(url.strip().lower())
        host = re.sub(r"^www\d*\.", "", parts.hostname or "")
    except ValueError:
        return url.strip().lower()
    query = f"?{parts.query}" if parts.query else ""
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{query}"


def parse_archive(data: bytes) -> Iterator[tuple]:
    """The captures of an archive's records.  The digest of a full payload is worked out from it."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
        block = data[end + 4:end + 4 + int(head["Content-Length"])]
        http, _, payload = block.partition(b"\r\n\r\n")
        number = re.fullmatch(r"<urn:page:(-?\d*)>", head["WARC-Record-ID"])[1]
        refers = re.search(r"-?\d+", head.get("WARC-Refers-To", ""))
        if refers:
            size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), head["WARC-Payload-Digest"].split(":")[1]
        else:
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        url = head["WARC-Target-URI"]
        yield (url_key(url), head["WARC-Date"], int(number) if number else None, url, head["WARC-Type"],
               int(refers[0]) if refers else None, size, digest)
        at = end + 4 + len(block) + 4


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0


def _sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            captures = sorted(parse_archive(gzip.decompress(content.as_buffer())), key=_order)
            yield pa.RecordBatch.from_pylist([{"run": path, "captures": [dict(zip(_NAMES, c, strict=True)) for c in captures]}],
                                             pa.schema([("run", pa.string()), ("captures", _KIND)]))


_KIND = pa.list_(pa.struct([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in _CAPTURE.split(", ")]))


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (key, value) with a loser tree.

    Each inner node keeps the run that lost there, so the next value costs one
    comparison a level.  Equal keys come in the order of the runs.
    """
    count, at = len(runs), [0] * len(runs)

    def first(a: int, b: int) -> bool:
        if at[a] == len(runs[a]) or at[b] == len(runs[b]):
            return at[a] < len(runs[a])
        return (runs[a][at[a]][0], a) < (runs[b][at[b]][0], b)

    losers: list[int | None] = [None] * count
    winner = 0
    for run in range(count):
        winner, node = run, (run + count) // 2
        while node:
            if losers[node] is None:
                losers[node] = winner
                break
            if first(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
    while count and at[winner] < len(runs[winner]):
        yield runs[winner][at[winner]]
        at[winner] += 1
        node = (winner + count) // 2
        while node:
            if first(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _cut_runs(cuts: list[tuple]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, captures in zip(batch["run"].to_pylist(), batch["captures"].to_pylist(), strict=True):
                keys = [_order(tuple(c.values())) for c in captures]
                bounds = [0, *(bisect_left(keys, c) for c in cuts), len(keys)]
                parts = [(i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False)) if b > a]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i for i, _, _ in parts], pa.int64()), pa.array([run] * len(parts), pa.string()),
                     pa.array([captures[a:b] for _, a, b in parts], _KIND)], ["range", "run", "captures"])

    return rows


def _merge_range(parts: pa.Table) -> pa.Table:
    parts = parts.sort_by("run")
    runs = [[(_order(tuple(c.values())), c) for c in captures] for captures in parts["captures"].to_pylist()]
    merged = [c for _, c in merge_runs(runs)]
    table = pa.Table.from_pylist(merged, pa.schema(list(_KIND.value_type)))
    return (table.add_column(0, "range", [pa.repeat(parts["range"][0], len(merged))])
            .add_column(1, "place", [pa.array(range(len(merged)), pa.int64())]))


def capture_history(spark: SparkSession, path: str) -> DataFrame:
    """The captures in the archives under ``path``, in ranges of the global order.

    range and place (both from 0) give a capture's position in the order of url_key,
    captured_at and page_id.  The other columns are url, record_type
    (response or revisit), refers_to (the page_id of a revisit's response),
    payload_bytes and payload_digest (SHA-256), both of the full payload.
    """
    runs = store(spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
                 .mapInArrow(_sorted_runs, _RUN), "runs")
    total = runs.agg(F.coalesce(F.sum(F.size("captures")), F.lit(0))).first()[0]
    step = F.greatest(F.floor(F.size("captures") / KEYS_OF_RUN), F.lit(1)).cast("int")
    places = F.sequence(F.lit(0), F.size("captures") - 1, step)
    keys = sorted(_order((r.k.url_key, r.k.captured_at, r.k.page_id)) for r in runs.where(F.size("captures") > 0)
                  .orderBy(F.xxhash64("run")).limit(KEY_RUNS)
                  .select(F.explode(F.transform(places, lambda i: F.col("captures")[i])).alias("k")).collect())
    ranges = min(len(keys), max(total // RANGE_CAPTURES, spark.sparkContext.defaultParallelism * 2))
    cuts = sorted({keys[len(keys) * i // ranges] for i in range(1, ranges)})
    return (runs.mapInArrow(_cut_runs(cuts), f"range long, {_RUN}").groupBy("range")
            .applyInArrow(_merge_range, f"range long, place long, {_CAPTURE}"))


def page_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and return the capture of each, read back from them."""
    path = write_archives(read(spark, data_dir, "pages"), new_folder(spark, "archives"))
    return capture_history(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                                               "url_key", "captured_at", "range", "place")
