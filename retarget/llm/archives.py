"""Web archives (WARC) of captured pages and their merged index.

Spark writes the archives as compressed text, since a record with a UTF-8 payload is
text, so any file system that Spark reaches will do.  Each file is a run of captures
sorted by URL key and time.  Reading gives one index entry per capture; the sorted runs
are merged into one global order."""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retarget.llm.tables import stored

INDEX = ("url_key string, captured string, page_id long, record_type string, payload_digest string, payload_bytes long, "
         "refers_to long, url string, run string, place long")


def url_key(url: Column) -> Column:
    """The sort key of a URL: host names from the top domain down, then the rest, in lower
    case without scheme, port and fragment: ``com,example,www)/path?query``."""
    parts = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*://)?([^/?#:]*)(?::\d+)?([^#]*)"
    host = F.array_join(F.reverse(F.split(F.regexp_extract(url, parts, 1), r"\.")), ",")
    return F.lower(F.concat(host, F.lit(")"), F.regexp_extract(url, parts, 2)))


def write_archives(pages: DataFrame, path: str, captured: Column, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html", least_shared: int = 1000, file_records: int = 1000) -> None:
    """Write a record for every row of ``pages`` to new archives under ``path``.

    Of the captures with equal payloads of at least ``least_shared`` bytes, the one with the
    largest id holds the payload; the others are revisits that refer to it.  Null payloads
    and URLs count as empty.  Rows that repeat the id and payload of the holder hold it too.
    Files hold at most ``file_records`` records, so a reader can take one at a time.
    """
    page = F.col("page").cast("string")
    rows = pages.select(
        F.col(id_column).cast("long").alias("page"), captured.cast("timestamp").alias("captured"),
        F.regexp_replace(F.coalesce(F.col(url_column), F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("payload")).withColumns(
        {"digest": F.sha1(F.encode("payload", "UTF-8")), "bytes": F.octet_length("payload")})
    holders = (rows.where(F.col("bytes") >= least_shared).groupBy("digest")
               .agg(F.max("page").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n"))
    record = rows.join(holders, "digest", "left").withColumn(
        "revisit", F.col("holder").isNotNull() & ~F.col("page").eqNullSafe(F.col("holder")))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(page, F.lit("")), F.lit(">\r\nWARC-Date: "),
        F.coalesce(F.date_format(F.to_utc_timestamp("captured", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
                   F.lit("1970-01-01T00:00:00Z")),
        F.lit("\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-URL-Key: "), url_key(F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(F.col("revisit"), F.concat(
            F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                  "\r\nWARC-Refers-To: <urn:page:"), F.col("holder").cast("string"), F.lit(">"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.octet_length(http) + F.when(F.col("revisit"), F.lit(0)).otherwise(F.col("bytes"))).cast("string"),
        F.lit("\r\n\r\n"))
    (record.sortWithinPartitions(url_key(F.col("url")), "captured", "page")
     # The writer ends each row with a line feed, the last byte of a record.
     .select(F.concat(header, block, F.lit("\r\n\r")).alias("value"))
     .write.option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED").option("maxRecordsPerFile", file_records).text(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """An index entry for each record of the archives under ``path``.  Payloads are read and
    their digests compared; a damaged record raises an error.  ``run`` is the file and
    ``place`` the number of the record in it."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_index_entries, INDEX)


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzip-compressed archive, whether it has
    one member for all records or one for each."""
    data = io.BytesIO()
    while content:
        member = zlib.decompressobj(31)
        data.write(member.decompress(content))
        content = member.unused_data
    data.seek(0)
    while version := data.readline():
        if version == b"\r\n":
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError("no record starts here")
        fields = {}
        while (line := data.readline().rstrip(b"\r\n")):
            name, _, value = line.decode("utf-8").partition(": ")
            fields[name] = value
        yield fields, data.read(int(fields["Content-Length"]))


def _page(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def _index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split()[0] for c in INDEX.split(", ")]
    kinds = [pa.int64() if c.endswith("long") else pa.string() for c in INDEX.split(", ")]
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
            rows = []
            for place, (fields, block) in enumerate(records(content.as_py())):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(http.rpartition(b"Content-Length: ")[2])
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                if fields["WARC-Type"] == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                    raise ValueError(f"{path.as_py()}: the payload of record {place} is damaged")
                rows.append((fields["WARC-URL-Key"], fields["WARC-Date"], _page(fields["WARC-Record-ID"]),
                             fields["WARC-Type"], digest, size, _page(fields.get("WARC-Refers-To")),
                             fields["WARC-Target-URI"], path.as_py(), place))
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)


def merge_runs(index: DataFrame) -> DataFrame:
    """``index`` in one global order of URL key, time and page id over its partitions.

    The captures of a stretch of the order come together as pieces of sorted runs, which a
    loser tree merges.  Stretches are cut between captures, so one with many captures of
    the same URL is no larger than others.
    """
    names = index.columns

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        run = table.column("run").combine_chunks().dictionary_encode().indices.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
        keys = list(zip(*(table.column(c).to_pylist() for c in ("url_key", "captured")),
                        (-1 if x is None else x for x in table.column("page_id").to_pylist()), strict=True))
        order = merged([range(a, b) for a, b in zip(cuts, cuts[1:], strict=False)], keys)
        yield from table.take(pa.array(order)).combine_chunks().to_batches(max_chunksize=10_000)

    return (stored(index, "captures").repartitionByRange("url_key", "captured", "page_id")
            .sortWithinPartitions("run", "place").mapInArrow(merge, index.schema).select(names))


def merged(runs: list[range], keys: list) -> list[int]:
    """The positions of ``runs``, each sorted by ``keys``, in one order, by a loser tree:
    every inner node keeps the loser of its match, so the next winner takes one match per
    level."""
    size = len(runs)
    left = [iter(run) for run in runs]
    heads = [next(run, None) for run in left]

    def beats(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[b] is None
        return (keys[heads[a]], a) < (keys[heads[b]], b)

    # Leaves are size to 2 * size - 1; losers[k] is the loser of the match at node k.
    winners, losers = [0] * size + list(range(size)), [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner, order = winners[1] if size > 1 else 0, []
    while size and heads[winner] is not None:
        order.append(heads[winner])
        heads[winner] = next(left[winner], None)
        node = (winner + size) // 2
        while node:
            if beats(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2
    return order
