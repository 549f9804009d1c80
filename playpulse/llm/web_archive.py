"""WARC archives of web pages, and the merge of their capture indexes.

``write_archive`` stores pages as WARC records and ``read_archive`` reads them
back. Files are written and read by Spark itself, so they can lie in any store
that the cluster reaches. ``merge_histories`` turns the locally sorted index
runs of many archive files into one globally ordered history of captures.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playpulse.llm.joins import broadcast_up_to

END = "\r\n\r\n"
SMALLEST = 1000  # payloads below this many bytes are stored again rather than referred to


def url_key(url: Column) -> Column:
    """The sort key of an address: host parts reversed, then the path; scheme, ``www.``, port and fragment don't count."""
    plain = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:www\.)?|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(plain, "^[^/?]*", 0), ":[0-9]+$", "")
    path = F.regexp_replace(plain, "^[^/?]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), ","), F.lit(")"), F.when(path == "", "/").otherwise(path))


def plan_records(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html",
                 broadcast_rows: int = 500_000) -> DataFrame:
    """What to store per page: its payload, or a reference to an equal payload stored elsewhere.

    Of equal payloads of at least ``SMALLEST`` bytes the one with the largest
    key is stored. A null page counts as empty. Digests that occur twice are
    broadcast up to ``broadcast_rows`` of them, so that payloads stay where they
    are; beyond that, pages are joined by a shuffle.
    """
    payload = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"))
    shared = (rows.where(F.col("payload_bytes") >= SMALLEST).groupBy("payload_digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1")
              .select("payload_digest", "stored").checkpoint())
    refers = F.when(F.col("page_id") < F.col("stored"), F.col("stored"))
    return rows.join(broadcast_up_to(shared, broadcast_rows), "payload_digest", "left").withColumn("refers_to", refers).drop("stored")


def write_archive(records: DataFrame, folder: str, date: Column | None = None) -> None:
    """Write planned records as gzipped WARC 1.1 files, in order of address and time within each file.

    ``date`` gives the time of capture; without it, all are of the epoch. The
    text writer puts the closing blank lines of a record after each row.
    """
    fields = [F.lit("WARC/1.1"),
              F.concat(F.lit("WARC-Type: "), F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")),
              F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")),
              F.concat(F.lit("WARC-Date: "), F.date_format("date", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", "[\r\n]", " ")),
              F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("payload_digest")),
              F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("refers_to").cast("string"), F.lit(">")),
              F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
              F.concat(F.lit("Content-Length: "), F.octet_length("stored").cast("string"))]
    body = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise("")
    dated = records.withColumns({"date": F.lit(0).cast("timestamp") if date is None else date, "stored": body})
    (dated.select(F.concat(F.concat_ws("\r\n", *fields), F.lit(END), "stored").alias("value"))
     .write.option("lineSep", END).option("compression", "gzip").text(folder))


def parse_records(pieces: Iterator[str]) -> Iterator[dict]:
    """WARC records from a text that was cut at blank lines; payloads may hold blank lines of their own.

    The length in a record's header says how much of the text belongs to it.
    """
    rest = b""
    for piece in pieces:
        rest += piece.encode() + END.encode()
        header_size = rest.index(END.encode()) + len(END)
        header = dict(line.split(": ", 1) for line in rest[:header_size - len(END)].decode().split("\r\n")[1:])
        size = header_size + int(header["Content-Length"])
        parts, held = [rest], len(rest)
        while held < size + len(END):
            parts.append(next(pieces).encode() + END.encode())
            held += len(parts[-1])
        rest = b"".join(parts)
        yield header | {"payload": rest[header_size:size]}
        rest = rest[size + len(END):]


RECORD = ("url string, captured_at timestamp, page_id long, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The captures in a folder of WARC files; sizes and digests of stored payloads are taken from the payloads read."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for r in parse_records(value for batch in batches for value in batch.column(0).to_pylist()):
            number = lambda name: int(v) if (v := r.get(name, "")[10:-1]) else None
            stored = r["WARC-Type"] == "response"
            rows.append((r.get("WARC-Target-URI"), r["WARC-Date"], number("WARC-Record-ID"),
                         len(r["payload"]) if stored else int(r["X-Payload-Length"]),
                         hashlib.sha1(r["payload"]).hexdigest() if stored else r["WARC-Payload-Digest"][5:],
                         r["WARC-Type"], number("WARC-Refers-To")))
            if len(rows) == 5000:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        names = [field.split()[0] for field in RECORD.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    lines = spark.read.option("lineSep", END).text(folder)
    return lines.mapInArrow(parse, RECORD.replace("timestamp", "string")).withColumn(
        "captured_at", F.to_timestamp("captured_at"))


def merge_runs(runs: list[list]) -> Iterator:
    """Merge sorted runs with a loser tree.

    Each inner node remembers the run that lost there, so the next item costs
    one comparison per level: the run that just won plays again on its way up.
    """
    n = len(runs)
    streams = [iter(run) for run in runs]
    heads = [next(stream, None) for stream in streams]
    beats = lambda a, b: heads[b] is None or heads[a] is not None and (heads[a], a) <= (heads[b], b)
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if n else 0
    while n and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(streams[winner], None)
        node = (winner + n) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def merge_histories(captures: DataFrame, entries_per_task: int = 500_000) -> DataFrame:
    """All captures in one order, by address key, time and page, with their ``place`` in it.

    Each archive file's index is sorted where it was read. The runs are dealt
    out by key ranges, and each range merges its parts of all runs. Ranges are
    cut by address, time and page together, so the many captures of one address
    spread over several tasks; there are as many ranges as keep a task's part at
    about ``entries_per_task`` index entries. Payloads take no part in this.
    """
    order = ["url_key", "captured_at", "page_id"]
    runs = captures.withColumn("url_key", url_key(F.col("url"))).sortWithinPartitions(*order).checkpoint()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = list(batches)
        if not parts:
            return
        table = pa.Table.from_batches(parts)
        keys = zip(*(table[name].to_pylist() if name == "url_key" else table[name].cast(pa.int64()).fill_null(-2**63).to_pylist()
                     for name in order), range(table.num_rows), strict=True)
        found: list[list] = []
        for key in keys:
            if found and found[-1][-1] < key:
                found[-1].append(key)
            else:
                found.append([key])
        yield from table.take([key[-1] for key in merge_runs(found)]).to_batches(max_chunksize=10_000)

    ranges = max(1, -(-runs.count() // entries_per_task), runs.sparkSession.sparkContext.defaultParallelism)
    merged = runs.repartitionByRange(ranges, *order).mapInArrow(merge, runs.schema)
    return merged.withColumn("place", F.monotonically_increasing_id())
