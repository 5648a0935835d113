"""Archive lines, trace lines, and rolling archives into segments and files.

An archive line is the six order fields joined by '|', unquoted and
unescaped, ending with a newline in the file; its size is its UTF-8 length
plus one. A size-rolled archive fills segment 0 until its size first
reaches the limit, then starts segment 1, and so on.

Greedy filling is sequential by nature: where a segment closes depends on
where the one before it closed. It is computed as a distributed scan over
chunks of lines (a topic partition and an offset block):

1. Every chunk, in parallel, works out for each possible fill carried in
   from the chunks before it where its first segment closes. Every later
   close in the chunk follows from that one, so the whole chunk reduces to a
   table "carried fill range -> fill carried out, segments closed". Entries with
   the same outcome are merged.
2. The tables of neighbouring chunks are composed, `FAN` at a time and level by
   level, until one group is left. A composed table has no more entries than the
   lines that fit in one segment.
3. The first chunk starts with an empty segment 0. From there the levels are
   gone through backwards, each group telling its members what they start with,
   and every chunk numbers its own lines.

Spark's driver only learns how many chunks there are.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.orders import ORDER_FIELDS
from rillet.session import written
from rillet.sources import files

PIPE = "|"
DEFAULT_MAX_BYTES = 5 * 1024 * 1024
TRACE_MARK = " ----@-@-@-@-@--------counter = "
ROLL_BLOCK = 1 << 18


@dataclass(frozen=True)
class Layout:
    """How an archive names its files and joins fields. All three are plain
    text; no character has a special meaning."""

    prefix: str = "test_"
    ext: str = ".log"
    sep: str = PIPE

    def __post_init__(self):
        if self.prefix[:1] in ("_", ".") or "/" in self.prefix + self.ext:
            raise ValueError(f"Spark takes files named {self.prefix}*{self.ext} for hidden ones or folders")


def file_glob(prefix: str, ext: str) -> str:
    """The pattern of all files named `{prefix}...{ext}`."""
    plain = lambda text: re.sub(r"([\\\[\]{}*?])", r"\\\1", text)
    return f"{plain(prefix)}*{plain(ext)}"


def archive_line(fields: list[str] = ORDER_FIELDS, sep: str = PIPE) -> Column:
    """The fields joined by `sep`, NULLs as empty fields, nothing escaped."""
    return F.concat_ws(sep, *[F.coalesce(F.col(c), F.lit("")) for c in fields])


def trace_line(fields: list[str] = ORDER_FIELDS, seq_col: str = "seq") -> Column:
    """`msg = [f1, ..., f6] ----@-@-@-@-@--------counter = N`."""
    return F.concat(
        F.lit("msg = ["),
        F.concat_ws(", ", *[F.coalesce(F.col(c), F.lit("")) for c in fields]),
        F.lit("]" + TRACE_MARK),
        F.col(seq_col).cast("string"),
    )


def line_size(line_col: str = "line") -> Column:
    return (F.octet_length(F.col(line_col)) + 1).cast("long")


# rolling by size -------------------------------------------------------------
#: Neighbouring tables that are composed at a time.
FAN = 16
_FILLS = "place long, f_lo array<long>, f_out array<long>, closes array<long>, total long"
_STARTS = "place long, f_in long, g_in long"


def _walk_tables(sizes: np.ndarray, max_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix sums, next-start pointers, and for a walk starting with an empty
    segment at each line: the fill carried out of the chunk and the number of
    segments closed inside it."""
    n = len(sizes)
    s = np.cumsum(sizes, dtype=np.int64)
    before = np.concatenate([[0], s[:-1]])
    close = np.searchsorted(s, before + max_bytes, side="left")
    nxt = close + 1  # > n when the segment stays open at the chunk end
    out_fill = np.zeros(n + 1, dtype=np.int64)
    closes = np.zeros(n + 1, dtype=np.int64)
    total = int(s[-1]) if n else 0
    for i in range(n - 1, -1, -1):
        j = nxt[i]
        if j > n:
            out_fill[i] = total - before[i]
            closes[i] = 0
        else:
            out_fill[i] = out_fill[j]
            closes[i] = 1 + closes[j]
    return s, nxt, out_fill, closes


@dataclass
class Fills:
    """What a run of lines does with the fill carried into it. From a fill of
    `f_lo` on, up to the next entry, the fill `f_out` is carried out after so
    many `closes`. Where `f_out` is -1, no segment closes and the fill grows by
    `total`, the size of all lines."""

    f_lo: np.ndarray
    f_out: np.ndarray
    closes: np.ndarray
    total: int

    def merged(self) -> Fills:
        """Without entries that do the same as the one before."""
        new = np.ones(len(self.f_lo), bool)
        new[1:] = (np.diff(self.f_out) != 0) | (np.diff(self.closes) != 0)
        return Fills(self.f_lo[new], self.f_out[new], self.closes[new], self.total)

    def carry(self, fill: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The fills carried out and the segments closed for each given fill."""
        entry = np.searchsorted(self.f_lo, fill, side="right") - 1
        return np.where(self.f_out[entry] < 0, fill + self.total, self.f_out[entry]), self.closes[entry]

    def then(self, later: Fills) -> Fills:
        """This run of lines and the one after it as one."""
        still_open = self.f_out < 0
        out, more = later.carry(self.f_out[~still_open])
        parts = [(self.f_lo[~still_open], out, self.closes[~still_open] + more)]
        if still_open.any():  # the first entry, if any: fills too small to close a segment here
            end = self.f_lo[1] if len(self.f_lo) > 1 else np.iinfo(np.int64).max
            f_lo = np.maximum(later.f_lo - self.total, 0)
            held = (np.append(later.f_lo[1:] - self.total, np.iinfo(np.int64).max) > 0) & (f_lo < end)
            parts.insert(0, (f_lo[held], later.f_out[held], later.closes[held]))
        return Fills(*map(np.concatenate, zip(*parts, strict=True)), self.total + later.total).merged()

    def row(self, place: int) -> pd.DataFrame:
        return pd.DataFrame({"place": [place], "f_lo": [self.f_lo], "f_out": [self.f_out], "closes": [self.closes], "total": [self.total]})


def fills_of(sizes: np.ndarray, max_bytes: int) -> Fills:
    """The fills of a run of lines with these sizes."""
    s, _, out_fill, closes = _walk_tables(sizes, max_bytes)
    # A carried fill f closes the first segment at line j = #(s < max_bytes - f).
    line = np.arange(min(int(np.searchsorted(s, max_bytes)), len(sizes)), -1, -1)
    inside = line < len(sizes)
    f_lo = np.where(inside, max_bytes - s[np.minimum(line, len(sizes) - 1)], 0)
    after = np.where(inside, line + 1, 0)
    f_out, closes = np.where(inside, out_fill[after], -1), np.where(inside, closes[after] + 1, 0)
    return Fills(np.maximum(f_lo, 0), f_out, closes, int(s[-1])).merged()


def _stored_fills(rows: pd.DataFrame) -> list[tuple[int, Fills]]:
    rows = rows.sort_values("place")
    return [(r.place, Fills(np.array(r.f_lo), np.array(r.f_out), np.array(r.closes), r.total)) for r in rows.itertuples()]


def _compose(rows: pd.DataFrame) -> pd.DataFrame:
    """One table for a group of neighbouring ones."""
    runs = _stored_fills(rows)
    return reduce(Fills.then, [fills for _, fills in runs]).row(runs[0][0] // FAN)


def _hand_down(rows: pd.DataFrame) -> pd.DataFrame:
    """What each member of a group starts with, from what the group does."""
    fill, segment = rows["f_in"].iloc[:1].to_numpy(), int(rows["g_in"].iloc[0])
    found = []
    for place, fills in _stored_fills(rows):
        found.append((place, int(fill[0]), segment))
        fill, closed = fills.carry(fill)
        segment += int(closed[0])
    return pd.DataFrame(found, columns=["place", "f_in", "g_in"])


def _assign(max_bytes: int, out_cols: list[str]):
    def fn(pdf):
        pdf = pdf.sort_values("msg_offset").reset_index(drop=True)
        sizes = pdf["_size"].to_numpy(dtype=np.int64)
        n = len(sizes)
        f_in = int(pdf["_f_in"].iloc[0])
        g = int(pdf["_g_in"].iloc[0])
        s, nxt, _, _ = _walk_tables(sizes, max_bytes)
        seg = np.empty(n, dtype=np.int64)
        i = 0
        if f_in > 0:
            j = int(np.searchsorted(s, max_bytes - f_in, side="left"))
            end = min(j, n - 1)
            seg[: end + 1] = g
            i = end + 1
            if j < n:
                g += 1
        while i < n:
            j = min(int(nxt[i]) - 1, n - 1)
            seg[i : j + 1] = g
            g += 1
            i = j + 1
        pdf["segment"] = seg
        return pdf[out_cols]

    return fn


def roll_by_size(
    lines: DataFrame,
    max_bytes: int = DEFAULT_MAX_BYTES,
    line_col: str = "line",
    block: int = ROLL_BLOCK,
) -> DataFrame:
    """Add `segment`: greedy size-rolled segment numbers in (part_id,
    msg_offset) order. Every segment but the last totals at least
    `max_bytes` and less than `max_bytes` plus the size of its last line.
    `lines` must hold each (part_id, msg_offset) once; it is read three times,
    so it should be a stored table."""
    spark = lines.sparkSession
    chunked = lines.withColumns({"_blk": F.floor(F.col("msg_offset") / F.lit(block)).cast("long"), "_size": line_size(line_col)})
    part, blocks = chunked.agg(F.max("part_id"), F.max("_blk") + 1).first()
    out_cols = [*lines.columns, "segment"]
    schema = T.StructType([*lines.schema.fields, T.StructField("segment", T.LongType())])
    if part is None:
        return spark.createDataFrame([], schema)
    chunked = chunked.withColumn("place", F.col("part_id") * F.lit(blocks) + F.col("_blk"))

    def summarise(key: tuple, chunk: pd.DataFrame) -> pd.DataFrame:
        return fills_of(chunk.sort_values("msg_offset")["_size"].to_numpy(np.int64), max_bytes).row(key[0])

    by_place = lambda df: df.groupBy(F.floor(F.col("place") / FAN).cast("long").alias("group"))
    fills = chunked.select("place", "msg_offset", "_size").groupBy("place").applyInPandas(summarise, _FILLS)
    levels = [written(fills, "segment-fills")]
    places = (part + 1) * blocks
    while places > FAN:
        levels.append(written(by_place(levels[-1]).applyInPandas(lambda rows: _compose(rows), _FILLS), "segment-fills"))
        places = -(-places // FAN)
    starts = spark.createDataFrame([(0, 0, 0)], _STARTS)
    for level in reversed(levels):
        group = starts.withColumnRenamed("place", "group")  # one row per FAN members
        members = level.withColumn("group", F.floor(F.col("place") / FAN).cast("long")).join(group, "group")
        starts = members.groupBy("group").applyInPandas(lambda rows: _hand_down(rows), _STARTS)
    joined = chunked.join(starts.select("place", F.col("f_in").alias("_f_in"), F.col("g_in").alias("_g_in")), "place")
    return joined.groupBy("place").applyInPandas(lambda rows: _assign(max_bytes, out_cols)(rows), schema)


# rolling by time ---------------------------------------------------------------
def roll_by_time(df: DataFrame, interval: str = "1 minute", time_col: str = "msg_ts") -> DataFrame:
    """Add `segment_start`: start of the fixed interval holding `time_col`,
    intervals aligned to 1970-01-01 00:00:00 UTC."""
    return df.withColumn("segment_start", F.window(time_col, interval).start)


# files -------------------------------------------------------------------------
def by_segment(df: DataFrame, col: str) -> DataFrame:
    """Rows in ranges of (`col`, part_id, msg_offset), one range per task and
    sorted. A busy segment spans several tasks, each with a run of its lines in
    order; quiet segments share a task."""
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    order = [col, "part_id", "msg_offset"]
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def by_file(df: DataFrame, col: str) -> DataFrame:
    """Rows of each `col` value in one task, with as many tasks as the
    session's shuffle parallelism. A plain `repartition(col)` may be
    coalesced into very few tasks for small inputs, which then write
    thousands of per-segment files one after another."""
    spark = df.sparkSession
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(n, col)


def write_lines(
    spark: SparkSession,
    lines: DataFrame,
    folder: str,
    prefix: str = "test_",
    ext: str = ".log",
    tag: str = "",
    line_col: str = "line",
    segment_col: str | None = None,
) -> list[str]:
    """Write text lines into `folder` as `{prefix}{tag}{n}{ext}` files.

    With `segment_col` each segment becomes exactly one file named by its
    segment number, lines sorted by (part_id, msg_offset) when present.
    Files are written to a staging folder first and renamed into place, so a
    reader never sees a partial file. Returns the new file names.
    """
    stage = f"{folder}/_staging-{tag}{np.random.randint(1 << 30):x}"
    if segment_col:
        order = [c for c in ("part_id", "msg_offset") if c in lines.columns]
        (
            by_file(lines, segment_col)
            .sortWithinPartitions(segment_col, *order)
            .select(F.col(segment_col), F.col(line_col).alias("value"))
            .write.partitionBy(segment_col)
            .mode("overwrite")
            .text(stage)
        )
    else:
        lines.select(F.col(line_col).alias("value")).write.mode("overwrite").text(stage)
    files.mkdirs(spark, folder)
    if segment_col:
        seg_dirs = [d for d in files.list_names(spark, stage) if d.startswith(f"{segment_col}=")]

        def moves_of(d: str) -> list[tuple[str, str]]:
            seg = int(d.split("=", 1)[1])
            parts = [p for p in files.list_names(spark, f"{stage}/{d}") if p.startswith("part-")]
            return [
                (f"{stage}/{d}/{p}", f"{prefix}{tag}{seg:09d}{f'-{k}' if k else ''}{ext}")
                for k, p in enumerate(parts)
            ]

        moves = [m for ms in _parallel(moves_of, seg_dirs) for m in ms]
    else:
        parts = [p for p in files.list_names(spark, stage) if p.startswith("part-")]
        moves = [(f"{stage}/{p}", f"{prefix}{tag}{k:09d}{ext}") for k, p in enumerate(parts)]
    moved = _parallel(lambda m: files.rename(spark, m[0], f"{folder}/{m[1]}"), moves)
    if not all(moved):
        raise OSError(f"{moved.count(False)} of {len(moved)} archive files could not be moved to {folder}")
    names = sorted(name for _, name in moves)
    files.delete_own(spark, stage)
    return names


# File-system calls are metadata round trips: issue them from a few threads.
_FS_THREADS = 16


def _parallel(fn, items: list) -> list:
    if len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(_FS_THREADS, len(items))) as pool:
        return list(pool.map(fn, items))


def _file_name() -> Column:
    """The name of the file a row was read from, which Spark gives URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")


def lines_of(text_col: str) -> Column:
    """The lines of a whole file, of which only '\\n' ends one."""
    text = F.col(text_col)
    return F.split(F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text), "\n", -1)


def read_lines(spark: SparkSession, folder: str | list[str], prefix: str = "test_", ext: str = ".log") -> DataFrame:
    """Files of one or more archive folders read back: `file_name, line_no
    (1-based), line`.

    Each file is read whole (an archive file is bounded by its size limit
    plus one line), so line numbers follow the file exactly.
    """
    if not folder:
        return spark.createDataFrame([], "file_name STRING, line_no LONG, line STRING")
    whole = (
        spark.read.option("pathGlobFilter", file_glob(prefix, ext))
        .text(folder, wholetext=True)
        .select(_file_name(), "value")
    )
    lines = whole.where(F.length("value") > 0).select("file_name", F.posexplode(lines_of("value")).alias("_i", "line"))
    return lines.select("file_name", (F.col("_i") + 1).cast("long").alias("line_no"), "line")


def read_plain_lines(spark: SparkSession, folder: str | list[str], prefix: str = "test_", ext: str = ".log") -> DataFrame:
    """Lines of `{prefix}*{ext}` files without positions: `file_name, line`.

    Files of any size are split across tasks; only '\n' ends a line, so a
    carriage return stays part of the line.
    """
    if not folder:
        return spark.createDataFrame([], "file_name STRING, line STRING")
    return (
        spark.read.option("pathGlobFilter", file_glob(prefix, ext))
        .option("lineSep", "\n")
        .text(folder)
        .select(_file_name(), F.col("value").alias("line"))
    )


def archive_differences(orders: DataFrame, found: DataFrame) -> DataFrame:
    """Lines that an archive should hold another number of times than it does:
    `line, expected, found, file_names`.

    `orders` (line, file_name) has a row per archived order and the file that
    should hold it, `found` (line, file_name) a row per line of the files. Both
    are compared as multisets, so orders with equal lines are not mixed up with
    repeated ones. `file_names` are all files concerned, sorted.
    """
    counted = lambda df, name: df.groupBy("line").agg(F.count(F.lit(1)).alias(name))
    number = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    counts = counted(orders, "expected").join(counted(found, "found"), "line", "full_outer")
    wrong = counts.select("line", number("expected"), number("found")).where("expected != found")
    places = orders.select("line", "file_name").unionByName(found.select("line", "file_name"))
    names = places.join(wrong.select("line"), "line", "left_semi").distinct().groupBy("line")
    return wrong.join(names.agg(F.sort_array(F.collect_list("file_name")).alias("file_names")), "line")


def split_archive_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Split archive lines at every '|': six parts give `ok` and the fields,
    any other count gives `ok` false and NULL fields."""
    parts = F.split(F.col(line_col), r"\|", -1)
    ok = F.size(parts) == len(ORDER_FIELDS)
    return lines.select(
        F.col(line_col).alias("line"),
        ok.alias("ok"),
        *[F.when(ok, F.get(parts, i)).alias(n) for i, n in enumerate(ORDER_FIELDS)],
    )

