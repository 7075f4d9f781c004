"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.session import work_dir

# Words are runs of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    later steps neither recompute it nor depend on the executors that made it."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def with_position(df: DataFrame, order: list[str], name: str = "position") -> DataFrame:
    """Number all rows from 0, gapless, in the order of the columns ``order``.

    The rows are range-partitioned and sorted, so no task holds more than its
    range, however many rows share the leading columns; the numbers of earlier
    ranges are added from a table with one row per partition. Rows that tie in
    every column of ``order`` are numbered in an arbitrary order that is fixed
    once this function returns.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = stored(ranged.withColumn("_row", F.monotonically_increasing_id()))
    # The upper bits of the id are the partition, the lower 33 the row in it.
    part, row = F.shiftright("_row", 33), F.col("_row").bitwiseAND((1 << 33) - 1)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n")).collect()
    starts, total = {}, 0
    for _part, n in sorted(map(tuple, sizes)):
        starts[_part] = total
        total += n
    start = df.sparkSession.createDataFrame(list(starts.items()), "_part long, _start long")
    return (
        ranged.withColumn("_part", part)
        .join(F.broadcast(start), "_part")
        .withColumn(name, F.col("_start") + row)
        .drop("_part", "_start", "_row")
    )


def text_bytes(text: str | Column = "text") -> Column:
    """UTF-8 length of a text, 0 for NULL."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def row_key() -> Column:
    """What tells rows apart where a doc_id may be NULL or repeated: the doc_id and
    a hash of the text. Rows without a doc_id come last in its order. As a
    struct it is never NULL, so joins on it keep rows without a doc_id."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, also where ``body``
    uses it inside the function of an array expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def pieces(texts: Iterable[str], overlap: int, most: int = 1 << 20) -> Iterator[list[tuple[int, int, str]]]:
    """All texts in groups of about ``most`` characters, as (index of the text,
    offset, piece). Longer texts are cut into pieces that overlap, so memory
    stays bounded whatever the length."""
    group, size = [], 0
    for index, text in enumerate(texts):
        for start in range(0, max(len(text) - overlap, 1), most):
            piece = text[start : start + most + overlap]
            if group and size + len(piece) > most + overlap:
                yield group
                group, size = [], 0
            group.append((index, start, piece))
            size += len(piece)
    if group:
        yield group
