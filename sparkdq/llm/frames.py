"""Small Spark helpers shared by the operators of this package."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sparkdq.session import fresh_path, shared_dir

from . import words

#: Text bytes that one task of a grouped stage gets.
PART_BYTES = 16 << 20
#: Bits of a filter that keys are marked in: 8 MB, however many keys there are.
MARKS = 1 << 26


def settle(df: DataFrame) -> DataFrame:
    """Write a result to the cluster's shared checkpoint folder and go on from there.

    What follows does not compute it again, also when an executor is lost.
    """
    context = df.sparkSession.sparkContext
    folder = shared_dir(df.sparkSession)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """As :func:`settle` for tables with long columns: written compressed, which a checkpoint is not."""
    path = fresh_path(df.sparkSession, "stored")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_texts(
    docs: DataFrame, keep: Callable[[pa.Array], pa.Array], text_col: str = "text", size: int = words.RUN_BYTES
) -> DataFrame:
    """The rows of which ``keep`` says true; it gets texts of about ``size`` bytes at once.

    Whole rows pass through the workers in small batches, so Spark holds none back meanwhile.
    """

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.runs(batch[text_col], size):
                rows = batch.slice(begin, end - begin)
                yield rows.filter(keep(rows[text_col]))

    return docs.mapInArrow(chosen, docs.schema)


def unused(names: Iterable[str], wanted: str) -> str:
    """``wanted``, or if a column has that name already, a name that none has."""
    taken = {name.lower() for name in names}
    return wanted if wanted.lower() not in taken else f"{wanted}_{uuid.uuid4().hex[:8]}"


def part_count(df: DataFrame, text: str, least: int = 67) -> int:
    """Groups to deal a table into by ``id % groups``, with about ``PART_BYTES`` of text each.

    The number is a prime, so that evenly spaced ids spread over all groups.
    """
    size = df.agg(F.sum(F.octet_length(text).cast("long"))).first()[0] or 0
    count = max(least, -(-size // PART_BYTES))
    while any(count % k == 0 for k in range(2, int(count**0.5) + 1)):
        count += 1
    return count


def with_fields(schema: StructType, fields: list[StructField]) -> StructType:
    """``schema`` followed by ``fields``, which replace columns of the same name."""
    new = {field.name.lower() for field in fields}
    return StructType([f for f in schema if f.name.lower() not in new] + fields)


def with_columns(batch, schema: StructType, columns: dict):
    """An Arrow table with the columns of ``schema``: new ones from ``columns``, others as given."""
    given = dict(zip(batch.schema.names, batch.columns))
    arrays = [columns[name] if name in columns else given[name] for name in schema.names]
    return type(batch).from_arrays(arrays, names=schema.names)


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, the same ones each time: those whose keys hash lowest.

    Rows with a null key are left out. Only hashes are sorted, so no row of the sample passes
    through the driver here.
    """
    draw = F.xxhash64(key)
    rows = rows.where(F.col(key).isNotNull())
    lowest = rows.select(draw.alias("draw")).orderBy("draw").limit(most)
    return rows.where(draw <= F.lit(lowest.agg(F.max("draw")).first()[0]))


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose key may be among those of ``keys``: all that are, and few others.

    Every key sets one bit in a filter of fixed size, which all tasks get. A join that has to move
    long rows is thereby spared those that match nothing.
    """
    if rows.schema[key].dataType != keys.schema[key].dataType:  # equal keys of two types hash differently
        return rows
    place, own = (F.pmod(F.xxhash64(df[key]), F.lit(MARKS)) for df in (keys, rows))
    marks = keys.select(F.bitmap_bucket_number(place).alias("block"), F.bitmap_bit_position(place).alias("bit"))
    marks = marks.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bit = F.bitmap_bit_position(own).cast("int")
    byte = F.conv(F.hex(F.substring(marks["bits"], F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.bitmap_bucket_number(own) == marks["block"]) & (F.getbit(byte, bit % 8) == 1)
    return rows.join(F.broadcast(marks), marked, "left_semi")
