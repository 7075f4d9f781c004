"""Capture lines: raw posts, one JSON object per line, parsed with a declared schema.

A frame of capture lines has ``file_name``, ``line_no`` and ``line`` (and
optionally ``arrived_at``). It can come from a table of lines or from the
capture files themselves (:func:`read_capture_files`).

Whether a line is exactly one JSON object is decided by tokenizing it twice,
wrapped two ways, without building any field (:func:`is_json_object`). Spark's
JSON reader stops after the first complete value and ignores what follows, so
one wrapping alone cannot see trailing text: inside ``[line]`` a stray ``]``
closes the array early, and inside ``{"v": line}`` a stray ``}`` closes the
object early. Each wrapping catches the other's blind spot, so requiring both
is exact. Fields are then decoded with a declared schema by ``from_json``;
field type mismatches keep the other fields (partial results), so one odd
field never discards a post.
"""

from __future__ import annotations

import re
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geopulse.functions.time import integer_value
from geopulse.session import new_output_dir

POINT_TYPE = T.StructType(
    [T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
)

ENTITIES_TYPE = T.StructType(
    [
        T.StructField(
            "hashtags",
            T.ArrayType(
                T.StructType(
                    [T.StructField("text", T.StringType()), T.StructField("indices", T.ArrayType(T.IntegerType()))]
                )
            ),
        ),
        T.StructField(
            "urls",
            T.ArrayType(
                T.StructType(
                    [T.StructField("url", T.StringType()), T.StructField("expanded_url", T.StringType())]
                )
            ),
        ),
    ]
)

# Fields of a captured post. Numbers that must keep every digit (ids, epoch
# values) are read as text and converted with checks; a JSON number read into
# a string field keeps its digits.
POST_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("entities", ENTITIES_TYPE),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("coordinates", POINT_TYPE),
        T.StructField("geo", POINT_TYPE),
        T.StructField("location", POINT_TYPE),
    ]
)

LINE_COLUMNS = ["file_name", "line_no"]

# The first non-blank character of a JSON object (JSON white space is space,
# tab, carriage return and line feed).
_OBJECT_START = r"^[ \t\r\n]*\{"


def is_json_object(line: Column) -> Column:
    """True when ``line`` holds exactly one JSON object and only white space around it."""
    in_array = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    as_member = F.size(F.json_object_keys(F.concat(F.lit('{"v":'), line, F.lit("}")))) == 1
    return F.coalesce(line.rlike(_OBJECT_START) & in_array & as_member & _strict(line), F.lit(False))


def _strict(line: Column) -> Column:
    """True unless a strict parser rejects ``line``; the other tests also accept
    single quotes, and text in which no field can be decoded."""
    corrupt = "_corrupt_record"
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt, "allowSingleQuotes": "false"}
    return F.from_json(line, f"{corrupt} string", options).getField(corrupt).isNull()


def parse_lines(lines: DataFrame, objects_only: bool = False) -> DataFrame:
    """Line keys, ``corrupt`` and the typed post fields (NULL for corrupt lines).

    Output: the input columns, corrupt, id, text, created_at, timestamp_ms,
    timestamp_text, coordinates, geo, location, hashtags, id_str, user_id,
    screen_name, lang, source_json (the whole object as received), entities. With ``objects_only`` the lines that are not
    one JSON object are dropped first, so the check runs once per line and
    fields are decoded without repeating it.
    """
    wrapped = F.from_json(
        F.concat(F.lit("["), F.col("line"), F.lit("]")),
        T.ArrayType(POST_SCHEMA),
        {"mode": "PERMISSIVE"},
    )
    if objects_only:
        staged = lines.where(is_json_object(F.col("line"))).withColumns(
            {"corrupt": F.lit(False), "_p": F.get(wrapped, 0)}
        )
    else:
        staged = lines.withColumn("corrupt", ~is_json_object(F.col("line")))
        staged = staged.withColumn("_p", F.when(~F.col("corrupt"), F.get(wrapped, 0)))
    p = F.col("_p")
    return staged.select(
        *[c for c in lines.columns],
        "corrupt",
        integer_value(p.getField("id")).alias("id"),
        p.getField("text").alias("text"),
        p.getField("created_at").alias("created_at"),
        p.getField("timestamp_ms").alias("timestamp_ms"),
        p.getField("timestamp").alias("timestamp_text"),
        p.getField("coordinates").alias("coordinates"),
        p.getField("geo").alias("geo"),
        p.getField("location").alias("location"),
        p.getField("entities").getField("hashtags").getField("text").alias("hashtags"),
        p.getField("id_str").alias("id_str"),
        integer_value(p.getField("user_id")).alias("user_id"),
        p.getField("screen_name").alias("screen_name"),
        p.getField("lang").alias("lang"),
        F.when(~F.col("corrupt"), F.col("line")).alias("source_json"),
        p.getField("entities").alias("entities"),
    )


def quarantined(lines: DataFrame) -> DataFrame:
    """Input rows whose line is not exactly one JSON object, as given (no field is decoded)."""
    return lines.where(~is_json_object(F.col("line")))


def _path_only(root: str) -> str:
    parsed = urlparse(root)
    return (parsed.path if parsed.scheme else root).rstrip("/")


def _name_under(root: str, path: Column) -> Column:
    """The file's path relative to ``root``."""
    prefix = _path_only(root)
    # Spark gives paths URL-encoded; a plus sign stands for itself there.
    path = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    name = F.regexp_extract(path, re.escape(prefix) + "/(.*)$", 1)
    return F.when(name != "", name).otherwise(F.raise_error(F.concat(F.lit(f"not under {prefix}: "), path)).cast("string"))


def split_capture_text(files: DataFrame, root: str) -> DataFrame:
    """Split whole-file rows (path, modification time, value) into numbered lines.

    A final line ending is a terminator, not an extra empty line; ``\\r\\n``
    endings are accepted. ``file_name`` is the path relative to ``root``.
    """
    parts = F.split(F.col("value"), r"\r?\n", -1)
    trimmed = F.when(
        F.col("value").endswith("\n"), F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0)))
    ).otherwise(parts)
    base = files.select(_name_under(root, F.col("path")).alias("file_name"), F.col("mtime").alias("arrived_at"), trimmed.alias("lines"))
    return base.select(
        "file_name",
        "arrived_at",
        F.posexplode("lines").alias("pos", "line"),
    ).select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "arrived_at", "line")


def read_capture_files(spark: SparkSession, root: str, name_glob: str = "*.jsonl") -> DataFrame:
    """Capture files under ``root`` (any depth, names matching ``name_glob``) as numbered lines.

    A file of any size is read in parts at once. The lines are first written to
    the shared work folder with the part they come from and their order in it;
    the sizes of the parts then give exact line numbers, however the files were
    divided. ``arrived_at`` is the file's modification time.
    """
    read = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", name_glob)
        .text(root)
        .select(
            _name_under(root, F.col("_metadata.file_path")).alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_block_start").alias("part"),
            F.monotonically_increasing_id().alias("row"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    path = new_output_dir(spark, "capture-lines")
    read.write.parquet(path)
    lines = spark.read.schema(read.schema).parquet(path)
    parts = lines.groupBy("file_name", "part").agg(F.min("row").alias("first_row"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("file_name").orderBy("part")
    parts = parts.select("file_name", "part", "first_row", (F.sum("n").over(in_order) - F.col("n")).alias("before"))
    number = F.col("before") + F.col("row") - F.col("first_row") + 1
    return lines.join(parts, ["file_name", "part"]).select("file_name", number.alias("line_no"), "arrived_at", "line")
