"""Headed CSV with line breaks inside values, read in many parts at once.

Spark reads such a file with ``multiLine`` in one task, because a part of it can't tell whether it begins
inside a quoted value. Here each part is first summed up: the parity of its quotes, and how many records begin
in it if it begins outside a value, or inside one. These sums add up from part to part, so every part then
knows where it stands, and which number its first record has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stratum.sources.csv import DIALECT, EMPTY_IS_NOT_NULL, csv_text_scan, text_schema

SPLIT_FROM = 64 << 20  #: bytes of a file from which reading it in parts pays
_SUMS = "file string, part bigint, flips boolean, outside bigint, inside bigint"


def _lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Lines in file order within each part, with whether they hold an odd number of quotes that aren't escaped."""
    bare = F.when(F.contains("value", F.lit("\\")), F.regexp_replace("value", r"(?s)\\.", "")).otherwise(F.col("value"))
    quotes = F.char_length(bare) - F.char_length(F.replace(bare, F.lit('"'), F.lit("")))
    paths = [path] if isinstance(path, str) else path
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        (F.contains("value", F.lit('"')) & (quotes % 2 == 1)).alias("flips"), F.col("value").isin("", "\r").alias("blank"), "value",
    )


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """The lines of a batch, cut where another part begins; each run with its file and part."""
    if not batch.num_rows:
        return
    file, part = batch["file"], batch["part"]
    other = pc.or_(pc.not_equal(file[1:], file[:-1]), pc.not_equal(part[1:], part[:-1]))
    cuts = [0, *(np.flatnonzero(other) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        yield (file[start].as_py(), part[start].as_py()), batch.slice(start, end - start)


def _inside(lines: pa.RecordBatch, inside: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each line whether it begins inside a value, whether it ends inside one, and whether a record begins with it."""
    flips, blank = (lines[c].to_numpy(zero_copy_only=False).astype(bool) for c in ("flips", "blank"))
    after = np.logical_xor.accumulate(flips) ^ inside
    before = after ^ flips
    return before, after, ~before & ~blank


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each part: whether it flips, and the records that begin in it if it begins outside or inside a value."""
    sums: dict[tuple[str, int], tuple[bool, int, int]] = {}
    for batch in batches:
        for key, lines in _runs(batch):
            flips, *begun = sums.get(key, (False, 0, 0))
            _, after, outside = _inside(lines, flips)
            _, _, inside = _inside(lines, not flips)
            sums[key] = bool(after[-1]), begun[0] + int(outside.sum()), begun[1] + int(inside.sum())
    rows = [(*key, *found) for key, found in sums.items()]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=["file", "part", "flips", "outside", "inside"])


def _beginnings(lines: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """Whether each part begins inside a value, and the number of its first record. One entry for each part of the files."""
    found, before, inside, number = {}, None, False, 0
    for r in sorted(lines.select("file", "part", "flips", "blank").mapInArrow(_sum_up, _SUMS).collect()):
        if r["file"] != before:
            before, inside, number = r["file"], False, 0
        found[r["file"], r["part"]] = inside, number
        number += r["inside"] if inside else r["outside"]
        inside ^= r["flips"]
    return found


def _put_together(beginnings: dict[tuple[str, int], tuple[bool, int]], cut: bool, headers: bool):
    """Records of lines: those that lie in one part, or with ``cut`` the pieces of the others; with ``headers`` only number 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, inside, number, goes_on, held = None, False, 0, False, []

        def rows(files, parts, numbers, records) -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays(
                [pa.array(files, pa.string()), pa.array(parts, pa.int64()), pa.array(numbers, pa.int64()), pa.array(records, pa.string())],
                names=["file", "part", "record_number", "record"],
            )
            return found.filter(pc.equal(found["record_number"], 0)) if headers else found

        for batch in batches:
            for key, lines in _runs(batch):
                pieces = []
                if key != at:
                    if held and cut:
                        pieces.append((*at, number, "\n".join(held)))
                    at, held = key, []
                    inside, number = beginnings[key]
                    number, goes_on = number - 1, inside
                before, after, begins = _inside(lines, inside)
                numbers = number + np.cumsum(begins)
                if not cut:
                    whole = lines.filter(pa.array(begins & ~after))
                    yield rows(whole["file"], whole["part"], numbers[begins & ~after], whole["value"])
                # only records of several lines are put together line by line
                several = np.flatnonzero(before | after)
                texts = lines["value"].take(pa.array(several)).to_pylist()
                for text, record, open_still in zip(texts, numbers[several].tolist(), after[several].tolist()):
                    held.append(text)
                    if not open_still:
                        if goes_on == cut:
                            pieces.append((*key, record, "\n".join(held)))
                        goes_on, held = False, []
                if pieces:
                    yield rows(*zip(*pieces))
                inside, number = bool(after[-1]), int(numbers[-1])
        if held and cut:
            yield rows(*zip((*at, number, "\n".join(held))))

    return run


def _records(lines: DataFrame, beginnings: dict[tuple[str, int], tuple[bool, int]], headers: bool = False) -> DataFrame:
    schema = "file string, part bigint, record_number bigint, record string"
    whole = lines.mapInArrow(_put_together(beginnings, False, headers), schema).drop("part")
    if not any(inside for inside, _ in beginnings.values()):
        return whole
    pieces = F.array_sort(F.collect_list(F.struct("part", "record")))
    joined = lines.mapInArrow(_put_together(beginnings, True, headers), schema).groupBy("file", "record_number").agg(
        F.array_join(F.transform(pieces, lambda p: p["record"]), "\n").alias("record")
    )
    return whole.union(joined)


def csv_records(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """``file, record_number, record`` of every CSV record, as text. The header has number 0.

    Values that hold quotes must be quoted and escape them with a backslash. Blank lines between records don't
    count. A record that continues in the next part is put together from its pieces. The parts must be the same
    in all passes over the files; if the number of cores changes meanwhile, the read fails and can be repeated.
    """
    lines = _lines(spark, path)
    return _records(lines, _beginnings(lines))


def csv_headers_and_records(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """The headers among ``csv_records``, found without passing on the other records, and all records."""
    lines = _lines(spark, path)
    beginnings = _beginnings(lines)
    return _records(lines, beginnings, headers=True), _records(lines, beginnings)


def csv_split_scan(
    spark: SparkSession, path: str | list[str], schema: StructType | None = None, keep_empty_strings: bool = False,
) -> DataFrame:
    """``record_number`` and the columns of headed CSV whose values may hold line breaks, every column as text.

    Equals ``csv_text_scan`` with ``multiline=True``, but large files are parsed by many tasks, and line breaks
    in values always stay as they are. Records are numbered from 1 in each file. All files have the header of the first, or the columns of ``schema``.
    """
    columns = schema or text_schema(csv_text_scan(spark, path, multiline=True).columns)
    return parsed(csv_records(spark, path).where("record_number > 0"), columns, keep_empty_strings).select("record_number", "fields.*")


def _look_through(spark: SparkSession, path: str, header: str) -> tuple[bool, bool]:
    """Whether every line is a record or blank, and whether exactly one line, the first, reads ``header``.

    Lines are records if no value holds a line break, and lines end alike for every reader.
    """
    value = F.col("value")
    # few lines can matter, so only these are looked at closely
    lines = _lines(spark, path).where(F.contains(value, F.lit('"')) | F.contains(value, F.lit("\r")) | (value < "!") | (value == header))
    inner_return = F.instr(value, "\r").between(1, F.char_length(value) - 1)
    only_spaces = value.rlike(r"^[\x00-\x20]+\z") & ~F.col("blank")
    found = lines.agg(F.bool_or(F.col("flips") | inner_return | only_spaces).alias("others"), F.count_if(value == header).alias("headers")).first()
    return not found["others"], found["headers"] == 1 and spark.read.text(path).first()[0] == header


def _fields_of_lines(spark: SparkSession, path: str, header: str, schema: StructType, keep_empty_strings: bool) -> DataFrame:
    """The columns of a file whose lines are records: lines without quotes are split at their commas, others parsed as CSV."""
    value = F.col("value")
    plain = ~F.contains(value, F.lit('"')) & ~F.contains(value, F.lit("\\")) & (value >= "!")
    parts = F.split(value, ",", -1)
    split = F.struct(*[F.nullif(F.get(parts, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(schema.fieldNames())])
    lines = spark.read.text(path).where((value != "") & (value != header))
    return lines.select(F.when(plain, split).otherwise(_from_csv(value, schema, keep_empty_strings)).alias("fields")).select("fields.*")


def _quoted_lines(spark: SparkSession, path: str, header: str, schema: StructType) -> DataFrame:
    """The records of a file whose lines are records, each as a CSV line with every field quoted.

    The one column is named like the quoted header. Lines without quotes and with as many fields as the header get their
    quotes as they are; others are parsed and written anew.
    """
    value, quoted = F.col("value"), F.col("quoted")
    lines = spark.read.text(path).where((value != "") & (value != header))
    lines = lines.select("value", F.concat(F.lit('"'), F.replace(value, F.lit(","), F.lit('","')), F.lit('"')).alias("quoted"))
    plain = ~F.contains(value, F.lit('"')) & ~F.contains(value, F.lit("\\")) & (value >= "!")
    plain &= F.octet_length(quoted) - F.octet_length(value) == 2 * len(schema)  # two more for each field
    options = dict(DIALECT, quoteAll="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
    anew = F.to_csv(_from_csv(value, schema, True), options)
    return lines.select(F.when(plain, quoted).otherwise(anew).alias(",".join(f'"{c}"' for c in schema.fieldNames())))


def csv_multiline_scan(spark: SparkSession, path: str, keep_empty_strings: bool = False) -> DataFrame:
    """Headed CSV whose values may hold line breaks, as text.

    A small file is read in one task. A large one is first searched for line breaks in values: without any, it can be
    split at every line, else records are put together from parts.
    """
    return _multiline_scan(spark, path, keep_empty_strings, False)[0]


def csv_scan_to_quote(spark: SparkSession, path: str) -> tuple[DataFrame, bool]:
    """The rows of ``csv_multiline_scan`` for a fully quoted copy, and whether they already are quoted lines.

    Lines of a large file without line breaks in its values need not be taken apart into fields. They come in one
    column, for ``csv_sink_lines``; other rows have the columns of the file, for ``csv_sink_quoted``.
    """
    return _multiline_scan(spark, path, True, True)


def _multiline_scan(spark: SparkSession, path: str, keep_empty_strings: bool, quoted: bool) -> tuple[DataFrame, bool]:
    largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0] or 0
    if largest <= SPLIT_FROM:
        return csv_text_scan(spark, path, multiline=True, keep_empty_strings=keep_empty_strings), False
    rows = csv_text_scan(spark, path, keep_empty_strings=keep_empty_strings)
    header = ",".join(rows.columns)
    lines_are_records, header_is_plain = _look_through(spark, path, header)
    if not lines_are_records:
        return csv_split_scan(spark, path, keep_empty_strings=keep_empty_strings).drop("record_number"), False
    if not header_is_plain:
        return rows, False
    if quoted and '"' not in header and "\\" not in header:
        return _quoted_lines(spark, path, header, rows.schema), True
    return _fields_of_lines(spark, path, header, rows.schema, keep_empty_strings), False


def _from_csv(record: Column, schema: StructType, keep_empty_strings: bool) -> Column:
    options = dict(DIALECT, multiLine="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", maxCharsPerColumn="-1")
    if keep_empty_strings:
        options["nullValue"] = EMPTY_IS_NOT_NULL
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return F.from_csv(record, types, options)


def parsed(records: DataFrame, schema: StructType, keep_empty_strings: bool = False) -> DataFrame:
    """``records`` with the struct ``fields`` in place of the text ``record``."""
    record = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, char_length(record) - 1)")).otherwise(F.col("record"))
    return records.withColumn("fields", _from_csv(record, schema, keep_empty_strings)).drop("record")
