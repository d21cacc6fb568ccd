"""Raw file sources: the sub-district gazetteer CSV export.

The export is UTF-8 with a header, quoted fields that may hold doubled
quotes, commas and newlines.  Columns are picked by name, so extra or
reordered columns do not matter.  All cells are read as text; missing-value
tokens are resolved later by :func:`airshed.plans.dimensions.gazetteer_scan`.

Exports whose headers differ are read by :func:`parse_gazetteer_files`, each by
its own header.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Header names of the gazetteer export and the column each becomes.
GAZETTEER_HEADERS = {
    "TAMBON_E": "tambon_e",
    "AMPHOE_E": "amphoe_e",
    "CHANGWAT_E": "changwat_e",
    "LAT": "lat",
    "LONG": "long",
}


def read_gazetteer_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Gazetteer lines of one or more CSV files, numbered from 1 by file path and position in the file.

    With ``multi_line`` (needed for quoted newlines) each file is read by one
    task.  Turn it off for exports known to have no quoted newlines, to split
    large files across tasks.  The numbers do not depend on how Spark spreads
    files over tasks.  All files must share one header; others are refused.
    """
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("quote", '"')
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    present = {c.upper(): c for c in raw.columns}
    missing = [h for h in GAZETTEER_HEADERS if h not in present]
    if missing:
        raise ValueError(f"gazetteer export lacks columns {missing}")
    lines = raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("read_order"),
        *[F.col(f"`{present[h]}`").alias(name) for h, name in GAZETTEER_HEADERS.items()],
    )
    # The running total has one row per block of a file.
    earlier = Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.count(F.lit(1)).alias("lines"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    in_block = F.row_number().over(Window.partitionBy("file", "block").orderBy("read_order"))
    return lines.withColumn("in_block", in_block).join(blocks, ["file", "block"]).select(
        (F.col("before") + F.col("in_block")).alias("line_no"),
        *GAZETTEER_HEADERS.values(),
        F.lit(None).cast("string").alias("geo_code"),
    )


# A quoted or plain field and what ends it; records end in LF or CRLF.
_FIELD = re.compile(r'"((?:[^"]++|"")*+)"(,|\r?\n|\r?\Z)|([^,\n]*?)(,|\r?\n|\r?\Z)')
PARSED = "file_id bigint, record_no bigint, " + ", ".join(f"{c} string" for c in GAZETTEER_HEADERS.values()) + ", reason string"
AT_ONCE = 10_000


def _records(text: str) -> Iterator[list[str]]:
    """The records of a CSV text; empty lines are none."""
    record = []
    for field in _FIELD.finditer(text):
        quoted, end, plain, plain_end = field.groups()
        if quoted is None and plain.startswith('"'):
            raise ValueError(f"a quoted field does not end properly at character {field.start()}")
        record.append(plain if quoted is None else quoted.replace('""', '"'))
        if (end or plain_end) != ",":
            if len(record) > 1 or record[0] or quoted is not None:
                yield record
            record = []


def _gazetteer_records(content: bytes | None) -> list[tuple[list[str | None], str | None]]:
    """The gazetteer columns of every record after the header, and a remark if it has too few or many fields."""
    if not content:
        raise ValueError("no content")
    records = _records(bytes(content).decode("utf-8-sig"))
    header = next(records, [])
    missing = [h for h in GAZETTEER_HEADERS if h not in header]
    if missing:
        raise ValueError(f"lacks columns {', '.join(missing)}")
    places, found = [header.index(h) for h in GAZETTEER_HEADERS], []
    for record in records:
        remark = None if len(record) == len(header) else f"has {len(record)} fields, the header {len(header)}"
        found.append(([record[i] if i < len(record) else None for i in places], remark))
    return found


def _parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["file_id", "record_no", *GAZETTEER_HEADERS.values(), "reason"]
    for batch in batches:
        for file_id, content in zip(batch["file_id"], batch["content"]):
            try:
                rows = [(file_id, n, *r, remark) for n, (r, remark) in enumerate(_gazetteer_records(content), start=1)]
            except ValueError as error:
                rows = [(file_id, None, *[None] * len(GAZETTEER_HEADERS), str(error))]
            for i in range(0, len(rows), AT_ONCE):
                yield pd.DataFrame(rows[i : i + AT_ONCE], columns=columns).astype({"record_no": "Int64"})


def parse_gazetteer_files(files: DataFrame) -> DataFrame:
    """Records of gazetteer exports given as ``file_id`` and ``content``, each file parsed by its own header.

    Gives ``file_id``, ``record_no`` (from 1 in file order) and the gazetteer
    columns as text.  A file that cannot be used gives one row with only its
    ``file_id`` and the ``reason``: no content, no UTF-8 or a missing column.
    A record with fewer or more fields than the header stays, missing values as
    null and further ones left out, and has a ``reason`` that says so.
    """
    return files.select("file_id", "content").mapInPandas(_parse_batches, PARSED)
