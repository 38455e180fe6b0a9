"""File sources and sinks: CSV, chat JSON lines, spreadsheets and paged documents.

CSV and JSON go through Spark's own readers with declared schemas.  Formats
Spark cannot read (xlsx workbooks, paged documents) are read as
``binaryFile`` rows and decoded inside ``mapInPandas`` on the executors,
one file at a time, with only the standard library (``zipfile`` and XML
parsing) or a caller-supplied page extractor.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text tokens that mean "missing" in CSV exports (pandas' default list).
NA_TOKENS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
             "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

#: Rows of a sheet that are decoded at a time.
SHEET_ROWS = 4096

CHAT_SCHEMA = T.StructType([
    T.StructField("conv_id", T.LongType()),
    T.StructField("messages", T.ArrayType(T.StructType([
        T.StructField("role", T.StringType()), T.StructField("content", T.StringType())])))])


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
             na_tokens: Sequence[str] = tuple(NA_TOKENS)) -> DataFrame:
    """Header CSV with a declared schema; missing-value tokens become null before casting.

    Every column is read as text first, so a token such as ``NA`` in a numeric
    column becomes null instead of failing the cast.  Legacy code pages
    (``cp1252``) need Java's full charset list, which the session then allows.
    """
    if encoding.lower().replace("-", "") not in ("utf8", "usascii", "iso88591", "utf16",
                                                 "utf16be", "utf16le", "utf32"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = (spark.read.option("header", True).option("encoding", encoding)
           .option("multiLine", True).option("escape", '"').schema(text_schema).csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        c = F.when(~c.isin(list(na_tokens)), c)
        cols.append((c.try_cast(f.dataType) if hasattr(c, "try_cast") else c.cast(f.dataType))
                    .alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, index_col: str | None = None) -> None:
    """CSV with a header; an explicit key column stands in for a row index."""
    out = df if index_col is None else df.select(index_col, *[c for c in df.columns if c != index_col])
    out.write.mode("overwrite").option("header", True).csv(path)


def write_chat_jsonl(df: DataFrame, path: str) -> None:
    """Conversations as JSON lines, one object with a ``messages`` list per conversation."""
    df.select("conv_id", "messages").write.mode("overwrite").json(path)


def read_chat_jsonl(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHAT_SCHEMA).json(path)


_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def first_sheet_rows(content: bytes) -> Iterator[list[str | None]]:
    """Cell text of the first worksheet of an xlsx file, row by row; the sheet is never held whole."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            for si in root.findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        first = book.find("m:sheets/m:sheet", _NS)
        target = "xl/worksheets/sheet1.xml"
        if first is not None and "xl/_rels/workbook.xml.rels" in z.namelist():
            rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            rid = first.get(_REL)
            for r in rels:
                if r.get("Id") == rid:
                    t = r.get("Target").lstrip("/")
                    target = t if t.startswith("xl/") else "xl/" + t
        with z.open(target) as sheet:
            rows = None
            for event, element in ElementTree.iterparse(sheet, events=("start", "end")):
                if event == "start" and element.tag == f"{{{_NS['m']}}}sheetData":
                    rows = element
                elif event == "end" and element.tag == f"{{{_NS['m']}}}row":
                    cells = dict(_cell(c, shared) for c in element.findall("m:c", _NS))
                    if cells:
                        yield [cells.get(i) for i in range(max(cells) + 1)]
                    if rows is not None:
                        rows.clear()


def _cell(c: ElementTree.Element, shared: list[str]) -> tuple[int, str | None]:
    """Column and text of a cell; texts may lie in the table of ``shared`` ones."""
    kind, v = c.get("t"), c.find("m:v", _NS)
    if kind == "inlineStr":
        value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    elif v is None:
        value = None
    elif kind == "s":
        value = shared[int(v.text)]
    elif kind == "b":
        value = "TRUE" if v.text == "1" else "FALSE"
    else:
        value = v.text
    return _col_index(c.get("r")), value


def read_workbooks(spark: SparkSession, pattern: str, schema: T.StructType) -> DataFrame:
    """The first sheet of every xlsx file matching ``pattern`` as one typed table.

    Files are decoded on the executors; the header row of each sheet names
    the columns, which are matched to ``schema`` by name and cast.
    """
    text_schema = T.StructType([T.StructField("source", T.StringType())]
                               + [T.StructField(f.name, T.StringType()) for f in schema.fields])
    names = [f.name for f in schema.fields]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                rows = first_sheet_rows(bytes(content))
                pos = {h if h is not None else "": i for i, h in enumerate(next(rows, []))}
                places = [pos.get(n) for n in names]
                while some := list(islice(rows, SHEET_ROWS)):
                    yield pd.DataFrame([[path, *(r[i] if i is not None and i < len(r) else None for i in places)]
                                        for r in some], columns=["source", *names])

    raw = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(pattern)
           .select("path", "content").mapInPandas(decode, text_schema))
    # Spreadsheets store every number as a double, so integral columns go through double.
    def typed(f: T.StructField):
        c = F.col(f.name)
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            c = c.try_cast("double")
        return c.try_cast(f.dataType).alias(f.name)

    return raw.select("source", *[typed(f) for f in schema.fields])


PAGES_SCHEMA = "source string, page int, text string"
#: Spark puts a few dozen small files into a partition; a task takes so many of these where cores have enough to do.
PARTITIONS_PER_TASK = 32


def read_document_pages(spark: SparkSession, pattern: str,
                        extractor: Callable[[bytes], Iterable[str | None]]) -> DataFrame:
    """One row per page of every file matching ``pattern``: (source, page from 1, text).

    ``extractor`` turns a file's bytes into its pages' text (a PDF reader,
    for example); a page without text gives ``""``.  It runs on the
    executors, once per file.  Millions of small files make few tasks.
    """
    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            src, pages, texts = [], [], []
            for path, content in zip(b["path"], b["content"]):
                for i, t in enumerate(extractor(bytes(content)), start=1):
                    src.append(path)
                    pages.append(i)
                    texts.append(t or "")
            yield pd.DataFrame({"source": src, "page": pd.Series(pages, dtype="int32"),
                                "text": texts})

    files = spark.read.format("binaryFile").load(pattern).select("path", "content")
    tasks = max(4 * spark.sparkContext.defaultParallelism, files.rdd.getNumPartitions() // PARTITIONS_PER_TASK)
    return files.coalesce(tasks).mapInPandas(decode, PAGES_SCHEMA)


def form_feed_pages(content: bytes) -> list[str]:
    """A plain-text page extractor: UTF-8 text split on form feeds."""
    return content.decode("utf-8", errors="replace").split("\f")
