"""Read many ``.xlsx`` workbooks into one DataFrame. Spark has no Excel data source, so tasks parse them in Python.

Python only extracts raw cell values from the XML. Type casting is done with Spark expressions.
"""

import io
import lzma
import posixpath
import zipfile
import zlib
from collections.abc import Iterator, Mapping, Sequence
from datetime import date
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.columns import columns
from tallyhouse.functions.dates import timestamp_ntz_literal, parse_timestamp
from tallyhouse.functions.money import MONEY_TYPE
from tallyhouse.session import register_for_pickling

register_for_pickling(__name__)

# Excel serial dates count days since this epoch. Serials outside the years 1 to 9999 are invalid.
_SERIAL_EPOCH = date(1899, 12, 30)
_SERIAL_RANGE = ((date.min - _SERIAL_EPOCH).days, (date.max - _SERIAL_EPOCH).days)
_SECONDS_PER_DAY = 86_400

# Exceptions raised by a corrupt or encrypted archive, malformed XML or a missing part.
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# A cell's text, and whether the sheet stores it as a number.
Cell = tuple[str, bool]


def scan_workbooks(
    files: DataFrame,
    schema: StructType,
    headers: Mapping[str, str] | None = None,
    include_extras: bool = False,
) -> DataFrame:
    """Read the first sheet of every workbook in the binary ``content`` column of ``files``.

    Row 1 is the header, with columns in any order; ``headers`` maps ``schema`` names to headers where they differ.
    Each data row with a value in a selected column is returned with its ``row_no`` and the other columns of
    ``files``. Cells that can't be cast to their column's type become null.

    With ``include_extras``, non-empty columns outside the schema are also read, left to right, into the arrays
    ``extra_names`` and ``extra_cells``. Those without a header are named by 0-based index, e.g. ``Unnamed: 8``.

    Every file also produces one status row with a null ``row_no``. Its ``problem`` holds the error if the file is
    unreadable, in which case the file has no other rows, and is null otherwise.
    """
    required_headers = [(headers or {}).get(name, name) for name in schema.names]
    passthrough_df = files.drop("content")
    cell_ddl = (
        "row_no int, problem string, _texts array<string>, _numeric array<boolean>"
    )
    extra_cols = ["extra_names", "extra_cells"] if include_extras else []
    cell_schema = StructType.fromDDL(
        cell_ddl + "".join(f", {name} array<string>" for name in extra_cols)
    )
    arrow_types = to_arrow_schema(cell_schema).types
    parsed_schema = StructType([*passthrough_df.schema, *cell_schema])
    column_names = parsed_schema.names

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            for index, content in enumerate(batch["content"]):
                try:
                    error_message, rows = None, list(
                        _iter_table_rows(
                            content.as_py() or b"", required_headers, include_extras
                        )
                    )
                except _CORRUPT_WORKBOOK_ERRORS as error:
                    error_message, rows = f"{type(error).__name__}: {error}", []
                rows.append((None, error_message, None, None, None, None))
                arrays = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(zip(*rows), arrow_types)
                ]
                yield pa.record_batch(
                    [
                        *[pa.repeat(c[index], len(rows)) for c in metadata.columns],
                        *arrays,
                    ],
                    column_names,
                )

    typed_cols = [
        _cast_cell(F.get("_texts", index), F.get("_numeric", index), field).alias(
            field.name
        )
        for index, field in enumerate(schema)
    ]
    parsed_df = files.mapInArrow(parse_workbooks, parsed_schema)
    return parsed_df.select(
        *columns(passthrough_df.columns), "row_no", "problem", *typed_cols, *extra_cols
    )


def _cast_cell(text: Column, is_numeric: Column, field: StructField) -> Column:
    data_type = field.dataType.simpleString()
    # No double has a four-digit exponent, and even try_cast raises on a long enough one.
    numeric_text = F.when(is_numeric & ~text.rlike("[Ee][+-]?[0-9]{4}"), text)
    if data_type == "string":
        return text
    if data_type in (MONEY_TYPE, "double"):
        return numeric_text.try_cast(data_type)
    if data_type == "bigint":
        decimal_value = numeric_text.try_cast("decimal(38,18)")
        return F.when(decimal_value % 1 == 0, decimal_value.try_cast("bigint"))
    if data_type == "timestamp_ntz":
        serial = numeric_text.try_cast("decimal(27,20)")
        elapsed = (
            F.round(serial * _SECONDS_PER_DAY).cast("bigint").cast("interval second")
        )
        serial_timestamp = F.when(
            serial.between(*_SERIAL_RANGE),
            timestamp_ntz_literal(_SERIAL_EPOCH) + elapsed,
        )
        return F.when(is_numeric, serial_timestamp).when(
            ~text.contains("T"), parse_timestamp(text)
        )
    raise TypeError(f"can't read {field.name} of type {data_type} from a workbook")


def _iter_table_rows(
    content: bytes, required_headers: Sequence[str], include_extras: bool
) -> Iterator[tuple]:
    """Yield ``(row_no, None, texts, numeric flags, extra names, extra texts)`` per row with data in a selected column."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rows = _iter_first_sheet_rows(archive)
        row_no, header = next(rows, (1, {}))
        header_positions = {
            text: position
            for position, (text, _) in sorted(header.items(), reverse=True)
            if row_no == 1
        }
        if missing := [
            name for name in required_headers if name not in header_positions
        ]:
            raise ValueError(f"no column headed {', '.join(missing)}")
        required_positions, extra_positions = [
            header_positions[name] for name in required_headers
        ], []
        if include_extras:
            rows = list(rows)
            extra_positions = sorted(
                {position for _, cells in rows for position in cells}.difference(
                    required_positions
                )
            )
        extra_names = [
            header[position][0] if position in header else f"Unnamed: {position - 1}"
            for position in extra_positions
        ]
        for row_no, cells in rows:
            texts, numeric_flags = zip(
                *[
                    cells.get(position, (None, False))
                    for position in required_positions + extra_positions
                ]
            )
            if any(texts):
                yield row_no, None, texts[: len(required_positions)], numeric_flags[
                    : len(required_positions)
                ], extra_names, texts[len(required_positions) :]


def _iter_first_sheet_rows(
    archive: zipfile.ZipFile,
) -> Iterator[tuple[int, dict[int, Cell]]]:
    """Yield each row of the first sheet as its row number and its non-empty cells, keyed by column number."""
    workbook_part = dict(_read_relationships(archive, "").values())["officeDocument"]
    relationships = _read_relationships(archive, workbook_part)
    root = ElementTree.fromstring(archive.read(workbook_part))
    namespace = root.tag.removesuffix("workbook")
    sheet_attrs = {
        name.rpartition("}")[2]: value
        for name, value in root.findall(f".//{namespace}sheet")[0].items()
    }

    strings_part = dict(relationships.values()).get("sharedStrings")
    shared_strings = (
        [
            _extract_rich_text(item, namespace)
            for item in _iter_elements(archive, strings_part, f"{namespace}si")
        ]
        if strings_part
        else []
    )

    row_no = 0
    for row in _iter_elements(
        archive, relationships[sheet_attrs["id"]][1], f"{namespace}row"
    ):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"impossible row number {row_no}")
        yield row_no, dict(_iter_cells(row, namespace, shared_strings))


def _iter_cells(
    row: ElementTree.Element, namespace: str, shared_strings: Sequence[str]
) -> Iterator[tuple[int, Cell]]:
    column_no = 0
    for cell in row:
        address = cell.get("r")
        cell_type = cell.get("t", "n")
        column_no = _parse_column_number(address) if address else column_no + 1
        text = cell.findtext(f"{namespace}v")
        if cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "inlineStr":
            text = "".join(
                _extract_rich_text(inline, namespace)
                for inline in cell.findall(f"{namespace}is")
            )
        if text:
            yield column_no, (text, cell_type == "n")


def _parse_column_number(address: str) -> int:
    """Return the 1-based column number of a cell address, e.g. 28 for ``AB12``."""
    column_no = 0
    for letter in address.rstrip("0123456789"):
        column_no = column_no * 26 + ord(letter) - ord("A") + 1
    return column_no


def _extract_rich_text(item: ElementTree.Element, namespace: str) -> str:
    """Return the text of a string item, whether stored as plain text or as rich text runs."""
    return "".join(
        element.findtext(f"{namespace}t", "")
        for element in [item, *item.findall(f"{namespace}r")]
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield a part's ``tag`` elements, clearing each after use to avoid holding a large sheet's XML in memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of ``part`` to its type and target path. Pass ``""`` for the package root."""
    folder, name = posixpath.split(part)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    return {
        relationship.attrib["Id"]: (
            posixpath.basename(relationship.attrib["Type"]),
            posixpath.normpath(
                posixpath.join("/", folder, relationship.attrib["Target"])
            ).lstrip("/"),
        )
        for relationship in relationships
    }
