"""Executor-side validation and parsing of XML byte ranges for `mapInArrow`.

Spark's built-in XML source reads a file in a single task, drops undeclared attributes and does not
reject a malformed file as a whole. Like `file_tasks`, this module is pickled by value.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, takewhile
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle

from adresar.sources.file_tasks import Batches, iter_rows, open_file

CHUNK_BYTES = 1 << 20
PEEK_BYTES = 1 << 13
SOUND = "sound"
BROKEN = "broken"
UNSPLITTABLE = "unsplittable"

# Expat raises LookupError or ValueError for an unsupported encoding.
_XML_PARSE_ERRORS = (expat.ExpatError, LookupError, ValueError)
# Expat joins a namespaced name's URI, local name and optional prefix with this separator.
_SEPARATOR = "\x01"
_TAG_PATTERN = re.compile(rb"""(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")
_DECLARATION_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?(?:<\?xml\s[^>]*>)?")
_ENVELOPE_TYPE = pa.struct(
    {"first_record": pa.int64(), "opening": pa.binary(), "closing": pa.binary()}
)


def _create_parser() -> expat.XMLParserType:
    parser = expat.ParserCreate(namespace_separator=_SEPARATOR)
    parser.namespace_prefixes = parser.ordered_attributes = True
    parser.SetReparseDeferralEnabled(False)
    return parser


def _local_name(name: str) -> str:
    return name.split(_SEPARATOR)[1] if _SEPARATOR in name else name


def _qualified_name(name: str) -> str:
    return ":".join(reversed(name.split(_SEPARATOR)[1:])) or name


def _to_field_name(name: str) -> str:
    lowercased = _qualified_name(name).lower()
    return f"{lowercased}_" if lowercased in ("id", "desc") else lowercased


def _read_chunks(
    file: pa.NativeFile, start: int, end: int, size: int = CHUNK_BYTES
) -> Iterator[bytes]:
    for offset in range(start, end, size):
        yield file.read_at(min(size, end - offset), offset)


def _find_next_record(file: pa.NativeFile, tag: str, start: int, end: int) -> int:
    """Return the offset of the next candidate record start tag from `start`, or `end` if none."""
    start_tag_pattern = re.compile(
        rb"<(?:[\w.-]{1,64}:)?" + re.escape(tag.encode()) + rb"\s"
    )
    for offset in range(start, end, PEEK_BYTES):
        if match := start_tag_pattern.search(
            file.read_at(PEEK_BYTES + len(tag) + 128, offset)
        ):
            return min(offset + match.start(), end)
    return end


def _read_tag_at(file: pa.NativeFile, offset: int, size: int) -> bytes:
    """Read the raw bytes of the tag that starts at `offset`."""
    buffer = b""
    for chunk in _read_chunks(file, offset, size, PEEK_BYTES):
        buffer += chunk
        if match := _TAG_PATTERN.match(buffer):
            return match[0]
    return buffer


def _read_envelope(file: pa.NativeFile, tag: str, size: int) -> dict | None:
    """Read the envelope needed to wrap a range of records as a standalone document.

    `opening` holds the declarations and the start tags of the first record's ancestors, and
    `closing` holds their end tags. The first record may be at any depth or offset. Return None if
    no record is nested inside another element.
    """
    parser = _create_parser()
    ancestor_offsets = []
    has_doctype = []
    record_offsets = []

    def handle_start_element(name: str, attributes: list[str]) -> None:
        if attributes and _local_name(name) == tag:
            record_offsets.append(parser.CurrentByteIndex)
            parser.StartElementHandler = parser.EndElementHandler = None
        else:
            ancestor_offsets.append(parser.CurrentByteIndex)

    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _: ancestor_offsets.pop()
    parser.EndDoctypeDeclHandler = lambda: has_doctype.append(True)
    _try_parse(
        parser,
        takewhile(
            lambda _: not record_offsets, _read_chunks(file, 0, size, PEEK_BYTES)
        ),
    )
    if not (record_offsets and ancestor_offsets):
        return None
    prolog = file.read_at(
        ancestor_offsets[0] if has_doctype else min(ancestor_offsets[0], PEEK_BYTES), 0
    )
    start_tags = [_read_tag_at(file, offset, size) for offset in ancestor_offsets]
    opening = (
        prolog if has_doctype else _DECLARATION_PATTERN.match(prolog)[0]
    ) + b"".join(start_tags)
    closing = b"".join(
        b"</%s>" % re.split(rb"[\s>]", start_tag[1:])[0]
        for start_tag in reversed(start_tags)
    )
    if not _try_parse(_create_parser(), [opening, closing], final=True):
        return None
    return {"first_record": record_offsets[0], "opening": opening, "closing": closing}


def find_envelopes(batches: Batches) -> Batches:
    """Add each file's `envelope`, or null if the file cannot be split on record boundaries."""
    for batch in batches:
        envelopes = []
        for row in batch.to_pylist():
            with open_file(row["location"]) as file:
                envelopes.append(
                    _read_envelope(file, row["record_tag"], row["size_bytes"])
                )
        yield batch.append_column("envelope", pa.array(envelopes, _ENVELOPE_TYPE))


def _wrap_range_as_document(
    file: pa.NativeFile, byte_range: dict, chunk_bytes: int = CHUNK_BYTES
) -> tuple[Iterator[bytes], bytes]:
    """Wrap a byte range as a standalone document, returning its chunks and any missing end tags.

    Both boundaries advance to the next record, so adjacent ranges have no gaps or overlap. The
    first range starts with the file's original prolog.
    """
    tag = byte_range["record_tag"]
    size = byte_range["size_bytes"]
    envelope = byte_range["envelope"]
    if byte_range["end"] - byte_range["start"] == size:
        return _read_chunks(file, 0, size, chunk_bytes), b""
    opening, start = b"", 0
    if byte_range["start"]:
        opening = envelope["opening"]
        start = _find_next_record(
            file,
            tag,
            max(byte_range["start"], envelope["first_record"]),
            byte_range["end"],
        )
    if start == byte_range["end"]:
        return iter([opening]), envelope["closing"]
    end = _find_next_record(
        file, tag, max(byte_range["end"], envelope["first_record"]), size
    )
    closing = envelope["closing"] if end < size else b""
    return chain([opening], _read_chunks(file, start, end, chunk_bytes)), closing


def _try_parse(
    parser: expat.XMLParserType, chunks: Iterable[bytes], final: bool = False
) -> bool:
    """Return whether the chunks parse successfully. I/O errors propagate to the caller."""

    def try_parse_chunk(chunk: bytes, is_final: bool) -> bool:
        try:
            parser.Parse(chunk, is_final)
        except _XML_PARSE_ERRORS:
            return False
        return True

    return all(try_parse_chunk(chunk, False) for chunk in chunks) and (
        not final or try_parse_chunk(b"", True)
    )


def _parse_closing_tags(
    parser: expat.XMLParserType, closing: bytes
) -> list[str | None] | None:
    """Return the elements and namespace prefixes closed by the end tags, or None on a mismatch."""
    closed_names = []
    parser.EndElementHandler = parser.EndNamespaceDeclHandler = closed_names.append
    return closed_names if _try_parse(parser, [closing], final=True) else None


def _validate_range(file: pa.NativeFile, byte_range: dict) -> str:
    (chunks, closing), parser = (
        _wrap_range_as_document(file, byte_range),
        _create_parser(),
    )
    if not _try_parse(parser, chunks, final=not closing):
        return BROKEN
    if not closing:
        return SOUND
    envelope_parser = _create_parser()
    envelope_parser.Parse(byte_range["envelope"]["opening"])
    matches_envelope = _parse_closing_tags(parser, closing) == _parse_closing_tags(
        envelope_parser, closing
    )
    return SOUND if matches_envelope else UNSPLITTABLE


def check_pieces(batches: Batches) -> Batches:
    """Validate each byte range and add its `verdict`.

    A verdict is reliable only if all preceding ranges are `SOUND`. A range is unsplittable if it
    ends inside a comment, or in different elements or namespace scopes than the first record.
    """
    for batch in batches:
        verdicts = []
        for byte_range in batch.to_pylist():
            with open_file(byte_range["location"]) as file:
                verdicts.append(_validate_range(file, byte_range))
        yield batch.append_column("verdict", pa.array(verdicts, pa.string()))


def _parse_records(
    chunks: Iterable[bytes], closing: bytes, tag: str
) -> Iterator[list[tuple]]:
    """Yield the (attributes, children) records completed by each chunk, in document order."""
    records, parser = [], _create_parser()
    # One entry per open element: its list of children if it is a record, otherwise None.
    element_stack = [None]

    def handle_start_element(name: str, attributes: list[str]) -> None:
        children = None
        if attributes:
            name = _local_name(name)
            if element_stack[-1] is not None:
                element_stack[-1].append((name, attributes))
            if name == tag:
                children = []
                records.append((attributes, children))
        element_stack.append(children)

    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _: element_stack.pop()
    for chunk in chunks:
        parser.Parse(chunk)
        pending_children = next(
            (children for children in element_stack if children is not None), None
        )
        num_complete = next(
            (i for i, record in enumerate(records) if record[1] is pending_children),
            len(records),
        )
        yield records[:num_complete]
        del records[:num_complete]
    parser.Parse(closing, True)
    yield records


def _to_map_array(
    attribute_lists: Iterable[list[str]], rename: Callable[[str], str]
) -> pa.MapArray:
    flattened, offsets = [], [0]
    for attributes in attribute_lists:
        flattened += attributes
        offsets.append(len(flattened) // 2)
    names = pa.array(flattened[::2], pa.string()).dictionary_encode()
    keys = pa.array(map(rename, names.dictionary.to_pylist()), pa.string()).take(
        names.indices
    )
    return pa.MapArray.from_arrays(
        offsets, keys, pa.array(flattened[1::2], pa.string())
    )


def _to_record_batch(
    byte_range: dict, records: list[tuple], first_no: int
) -> pa.RecordBatch:
    children, offsets = [], [0]
    for _, record_children in records:
        children += record_children
        offsets.append(len(children))
    tags = pa.array([tag for tag, _ in children], pa.string())
    attributes = _to_map_array(
        (attributes for _, attributes in children), _qualified_name
    )
    child_structs = pa.StructArray.from_arrays(
        [tags, attributes], ["tag", "attributes"]
    )
    source_columns = {
        name: pa.repeat(byte_range[name], len(records))
        for name in ("file_path", "table_name")
    }
    return pa.record_batch(
        source_columns
        | {
            "piece": pa.repeat(byte_range["start"], len(records)),
            "piece_record_no": pa.array(
                range(first_no, first_no + len(records)), pa.int64()
            ),
            "fields": _to_map_array(
                (attributes for attributes, _ in records), _to_field_name
            ),
            "children": pa.ListArray.from_arrays(offsets, child_structs),
        }
    )


def read_pieces(batches: Batches, limit: int = -1) -> Batches:
    """Parse up to `limit` records from each byte range (all if -1).

    A malformed file yields a single row with record number 0 and no fields.
    """
    max_records, chunk_bytes = (
        (sys.maxsize, CHUNK_BYTES) if limit < 0 else (limit, PEEK_BYTES)
    )
    for byte_range in iter_rows(batches):
        with open_file(byte_range["location"]) as file:
            if (byte_range["verdict"] or _validate_range(file, byte_range)) == BROKEN:
                yield _to_record_batch(byte_range, [([], [])], first_no=0)
                continue
            num_emitted = 0
            for records in _parse_records(
                *_wrap_range_as_document(file, byte_range, chunk_bytes),
                byte_range["record_tag"],
            ):
                if output_records := records[: max_records - num_emitted]:
                    yield _to_record_batch(byte_range, output_records, num_emitted + 1)
                num_emitted += len(output_records)
                if num_emitted == max_records:
                    break


cloudpickle.register_pickle_by_value(sys.modules[__name__])
