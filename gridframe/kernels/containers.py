"""Stream ZIP and XML content, and concatenate lines into blocks."""

import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count, pairwise
from xml.etree import ElementTree

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Decompressed archives can be very large, so flush buffered rows at this size or row count.
CHUNK_BYTES = 4 * 1024 * 1024
CHUNK_ROWS = 4096

CORRUPT_ZIP_MESSAGE = "cut-off or invalid ZIP"

# A member's local header ends with the lengths of its name and extra field, which sit between the header and the data.
_LOCAL_HEADER_FORMAT = "<26xHH"

# Exceptions raised by the standard library for corrupt, encrypted or incorrectly declared content.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def packed_members(content: bytes) -> list[dict]:
    """Return one row per file in a ZIP's central directory, with its compressed bytes.

    If the archive is corrupt, return a single row with the error message in `damage`.
    """

    def read_raw_member(member: zipfile.ZipInfo) -> dict:
        archive.open(member).close()
        entry = memoryview(content)[member.header_offset :]
        data = entry[
            struct.calcsize(_LOCAL_HEADER_FORMAT)
            + sum(struct.unpack_from(_LOCAL_HEADER_FORMAT, entry)) :
        ]
        compression_info = np.array(
            [member.compress_type, member.file_size, member.CRC], np.int64
        )
        return {
            "member": member.filename,
            "packing": compression_info,
            "content": data[: member.compress_size],
        }

    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            members = [
                read_raw_member(member)
                for member in archive.infolist()
                if not member.is_dir()
            ]
    except _CORRUPT_FILE_ERRORS:
        return [{"damage": CORRUPT_ZIP_MESSAGE}]
    return [
        member | {"member_no": member_no, "member_count": len(members)}
        for member_no, member in enumerate(members, 1)
    ]


def inflated_blocks(
    block_bytes: int, content: bytes, packing: Sequence[int]
) -> Iterator[dict]:
    """Decompress a member returned by `packed_members` into blocks of complete lines.

    On an error such as a checksum mismatch, yield a final row with the error message in `damage`.
    """
    member = zipfile.ZipInfo()
    member.compress_size, member.compress_type, member.file_size, member.CRC = len(
        content
    ), *map(int, packing)
    try:
        with zipfile.ZipExtFile(io.BytesIO(content), "r", member) as stream:
            for block_no, block in enumerate(
                iter(lambda: stream.read(block_bytes - 1) + stream.readline(), b"")
            ):
                yield {"block_no": block_no, "content": block}
    except _CORRUPT_FILE_ERRORS:
        yield {"damage": CORRUPT_ZIP_MESSAGE}


def is_zip(content: bytes) -> bool:
    """Return whether every archive member decompresses with a valid checksum, without keeping any in memory."""

    def read_blocks(member: dict) -> Iterable[dict]:
        return (
            [member]
            if "damage" in member
            else inflated_blocks(CHUNK_BYTES, member["content"], member["packing"])
        )

    return not any(
        "damage" in row
        for member in packed_members(content)
        for row in read_blocks(member)
    )


def is_xml(content: bytes) -> bool:
    """Return whether the content is well-formed XML, without building a tree."""
    try:
        ElementTree.parse(io.BytesIO(content), ElementTree.XMLParser(target=object()))
    except _CORRUPT_FILE_ERRORS:
        return False
    return True


def _iter_root_children(content: bytes) -> Iterator[tuple[str, dict]]:
    """Yield the tag and fields of each child of the root, parsing incrementally and discarding processed elements."""
    events = ElementTree.iterparse(io.BytesIO(content), ("start", "end"))
    (_, root), depth = next(events), 0
    for event, element in events:
        depth += 1 if event == "start" else -1
        if depth == 0:
            yield _local_name(element), {
                _local_name(field): field.text for field in element
            }
            root.clear()


def _local_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def xml_children(content: bytes, *tags: str | None) -> Iterator[dict]:
    """Yield one numbered row per child of a well-formed document's root.

    If `tags` are given, include only children with a matching tag and at least one field.
    """
    records = (
        fields
        for tag, fields in _iter_root_children(content)
        if not tags or (tag in tags and fields)
    )
    return (
        {"line_no": line_no, "fields": fields}
        for line_no, fields in enumerate(records, 1)
    )


def _estimate_row_size(row: dict) -> int:
    fields = row.get("fields", {})
    return len(row.get("content", b"")) + sum(
        map(len, filter(None, chain(fields, fields.values())))
    )


def open_batches(
    opener: Callable[..., Iterable[dict]],
    inputs: list[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Apply `opener` to each file's `inputs` columns and explode the result, keeping the file's other columns.

    The first input is the content; `opener` is skipped if it is null. As with `explode_outer`, a file that
    yields no rows still produces one output row.
    """

    def build_batch(
        files: pa.RecordBatch, file_indices: list[int], buffer: list[dict]
    ) -> pa.RecordBatch:
        columns = (
            files.take(file_indices).columns
            + pa.RecordBatch.from_pylist(buffer, schema).columns
        )
        return pa.RecordBatch.from_arrays(
            columns, names=files.schema.names + schema.names
        )

    for batch in batches:
        files = batch.drop_columns(inputs)
        file_indices, buffer, buffer_bytes = [], [], 0
        for index, args in enumerate(zip(*batch.select(inputs).columns)):
            rows = iter(
                opener(*(arg.as_py() for arg in args)) if args[0].is_valid else ()
            )
            for row in chain([next(rows, {})], rows):
                file_indices.append(index)
                buffer.append(row)
                buffer_bytes += _estimate_row_size(row)
                if buffer_bytes >= CHUNK_BYTES or len(buffer) == CHUNK_ROWS:
                    yield build_batch(files, file_indices, buffer)
                    file_indices, buffer, buffer_bytes = [], [], 0
        if buffer:
            yield build_batch(files, file_indices, buffer)


def join_lines(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each file split into blocks. Input rows are (file path, split offset, line).

    Block numbers start at the split offset. A split has fewer blocks than bytes, so they increase throughout the file.
    """
    block_counters = {}
    for paths, offsets, lines in (batch.columns for batch in batches):
        sizes = pc.binary_length(lines).to_numpy() + 1
        keys = [
            paths.dictionary_encode().indices,
            offsets,
            (sizes.cumsum() - sizes) // block_bytes,
        ]
        for start, stop in pairwise(
            [
                *np.flatnonzero(np.diff(np.stack(keys), prepend=-1).any(axis=0)),
                len(lines),
            ]
        ):
            path, offset = split = paths[start].as_py(), offsets[start].as_py()
            content = b"\n".join([*lines[start:stop].to_pylist(), b""])
            block_no = next(block_counters.setdefault(split, count(offset)))
            yield pa.record_batch(
                {"file_path": [path], "block_no": [block_no], "content": [content]}
            )
