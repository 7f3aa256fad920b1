"""Helpers for reading and parsing landed files with the standard library."""

import csv
import io
import json
import math
import re
import zipfile
from datetime import UTC, date, datetime
from xml.etree import ElementTree
from zoneinfo import ZoneInfo

BERLIN = ZoneInfo("Europe/Berlin")


def as_text(content: bytes, encoding: str = "utf-8-sig") -> str:
    return content.decode(encoding)


def as_json_lines(content: bytes) -> list:
    return [json.loads(line) for line in as_text(content).splitlines() if line.strip()]


def as_members(content: bytes) -> list[tuple[str, str]]:
    archive = zipfile.ZipFile(io.BytesIO(content))
    return [(name, as_text(archive.read(name))) for name in archive.namelist()]


def read_valid_files(
    files: list[dict], feed: str, parser=as_text
) -> list[tuple[dict, object]]:
    """Return a feed's (file, parsed content) pairs in file ID order, skipping empty, HTML and malformed files."""
    results = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        if (
            file["feed"] == feed
            and file["content"]
            and b"<html" not in file["content"].lower()
        ):
            try:
                results.append((file, parser(file["content"])))
            except (ValueError, zipfile.BadZipFile, ElementTree.ParseError):
                continue
    return results


def read_latest_files(
    files: list[dict], feed: str, parser=as_text, per: str = "file_name"
) -> list[tuple[dict, object]]:
    return list(
        {
            file[per]: (file, body)
            for file, body in read_valid_files(files, feed, parser)
        }.values()
    )


def rows(text: str, separator: str = ",", quote: str = '"') -> list[list[str]]:
    return [
        row
        for row in csv.reader(
            io.StringIO(text, newline=""), delimiter=separator, quotechar=quote
        )
        if row
    ]


def table(text: str, separator: str = ",") -> list[dict[str, str]]:
    header, *lines = rows(text, separator) or [[]]
    return [dict(zip(header, line + [""] * len(header))) for line in lines]


def parse_commented_table(text: str) -> list[dict[str, str]]:
    return table(
        "\n".join(line for line in text.splitlines() if not line.startswith("#"))
    )


def number(value) -> float | None:
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        return float(value)
    is_decimal = isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value
    )
    return float(value) if is_decimal and math.isfinite(float(value)) else None


def parse_decimal_comma(text: str | None) -> float | None:
    return number(text and text.replace(",", "."))


def parse_number_lenient(value) -> float | None:
    if isinstance(value, str):
        value = value.replace(" ", "").replace("\xa0", "")
        value = value.replace(".", "").replace(",", ".") if "," in value else value
    return number(value)


def parse_integer(text: str) -> int | None:
    value = number(text)
    return int(value) if value is not None and value.is_integer() else None


def instant(text: str | None) -> datetime | None:
    try:
        parsed = datetime.fromisoformat(text.strip())
    except (AttributeError, ValueError):
        return None
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def day(text: str | None) -> date | None:
    return instant(text) and date.fromisoformat(text.strip()[:10])


def clock(text: str, fmt: str) -> datetime | None:
    try:
        return datetime.strptime(text, fmt)
    except ValueError:
        return None


def berlin_instants(local_time: datetime) -> list[datetime]:
    """Return the UTC timestamps for a Berlin local time: none in a DST gap, two in an overlap, otherwise one."""
    candidates = {
        local_time.replace(tzinfo=BERLIN, fold=fold).astimezone(UTC) for fold in (0, 1)
    }
    return sorted(
        ts
        for ts in candidates
        if ts.astimezone(BERLIN).replace(tzinfo=None) == local_time
    )


def to_canonical_json(value) -> str:
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def is_in_range(value, low, high) -> bool:
    return None not in (value, low, high) and low <= value <= high


def is_in_window_dates(value: date | None, file: dict) -> bool:
    return is_in_range(
        value,
        *(
            file[bound] and file[bound].date()
            for bound in ("window_start", "window_end")
        )
    )
