"""Expected output of each landed-file job. Each public function is named after its job and takes the tables folder."""

import hashlib
import json
import re
from collections import Counter
from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import pairwise
from statistics import median
from xml.etree import ElementTree

from tests.expected.files import (
    as_json_lines,
    as_members,
    as_text,
    berlin_instants,
    to_canonical_json,
    clock,
    parse_decimal_comma,
    parse_commented_table,
    day,
    instant,
    parse_integer,
    parse_number_lenient,
    read_latest_files,
    number,
    rows,
    read_valid_files,
    table,
    is_in_range,
    is_in_window_dates,
)
from tests.expected.geometry import contains
from tests.expected.stats import (
    first,
    max_or_none,
    group_by,
    least,
    mean,
    drop_nulls,
    total,
)
from tests.support import read_table, utc

QUARTER = timedelta(minutes=15)
HOUR = timedelta(hours=1)


def _read_landed_files(folder: str | list[dict]) -> list[dict]:
    return folder if isinstance(folder, list) else read_table(folder, "landed_files")


def _flatten_keyed_rows(rows_by_key: dict) -> list[tuple]:
    return [(*key, *values) for key, values in rows_by_key.items()]


def market_api_ingest(folder):
    stored = {}
    for file, response in read_valid_files(
        _read_landed_files(folder), "market_api", json.loads
    ):
        area = file["scope"] and file["scope"].replace("_", "-")
        for idx, column in enumerate(response["columns"]):
            label = (
                " / ".join(drop_nulls(column)) if isinstance(column, list) else column
            )
            points = [
                (instant(time), values[idx])
                for time, values in zip(response["index"], response["data"])
            ]
            if response["dataset"].endswith("price"):
                points = [point for point in points if point[1] is not None]
            durations = [later[0] - earlier[0] for earlier, later in pairwise(points)]
            for (start, value), duration in zip(
                points, [*durations, median(durations or [HOUR])]
            ):
                if value is not None:
                    stored[area, response["dataset"], label, start] = (
                        start + duration,
                        value,
                        file["fetched_at"],
                    )
    return _flatten_keyed_rows(stored)


def _parse_publication_time(text: str):
    line = text.partition("\n")[0]
    if match := re.search(r"\d{4}-\S+Z", line):
        return instant(match[0])
    if match := re.search(r"\d\d/.* [AP]M", line):
        return berlin_instants(clock(match[0], "%d/%m/%Y %I:%M:%S %p"))[0]
    return None


def _read_trade_lines(folder):
    for file, members in read_valid_files(
        _read_landed_files(folder), "exchange_trades", as_members
    ):
        for text in (text for name, text in members if name.lower().endswith(".csv")):
            for record in parse_commented_table(text):
                ids = record["TradeId"], record["Side"], record["OrderID"]
                times = [
                    instant(record[name])
                    for name in ("DeliveryStart", "DeliveryEnd", "ExecutionTime")
                ]
                if all(ids) and all(times):
                    measures = number(record["Price"]), number(record["Volume"])
                    yield *ids, *times, record["DeliveryArea"] or None, *measures, file[
                        "file_name"
                    ], _parse_publication_time(text)


def exchange_trades_ingest(folder):
    return list({trade[:3]: trade for trade in _read_trade_lines(folder)}.values())


def stream_trade_windows(folder):
    trades = {(trade[:3], trade[3], *trade[6:9]) for trade in _read_trade_lines(folder)}
    watermark = max(trade[1] for trade in trades) - timedelta(days=14)
    windows = group_by(
        trades,
        lambda trade: (
            trade[2],
            trade[1].replace(minute=trade[1].minute // 15 * 15, second=0),
        ),
    )
    return [
        (
            *key,
            len(group),
            total(volumes),
            least(prices),
            mean(prices),
            max_or_none(prices),
        )
        for key, group in windows.items()
        for prices, volumes in [list(zip(*group))[3:]]
        if key[1] > watermark
    ]


def exchange_results_ingest(folder):
    stored = {}
    measures_by_feed = {
        "exchange_statistics": ("WeightedAveragePrice", "VolumeBuy"),
        "exchange_indices": ("IndexPrice", "IndexVolume"),
    }
    for feed, measures in measures_by_feed.items():
        for file, text in read_valid_files(_read_landed_files(folder), feed):
            for record in parse_commented_table(text):
                index = record.get("IndexName"), record.get("TimeResolution")
                period = instant(record["DeliveryStart"]), instant(
                    record["DeliveryEnd"]
                )
                if all(period) and "" not in index:
                    values = (
                        *(number(record[name]) for name in measures),
                        file["file_name"],
                        _parse_publication_time(text),
                    )
                    stored[feed, file["scope"], *index, *period] = values
    return _flatten_keyed_rows(stored)


def exchange_auction_ingest(folder):
    stored = {}
    for file, text in read_valid_files(_read_landed_files(folder), "exchange_auction"):
        series = (
            file["scope"],
            file["file_name"].split("_")[0],
            "price" if "price" in file["file_name"].lower() else "volume",
        )
        for record in parse_commented_table(text):
            midnight = clock(record["Delivery day"], "%d/%m/%Y")
            for header, cell in record.items():
                match = re.fullmatch(r"Hour (\d+)([AB]?) Q(\d)", header)
                if midnight and match and number(cell) is not None:
                    starts = berlin_instants(
                        midnight
                        + (int(match[1]) - 1) * HOUR
                        + (int(match[3]) - 1) * QUARTER
                    )
                    for start in starts[-1:] if match[2] == "B" else starts[:1]:
                        stored[*series, start] = (
                            start + QUARTER,
                            midnight.date(),
                            header,
                            number(cell),
                        )
    return _flatten_keyed_rows(stored)


def _parse_file_name_period(name: str) -> tuple:
    if match := re.search(r"20\d{6}", name):
        midnight = clock(f"{match[0][:4]} {match[0][4:6]} {match[0][6:]}", "%Y %m %d")
        return (
            (start := berlin_instants(midnight)[0], start + 24 * HOUR)
            if midnight
            else (None, None)
        )
    if match := re.search(r"20\d\d", name):
        return tuple(
            berlin_instants(datetime(int(match[0]) + offset, 1, 1))[0]
            for offset in (0, 1)
        )
    return None, None


def _simulate_exchange_runs(folder, overlap: timedelta, cutoffs: list):
    # Per feed: (reader, number of leading key columns, index of the delivery start column).
    feed_specs = {
        "exchange_trades": (_read_trade_lines, 3, 3),
        "exchange_statistics": (exchange_results_ingest, 6, 4),
        "exchange_indices": (exchange_results_ingest, 6, 4),
        "exchange_auction": (exchange_auction_ingest, 4, 3),
    }
    results = []
    for feed, (reader, key_len, start_idx) in feed_specs.items():
        files, stored = (
            sorted(
                (f for f in _read_landed_files(folder) if f["feed"] == feed),
                key=lambda f: f["file_id"],
            ),
            {},
        )
        for cutoff in cutoffs:
            watermark, file_log = (
                max(
                    [
                        utc("1969-12-31 23:00"),
                        *(ts - overlap for ts, _ in stored.values()),
                    ]
                ),
                [],
            )
            for file in (
                file for file in files if cutoff is None or file["fetched_at"] < cutoff
            ):
                period = _parse_file_name_period(file["file_name"])
                file_log.append(
                    (
                        file["file_id"],
                        feed,
                        *period,
                        watermark,
                        period[1] is None or period[1] >= watermark,
                    )
                )
                loaded = reader([file]) if file_log[-1][-1] else ()
                stored |= {
                    row[:key_len]: (row[start_idx], file["file_id"])
                    for row in loaded
                    if row[start_idx] >= watermark
                }
        row_counts = Counter(file_id for _, file_id in stored.values())
        results += [(*row, row_counts[row[0]]) for row in file_log]
    return results


def exchange_refresh(folder):
    return _simulate_exchange_runs(folder, 14 * 24 * HOUR, [None])


def exchange_resume_run(folder):
    return _simulate_exchange_runs(folder, 48 * HOUR, [utc("2024-11-03 14:00"), None])


def bulk_feed_refresh(folder):
    measure_by_feed = {
        "installed_capacity": "AggregatedInstalledCapacity[MW]",
        "forecast_margin": "ForecastMargin[MW]",
        "grid_projects": "NewNTC[MW]",
        "capacity_use": "AllocatedCapacity[MW]",
    }
    labels = """AreaDisplayName AreaTypeCode ProductionType OutAreaDisplayName InAreaDisplayName ProjectType AssetCode
        EstimatedCompletionDate InstanceCode ResolutionCode ContractType Category Sequence AssetName Status""".split()
    stored = {}
    for feed, measure in measure_by_feed.items():
        for file, text in read_valid_files(_read_landed_files(folder), feed):
            period = re.match(r"(\d{4})(?:_(\d\d))?", file["file_name"])
            is_before_cutoff = (
                feed == "capacity_use"
                and period
                and (period[1], period[2] or "01") < ("2024", "09")
            )
            if is_before_cutoff or not file["file_name"].lower().endswith(".csv"):
                continue
            timestamped = [
                (instant(record.get("UpdateTime(UTC)")), record)
                for record in table(text, "\t")
            ]
            for updated_at, record in sorted(
                timestamped, key=lambda pair: pair[0] or utc("1900-01-01")
            ):
                time_key = parse_integer(record.get("Year")), instant(
                    record.get("DateTime(UTC)")
                )
                *key, name, status = (record.get(label) or None for label in labels)
                values = map(
                    number,
                    map(
                        record.get,
                        (
                            measure,
                            "RequestedCapacity[MW]",
                            "CapacityPrice[Currency/MWh]",
                        ),
                    ),
                )
                if any(time_key):
                    stored[feed, *time_key, *key] = (
                        name,
                        status,
                        *values,
                        updated_at,
                        file["file_id"],
                    )
    return _flatten_keyed_rows(stored)


def download_coverage(folder):
    parsers = {
        "json": json.loads,
        "jsonl": as_json_lines,
        "xml": ElementTree.fromstring,
        "zip": as_members,
    }
    results = []
    for feed, files in group_by(
        _read_landed_files(folder), lambda file: file["feed"]
    ).items():
        valid_count = sum(
            len(
                read_valid_files(
                    [file], feed, parsers.get(file["file_name"].split(".")[-1], bytes)
                )
            )
            for file in files
        )
        total_bytes = sum(len(file["content"] or b"") for file in files)
        fetch_times = [file["fetched_at"] for file in files]
        age_hours = (utc("2024-11-04 12:00") - max(fetch_times)) / HOUR
        results.append(
            (
                feed,
                len(files),
                len(files) - valid_count,
                total_bytes,
                min(fetch_times),
                max(fetch_times),
                age_hours,
            )
        )
    return results


def _parse_balancing_time(record: dict, column: str):
    local_time = clock(f"{record['Datum']} {record[column]}", "%d.%m.%Y %H:%M")
    if local_time is None:
        return None
    local_time += timedelta(days=column == "bis" and record[column] == "00:00")
    if record["Zeitzone"].strip().upper() == "UTC":
        return local_time.replace(tzinfo=UTC)
    instants = berlin_instants(local_time) or berlin_instants(
        local_time.replace(hour=3, minute=0)
    )
    return instants[0] if len(instants) == 1 else None


def balancing_values_ingest(folder):
    stored, metadata_columns = (
        [],
        "Datum Zeitzone von bis Datenkategorie Datentyp Einheit Status".split(),
    )
    for file, text in read_valid_files(_read_landed_files(folder), "balancing"):
        window = file["window_start"], file["window_end"]
        stored = [
            row
            for row in stored
            if row[0] != file["scope"] or (row[1] and not is_in_range(row[1], *window))
        ]
        for record in table(text, ";"):
            period = _parse_balancing_time(record, "von"), _parse_balancing_time(
                record, "bis"
            )
            for header, cell in record.items():
                if (
                    header not in metadata_columns
                    and parse_number_lenient(cell) is not None
                ):
                    direction = next(
                        (
                            f"{word}e"
                            for word in ("positiv", "negativ")
                            if word in header.lower()
                        ),
                        None,
                    )
                    zone = re.sub(
                        r"(?i)\((mw|positiv|negativ).*?\)", "", header
                    ).strip()
                    unit = record["Einheit"] or None
                    stored.append(
                        (
                            file["scope"],
                            *period,
                            zone,
                            direction,
                            unit,
                            parse_number_lenient(cell),
                            file["file_id"],
                        )
                    )
    return stored


def chart_series_ingest(folder):
    stored = {}
    for file, chart in read_valid_files(
        _read_landed_files(folder), "chart_series", json.loads
    ):
        watermark = max_or_none(ts for series, ts in stored if series == file["scope"])
        for epoch_ms, value in (pair for pair in chart["series"] if None not in pair):
            ts = datetime.fromtimestamp(epoch_ms / 1000, UTC)
            if watermark is None or ts > watermark:
                stored.setdefault(
                    (file["scope"], ts), (value, 4 * value, file["file_id"])
                )
    return _flatten_keyed_rows(stored)


def price_horizon_ingest(folder):
    stored, padding = {}, [None] * 192
    for file, entries in read_valid_files(
        _read_landed_files(folder), "price_horizons", json.loads
    ):
        valid_entries = [
            entry
            for entry in entries
            if "price" in entry and instant(entry.get("start"))
        ]
        if future_entries := [
            entry
            for entry in valid_entries
            if instant(entry["start"]) >= file["fetched_at"]
        ]:
            prices = [entry["price"] for entry in future_entries]
            origins = [entry.get("price_origin", "unknown") for entry in future_entries]
            stored[file["scope"], instant(future_entries[0]["start"])] = (
                prices + padding
            )[:192], (origins + padding)[:192]
    return _flatten_keyed_rows(stored)


def price_horizon_envelope(folder):
    predictions = [
        (area, start + lead * HOUR, 1000 * prices[4 * lead])
        for area, start, prices, _ in price_horizon_ingest(folder)
        for lead in range(1, 48)
        if prices[4 * lead] is not None
    ]
    hourly_prices = {
        key: [row[2] for row in group]
        for key, group in group_by(predictions, lambda row: row[:2]).items()
    }
    return [
        (*key, len(prices), mean(prices), min(prices), max(prices))
        for key, prices in hourly_prices.items()
    ]


def futures_results_ingest(folder):
    results = []
    for file, text in read_latest_files(_read_landed_files(folder), "futures_results"):
        lines = [line.split(";") for line in text.splitlines()]
        headers = {label: names for label, *names in lines}
        for line_no, (record_type, *cells) in enumerate(lines, 1):
            names = headers.get(f"# Data type({record_type})")
            if (
                record_type in ("ST", "PR", "OT", "SP", "IL")
                and names
                and len(names) == len(cells)
            ):
                fields = dict.fromkeys(
                    ["Strike", "Underlying", "Type"]
                    if record_type in ("PR", "OT")
                    else []
                )
                for name, cell in (fields | dict(zip(names, cells))).items():
                    results.append(
                        (
                            file["file_name"],
                            line_no,
                            name,
                            record_type,
                            cell or None,
                            parse_decimal_comma(cell),
                        )
                    )
    return results


def gas_flow_ingest(folder):
    stored = []
    for file, response in read_valid_files(
        _read_landed_files(folder), "gas_flows", json.loads
    ):
        records = response.get(
            "operationaldatas",
            next((v for key, v in response.items() if key != "meta"), []),
        )
        new_rows = [
            (
                file["scope"],
                *labels,
                *period,
                number(record.get("value")),
                file["file_id"],
            )
            for record in records
            for labels in [
                [
                    record.get(key) or None
                    for key in (
                        "indicator",
                        "operatorKey",
                        "pointLabel",
                        "directionKey",
                    )
                ]
            ]
            if all(
                period := (
                    instant(record.get("periodFrom")),
                    instant(record.get("periodTo")),
                )
            )
        ]
        if new_rows:
            start, end = file["window_start"], file["window_end"]
            stored = [
                r
                for r in stored
                if r[0] != file["scope"]
                or r[5] == end
                or not is_in_range(r[5], start, end)
            ] + new_rows
    return [row[1:] for row in stored]


def gas_flow_summary(folder):
    records, results = gas_flow_ingest(folder), []
    for grain in ("point", "operator"):
        groups = group_by(
            records,
            lambda r: (
                grain,
                r[1],
                r[2] if grain == "point" else None,
                r[3],
                r[4].date(),
            ),
        )
        for key, group in groups.items():
            flows, allocations, firm_capacities = (
                [r[6] for r in group if r[0] == name]
                for name in ("Physical Flow", "Allocation", "Firm Technical")
            )
            results.append(
                (
                    *key,
                    total(flows),
                    total(flows) and total(flows) / 24,
                    mean(allocations),
                    total(firm_capacities),
                )
            )
    return results


def gas_entry_flows(folder):
    entry_flows = [
        row
        for row in gas_flow_ingest(folder)
        if row[0] == "Physical Flow" and row[3] == "entry"
    ]
    hourly_flows = group_by(
        entry_flows,
        lambda row: (row[1] and row[1].split("-")[0], row[4].replace(minute=0)),
    )
    return [
        (*key, total(row[6] for row in group), len(group))
        for key, group in hourly_flows.items()
    ]


def gas_storage_ingest(folder):
    measures = """gasInStorage consumption consumptionFull injection withdrawal workingGasVolume injectionCapacity
        withdrawalCapacity full""".split()
    stored = {}
    for file, response in read_valid_files(
        _read_landed_files(folder), "gas_storage", json.loads
    ):
        new_rows = {}
        for record in response["data"]:
            if gas_day := day(
                record.get("gasDayStart")
                or record.get("gas_day")
                or record.get("gasDay")
            ):
                code = (
                    record.get("code")
                    or record.get("url")
                    or record.get("name")
                    or file["scope"]
                )
                new_rows[file["scope"], code, gas_day] = [
                    parse_number_lenient(record.get(name)) for name in measures
                ]
        if new_rows:
            stored = {
                k: v
                for k, v in stored.items()
                if k[0] != file["scope"] or not is_in_window_dates(k[2], file)
            } | new_rows
    return [
        (*key, *values, key[2] == max(k[2] for k in stored if k[:2] == key[:2]))
        for key, values in stored.items()
    ]


def _extract_measures(fields: dict, reserved: list[str]):
    data_fields = {
        name: value
        for name, value in fields.items()
        if name not in reserved and value not in (None, "")
    }
    dimension = "; ".join(
        f"{name}={value}"
        for name, value in data_fields.items()
        if parse_number_lenient(value) is None
    )
    measures = {
        name: parse_number_lenient(value) for name, value in data_fields.items()
    }
    return [
        (name, dimension or None, value)
        for name, value in measures.items()
        if value is not None
    ]


def _tag(element) -> str:
    return element.tag.split("}")[-1]


def gas_report_ingest(folder):
    stored = []
    for file, root in read_valid_files(
        _read_landed_files(folder), "gas_reports", ElementTree.fromstring
    ):
        scope = file["scope"]
        stored = [
            row
            for row in stored
            if row[3] != scope or (row[4] and not is_in_window_dates(row[4], file))
        ]
        records = [
            child
            for child in root
            if len(child) and scope and _tag(child) == scope.split("/")[0]
        ]
        for record_no, record in enumerate(records, 1):
            fields = {
                _tag(field): (field.text or "").strip() or None for field in record
            }
            gas_day = day(fields.get("Gasday")) or day(fields.get("ValidFrom"))
            metadata = (fields.get("Status"), fields.get("Unit"))
            for name, dimension, value in _extract_measures(
                fields, ["Gasday", "ValidFrom", "Status", "Unit", "GasQuality"]
            ):
                stored.append(
                    (
                        file["file_id"],
                        record_no,
                        name,
                        scope,
                        gas_day,
                        dimension,
                        *metadata,
                        value,
                    )
                )
    return stored


def agency_statistics_ingest(folder):
    results = []
    for file, response in read_latest_files(
        _read_landed_files(folder), "agency_statistics", json.loads, per="scope"
    ):
        for record_no, record in enumerate(response["response"]["data"], 1):
            start = first(
                *(
                    clock(record.get("period") or "", fmt)
                    for fmt in ("%Y-%m", "%Y-%m-%d", "%Y-%m-%dT%H")
                )
            )
            unit = record.get("unit") or record.get("units") or None
            for name, dimension, value in _extract_measures(
                record, ["period", "unit", "units"]
            ):
                results.append(
                    (
                        file["scope"],
                        record_no,
                        name,
                        start and start.replace(tzinfo=UTC),
                        dimension,
                        unit,
                        value,
                    )
                )
    return results


def _slugify(header: str) -> str:
    transliterated = (
        header.lower().replace("ä", "ae").replace("ö", "oe").replace("ü", "ue")
    )
    return "_".join(re.findall("[a-z0-9]+", transliterated))


def reserve_tender_ingest(folder):
    results = []
    for file, text in read_latest_files(_read_landed_files(folder), "reserve_tenders"):
        for row_no, record in enumerate(
            (record for record in table(text, ";") if any(record.values())), 1
        ):
            delivery_date = first(
                *(
                    day(cell)
                    for header, cell in record.items()
                    if _slugify(header) in ("date_from", "date_to")
                )
            )
            products = [
                cell.strip() or None
                for header, cell in record.items()
                if _slugify(header) in ("product", "produkt")
            ]
            for header, cell in record.items():
                if (
                    _slugify(header) not in ("year", "month", "day")
                    and parse_number_lenient(cell) is not None
                ):
                    cell_key = (
                        file["file_name"],
                        row_no,
                        header.strip(),
                        _slugify(header),
                    )
                    results.append(
                        (
                            *cell_key,
                            delivery_date,
                            (products or [None])[0],
                            parse_number_lenient(cell),
                        )
                    )
    return results


def capacity_booking_ingest(folder):
    results = []
    for file, response in read_valid_files(
        _read_landed_files(folder), "capacity_bookings", json.loads
    ):
        if not isinstance(response, list):
            record_lists = [
                response[key]
                for key in ("data", "items", "value")
                if isinstance(response.get(key), list)
            ]
            response = next(filter(None, record_lists), [response])
        for record_no, record in enumerate(response, 1):
            key = hashlib.sha256(
                f"{file['scope'] or ''}|{record_no}|{to_canonical_json(record)}".encode()
            ).hexdigest()
            results.append(
                (
                    file["file_id"],
                    record_no,
                    file["scope"],
                    to_canonical_json(record),
                    key,
                )
            )
    return results


def unit_registry_ingest(folder):
    records = [
        (file["file_name"], record_no, {field.tag: field.text for field in record})
        for file, root in read_latest_files(
            _read_landed_files(folder), "unit_registry", ElementTree.fromstring
        )
        for record_no, record in enumerate(root, 1)
    ]
    results = []
    for table_name, group in group_by(
        records, lambda record: record[0].split("_")[0]
    ).items():
        names = {name for *_, fields in group for name in fields}
        key_field = "UnitNumber" if "UnitNumber" in names else "Id"
        key_counts = Counter(drop_nulls(fields.get(key_field) for *_, fields in group))
        for *record_id, fields in group:
            key = fields.get(key_field)
            results += [
                (
                    *record_id,
                    name,
                    table_name,
                    key,
                    fields.get(name),
                    key_counts[key] > 1,
                )
                for name in names
            ]
    return results


def map_features_ingest(folder):
    tiles = read_valid_files(_read_landed_files(folder), "map_features", json.loads)
    results = []
    for key, element in {
        (e["type"], e["id"]): e for _, tile in tiles for e in tile["elements"]
    }.items():
        lat, lon = (
            first(element.get(axis), element.get("center", {}).get(axis))
            for axis in ("lat", "lon")
        )
        tags = element.get("tags", {})
        if (
            is_in_range(lat, 47.2, 55.2)
            and is_in_range(lon, 5.5, 15.5)
            and tags.get("power") in ("plant", "generator", "substation")
        ):
            results.append(
                (
                    *key,
                    *map(tags.get, ("power", "name", "operator", "voltage", "source")),
                    lat,
                    lon,
                    to_canonical_json(tags),
                )
            )
    return results


def smart_meter_ingest(folder):
    records = [
        {header.strip(): cell.strip() for header, cell in record.items()}
        for _, members in read_latest_files(
            _read_landed_files(folder), "smart_meters", as_members
        )
        for _, text in members
        for record in table(text)
    ]
    readings = [
        (
            record["meter"],
            record["tariff"] or None,
            instant(record["DateTime"]),
            number(record["kwh"]),
        )
        for record in records
    ]
    return [reading for reading in readings if reading[0] and reading[2]]


def grid_frequency_ingest(folder):
    results = []
    for file, members in read_latest_files(
        _read_landed_files(folder), "grid_frequency", as_members
    ):
        for line in (line for _, text in members for line in text.splitlines()):
            if len(members) == 1:
                time, _, value = line.partition(";")
                naive_ts = clock(time, "%d.%m.%Y %H:%M:%S")
                frequency_hz = parse_decimal_comma(value)
            else:
                cells = line.split(",")
                naive_ts = clock(" ".join(cells[:2]), "%Y-%m-%d %H:%M:%S")
                frequency_hz = number(cells[-1])
            if naive_ts:
                results.append(
                    (file["scope"], naive_ts.replace(tzinfo=UTC), frequency_hz)
                )
    return results


def load_profile_ingest(folder):
    profiles = {
        record["id"]: record
        for _, text in read_valid_files(_read_landed_files(folder), "load_profiles")
        for record in table(text)
    }
    return [
        (profile_id, utc("2015-12-31 23:00") + int(header[4:]) * QUARTER, number(cell))
        for profile_id, record in profiles.items()
        for header, cell in record.items()
        if profile_id and re.fullmatch(r"time\d+", header)
    ]


def capacity_factor_ingest(folder):
    stored = {}
    for file, text in read_latest_files(_read_landed_files(folder), "capacity_factors"):
        energy_source = file["file_name"].split("_")[0]
        for record in table(text):
            ts = instant(record.pop("time"))
            for header, cell in record.items():
                country, _, site = header.partition("_")
                technology = {
                    "solar": "solar",
                    "wind": {"ON": "wind_onshore", "OFF": "wind_offshore"}.get(site),
                }.get(energy_source)
                if ts and technology:
                    stored[file["file_name"], technology, country.lower(), ts] = [
                        number(cell)
                    ]
    return _flatten_keyed_rows(stored)


def weather_api_ingest(folder):
    stored = {}
    for file, response in read_valid_files(
        _read_landed_files(folder), "weather_api", json.loads
    ):
        times = response["hourly"].pop("time", [])
        for variable, values in response["hourly"].items():
            unit = response.get("hourly_units", {}).get(variable)
            for ts, value in zip(
                map(instant, times), values if isinstance(values, list) else []
            ):
                if ts:
                    stored[file["file_id"], variable, ts] = (
                        file["scope"],
                        number(value),
                        unit,
                        file["fetched_at"],
                    )
    results = []
    for group in group_by(
        _flatten_keyed_rows(stored), lambda row: (row[3], row[1])
    ).values():
        latest = max(group, key=lambda row: (row[2], row[6], row[0]))
        results += [(*row, row is latest) for row in group]
    return results


def climate_means_ingest(folder):
    stored = {}
    for file, text in read_valid_files(_read_landed_files(folder), "climate_means"):
        records = [
            {header.strip(): cell for header, cell in record.items()}
            for record in table(text.partition("\n")[2], ";")
        ]
        regions = {
            header
            for record in records
            for header, cell in record.items()
            if cell.strip()
        } - {"", "Jahr", "Monat"}
        for record in records:
            year = parse_integer(record.get("Jahr"))
            month = parse_integer(record.get("Monat"))
            for region in regions if year and is_in_range(month, 1, 12) else ():
                stored[file["scope"], region, date(year, month, 1)] = [
                    parse_number_lenient(record[region])
                ]
    return _flatten_keyed_rows(stored)


def annual_capacity_ingest(folder):
    return _flatten_keyed_rows(
        {
            (
                *(record[name] or None for name in ("freq", "fuel", "unit", "geo")),
                year,
            ): [number(record[str(year)])]
            for _, text in read_valid_files(
                _read_landed_files(folder), "annual_capacity"
            )
            for record in table(text)
            for year in range(2019, 2026)
            if number(record.get(str(year))) is not None
        }
    )


def charging_points_ingest(folder):
    return [
        (
            file["file_name"],
            record["Betreiber"] or None,
            parse_integer(record["Postleitzahl"]),
            number(record["Breitengrad"].replace(",", ".").strip(" .")),
            parse_decimal_comma(record["Längengrad"]),
            parse_decimal_comma(record["Nennleistung [kW]"]),
        )
        for file, text in read_latest_files(
            _read_landed_files(folder), "charging_points"
        )
        for record in table("\n".join(text.split("\n")[10:]), ";")
        if any(record.values())
    ]


def grid_tariff_ingest(folder):
    results = []
    for file, text in read_latest_files(
        _read_landed_files(folder), "grid_tariffs", partial(as_text, encoding="cp1252")
    ):
        for record in (
            {header.lower(): cell for header, cell in record.items()}
            for record in table(text, ";")
        ):
            dates = [day(record[name]) for name in ("gueltig_seit", "gueltig_bis")]
            validity = [
                d if is_in_range(d, date.min, date(2262, 4, 11)) else date(2100, 1, 1)
                for d in dates
            ]
            identifiers = record["netz_nr"] or None, record["betreiber"] or None
            results.append(
                (
                    file["file_name"],
                    *identifiers,
                    parse_decimal_comma(record["arbeitspreis"]),
                    *validity,
                )
            )
    return results


def parking_sessions_ingest(folder):
    ticket_classes = {
        "Kurzparker": "short_term",
        "Monatsticket": "middle_term",
        "Dauerparkerkarte": "long_term",
        "Verlorenes Ticket": "lost",
    }
    results = []
    for file, text in read_latest_files(_read_landed_files(folder), "parking_tickets"):
        separator = "," if len(rows(text, ",", "'")[0]) >= 3 else ";"
        for ticket_id, card_type, entry, exit_, *_ in (
            line + [""] * 3 for line in rows(text, separator, "'")[1:]
        ):
            if (
                ticket_id
                and card_type in ticket_classes
                and instant(entry)
                and instant(exit_)
            ):
                minutes = (instant(exit_) - instant(entry)) // timedelta(minutes=1)
                results.append(
                    (
                        file["file_name"].split("_")[0],
                        ticket_id,
                        ticket_classes[card_type],
                        instant(entry),
                        instant(exit_),
                        minutes,
                    )
                )
    return results


def building_typology_ingest(folder):
    results = []
    for file, text in read_latest_files(_read_landed_files(folder), "building_types"):
        records = table(text, ";")
        for idx in range(len(records)):
            fill_order = records[idx::-1] + records[idx:]
            cells = {
                name: next(
                    (record[name] for record in fill_order if record[name]), None
                )
                for name in records[0]
            }
            variant, age = cells["variant"] or "", cells["age_class"]
            heating = {"0": "Gas", "1": "Bio"}.get(variant[1:2], "Strom")
            renovation = {"1": "Unsaniert", "2": "Saniert"}.get(variant[2:3], "Modern")
            years = [int(year) for year in re.findall(r"\d{4}", age or "")] or [None]
            year_range = 1800 if years[0] == 1859 else years[0], (
                years[-1] if (age or "")[-4:].isdigit() else 2023
            )
            age_label = age and age.replace(" ... ", "-").replace("- ...", "").replace(
                "... -", ""
            )
            type_id = "_".join(
                drop_nulls(
                    [
                        cells["building_class"],
                        age_label,
                        renovation,
                        heating,
                        cells["method"],
                    ]
                )
            )
            attributes = (
                type_id,
                cells["building_class"],
                heating,
                renovation,
                *year_range,
                parse_decimal_comma(cells["heat_demand"]),
            )
            results.append((file["file_name"], idx + 1, *attributes))
    return results


def hydro_plants_ingest(folder):
    inventories = read_valid_files(
        _read_landed_files(folder), "hydro_plants", partial(as_text, encoding="latin-1")
    )
    plant_types = {
        "ROR": "Run-of-river",
        "STO": "Storage",
        "PS": "Pumped storage",
        "Canal": "Canal",
    }
    results = []
    for plant_id, record in {
        record["id"]: record
        for _, text in inventories
        for record in table(text)
        if record["id"]
    }.items():
        year = (
            parse_integer(record["year"])
            if is_in_range(parse_integer(record["year"]), 1800, 2024)
            else None
        )
        measures = [
            None if record[name].startswith("-") else number(record[name])
            for name in ("head_m", "volume_km3")
        ]
        plant_coords, dam_coords = (
            [number(record[f"{prefix}_{axis}"]) for axis in ("lat", "lon")]
            for prefix in ("plant", "dam")
        )
        coord_source = (
            "Plant"
            if None not in plant_coords
            else "Dam" if None not in dam_coords else "Missing"
        )
        reservoir = (
            record["reservoir_name"].strip() or record["dam_name"].strip() or None
        )
        attributes = (
            record["name"] or None,
            record["country"] or None,
            number(record["capacity_mw"]),
        )
        plant_type = plant_types.get(record["plant_type"].strip(), "Unknown")
        results.append(
            (
                plant_id,
                *attributes,
                plant_type,
                year,
                year and year // 10 * 10,
                reservoir,
                *measures,
                *map(first, plant_coords, dam_coords),
                coord_source,
            )
        )
    return results


def _sort_by_size(plants: list[tuple], column: int) -> list[tuple]:
    return sorted(
        (plant for plant in plants if plant[column] is not None),
        key=lambda plant: (-plant[column], plant[0]),
    )


def hydro_fleet_summary(folder):
    def get_head_bucket(plant):
        limits = {"<30": 30, "30-100": 100, "100-300": 300, ">=300": float("inf")}
        return (
            None
            if plant[8] is None
            else next(label for label, limit in limits.items() if plant[8] < limit)
        )

    dimensions = {
        "all": lambda p: "all",
        "country": lambda p: p[2],
        "plant_type": lambda p: p[4],
        "decade": lambda p: p[6],
        "head": get_head_bucket,
    }
    return [
        (
            dimension,
            str(first(label, "Unknown")),
            len(plants),
            total(plant[3] for plant in plants),
            *(
                len(set(drop_nulls(plant[column] for plant in plants)))
                for column in (2, 7)
            ),
            *(
                next((plant[0] for plant in _sort_by_size(plants, column)), None)
                for column in (3, 9)
            ),
        )
        for dimension, key_fn in dimensions.items()
        for label, plants in group_by(hydro_plants_ingest(folder), key_fn).items()
    ]


def largest_hydro_plants(folder):
    return [
        (metric, rank, *plant[:3], plant[7], plant[column])
        for metric, column in (("capacity_mw", 3), ("volume_km3", 9))
        for rank, plant in enumerate(
            _sort_by_size(hydro_plants_ingest(folder), column)[:20], 1
        )
    ]


def grid_topology_regions(folder):
    regions = [
        region
        for region in read_table(folder, "map_regions")
        if region["region_level"] == 2
    ]
    records = [
        record
        for _, text in read_valid_files(_read_landed_files(folder), "grid_topology")
        for record in table(text)
    ]
    elements = {record["element_id"] or None: record for record in records}
    results = []
    for element_id, record in elements.items():
        if match := re.fullmatch(r"(POINT|LINESTRING)\(([-\d., ]+)\)", record["wkt"]):
            vertices = [
                [float(coord) for coord in vertex.split()]
                for vertex in match[2].split(",")[:2]
            ]
            region_ids = [
                least(r["region_id"] for r in regions if contains(r["rings"], *vertex))
                for vertex in vertices
            ]
            results.append(
                (
                    element_id,
                    "node" if match[1] == "POINT" else "link",
                    parse_integer(record["voltage_kv"]),
                    *[*region_ids, None][:2],
                )
            )
    return results


def _latest_logged_runs(folder, feed: str) -> list[dict]:
    return list(
        {
            run["run_id"]: run
            for _, runs in read_valid_files(
                _read_landed_files(folder), feed, as_json_lines
            )
            for run in runs
        }.values()
    )


def job_run_statistics(folder):
    results = []
    for job, runs in group_by(
        _latest_logged_runs(folder, "job_runs"), lambda run: run["job"]
    ).items():
        recent = sorted(
            runs,
            key=lambda run: (instant(run["started_at"]), run["run_id"]),
            reverse=True,
        )[:100]
        finished = [
            run
            for run in recent
            if run["status"] != "running" and run["seconds"] is not None
        ]
        for action, group in group_by(finished, lambda run: run["action"]).items():
            success_count = sum(run["status"] == "succeeded" for run in group)
            results.append(
                (
                    job,
                    action,
                    len(group),
                    success_count,
                    len(group) - success_count,
                    100 * success_count / len(group),
                    group[0]["seconds"],
                )
            )
    return results


def forecast_run_retention(folder):
    results = []
    for runs in group_by(
        _latest_logged_runs(folder, "forecast_runs"),
        lambda r: (r["area"], r["target_date"], r["variant"]),
    ).values():
        latest_completed = max_or_none(
            (instant(r["created_at"]), r["run_id"])
            for r in runs
            if r["status"] == "completed"
        )
        for run in (
            run for run in runs if instant(run["created_at"]) >= utc("2024-05-08 12:00")
        ):
            status = (
                "superseded"
                if run["status"] == "completed" and run["run_id"] != latest_completed[1]
                else run["status"]
            )
            attributes = (
                run["area"],
                day(run["target_date"]),
                run["variant"],
                status,
                instant(run["created_at"]),
            )
            results.append(
                (
                    run["run_id"],
                    *attributes,
                    run["points"] if status == "completed" else None,
                )
            )
    return results
