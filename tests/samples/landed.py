"""Hand-written landed files for every feed. All names, values and data quality issues are synthetic."""

import io
import json
import zipfile
from datetime import timedelta

from tests.support import utc

FETCHED_AT = utc("2024-11-03 12:00")
ERROR_PAGE = f"<!-- {'proxy ' * 20_000}-->\n<!DOCTYPE html>\n<html><body><p>Busy</p></body></html>"


def archive(**members: str) -> bytes:
    """Build a ZIP archive. Each keyword is a member's file name, with `_` in place of the dot before the extension."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, text in members.items():
            zip_file.writestr(".".join(name.rsplit("_", 1)), text)
    return buffer.getvalue()


def make_landed_file(
    name: str,
    content,
    scope: str | None = None,
    start: str | None = None,
    end: str | None = None,
) -> dict:
    """Build a landed file record from bytes, text, or a dict or list to serialize as JSON."""
    if isinstance(content, (dict, list)):
        content = json.dumps(content)
    return {
        "file_name": name,
        "scope": scope,
        "window_start": start and utc(start),
        "window_end": end and utc(end),
        "fetched_at": FETCHED_AT,
        "content": content.encode() if isinstance(content, str) else content,
    }


def landed(first_id: int = 1, **feeds: list[dict]) -> list[dict]:
    """Flatten the files into one list, tagging each with its feed and a sequential file ID."""
    files = [
        {**file, "feed": feed}
        for feed, downloads in feeds.items()
        for file in downloads
    ]
    return [
        {**file, "file_id": file_id} for file_id, file in enumerate(files, first_id)
    ]


def lines(*rows: str, end: str = "\n") -> str:
    """Join rows into file content, terminating each with `end`."""
    return "".join(row + end for row in rows)


def _make_api_response(
    dataset: str, columns: list, values_by_time: dict[str, list]
) -> dict:
    index = [f"2024-10-27T{time}" for time in values_by_time]
    return {
        "dataset": dataset,
        "columns": columns,
        "index": index,
        "data": list(values_by_time.values()),
    }


TRADE_HEADER = "TradeId,Side,Product,DeliveryStart,DeliveryEnd,ExecutionTime,DeliveryArea,Price,Currency,Volume,OrderID"


def make_trade_line(
    trade_id: str,
    start: str,
    price: str,
    side: str = "BUY",
    area: str = "AA",
    order: str = "01",
) -> str:
    """Build a CSV trade line matching `TRADE_HEADER`."""
    return f"{trade_id},{side},Quarter,{start}:00Z,{start}:59Z,2024-10-01T00:00:00Z,{area},{price},EUR,1.5,{order}"


def flow(
    hour: int,
    value,
    indicator: str = "Physical Flow",
    day: str = "2024-11-02",
    **overrides,
) -> dict:
    """Build a gas flow record for the given UTC hour, with optional field overrides."""
    period = {
        "periodFrom": f"{day}T{hour + 1:02}:00:00+01:00",
        "periodTo": f"{day}T{hour + 2:02}:00:00+01:00",
    }
    network_point = {
        "operatorKey": "AA-GAS-1",
        "pointLabel": "Nord",
        "directionKey": "entry",
    }
    return {
        "indicator": indicator,
        **period,
        **network_point,
        "value": value,
        **overrides,
    }


def shard(*records: str) -> bytes:
    """Build a UTF-16 unit registry shard from one XML fragment per record."""
    body = "".join(f"<Record>{record}</Record>" for record in records)
    return f'<?xml version="1.0" encoding="UTF-16"?><Units>{body}</Units>'.encode(
        "utf-16"
    )


def _make_xml_report(*records: str) -> str:
    return f'<Report xmlns="urn:made-up" xmlns:g="urn:made-up"><Layout><Buy>1</Buy></Layout>{"".join(records)}</Report>'


def _make_forecast_points(
    first_slot: int, num_slots: int, base_price: float
) -> list[dict]:
    start_times = [
        FETCHED_AT + timedelta(minutes=15 * slot)
        for slot in range(first_slot, first_slot + num_slots)
    ]
    return [
        {
            "start": start.isoformat(),
            "price": base_price + start.hour / 1000,
            "price_origin": "model",
        }
        for start in start_times
    ]


def _to_json_lines(keys: str, *records: tuple) -> str:
    return lines(*(json.dumps(dict(zip(keys.split(), record))) for record in records))


_BALANCING_HEADER = "Datum;Zeitzone;von;bis;Datenkategorie;Datentyp;Einheit;Nord (Positiv);Süd (negativ) (MW);Summe (alle);Status"
_AUCTION_HEADER = (
    "Delivery day,Hour 1 Q1,Hour 3 Q2,Hour 3A Q1,Hour 3B Q1,Hour 24 Q4,Baseload"
)
_STATISTICS_HEADER = "DeliveryStart,DeliveryEnd,LowPrice,HighPrice,WeightedAveragePrice,Currency,VolumeBuy,VolumeSell"
_DELIVERY_PERIOD = "2024-11-02T12:00:00Z,2024-11-02T13:00:00Z"
_HYDRO_HEADER = (
    "id,country,name,capacity_mw,plant_type,year,dam_name,reservoir_name,head_m,volume_km3,"
    "plant_lat,plant_lon,dam_lat,dam_lon"
)
_JOB_RUN_FIELDS = "run_id job action status started_at seconds"
_FORECAST_RUN_FIELDS = "run_id area target_date variant status created_at points"

FEEDS = {
    "market_api": [
        make_landed_file(
            "a.json",
            _make_api_response(
                "main_price",
                ["price"],
                {
                    "02:00+02:00": [1.5],
                    "02:30+02:00": [None],
                    "02:00+01:00": [2],
                    "02:15+01:00": [-3],
                },
            ),
            "AA_BB",
        ),
        make_landed_file(
            "b.json",
            _make_api_response(
                "main_price", ["price"], {"00:00:00Z": [None], "01:00:00Z": [9]}
            ),
            "AA-BB",
        ),
        make_landed_file(
            "c.json", _make_api_response("early_price", ["price"], {}), "AA-BB"
        ),
        make_landed_file(
            "d.json", _make_api_response("load_forecast", ["[MW]"], {"00:00": [1e7]})
        ),
        make_landed_file(
            "e.json",
            _make_api_response(
                "wind_solar_forecast",
                [["Wind", None, "Sea"], "Sun"],
                {"00:00": [1, None], "00:15": [None, 2], "01:00": [3, 4]},
            ),
            "CC",
        ),
    ],
    "exchange_trades": [
        make_landed_file(
            "old.zip",
            archive(
                a_csv=lines(
                    "# undated",
                    TRADE_HEADER,
                    make_trade_line("009", "2024-10-01T10:00", "1"),
                )
            ),
        ),
        make_landed_file("none.zip", archive()),
        make_landed_file(
            "a.zip",
            archive(
                a_csv=lines(
                    "\ufeff# at 2024-11-03T14:00:00.250Z",
                    TRADE_HEADER,
                    make_trade_line("001", "2024-11-03T13:45", "4.5"),
                    '# an "open quote',
                    make_trade_line("002", "2024-11-03T13:50", "n/a", area=""),
                    make_trade_line("003", "soon", "1"),
                    make_trade_line("004", "2024-11-03T13:45", "1", order=""),
                ),
                notes_txt="not,a,table\n1,2,3\n",
                b_CSV=lines(
                    "# at 03/11/2024 12:01:00 AM",
                    TRADE_HEADER,
                    make_trade_line("001", "2024-11-03T13:45", "5"),
                    make_trade_line("001", "2024-11-03T13:45", "5", "SELL"),
                    end="\r\n",
                ),
            ),
        ),
        make_landed_file(
            "b.zip",
            archive(
                a_csv=lines(
                    "# at 03/07/2024 03:01:00 PM",
                    TRADE_HEADER,
                    make_trade_line("001", "2024-11-03T13:45", "5", "SELL"),
                    make_trade_line("002", "2024-11-03T13:50", "", area=""),
                )
            ),
        ),
    ],
    "exchange_statistics": [
        make_landed_file(
            "a.csv",
            lines(
                "# 2024-11-03T08:00:00Z",
                _STATISTICS_HEADER,
                f"{_DELIVERY_PERIOD},1,2,1.5,EUR,7,8",
                "n/a,n/a,1,2,3,EUR,4,5",
            ),
            "AA",
        ),
        make_landed_file(
            "b.csv",
            lines(
                "# undated",
                _STATISTICS_HEADER,
                f"{_DELIVERY_PERIOD},1,2,9,EUR,7,8",
                f"{_DELIVERY_PERIOD},1,2,-,EUR",
            ),
            "AA",
        ),
        make_landed_file(
            "c.csv",
            lines("# undated", _STATISTICS_HEADER, f"{_DELIVERY_PERIOD},1,2,3,EUR,7,8"),
        ),
    ],
    "exchange_indices": [
        make_landed_file(
            "a.csv",
            lines(
                "# 2024-11-03T08:00:00Z",
                "DeliveryStart,DeliveryEnd,IndexVolume,IndexPrice,IndexName,TimeResolution",
                f"{_DELIVERY_PERIOD},1,2,ID1,60min",
                f"{_DELIVERY_PERIOD},3,4,,60min",
                f"{_DELIVERY_PERIOD},5,6,ID1,",
            ),
            "AA",
        ),
    ],
    "exchange_auction": [
        make_landed_file(
            "IA1_PRICES_a.csv",
            lines(
                "# x",
                _AUCTION_HEADER,
                "27/10/2024,1,2,3,4,5,6",
                "31/03/2024,1,2,3,4,5,6",
                "01/07/2024,1,-,3,4,,6",
                "Total,1,2,3,4,5,6",
                "31/02/2024,1,2,3,4,5,6",
            ),
            "AA",
        ),
        make_landed_file(
            "IA1_prices_b.csv",
            lines("# x", _AUCTION_HEADER, "27/10/2024,7,,,,,", "27/10/2024,8,,-9"),
            "AA",
        ),
        make_landed_file(
            "IA2_volumes.csv", lines(_AUCTION_HEADER, "27/10/2024,1,2,3,4,5,6")
        ),
    ],
    "balancing": [
        make_landed_file(
            "a.csv",
            lines(
                _BALANCING_HEADER,
                "26.10.2024;CET;23:45;00:00;a;b;MW;1.234,5;-;1\xa0000,5;1",
                "27.10.2024;MEZ;01:45;02:00;a;b;;2;NaN;;",
                "27.10.2024;CET;02:15;03:00;a;b;MW;3;3;3;",
                "27.10.2024; utc;02:15;02:30;a;b;MW; 4.5;4;4;",
                "31.03.2024;CET;02:15;02:30;a;b;MW;5;5;5;",
                ";CET;01:00;01:15;a;b;MW;6;6;6;",
                end="\r\n",
            ),
            "x",
            "2024-10-26",
            "2024-10-28",
        ),
        make_landed_file(
            "b.csv",
            lines(_BALANCING_HEADER),
            "x",
            "2024-10-27 02:00",
            "2024-10-27 02:15",
        ),
        make_landed_file(
            "c.csv",
            lines(
                _BALANCING_HEADER,
                *["27.10.2024;;02:15;02:30;a;b;MW;7;;;"] * 2,
                "26.10.2024;CET;23:45;00:00;a;b;MW;8;;;",
            ),
            "x",
            None,
            "2024-10-28",
        ),
        make_landed_file(
            "d.csv",
            lines(_BALANCING_HEADER, "26.10.2024;UTC;10:00;10:15;a;b;MW;9;;;"),
            None,
            "2024-10-26",
            "2024-10-28",
        ),
        make_landed_file(
            "e.csv",
            lines(_BALANCING_HEADER, "26.10.2024;UTC;11:00;11:15;a;b;MW;10;;;"),
            None,
            "2024-10-26",
            "2024-10-28",
        ),
    ],
    "chart_series": [
        make_landed_file(
            "a.json",
            {
                "series": [
                    [900000, 1.5],
                    [900000, 2],
                    [1800000, None],
                    [2700000, 3],
                    [None, 4],
                    [3600000, None],
                ]
            },
            "s",
        ),
        make_landed_file("b.json", {"series": [[900000, 7], [1800000, 7]]}, "s"),
        make_landed_file(
            "c.json",
            {"series": [[1800000, 8], [2700000, 8], [3600000, None], [3600000, 8]]},
            "s",
        ),
        make_landed_file("d.json", {"series": []}, "t"),
        make_landed_file("e.json", {"series": [[0, 1]]}),
        make_landed_file("f.json", {"series": [[0, 2], [900000, 2]]}),
    ],
    "price_horizons": [
        make_landed_file("a.json", _make_forecast_points(-4, 220, 0.1), "AA"),
        make_landed_file("b.json", _make_forecast_points(4, 20, 0.2), "AA"),
        make_landed_file(
            "c.json",
            [
                {"start": "soon", "price": 1},
                {"start": "2024-11-03T12:15:00Z"},
                {"price": 2},
                {"start": "2024-11-03T14:00:00+01:00", "price": None},
                *_make_forecast_points(9, 12, 0.3),
            ],
            "AA",
        ),
        make_landed_file("d.json", _make_forecast_points(-8, 8, 0.4), "BB"),
    ],
    "futures_results": [
        make_landed_file("a.csv", lines("# Data type(ST);Date", "ST;outdated")),
        make_landed_file("b.csv", lines("# Data type(PR);Strike;Price", "PR;50;1,5")),
        make_landed_file(
            "a.csv",
            lines(
                "# title",
                "# Data type(PR);Product;Price",
                "# Data type(SP);Product;Line_No",
                "",
                "PR;F1;-1,5",
                "PR;F1;-1,5",
                "PR;F2;",
                "PR;short",
                "IL;no;header",
                "SP; F3 ;7",
                "AL;9",
                end="\r\n",
            ),
        ),
    ],
    "gas_flows": [
        make_landed_file(
            "a.json",
            {
                "meta": {},
                "operationaldatas": [
                    flow(0, 1),
                    flow(1, "2.5"),
                    flow(2, ""),
                    flow(3, None, pointLabel=""),
                    flow(3, 4, periodTo=""),
                ],
            },
            "f",
            "2024-11-02",
            "2024-11-03",
        ),
        make_landed_file(
            "b.json",
            {
                "meta": {"n": 1},
                "renamed": [flow(1, 5), flow(1, 5)],
                "other": [flow(1, 6)],
            },
            "f",
            "2024-11-02 01:00",
            "2024-11-02 02:00",
        ),
        make_landed_file(
            "c.json",
            {"operationaldatas": [flow(0, 7, periodFrom="soon")]},
            "f",
            "2024-11-01",
            "2024-11-04",
        ),
        make_landed_file(
            "d.json",
            {"first": [flow(0, 0)], "operationaldatas": [flow(0, 8)]},
            "f",
            "2024-11-02",
        ),
        make_landed_file(
            "e.json",
            {
                "list": [
                    flow(0, 9, "Allocation"),
                    flow(0, 10, "Firm Technical"),
                    flow(0, 11, ""),
                ]
            },
            None,
            "2024-11-02",
            "2024-11-03",
        ),
    ],
    "gas_storage": [
        make_landed_file(
            "a.json",
            {
                "data": [
                    {
                        "code": "S",
                        "gasDayStart": f"2024-10-2{day}",
                        "full": "1,5",
                        "injection": "-",
                    }
                    for day in (4, 5, 6, 7)
                ]
            },
            "q",
            "2024-10-24",
            "2024-10-27",
        ),
        make_landed_file(
            "b.json",
            {"data": [{"gasDayStart": "2024-13-40", "gas_day": "2024-10-25"}]},
            "q",
            "2024-10-24",
            "2024-10-27",
        ),
        make_landed_file(
            "c.json",
            {
                "data": [
                    {
                        "code": "",
                        "url": None,
                        "name": "N",
                        "gasDayStart": "",
                        "gasDay": "2024-10-25",
                        "full": fill_level,
                    }
                    for fill_level in ("1", 2.5)
                ]
                + [{"gas_day": "2024-10-26"}]
            },
            "q",
            "2024-10-25 23:00",
            "2024-10-26 00:00",
        ),
        make_landed_file(
            "d.json",
            {"data": [{"code": "S", "gasDay": "2024-10-24", "consumption": "1.000,5"}]},
            "q",
        ),
    ],
    "gas_reports": [
        make_landed_file(
            "a.xml",
            _make_xml_report(
                "<Price><Gasday>2024-10-24</Gasday><Buy>1,5</Buy></Price>",
                "<Price><Gasday>2024-10-25</Gasday><Buy>2</Buy></Price>",
                "<Price><Buy>3</Buy></Price>",
            ),
            "Price/1",
            "2024-10-24",
            "2024-10-25",
        ),
        make_landed_file(
            "b.xml", _make_xml_report(), "Price/1", "2024-10-25 18:00", "2024-10-26"
        ),
        make_landed_file(
            "c.xml",
            _make_xml_report(
                "<Price/>",
                "<g:Price><g:Gasday>open</g:Gasday><ValidFrom>2024-10-26</ValidFrom>",
                "<Zone> Nord &amp; Süd </Zone><GasQuality>H</GasQuality><Sell>-</Sell>",
                "<Buy>\n1\xa0000,5\n</Buy><Cost/><Unit>MWh</Unit><Status> final </Status></g:Price>",
                "<Price><Zone>only words</Zone></Price>",
                "<Price><Buy>4</Buy></Price>",
            ),
            "Price/1",
        ),
    ],
    "agency_statistics": [
        make_landed_file(
            "a.json",
            {"response": {"data": [{"period": "2024-01", "value": 1}]}},
            "emptied",
        ),
        make_landed_file("b.json", {"response": {"data": []}}, "emptied"),
        make_landed_file(
            "c.json",
            {"response": {"data": [{"period": "2024-02-30", "value": 12345678.5}]}},
        ),
        make_landed_file(
            "d.json",
            {
                "response": {
                    "data": [
                        {
                            "period": "2024-11",
                            "z": "last",
                            "a": "first",
                            "value": "1 234",
                            "unit": "",
                            "units": "MWh",
                        },
                        {
                            "period": "2024-11-04",
                            "value": "withheld",
                            "share": 0.5,
                            "fuel": None,
                            "note": "",
                        },
                        {"period": "2024-11-04T11", "name": "no numbers"},
                        {"period": "2024-11-04T11", "value": -1},
                    ]
                }
            },
            "r",
        ),
    ],
    "reserve_tenders": [
        make_landed_file("a.csv", lines("DATE_FROM;PRODUCT;Price", "2024-01-01;OLD;1")),
        make_landed_file("b.csv", lines("Price;Month", "1,5;3")),
        make_landed_file(
            "a.csv",
            lines(
                "Date to;Date from; Produkt;Product;YEAR; Überhang [MW] ",
                "open;2024-10-14;UP ;other;2024;2.399,7",
                ";;;;;",
                *["2024-10-15;2024-10-14;;other;2024; 697.5"] * 2,
                ";;x;;;N.A.",
                ";;x;;;1",
            ),
        ),
    ],
    "capacity_bookings": [
        make_landed_file(
            "a.json",
            [{"b": 1, "B": True, "ä": 'say "ö"\n|', "a": None, "big": 2**70}] * 2,
            "r",
        ),
        make_landed_file(
            "b.json",
            json.dumps(
                {"value": [{"x": 3}], "data": [], "items": [{"x": 1}, {"x": "1"}]},
                indent=2,
            ),
            "r",
        ),
        make_landed_file("c.json", {"data": "text", "value": 5}),
        make_landed_file("d.json", [], "r"),
        make_landed_file("e.json", '{"data": [{"x": 1}]} trailing', "r"),
        make_landed_file("f.json", {"value": [{}]}, "r"),
    ],
    "unit_registry": [
        make_landed_file("Solar_1.xml", shard("<Id>outdated</Id><Gone>1</Gone>")),
        make_landed_file(
            "Solar_2.xml",
            shard("<Id>1</Id><Tilt>030</Tilt>", "<UnitNumber>S1</UnitNumber>", ""),
        ),
        make_landed_file("Plain-Names_1.xml", shard("<Name>no key</Name>")),
        make_landed_file(
            "Operators_1.xml", shard("<Id>7</Id>", "<Id>7</Id>", "<Id/>", "<Id/>")
        ),
        make_landed_file(
            "Solar_1.xml",
            shard(
                "<UnitNumber>S1</UnitNumber><Name> Müller &amp; Co</Name>",
                "<UnitNumber>S2</UnitNumber><Name/>",
            ),
        ),
    ],
    "map_features": [
        make_landed_file(
            "a.json",
            {
                "elements": [
                    {
                        "type": element_type,
                        "id": 2**62 + id_offset,
                        "lat": 50,
                        "lon": 10,
                        "tags": {"power": "plant"},
                    }
                    for element_type in ("node", "way")
                    for id_offset in (1, 2)
                ]
            },
        ),
        make_landed_file(
            "b.json",
            {
                "elements": [
                    {
                        "type": "node",
                        "id": 2**62 + 1,
                        "lat": 50,
                        "lon": 10,
                        "tags": {"power": "Plant"},
                    },
                    {
                        "type": "way",
                        "id": 2**62 + 1,
                        "center": {"lat": 47.2, "lon": 15.5},
                        "tags": {
                            "voltage": "1;2",
                            "power": "substation",
                            "name": 'Süd "A"',
                            "Z": "",
                        },
                    },
                    {
                        "type": "way",
                        "id": 3,
                        "lat": 47.19,
                        "lon": 10,
                        "tags": {"power": "plant"},
                    },
                    {"type": "way", "id": 4, "tags": {"power": "plant"}},
                    {"type": "way", "id": 5, "lat": 50, "lon": 10},
                ]
            },
        ),
    ],
    "smart_meters": [
        make_landed_file(
            "a.zip",
            archive(
                a_csv=lines(
                    "meter,tariff,DateTime,kwh", "OLD,Std,2024-10-15 00:00:00,1"
                )
            ),
        ),
        make_landed_file(
            "a.zip",
            archive(
                a_csv=lines(
                    "meter, tariff,DateTime,kwh ",
                    *[" M1 ,Std,2024-10-15 00:00:00.1234567, 0.5 "] * 2,
                    " ,Std,2024-10-15 00:30:00,1",
                    "M1,Std,,1",
                ),
                b_txt=lines(
                    "kwh,DateTime,tariff,meter", "Null,2024-11-15 00:30:00, ,M2"
                ),
            ),
        ),
    ],
    "grid_frequency": [
        make_landed_file(
            "a.zip",
            archive(
                all_csv=lines(
                    "27.10.2024 02:30:00;49,98",
                    "27.10.2024 02:30:00;",
                    "?;50,0",
                    "",
                    "31.11.2024 00:00:00;50",
                    end="\r\n",
                )
            ),
            "north",
        ),
        make_landed_file(
            "b.zip",
            archive(
                a_csv=lines("2024-11-03,12:00:00,49.997", "2024-11-03,25:00:00,50"),
                b_csv="2024-11-03,12:00:00,Hz,50.01\n2024-11-03,12:00:01,Hz,error",
            ),
        ),
    ],
    "load_profiles": [
        make_landed_file(
            "a.csv", lines("id,time0,time1,time2,", "007,1,2,3,", "7,4,,x,", ",5,6,7,")
        ),
        make_landed_file(
            "b.csv", lines("time35135,note,id,time0,", "1,a,007,2,", "3,b,007")
        ),
    ],
    "capacity_factors": [
        make_landed_file("other_a.csv", lines("time,AA_ON", "2024-10-17 00:00:00,1")),
        make_landed_file(
            "solar_a.csv", lines("time,AA,BB_x", "2024-10-17 00:00:00,0.1,n/a")
        ),
        make_landed_file(
            "wind_a.csv",
            lines(
                "time,AA_ON,AA_OFF,AA",
                "2024-10-17 00:00:00,0.1,0.2,0.3",
                ",1,1,1",
                "2024-10-17 00:00:00,0.4,,0.6",
            ),
        ),
    ],
    "weather_api": [
        make_landed_file(
            "a.json",
            {
                "hourly_units": {"time": "iso8601", "heat": "°C"},
                "hourly": {
                    "time": [
                        "2024-11-03T12:00",
                        "",
                        "2024-11-03T13:00",
                        "2024-11-03T12:00",
                    ],
                    "heat": [1.5, 2, None, 4, 5],
                    "wind": [6],
                    "note": "not a list",
                },
            },
            "point",
        ),
        make_landed_file(
            "b.json",
            {"hourly": {"time": ["2024-11-03T13:00"], "heat": [7], "wind": []}},
            "point",
        ),
        make_landed_file("c.json", {"hourly": {"heat": [8]}}, "point"),
        make_landed_file(
            "d.json", {"hourly": {"time": [None, "2024-11-03T11:00"], "heat": [9, 10]}}
        ),
    ],
    "climate_means": [
        make_landed_file(
            "a.txt",
            lines(
                "Title",
                "Jahr;Monat; Nord; Süd;West;",
                "2023;01;   4.9;  -0,2; 1;",
                "2023;02; 1; 2; 3;",
                "2023;13; 1; 2; 3;",
            ),
            "air",
        ),
        make_landed_file(
            "b.txt", lines("Title", "Year;Month;Nord", "2023;01;9"), "air"
        ),
        make_landed_file(
            "c.txt",
            lines(
                "Title", "Jahr;Monat;Nord;Süd;West;", "2023;01;-;  ;;", "Mittel;01;;;5;"
            ),
            "air",
        ),
    ],
    "annual_capacity": [
        make_landed_file(
            "a.csv",
            lines(
                "freq,fuel,unit,geo,2018,2019,2020",
                "A,HYD,MW,AA,1,2,3",
                "A,,MW,AA,1,2,3",
            ),
        ),
        make_landed_file(
            "b.csv",
            lines(
                "geo,freq,fuel,unit,2019,2020,2025,2026",
                "AA,A,HYD,MW,:,4,5,6",
                "AA,A,,MW,7,,,",
                "AA,A,,MW,8,9 p,,",
            ),
        ),
    ],
    "charging_points": [
        make_landed_file(
            "a.csv",
            lines(
                "\ufeffRegister",
                *["", 'Note "open;;'] * 4,
                "",
                "Betreiber;Postleitzahl;Breitengrad;Längengrad;Nennleistung [kW]",
                *['"Strom ""A""; Teil\r\nzwei";03890;43,7628. ; 7,7;3,7'] * 2,
                ";;;;",
                'O"Brien;k.A.;.50,1;;',
                ";;;;11",
                end="\r\n",
            ),
        ),
    ],
    "grid_tariffs": [
        make_landed_file(
            "a.csv",
            lines(
                "NETZ_NR;BETREIBER;Arbeitspreis;gueltig_seit;Gueltig_Bis",
                "007;„Süd“ – €;12,14;2022-01-01 00:00:00;2262-04-11 00:00:00",
                ";;x;offen;2262-04-12 00:00:00",
                "8;B;1;;",
            ).encode("cp1252"),
        ),
    ],
    "parking_tickets": [
        make_landed_file(
            "north_a.csv",
            lines(
                "'Ticket';'Karte, Art';'Ein';'Aus'",
                "'01';'Kurzparker';'2024-10-27T02:50:20+02:00';'2024-10-27T02:10:00+01:00'",
                "'02';'Gast, Tarif 2';'2024-10-27T02:50:20Z';'2024-10-27T03:00:00Z'",
            ),
        ),
        make_landed_file(
            "south_a.csv",
            lines(
                "a,b,c,d",
                *[
                    "'0''3','Verlorenes Ticket','2024-10-27T10:00:30Z','2024-10-27T10:00:00Z'"
                ]
                * 2,
                "04,Monatsticket,2024-10-27T10:00:00Z,''",
                "'',Dauerparkerkarte,2024-10-27T10:00:00Z,2024-10-27T11:00:00Z",
                "05",
            ),
        ),
    ],
    "building_types": [
        make_landed_file(
            "a.csv",
            lines("building_class;age_class;variant;method;heat_demand", "RH;;;;"),
        ),
        make_landed_file(
            "b.csv",
            lines(
                "building_class;age_class;variant;method;heat_demand",
                "EFH;... - 1859;001;;106,6",
                ";;012;A;",
                ";;;;",
                ";1958 ... 1968;023;B;5",
                "MFH;2016 - ...;0;;",
            ),
        ),
    ],
    "hydro_plants": [
        make_landed_file(
            "a.csv",
            lines(
                _HYDRO_HEADER,
                "H1,Aland,Old,1,ROR,1900,,,1,1,1,1,1,1",
                ",Aland,No id,1,ROR,1900,,,1,1,1,1,1,1",
                "H4,Aland,Tie,50,Canal,2024,,Lake,300,2,,,,",
            ).encode("latin-1"),
        ),
        make_landed_file(
            "b.csv",
            lines(
                _HYDRO_HEADER,
                'H1,Aland,"Mühle, alt",50, STO,1800,Dam , ,30,-1,45.5,,46,7',
                "H2,,,,ror,2025,,Lake ,-9,2,45,8,,",
                "H3,Bland,C,7.5,PS,1799, ,,0,0,,,,9",
            ).encode("latin-1"),
        ),
    ],
    "grid_topology": [
        make_landed_file(
            "a.csv",
            lines(
                "element_id,voltage_kv,wkt",
                "withdrawn,380,POINT(0.5 0.5)",
                "moved,380,",
            ),
        ),
        make_landed_file(
            "b.csv",
            lines(
                "element_id,voltage_kv,wkt",
                "withdrawn,380,POINT(unknown)",
                "moved,,POINT(3.5 0.5)",
                "lake,220,POINT(1.5 1.5)",
                "border,220,POINT(0 1)",
                "slope,220,POINT(4.9 2.1)",
                "sea,220,POINT(-1 -1)",
                'link,380,"LINESTRING(9.5 9.25,5 0.5,0.5 0.5)"',
            ),
        ),
    ],
    "job_runs": [
        make_landed_file(
            "a.jsonl",
            _to_json_lines(
                _JOB_RUN_FIELDS,
                *[
                    (
                        f"R{n:03}",
                        "busy",
                        "refresh",
                        "succeeded" if n % 3 else "failed",
                        "2024-10-30T07:00:00Z",
                        n,
                    )
                    for n in range(105)
                ],
                ("Q1", "calm", "refresh", "running", "2024-10-30T07:00:00Z", None),
            ),
        ),
        make_landed_file(
            "b.jsonl",
            _to_json_lines(
                _JOB_RUN_FIELDS,
                ("Q1", "calm", "refresh", "Succeeded", "2024-10-30T07:00:00Z", 2.5),
                ("Q2", "calm", None, "succeeded", "2024-10-30T08:00:00Z", 1),
                ("R200", "busy", "refresh", "running", "2024-10-31T07:00:00Z", 5),
            ),
        ),
    ],
    "forecast_runs": [
        make_landed_file(
            "a.jsonl",
            _to_json_lines(
                _FORECAST_RUN_FIELDS,
                *[
                    (
                        run_id,
                        "AA",
                        "2024-10-15",
                        "day_ahead",
                        status,
                        "2024-10-14T10:00:00Z",
                        [1, None, 2.5],
                    )
                    for run_id, status in (
                        ("F1", "completed"),
                        ("F2", "writing"),
                        ("F3", "failed"),
                    )
                ],
            ),
        ),
        make_landed_file(
            "b.jsonl",
            _to_json_lines(
                _FORECAST_RUN_FIELDS,
                (
                    "F2",
                    "AA",
                    "2024-10-15",
                    "day_ahead",
                    "completed",
                    "2024-10-14T10:00:00Z",
                    [3],
                ),
                (
                    "F4",
                    None,
                    "2024-05-09",
                    "backtest",
                    "completed",
                    "2024-05-08T12:00:00Z",
                    [],
                ),
                (
                    "F5",
                    "AA",
                    "2024-05-09",
                    "backtest",
                    "completed",
                    "2024-05-08T11:59:59Z",
                    [4],
                ),
            ),
        ),
    ],
}


def _to_tsv(*rows: str) -> str:
    return lines(*rows).replace("|", "\t")


_YEARLY_HEADER = "Year|AreaDisplayName|AreaTypeCode|UpdateTime(UTC)"
_CAPACITY_USE_HEADER = "DateTime(UTC)|InstanceCode|Sequence|OutAreaDisplayName|AllocatedCapacity[MW]|CapacityPrice[Currency/MWh]"
FEEDS |= {
    "installed_capacity": [
        make_landed_file(
            name,
            _to_tsv(
                f"{_YEARLY_HEADER}|ProductionType|AggregatedInstalledCapacity[MW]",
                *rows,
            ),
        )
        for name, rows in {
            "2015_a.csv": [
                "2024|AA|BZN|2024-03-01|Solar|1",
                "2023||BZN||Solar|NaN",
                "|AA|BZN||Solar|2",
            ],
            "2024_a.txt": ["2022|AA|BZN|2024-03-01|Solar|3"],
            "2024_a.CSV": ["2024.0|AA|BZN|2024-02-01|Solar|4", "2024|AA|BZN||Solar|5"],
        }.items()
    ],
    "forecast_margin": [
        make_landed_file(
            "a.csv",
            _to_tsv(
                f"{_YEARLY_HEADER}|ForecastMargin[MW]", "2025|AA|||-1", "2025|AA|||-2"
            ),
        )
    ],
    "grid_projects": [
        make_landed_file(
            "a.csv",
            _to_tsv(
                "DateTime(UTC)|AssetCode|EstimatedCompletionDate|NewNTC[MW]|Status",
                "2024-01-01|X|2030-01-01|5|Active",
                "2024-01-01|X|2030-01-01 00:00:00|n/e|",
                "soon|X|2030-01-01|7|Active",
            ),
        )
    ],
    "capacity_use": [
        make_landed_file(
            "2024_08_a.csv",
            _to_tsv(_CAPACITY_USE_HEADER, "2024-08-31 22:00|I|01|AA|1|2"),
        ),
        make_landed_file(
            "2024_09_a.csv",
            _to_tsv(
                _CAPACITY_USE_HEADER,
                "2024-09-01 00:00|I|01|AA|3|",
                "2024-09-01 00:00|I|1|AA|4|0.5",
            ),
        ),
    ],
}


def _make_polygon_ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"lon": lon, "lat": lat} for lon, lat in (*vertices, vertices[0])]


REGIONS = [
    (
        "A1",
        2,
        "With lake and island",
        "AA",
        None,
        [
            _make_polygon_ring((0, 0), (4, 0), (4, 4), (0, 4)),
            _make_polygon_ring((1, 1), (2, 1), (2, 2), (1, 2)),
            _make_polygon_ring((9, 9), (10, 9), (10, 10)),
        ],
    ),
    (
        "A0",
        2,
        "Overlapping slope",
        "AA",
        None,
        [_make_polygon_ring((3, 0), (7, 0), (3, 4))],
    ),
    (
        "AA",
        0,
        "Aland",
        "AA",
        ["Hub"],
        [_make_polygon_ring((-2, -2), (12, -2), (12, 12), (-2, 12))],
    ),
]


def make_corrupt_copies(file: dict) -> list[dict]:
    """Simulate failed re-downloads of a file: null, empty, an HTML error page and, for JSON(L), XML or ZIP, truncated."""
    corrupt_payloads = [None, b"", ERROR_PAGE.encode()]
    if file["file_name"].endswith((".json", ".jsonl", ".xml", ".zip")):
        corrupt_payloads.append(file["content"][:-4])
    return [{**file, "content": content} for content in corrupt_payloads]


def make_all_landed_files() -> list[dict]:
    """Return the landed files for all feeds, appending corrupt copies of each feed's last file."""
    return landed(
        **{
            feed: [*files, *make_corrupt_copies(files[-1])]
            for feed, files in FEEDS.items()
        }
    )
