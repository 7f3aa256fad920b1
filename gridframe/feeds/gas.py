"""Readers for gas market feeds: pipeline flows, storage inventories, market reports and capacity bookings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import loose_number, number
from gridframe.functions.text import (
    sha256_fingerprint,
    first_non_empty,
    non_empty,
    to_sorted_json,
)
from gridframe.functions.times import parse_date, parse_instant
from gridframe.operators.merge import RequestWindows
from gridframe.operators.reshape import with_columns_evaluated_once
from gridframe.sources.containers import check_xml, parse_xml_records
from gridframe.sources.json_files import json_texts, read_json, unwrap_records
from gridframe.sources.landed import explode_lines, require_non_null

PHYSICAL_FLOW = "Physical Flow"
ALLOCATION = "Allocation"
FIRM_CAPACITY = "Firm Technical"

# Output column names mapped to source JSON keys, for flow labels and storage measures.
FLOW_LABEL_FIELDS = {
    "indicator": "indicator",
    "operator": "operatorKey",
    "point": "pointLabel",
    "direction": "directionKey",
    "unit": "unit",
}
STORAGE_MEASURES = {
    "gas_in_storage": "gasInStorage",
    "consumption": "consumption",
    "consumption_full": "consumptionFull",
    "injection": "injection",
    "withdrawal": "withdrawal",
    "working_gas_volume": "workingGasVolume",
    "injection_capacity": "injectionCapacity",
    "withdrawal_capacity": "withdrawalCapacity",
    "full_pct": "full",
}
STORAGE_DAY_KEYS = ("gasDayStart", "gas_day", "gasDay")

# The fields of a report record that are neither measures nor dimensions.
REPORT_RESERVED_FIELDS = ("Gasday", "ValidFrom", "Status", "Unit", "GasQuality")

_FLOW_LIST_KEY = "operationaldatas"


def _canonicalize_json(json_col: str) -> Column:
    return to_sorted_json(F.from_json(json_col, "map<string, variant>"))


def read_flows(files: DataFrame) -> DataFrame:
    """Read hourly flow, allocation and capacity records, rejecting those with a missing or unparseable period."""
    responses = read_json(files, "map<string, string>")
    fallback_key = F.get(F.array_remove(F.map_keys("document"), "meta"), 0)
    records_json = F.coalesce(
        F.col("document")[_FLOW_LIST_KEY], F.col("document")[fallback_key]
    )
    records = explode_lines(
        responses, F.from_json(records_json, "array<map<string, string>>"), "_record"
    )
    fields = F.col("_record")
    records = with_columns_evaluated_once(
        records.withColumns(
            {name: non_empty(fields[key]) for name, key in FLOW_LABEL_FIELDS.items()}
        ),
        period_from=parse_instant(fields["periodFrom"]),
        period_to=parse_instant(fields["periodTo"]),
        value=number(fields["value"]),
    )
    return require_non_null(records, "period_from", "period_to").drop(
        "document", "_record"
    )


def get_flow_request_windows(records: DataFrame) -> RequestWindows:
    """Return the half-open ranges that flow downloads overwrite. A download with no valid records overwrites nothing."""
    bounds = [F.col("window_start").alias("start"), F.col("window_end").alias("end")]
    return RequestWindows(records.select("file_id", "scope", *bounds).distinct())


def read_storage(files: DataFrame) -> DataFrame:
    """Read daily inventories of storage sites and LNG terminals, with each record's JSON payload and hash key."""
    records = explode_lines(
        read_json(files, "data array<string>"), F.col("document.data"), "_json"
    )
    records = with_columns_evaluated_once(
        records, _record=F.from_json("_json", "map<string, string>")
    )
    fields = F.col("_record")
    records = with_columns_evaluated_once(
        records,
        gas_day=parse_date(first_non_empty(*[fields[key] for key in STORAGE_DAY_KEYS])),
        code=first_non_empty(fields["code"], fields["url"], fields["name"], "scope"),
        name=non_empty(fields["name"]),
        status=non_empty(fields["status"]),
        payload_json=_canonicalize_json("_json"),
        **{name: loose_number(fields[key]) for name, key in STORAGE_MEASURES.items()},
    )
    records = records.withColumn(
        "record_key", sha256_fingerprint("scope", "code", "gas_day", "payload_json")
    )
    return require_non_null(records, "gas_day").drop("document", "_json", "_record")


def read_reports(files: DataFrame) -> DataFrame:
    """Parse XML report records into trimmed `fields`. The record tag is the part of `scope` before the first slash."""
    records = parse_xml_records(
        check_xml(files), tag=F.substring_index("scope", "/", 1)
    )
    fields = F.col("fields")
    trimmed_fields = F.transform_values(
        fields, lambda _, text: F.btrim(text, F.lit(" \t\r\n"))
    )
    return with_columns_evaluated_once(records, fields=trimmed_fields).withColumns(
        {
            "gas_day": F.coalesce(
                parse_date(fields["Gasday"]), parse_date(fields["ValidFrom"])
            ),
            "status": non_empty(fields["Status"]),
            "unit": non_empty(fields["Unit"]),
        }
    )


def read_bookings(files: DataFrame) -> DataFrame:
    """Read booking records as canonical JSON, so their hash keys do not depend on response formatting."""
    records = explode_lines(json_texts(files), unwrap_records(F.col("text")), "_json")
    records = with_columns_evaluated_once(
        records, payload_json=_canonicalize_json("_json")
    ).drop("_json")
    return require_non_null(records, "payload_json").withColumn(
        "record_key", sha256_fingerprint("scope", "line_no", "payload_json")
    )
