"""Readers for transmission operators' tab-separated bulk packages, where every row has an update timestamp."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridframe.functions.numbers import number, whole_number
from gridframe.functions.times import parse_date, parse_instant
from gridframe.operators.ranking import latest_per_key
from gridframe.sources.blocks import Blocks
from gridframe.sources.delimited import TABS, Field, read_delimited
from gridframe.sources.landed import filter_valid_lines, require_non_null

LOAD_KEY = ("ts", "resolution", "area", "area_type")

_TIME_FIELDS = {"ts": Field("DateTime(UTC)", parse_instant)}
_YEAR_FIELDS = {"year": Field("Year", whole_number)}
_AREA_FIELDS = {"area": Field("AreaDisplayName"), "area_type": Field("AreaTypeCode")}
_BORDER_FIELDS = {
    "out_area": Field("OutAreaDisplayName"),
    "in_area": Field("InAreaDisplayName"),
}
_UPDATE_FIELDS = {"updated_at": Field("UpdateTime(UTC)", parse_instant)}


@dataclass(frozen=True)
class PackageFeed:
    """A feed's business key, value columns and required columns. Rows missing a required value are rejected.

    Each file of a `monthly` feed covers the period in its name. Other feeds are snapshots, which apply to any period.
    """

    keys: Mapping[str, Field]
    values: Mapping[str, Field]
    required: Sequence[str]
    monthly: bool = False

    @property
    def columns(self) -> list[str]:
        """Names of the key, value and update timestamp columns."""
        return [*self.keys, *self.values, *_UPDATE_FIELDS]

    def lines(self, files: DataFrame | Blocks) -> DataFrame:
        """Parse rows from all given files, regardless of extension."""
        lines = read_delimited(
            files, {**self.keys, **self.values, **_UPDATE_FIELDS}, TABS
        )
        return require_non_null(lines, *self.required) if self.required else lines

    def read(self, files: DataFrame | Blocks) -> DataFrame:
        """Parse rows from the `.csv` packages only."""
        return self.lines(files.where(F.col("file_name").ilike("%.csv")))

    def winners(self, lines: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key, ordered by file, update timestamp and line number."""
        return latest_per_key(
            lines, list(self.keys), ["file_id", "updated_at", "line_no"]
        )

    def current(self, files: DataFrame, **renames: str) -> DataFrame:
        """Return the most recently updated valid row per key, breaking ties by latest file, then last line."""
        latest = latest_per_key(
            filter_valid_lines(self.lines(files)),
            list(self.keys),
            ["updated_at", "file_id", "line_no"],
        )
        return latest.select(*self.columns).withColumnsRenamed(renames)


LOAD = PackageFeed(
    {**_TIME_FIELDS, "resolution": Field("ResolutionCode"), **_AREA_FIELDS},
    {"load_mw": Field("TotalLoad[MW]", number)},
    required=(*LOAD_KEY, "updated_at"),
    monthly=True,
)
INSTALLED_CAPACITY = PackageFeed(
    {**_YEAR_FIELDS, **_AREA_FIELDS, "production_type": Field("ProductionType")},
    {"mw": Field("AggregatedInstalledCapacity[MW]", number)},
    required=["year"],
)
FORECAST_MARGIN = PackageFeed(
    {**_YEAR_FIELDS, **_AREA_FIELDS},
    {"mw": Field("ForecastMargin[MW]", number)},
    required=["year"],
)
GRID_PROJECTS = PackageFeed(
    {
        **_TIME_FIELDS,
        **_BORDER_FIELDS,
        "project_type": Field("ProjectType"),
        "asset_code": Field("AssetCode"),
        "estimated_completion_date": Field("EstimatedCompletionDate"),
    },
    {
        "asset_name": Field("AssetName"),
        "mw": Field("NewNTC[MW]", number),
        "status": Field("Status"),
    },
    required=["ts"],
)
CAPACITY_USE = PackageFeed(
    {
        **_TIME_FIELDS,
        "instance_code": Field("InstanceCode"),
        "resolution": Field("ResolutionCode"),
        "contract_type": Field("ContractType"),
        "category": Field("Category"),
        "sequence": Field("Sequence"),
        **_BORDER_FIELDS,
    },
    {
        "mw": Field("AllocatedCapacity[MW]", number),
        "requested_mw": Field("RequestedCapacity[MW]", number),
        "capacity_price": Field("CapacityPrice[Currency/MWh]", number),
    },
    required=["ts"],
    monthly=True,
)


def installed_capacity(files: DataFrame) -> DataFrame:
    """Return the current installed capacity per year, area, area type and technology."""
    return INSTALLED_CAPACITY.current(
        files, production_type="technology", mw="installed_mw"
    )


def read_forecast_margins(files: DataFrame) -> DataFrame:
    """Return the current year-ahead adequacy margin per year, area and area type."""
    return FORECAST_MARGIN.current(files, mw="margin_mw")


def grid_projects(files: DataFrame) -> DataFrame:
    """Return the current revision of each grid expansion or dismantling project, including those with a null `ts`."""
    keys = {
        **GRID_PROJECTS.keys,
        "estimated_completion_date": Field("EstimatedCompletionDate", parse_date),
    }
    return replace(GRID_PROJECTS, keys=keys, required=()).current(
        files,
        asset_code="asset",
        estimated_completion_date="completion_date",
        asset_name="name",
        mw="new_capacity_mw",
    )


def read_capacity_allocations(files: DataFrame) -> DataFrame:
    """Return the current result of each transfer capacity auction, per period and border direction."""
    return CAPACITY_USE.current(
        files,
        instance_code="instance",
        contract_type="contract",
        mw="allocated_mw",
        capacity_price="price",
    )
