"""Read and write ranked hotspots as text reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hotcells.sources.folders import Folder

FIELD_TYPES = {"lat": "double", "lon": "double", "day": "int", "z": "double"}


@dataclass(frozen=True)
class ReportLayout:
    """The line format for one hotspot. Numbers keep full precision, so they round-trip exactly."""

    fields: tuple[str, ...]
    separator: str
    opening: str = ""
    closing: str = ""

    def line(self) -> Column:
        values = F.concat_ws(self.separator, *self.fields)
        return F.concat(F.lit(self.opening), values, F.lit(self.closing))

    def parse(self, line_col: str) -> list[Column]:
        values = F.split(
            F.btrim(line_col, F.lit(self.opening + self.closing)), self.separator
        )
        return [
            values[index].cast(FIELD_TYPES[name]).alias(name)
            for index, name in enumerate(self.fields)
        ]


# The two report layouts: "40.75, -74.0, 14, 12.5" and "(-74.0,40.75,14,12.5)"
LINE_LAYOUT = ReportLayout(("lat", "lon", "day", "z"), ", ")
TUPLE_LAYOUT = ReportLayout(("lon", "lat", "day", "z"), ",", "(", ")")


def write_report(
    ranked_df: DataFrame, path: str, layout: ReportLayout = LINE_LAYOUT
) -> None:
    """Atomically write sorted rows to a new directory. Part file names preserve the sort order."""
    with Folder(ranked_df.sparkSession, path).publishing() as staging_dir:
        ranked_df.select(layout.line()).write.text(staging_dir.path)


def read_report(
    spark: SparkSession, path: str, layout: ReportLayout = LINE_LAYOUT
) -> DataFrame:
    """Parse a report into typed rows, including any Hive-style partition columns."""
    return spark.read.text(path).select("*", *layout.parse("value")).drop("value")
