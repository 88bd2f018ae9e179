"""Render rankings as text reports, one per window."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import format_timestamp


@dataclass(frozen=True)
class ReportLayout:
    """Report format strings: ``header`` takes the time; ``entry`` takes rank, key and count."""

    header: str
    entry: str
    footer: str
    first_place: int


# Report layouts keyed by ranked column. Downstream consumers depend on the exact format.
LAYOUTS = {
    "item_id": ReportLayout(
        header="=====================================\nTime: %s.0\n",
        entry="No%d: GoodsId=%s ViewCount=%d\n",
        footer="=====================================\n\n",
        first_place=0,
    ),
    "url": ReportLayout(
        header="=====================\nTime: %s.0\n",
        entry="No%d: URL: %s Views: %d\n",
        footer="=====================\n",
        first_place=1,
    ),
    "ip": ReportLayout(
        header="=====================\nTime: %s.0\n",
        entry="No%d: IP: %s Views: %d\n",
        footer="=====================\n",
        first_place=1,
    ),
}


def render_reports(ranking: DataFrame, key: str, time_zone: str = "UTC") -> DataFrame:
    """Render a top-N ranking as one ``report`` per ``window_end``, with times in ``time_zone``."""
    layout = LAYOUTS[key]
    display_rank = F.col("rank") - 1 + layout.first_place
    entry = F.format_string(
        layout.entry, display_rank, F.col(key).cast("string"), "view_count"
    )
    entries = F.sort_array(F.collect_list(F.struct("rank", entry.alias("text"))))[
        "text"
    ]
    header = F.format_string(layout.header, format_timestamp("window_end", time_zone))
    report = F.concat(header, F.array_join(entries, ""), F.lit(layout.footer))
    return ranking.groupBy("window_end").agg(report.alias("report"))


def prepare_text_output(reports: DataFrame) -> DataFrame:
    """Prepare reports for the text writer, sorted so that file name order is chronological."""
    # Strip the trailing newline because the text writer appends one to each row.
    report_text = F.left("report", F.length("report") - 1)
    return reports.orderBy("window_end").select(report_text.alias("value"))
