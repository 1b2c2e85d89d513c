"""URL parsing, filtering and reading of landed HTTP responses."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoofprint.functions.dates import ISO_DATE
from hoofprint.functions.numbers import IDENTIFIER
from hoofprint.functions.sql import Expr, columns, literal, struct
from hoofprint.functions.text import anchored, regexp_extract, matches
from hoofprint.operators.ranges import build_range_filter
from hoofprint.operators.rows import BROADCAST_ROWS, with_pushdown_barrier, latest
from hoofprint.scratch import checkpoint
from hoofprint.sources.origin import Origin

# URL template fields, each with its regex pattern and SQL type.
URL_PARTS = {
    "course_id": (IDENTIFIER, "string"),
    "race_id": (IDENTIFIER, "bigint"),
    "horse_id": (IDENTIFIER, "bigint"),
    "race_date": (ISO_DATE, "date"),
    "year": ("[0-9]{4}", "int"),
    "race_code": ("flat|jumps", "string"),
    "slug": (r"[^/\r\n]+", "string"),
    "course_name": (r"[^\r\n]*", "string"),
}


@dataclass(frozen=True)
class UrlTemplate:
    """A URL path relative to the host, with placeholders from `URL_PARTS` in braces."""

    template: str

    def _pieces(self, origin: Origin) -> list[tuple[str, str | None]]:
        return [
            (origin.host, None),
            *((text, field) for text, field, _, _ in Formatter().parse(self.template)),
        ]

    def build(self, origin: Origin, **values: Expr) -> Expr:
        """Build a URL expression from `values`. An omitted field defaults to the column of the same name."""
        segments = [
            (
                f"{literal(text)}, string({values.get(field, field)})"
                if field
                else literal(text)
            )
            for text, field in self._pieces(origin)
        ]
        return f"concat({', '.join(segments)})"

    def parse(self, df: DataFrame) -> DataFrame:
        """Add `url_fits` and one column per template field. The fields are null unless the entire `url` matches."""
        segments = self._pieces(Origin.of(df.sparkSession))
        fields = [field for _, field in segments if field]
        pattern = anchored(
            "".join(
                re.escape(text) + (f"({URL_PARTS[field][0]})" if field else "")
                for text, field in segments
            )
        )
        values = {
            field: f"try_cast({regexp_extract('url', pattern, group)} AS {URL_PARTS[field][1]})"
            for group, field in enumerate(fields, start=1)
        }
        is_match = (
            "_url.race_date IS NOT NULL"
            if "race_date" in fields
            else "_url IS NOT NULL"
        )
        return (
            with_pushdown_barrier(
                df, _url=f"if({matches('url', pattern)}, {struct(**values)}, NULL)"
            )
            .withColumns(
                columns(
                    url_fits=is_match,
                    **{
                        field: f"if({is_match}, _url.{field}, NULL)" for field in fields
                    },
                )
            )
            .drop("_url")
        )

    def fitting(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `url` matches this template, with one column per template field."""
        return self.parse(df).filter("url_fits").drop("url_fits")


RESULT_URL = UrlTemplate("/results/{course_id}/{slug}/{race_date}/{race_id}")
DAILY_INDEX_URL = UrlTemplate("/results/{race_date}")
YEAR_INDEX_URL = UrlTemplate(
    "/profile/course/filter/results/{course_id}/{year}/{race_code}/all-races"
)
MEETINGS_URL = UrlTemplate("/api/meetings/?date={race_date}")
CARD_PAGE_URL = UrlTemplate("/racecards/{course_id}/{slug}/{race_date}/{race_id}/")
CARD_RUNNERS_URL = UrlTemplate("/cardrunners/{race_id}.json")
CARD_STATS_URL = UrlTemplate("/api/stats/?raceId={race_id}&date={race_date}")
PROFILE_URL = UrlTemplate("/profile/horse/{horse_id}/{slug}/form")


def filter_successful(fetches_df: DataFrame, template: UrlTemplate) -> DataFrame:
    return template.fitting(fetches_df.filter("http_status = 200"))


def prune_by_fetch_ids(fetches_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Prune fetches by the materialized `fetch_id`s in `ids_df`, using tight range filters for Parquet data skipping.

    Response bodies are never shuffled: if there are too many ids to broadcast, other fetches in those ranges are kept.
    """
    range_filter, id_count = build_range_filter(ids_df, "fetch_id")
    in_range_df = fetches_df.filter(range_filter)
    return (
        in_range_df.join(F.broadcast(ids_df), "fetch_id", "left_semi")
        if id_count <= BROADCAST_ROWS
        else in_range_df
    )


def prune_by_keys(fetches_df: DataFrame, keys_df: DataFrame | None) -> DataFrame:
    """Prune fetches with parsed URLs to a superset of those whose key is in the single-column `keys_df`.

    Response bodies account for nearly all of a table's size, so the URLs are scanned first.
    """
    if keys_df is None:
        return fetches_df
    return prune_by_fetch_ids(
        fetches_df,
        checkpoint(
            fetches_df.join(keys_df, keys_df.columns, "left_semi").select("fetch_id")
        ),
    )


def read_latest_race_fetches(
    fetches_df: DataFrame,
    template: UrlTemplate,
    parse: Callable[[DataFrame], DataFrame],
    races_df: DataFrame | None = None,
) -> DataFrame:
    """Return the output of `parse` for each race's latest successful fetch, regardless of its body.

    `parse` must preserve every row with its `race_id` and `fetch_id`. It runs before deduplication to avoid shuffling
    response bodies. If `races_df` is given, other races may be pruned.
    """
    return latest(
        parse(prune_by_keys(filter_successful(fetches_df, template), races_df)),
        ["race_id"],
        ["fetch_id"],
    )
