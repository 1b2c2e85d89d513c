"""Site-specific configuration for source pages and files.

Values are stored in the Spark session config, such as `--conf spark.hoofprint.host=https://my.example`, so that
all jobs, queries and streams use the same settings.
"""

from dataclasses import dataclass, fields
from pathlib import Path

from pyspark.sql import SparkSession

from hoofprint.settings import option, read_settings

CONFIG_PREFIX = "spark.hoofprint."


@dataclass(frozen=True)
class Origin:
    """Source site settings. `price_file_prefix` precedes the region in daily price file names. Meetings listed
    under `relocated_venue` were run at `host_course`."""

    host: str = "https://turf.example"
    silk_images: str = "https://silks.example/svg/"
    price_file_prefix: str = ""
    relocated_venue: str = "Tarnwick At The Mere"
    host_course: str = "Quillmere"
    host_course_id: int = 255

    @classmethod
    def of(cls, spark: SparkSession) -> "Origin":
        return cls(
            *(
                field.type(
                    spark.conf.get(CONFIG_PREFIX + field.name, None) or field.default
                )
                for field in fields(cls)
            )
        )


def configure_origin(spark: SparkSession, path: str | Path | None) -> None:
    """Load a TOML file into the session config. Its keys must match the field names of `Origin`."""
    settings = read_settings(path, *(field.name for field in fields(Origin)))
    for field in fields(Origin):
        if field.name in settings:
            spark.conf.set(
                CONFIG_PREFIX + field.name,
                str(option(settings, field.name, field.default)),
            )
