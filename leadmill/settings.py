"""Default job parameters, and size thresholds that can be tuned per cluster through the Spark config."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

# Jobs never read the system clock, so reruns are deterministic. The CLI passes in the current time.
DEFAULT_RUN_TIME = datetime(2026, 1, 1, 9, 0, 0)
DEFAULT_LIST_ID = "101"
DEFAULT_DOWNLOAD_PREFIX = "https://panel.portal.example/download?key="

# When true, numbers in custom date formats are parsed as dates and the 1904 date system is honoured.
ALL_EXCEL_DATES_SETTING = "spark.leadmill.allExcelDates"


class MissingSettingError(ValueError):
    """Raised when a job is started without a required setting."""


def require_settings(**settings: object) -> None:
    """Raise `MissingSettingError` listing every given setting that is None or empty."""
    missing = [name for name, value in settings.items() if value is None or value == ""]
    if missing:
        raise MissingSettingError(f"missing required settings: {', '.join(missing)}")


class TuningLimit(NamedTuple):
    """A size threshold that controls how work is distributed across tasks. It never affects results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.setting, str(self.default)))


# Keys with more rows than this are treated as skewed and split across tasks in joins and ordered scans.
HOT_KEY_ROWS = TuningLimit("spark.leadmill.hotKeyRows", 20_000)
# Broadcast up to this many narrow rows, such as key hashes, to avoid shuffling a large table.
BROADCAST_KEYS = TuningLimit("spark.leadmill.broadcastKeys", 2_000_000)
