"""Spark config overrides that make small test inputs exercise the code paths for large and skewed data."""

from pathlib import Path

from leadmill.settings import BROADCAST_KEYS, HOT_KEY_ROWS

LOW_LIMITS = {
    HOT_KEY_ROWS.setting: "3",
    BROADCAST_KEYS.setting: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def settings_for(table_folder: str) -> dict[str, str]:
    """Return `LOW_LIMITS` for edge-case datasets (folders named `awkward*`) and no overrides otherwise."""
    return LOW_LIMITS if Path(table_folder).name.startswith("awkward") else {}
