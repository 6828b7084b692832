"""Column expressions for portal URLs and downloaded file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadmill.functions.times import format_date

CSV_EXTENSION = ".csv"
WORKBOOK_EXTENSION = ".xlsx"


def extract_url_param(url: Column | str, name: str) -> Column:
    """Return the first non-empty, undecoded value after `name=`, or null. Also matches parameters ending in `name`."""
    return F.regexp_substr(url, F.lit(f"(?<={name}=)[^&]+"))


def build_download_url(key: Column | str, prefix: str) -> Column:
    """Build the portal's workbook URL for a download key, or return null if the key is null."""
    return F.concat(F.lit(prefix), key)


def file_stem(file_name: str) -> Column:
    """Strip the last extension from a column of file names."""
    name = f"coalesce({file_name}, '')"
    stem = (
        f"left({name}, length({name}) - length(substring_index({name}, '.', -1)) - 1)"
    )
    return F.expr(f"if(contains({name}, '.'), {stem}, {name})")


def with_extension(file_name: str, extension: str) -> Column:
    """Replace the last extension in a column of file names."""
    return F.concat(file_stem(file_name), F.lit(extension))


def dated_file_name(lead_type: Column, day: Column) -> Column:
    """Build the CSV file name for a lead type's daily download."""
    return F.concat(lead_type, F.lit("_leads_"), format_date(day), F.lit(CSV_EXTENSION))
