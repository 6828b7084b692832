"""Reference DuckDB SQL for each job, used to validate its result against a second engine.

Each query is stored next to its job's module as `<job>.sql`. It reads the input tables as views of the same name and
may use the CTEs in `shared_terms.sql`. The queries favour obvious correctness over performance.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path
from string import Template

from leadmill.fields import NULL_MARKERS, US_STATES
from leadmill.functions.text import WHITE_SPACE

# Expansion of the `time_of(column)` macro in the shared CTEs: parses a cleaned string to a timestamp, or null.
PARSE_TIME_SQL = """if(
    regexp_full_match({0}, '((19|20)[0-9][0-9]-[0-9][0-9]-[0-9][0-9]|[0-9][0-9]/[0-9][0-9]/(19|20)[0-9][0-9])'
        || '( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?'),
    try_strptime({0}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d', '%m/%d/%Y %H:%M:%S', '%m/%d/%Y']),
    NULL)"""


def sql_definition(job: Callable) -> str:
    """Return a single DuckDB statement equivalent to running the job with its default parameters."""
    shared_ctes = (
        Path(__file__).with_name("shared_terms.sql").read_text(encoding="utf-8")
    )
    shared_ctes = re.sub(
        r"time_of\(([\w.]+)\)",
        lambda match: PARSE_TIME_SQL.format(match[1]),
        shared_ctes,
    )
    body = (
        Path(inspect.getfile(job))
        .with_name(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
    return Template(f"WITH\n{shared_ctes}SELECT * FROM (\n{body})").substitute(
        WHITE_SPACE=f"({' || '.join(f'chr({ord(char)})' for char in WHITE_SPACE)})",
        MISSING_MARKS=repr(NULL_MARKERS),
        US_STATES=repr(US_STATES),
    )
