"""Reference SQL definitions of the job results.

Every job with an exact result has a ``.sql`` file next to its module, written for DuckDB over views
named after the source tables. The queries favour clarity over speed, and the tests validate job
output against them.
"""

import re
from collections.abc import Callable
from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load SQL by name, such as ``"reports/top_next_models"``, expanding ``${name}`` includes."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{([\w/]+)\}", lambda match: load_sql_definition(match[1]), sql)


def load_job_sql(job: Callable) -> str | None:
    """Load the SQL file named after ``job`` next to its module, or return None if it is missing."""
    name = f"{job.__module__.split('.')[1]}/{job.__name__}"
    return (
        load_sql_definition(name)
        if files(__package__).joinpath(f"{name}.sql").is_file()
        else None
    )
