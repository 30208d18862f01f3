"""Reference SQL implementations of the queries, stored in each package's `sql` folder.

They are written for DuckDB, favour clarity over speed and serve as an independent check.
"""

import re
from importlib.resources import files

_INCLUDE = re.compile(r"\$\{(\w+)\.(\w+)\}")


def statement(package: str, name: str) -> str:
    """Load `<package>/sql/<name>.sql`, recursively expanding each `${package.name}` include."""
    sql = (
        files("lakemart")
        .joinpath(package, "sql", f"{name}.sql")
        .read_text(encoding="utf-8")
    )
    return _INCLUDE.sub(lambda match: statement(*match.groups()), sql)
