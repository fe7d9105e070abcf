"""SQL statements of what several jobs return, for checking them with another engine.

Each statement runs over the tables registered as views under their own
names (``aug_feed``, ``po_feed``, ``product_list``, ``warehouse_list``). The
statements live as .sql files in ``plans/sql``, one per job.
"""

from __future__ import annotations

from importlib import resources


INCLUDE = "-- include: "


def _read(name: str) -> str:
    return resources.files("chainyard.plans").joinpath("sql", f"{name}.sql").read_text()


def load_sql(name: str) -> str:
    """The statement of ``name``; a line ``-- include: <part>`` is replaced by that shared part."""
    lines = []
    for line in _read(name).splitlines():
        if line.startswith(INCLUDE):
            lines.append(load_sql(line[len(INCLUDE):].strip()).rstrip())
        else:
            lines.append(line)
    return "\n".join(lines) + "\n"


def available() -> list[str]:
    """Names of the complete statements (shared parts start with an underscore)."""
    folder = resources.files("chainyard.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and not p.name.startswith("_"))
