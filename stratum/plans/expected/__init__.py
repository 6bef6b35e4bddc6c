"""Independent statements of what the catalogue queries return, as DuckDB SQL over the source tables.

Each file is named for what it computes and reads the tables as views under their own names. They serve as
checks of the Spark queries on small data; the Spark queries never run them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
