"""Reference SQL that defines the expected output of each report.

The files are in the ``sql`` folder next to each report's code. They target DuckDB and are not designed
to scale. The tests validate the Spark jobs against them. ``${name}`` expands to the contents of ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path


def load_sql_definitions() -> dict[str, str]:
    """Return all SQL definitions by name, with ``${name}`` references expanded recursively."""
    templates = {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }

    def expand_template(name: str) -> str:
        return re.sub(
            r"\$\{(\w+)\}", lambda match: expand_template(match[1]), templates[name]
        )

    return {name: expand_template(name) for name in templates}
