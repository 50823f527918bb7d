"""Reference SQL for the job outputs, written for DuckDB and for clarity rather than speed.

Each statement is stored in the ``sql`` folder of its job's package and named after its result. It may reference
the input tables and any other statement by name. The tests validate the Spark jobs against these statements.
"""

from __future__ import annotations

import re
from pathlib import Path


class Statements:
    """A registry of the SQL statements in this package and under any ``extra_folders``."""

    def __init__(self, *extra_folders: Path):
        files = (
            file
            for folder in (Path(__file__).parent, *extra_folders)
            for file in folder.rglob("*.sql")
        )
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        return self._texts[name]

    def needed_by(self, name: str) -> list[str]:
        """Return the transitive dependencies of ``name`` in topological order, followed by ``name`` itself."""
        direct_deps = dict.fromkeys(
            ref
            for ref in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self[name])
            if ref in self
        )
        return list(
            dict.fromkeys(
                [
                    *(
                        upstream
                        for dep in direct_deps
                        for upstream in self.needed_by(dep)
                    ),
                    name,
                ]
            )
        )

    def standalone(self, name: str) -> str:
        """Build a single query over the input tables, with all dependencies included as CTEs."""
        ctes = ",\n".join(
            f"{dep} AS MATERIALIZED (\n{self[dep]})" for dep in self.needed_by(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
