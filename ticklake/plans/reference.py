"""Reference SQL (DuckDB dialect) stating what each job returns, for tests.

Each `sql/<job>.sql` reads the tables as views named after them (`price_ticks`,
`tick_messages`, `quote_responses`, `coins`, `analyst_questions`) and returns the job's
rows. Shared pieces live in `sql/_<name>.sql` and are spliced in as `{name}`.
"""

from __future__ import annotations

from importlib import resources


def _texts() -> dict[str, str]:
    folder = resources.files("ticklake.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


def reference_sql() -> dict[str, str]:
    """Job name -> DuckDB SQL over the tables.

    `{name}` splices the shared piece `_name.sql`, or the SQL of job `name`.
    """
    texts = {name: text.strip().rstrip(";") for name, text in _texts().items()}
    pieces = {(name[1:] if name.startswith("_") else name): text for name, text in texts.items()}

    def expand(sql: str, depth: int = 0) -> str:
        if depth > 10:
            raise ValueError("reference SQL pieces nest too deeply")
        out = sql
        for name, body in pieces.items():
            if "{" + name + "}" in out:
                out = out.replace("{" + name + "}", expand(body, depth + 1))
        return out

    return {name: expand(text) for name, text in texts.items() if not name.startswith("_")}
