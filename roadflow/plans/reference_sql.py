"""DuckDB statements that state what a job returns, for checking the jobs.

Each ``<name>.sql`` beside the jobs states one job's result over the input
tables registered as views under their own names.  A first comment line
``-- uses: a, b`` names other statements it reads as if they were tables;
:func:`reference_sql` inlines those as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _body(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def _uses(text: str) -> list[str]:
    for line in text.splitlines():
        line = line.strip()
        if line.startswith("-- uses:"):
            return [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
    return []


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str | None:
    """The self-contained statement for ``name``, or None when there is none."""
    text = _body(name)
    if text is None:
        return None
    order: list[str] = []

    def visit(n: str) -> None:
        body = _body(n)
        if body is None:
            raise KeyError(f"no statement for {n}")
        for dep in _uses(body):
            if dep not in order:
                visit(dep)
        if n not in order:
            order.append(n)

    for dep in _uses(text):
        visit(dep)
    if not order:
        return text
    ctes = ",\n".join(f"{n} AS (\n{_body(n)}\n)" for n in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{text}\n) AS result"
