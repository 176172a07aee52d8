"""Reference SQL (DuckDB dialect) stating what each job returns.

Each `<name>.sql` file holds one SELECT.  Its first line may be
`-- uses: a, b`, naming other files it reads as common table expressions;
`load(name)` assembles the full statement with those definitions in
dependency order.  The SQL reads the source tables by name.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def _text(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text()


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]
    return []


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(_text(name)):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def load(name: str) -> str:
    """Full SQL of `name` with the CTEs it depends on."""
    order: list[str] = []
    _order(name, order)
    ctes = [f"{n} AS (\n{_strip(_text(n))}\n)" for n in order[:-1]]
    body = _strip(_text(name))
    return ("WITH " + ",\n".join(ctes) + "\n" + body) if ctes else body


def _strip(text: str) -> str:
    return "\n".join(l for l in text.splitlines() if not l.startswith("-- uses:")).strip().rstrip(";")


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for p in _DIR.glob("*.sql"))
