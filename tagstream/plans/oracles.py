"""DuckDB SQL stating what reports return, kept as ``.sql`` files beside the jobs.

A file may begin with ``-- with: a b`` to use the shared common table expressions kept
in ``_a.sql`` and ``_b.sql``; the file's own text then follows them, either as the final
SELECT or, when it starts with a comma, as further expressions before it.
"""

from importlib import resources

_HEADER = "-- with:"


def _folder():
    return resources.files("tagstream.plans") / "sql"


def _fragment(name: str) -> str:
    text = (_folder() / f"_{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def compose(text: str) -> str:
    """Full SQL of a query file, with its shared expressions put in front."""
    lines = text.strip().splitlines()
    if not lines or not lines[0].startswith(_HEADER):
        return text.strip()
    names = lines[0][len(_HEADER):].split()
    body = "\n".join(lines[1:]).strip()
    ctes = ",\n".join(_fragment(n) for n in names)
    if body.startswith(","):
        return f"WITH {ctes}\n{body}"
    return f"WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    """Report name to DuckDB SQL over the landed tables registered as views."""
    out = {}
    for path in _folder().iterdir():
        if path.name.endswith(".sql") and not path.name.startswith("_"):
            out[path.name[: -len(".sql")]] = compose(path.read_text())
    return out
