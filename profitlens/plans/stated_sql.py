"""DuckDB statements that state what a job returns, used to check the jobs.

Each ``sql/<job>.sql`` file reads the input tables as views named after them
(``order_lines``, ``export_lines``, ...). ``{lines}`` stands for the shared
prefix that keeps one row per ``row_id`` with NaN read as missing; ``{split}``
adds the hash splits and the least-squares fit; ``{encode}`` adds the
category encodings; ``{=job}`` includes another job's whole statement.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.stem for p in _SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    """The full DuckDB statement of a job, shared parts filled in."""
    text = (_SQL_DIR / f"{name}.sql").read_text()
    for other in available():
        if "{=" + other + "}" in text:
            text = text.replace("{=" + other + "}", statement(other))
    for part in ("encode", "split", "lines", "whatif"):
        text = text.replace("{" + part + "}", (_SQL_DIR / f"_{part}.sql").read_text())
    return text
