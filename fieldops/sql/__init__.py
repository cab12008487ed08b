"""SQL statements of job results, one file for each job; ``{other_job}`` stands for that job's statement."""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).resolve().parent


def names() -> list[str]:
    """The jobs that have a statement."""
    return sorted(path.stem for path in FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """The whole statement of a job, with the statements it builds on."""
    text = (FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    jobs = "|".join(names())  # other braces belong to the SQL text
    return re.sub(rf"\{{({jobs})\}}", lambda m: f"(\n{statement(m[1])}\n)", text)
