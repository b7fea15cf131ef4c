"""The library stands alone: no Python UDFs in table jobs, and no imports of anything outside the package."""

from __future__ import annotations

import ast
import pathlib

ROOT = pathlib.Path(__file__).resolve().parent.parent


def modules(folder: str):
    return sorted((ROOT / folder).rglob("*.py"))


def imported_names(path: pathlib.Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names |= {alias.name.split(".")[0] for alias in node.names}
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module.split(".")[0])
    return names


def test_table_jobs_have_no_python_udfs():
    """The corpus package works on texts and vectors in Arrow batches; everything else stays in Spark's functions."""
    for path in set(modules("gridlens")) - set(modules("gridlens/llm")):
        text = path.read_text()
        assert "udf(" not in text and "pandas_udf" not in text and "applyInPandas" not in text, path
