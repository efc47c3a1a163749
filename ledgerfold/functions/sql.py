"""Helpers for quoting SQL identifiers and string literals."""


def identifier(name: str) -> str:
    """Quote a column or table name."""
    return "`" + name.replace("`", "``") + "`"


def string(text: str) -> str:
    """Quote text as a string literal, escaped to prevent Spark's `${variable}` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )
