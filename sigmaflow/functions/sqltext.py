"""Composition of SQL texts from shared common table expressions."""

from __future__ import annotations


def with_ctes(sql: str, **ctes: str) -> str:
    """Prefix ``sql`` with named common table expressions, merging a leading WITH."""
    head = ", ".join(f"{name} AS ({body})" for name, body in ctes.items())
    body = sql.lstrip()
    if body[:4].upper() == "WITH":
        return f"WITH {head}, {body[4:]}"
    return f"WITH {head} {body}"
