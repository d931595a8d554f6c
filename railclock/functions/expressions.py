"""Helpers for building SQL expressions."""


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``.

    A separate column would either be copied between intermediate rows or be inlined and recomputed at every use.
    """
    return f"transform(array({value}), {name} -> {body})[0]"
