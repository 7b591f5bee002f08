"""Date expressions for survey periods."""


def month_start(day: str) -> str:
    """Return the first day of the month."""
    return f"trunc({day}, 'month')"


def week_start(day: str) -> str:
    """Return the start of the survey week: the Sunday on or before ``day``."""
    return f"date_sub({day}, dayofweek({day}) - 1)"
