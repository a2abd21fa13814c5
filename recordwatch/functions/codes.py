"""Column expressions over identifiers: schedule activity codes and competition ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def activity_event(code: Column | str) -> Column:
    """Event prefix of an activity code: the text before the first '-' (whole code if none)."""
    return F.substring_index(_col(code), "-", 1)


def activity_round_char(code: Column | str) -> Column:
    """First character after the last '-r' (case-sensitive); the code's first character if absent.

    Only one character is read, so '333-r10' gives '1'.
    """
    return F.left(F.substring_index(_col(code), "-r", -1), F.lit(1))


def activity_round(code: Column | str) -> Column:
    """The round digit of an activity code as an INT, NULL when it is not a digit."""
    ch = activity_round_char(code)
    return F.when(ch.rlike("^[0-9]$"), ch.cast("int"))


def activity_group(code: Column | str) -> Column:
    """Group number after the last '-g' when only digits follow it, else NULL."""
    tail = F.substring_index(_col(code), "-g", -1)
    return F.when(
        F.contains(_col(code), F.lit("-g")) & tail.rlike("^[0-9]+$"), tail.try_cast("int")
    )


def suffix_year(competition_id: Column | str) -> Column:
    """Year read from the last four characters of a competition id; NULL when not a number."""
    return F.right(_col(competition_id), F.lit(4)).try_cast("int")


def suffix_digits_year(competition_id: Column | str) -> Column:
    """Year from the last four characters only when all four are digits, else NULL."""
    tail = F.right(_col(competition_id), F.lit(4))
    return F.when(tail.rlike("^[0-9]{4}$"), tail.cast("int"))
